"""Normalisation of codes for comparison."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import rtrim, translate

from tillsight.functions import ColumnOrName


def fold_code(code: ColumnOrName) -> Column:
    """Trim trailing spaces and uppercase ASCII letters, leaving other characters unchanged."""
    return translate(rtrim(code), ascii_lowercase, ascii_uppercase)
