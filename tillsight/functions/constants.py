"""Membership predicates for large lists of literals."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def isin_literals(expression: str, values: Iterable[int | date]) -> Column:
    """Check whether a SQL expression equals any of the given integers or dates.

    Use this instead of ``isin`` for thousands of values, because ``isin`` makes separate JVM calls
    for each value.
    """
    literals = ", ".join(
        f"DATE'{v}'" if isinstance(v, date) else f"{v:d}L" for v in values
    )
    return expr(f"{expression} IN ({literals})" if literals else "false")
