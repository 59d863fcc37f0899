"""Exact money arithmetic and ratios that handle division by zero.

Amounts are summed as whole cents in 64-bit integers and converted back to decimals for output.
This is as exact as summing decimals and several times faster, because Spark stores a sum of
``decimal(18,2)`` values as a big integer. A total above 92 quadrillion euros raises an error.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when, zeroifnull

from tillsight.functions import ColumnOrName, as_column

MONEY = "decimal(28,2)"
CENTS_PER_EURO = 100
_ONE_CENT = Decimal("0.01")


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a decimal amount to integer cents, treating null as 0."""
    return zeroifnull((as_column(amount) * CENTS_PER_EURO).cast("bigint"))


def to_euros(cents: ColumnOrName) -> Column:
    """Convert cents to a decimal euro amount, treating null (a sum over no rows) as 0."""
    return (zeroifnull(cents) * _ONE_CENT).cast(MONEY)


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null if there are no values."""
    return zeroifnull(F.sum(value))


def sum_if(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum a column over the rows that match a condition, returning 0 if none match."""
    return total(when(as_column(condition), as_column(value)))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without rounding, returning null if the denominator is 0."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if ``base`` is 0."""
    return safe_divide(as_column(value) - as_column(base), base) * 100
