"""Reporting periods and trading calendar arithmetic.

Four periods end on each run date: last twelve months (L12M), fiscal year to date (FYTD), season to
date (STD) and calendar year to date (YTD). The prior year (PY) applies the same rules to the date
twelve months earlier. Both bounds are inclusive, so the date twelve months before the run date
falls in the L12M period of both years.
"""

from calendar import monthrange
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    next_day,
    pmod,
    trunc,
    unix_seconds,
    when,
)

from tillsight.functions import ColumnOrName
from tillsight.rules import Rules

CURRENT_YEAR = "CY"
PRIOR_YEAR = "PY"
YEAR_CODES = (CURRENT_YEAR, PRIOR_YEAR)
PERIOD_NAMES = ("L12M", "FYTD", "STD", "YTD")

# Customers who purchased up to this many months before a period starts count as known.
LOOKBACK_MONTHS = 12

# A set of date ranges is stored as a bitmask in one positive 64-bit integer.
MAX_DATE_RANGES = 63

ONE_DAY = timedelta(days=1)
ONE_WEEK = timedelta(weeks=1)


def add_months(day: date, months: int) -> date:
    """Add calendar months to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def month_count(start_date: date, end_date: date) -> int:
    """Count the calendar months that overlap ``start_date`` through ``end_date``."""
    return (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )


def month_ends(start_date: date, end_date: date) -> list[date]:
    """Return all month-end dates from ``start_date`` through ``end_date``."""
    months = range(month_count(start_date, end_date))
    ends = (
        add_months(start_date.replace(day=1), month + 1) - ONE_DAY for month in months
    )
    return [end for end in ends if end <= end_date]


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. A bound of ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __contains__(self, day: date) -> bool:
        return (self.start or date.min) <= day <= (self.end or date.max)

    def condition(self, column: str = "sale_date") -> str:
        """Return a SQL predicate that checks whether a date column is within the range."""
        bounds = ((">=", self.start), ("<=", self.end))
        return (
            " AND ".join(f"{column} {op} DATE'{day}'" for op, day in bounds if day)
            or "true"
        )

    def covers(self, column: str = "sale_date") -> Column:
        """Check whether a date column is within the range."""
        return expr(self.condition(column))


ALL_TIME = DateRange()


def bounding_range(date_ranges: Iterable[DateRange]) -> DateRange:
    """Return the smallest date range that contains all the given ranges."""
    starts, ends = zip(*((r.start, r.end) for r in date_ranges))
    return DateRange(
        None if None in starts else min(starts), None if None in ends else max(ends)
    )


def split_into_disjoint_ranges(date_ranges: Iterable[DateRange]) -> list[DateRange]:
    """Split the timeline into consecutive ranges, each fully inside or outside each input range."""
    bounds = {day for r in date_ranges for day in (r.start, r.end and r.end + ONE_DAY)}
    starts = [None, *sorted(bounds - {None}), None]
    return [
        DateRange(start, next_start and next_start - ONE_DAY)
        for start, next_start in pairwise(starts)
    ]


def disjoint_range_start(date_ranges: Iterable[DateRange]) -> Column:
    """Map a sale date to the start of its disjoint range, which falls in the same input ranges."""
    cases = [
        f"WHEN {r.condition()} THEN DATE'{r.start}'"
        for r in split_into_disjoint_ranges(date_ranges)[1:]
    ]
    return expr(f"CASE {' '.join(cases)} END")


def date_range_bitmask(date_ranges: Sequence[DateRange]) -> Column:
    """Return a bitmask of the ranges containing the sale date. Combine masks with ``bit_or``."""
    cases = []
    for disjoint_range in split_into_disjoint_ranges(date_ranges):
        day = disjoint_range.start or date.min
        bitmask = sum(
            1 << position for position, r in enumerate(date_ranges) if day in r
        )
        cases.append(f"WHEN {disjoint_range.condition()} THEN {bitmask}L")
    return expr(f"CASE {' '.join(cases)} END")


def has_range_bit(position: int) -> str:
    """Return a SQL predicate that checks the bit at ``position`` in the ``span_set`` column."""
    return f"span_set & {1 << position}L > 0"


def trailing_months_range(end: date, months: int) -> DateRange:
    """Return the date range from ``months`` calendar months before ``end`` through ``end``."""
    return DateRange(add_months(end, -months), end)


@dataclass(frozen=True, kw_only=True)
class Period(DateRange):
    """One of the four reporting periods, in the current or the prior year."""

    name: str
    year_code: str

    @property
    def known(self) -> DateRange:
        """The period plus its lookback. Customers who purchased in this window count as known."""
        return DateRange(add_months(self.start, -LOOKBACK_MONTHS), self.end)

    @property
    def lookback(self) -> DateRange:
        """The part of the known-customer window that precedes the period."""
        return DateRange(self.known.start, self.start - ONE_DAY)

    @property
    def before(self) -> DateRange:
        """All history before the period."""
        return DateRange(end=self.start - ONE_DAY)

    @property
    def labels(self) -> dict[str, str]:
        """The column values that identify the period in the output."""
        return {"year_code": self.year_code, "period": self.name}

    def class_column(self, known: bool = False) -> str:
        """Return the KPI channel class column name for the period or its known-customer window."""
        year_prefix = "py_" if self.year_code == PRIOR_YEAR else ""
        return f"{year_prefix}{'known_' if known else ''}channel_{self.name.lower()}"


def period(
    name: str, run_date: date, rules: Rules, year_code: str = CURRENT_YEAR
) -> Period:
    """Build the named reporting period for a run date."""
    if name not in PERIOD_NAMES or year_code not in YEAR_CODES:
        raise ValueError(
            f"Periods are {PERIOD_NAMES} in {YEAR_CODES}, not {name} in {year_code}"
        )
    end = run_date if year_code == CURRENT_YEAR else add_months(run_date, -12)
    if name == "L12M":
        start = add_months(end, -12)
    else:
        months_elapsed = min(
            (end.month - month) % 12 for month in _start_months(name, rules)
        )
        start = add_months(end.replace(day=1), -months_elapsed)
    return Period(start, end, name=name, year_code=year_code)


def period_start(name: str, end: ColumnOrName, rules: Rules) -> Column:
    """Compute a period's start date from a column of end dates."""
    if name == "L12M":
        return F.add_months(end, -12)
    months_elapsed = [
        pmod(F.month(end) - month, 12) for month in _start_months(name, rules)
    ]
    return F.add_months(trunc(end, "month"), -array_min(array(*months_elapsed)))


def _start_months(name: str, rules: Rules) -> Sequence[int]:
    return {
        "FYTD": [rules.fiscal_start_month],
        "STD": rules.season_start_months,
        "YTD": [1],
    }[name]


def get_year_periods(
    run_date: date, rules: Rules, year_code: str = CURRENT_YEAR
) -> list[Period]:
    """Return the four reporting periods for one year."""
    return [period(name, run_date, rules, year_code) for name in PERIOD_NAMES]


def get_current_and_prior_periods(run_date: date, rules: Rules) -> list[Period]:
    """Return the four current-year periods followed by the four prior-year periods."""
    return get_year_periods(run_date, rules) + get_year_periods(
        run_date, rules, PRIOR_YEAR
    )


def get_prior_year_period(current: Period, rules: Rules) -> Period:
    """Return the prior-year comparison period for a current-year period."""
    return period(current.name, current.end, rules, PRIOR_YEAR)


def first_date_months_after(day: Column, months: int) -> Column:
    """Return the earliest date ``d`` such that ``add_months(d, -months) >= day``."""
    shifted = F.add_months(day, months)
    return when(F.add_months(shifted, -months) < day, shifted + 1).otherwise(shifted)


def season_end(day: date, rules: Rules) -> date:
    """Return the last day of the season that contains ``day``."""
    months_left = min(
        (month - day.month - 1) % 12 + 1 for month in rules.season_start_months
    )
    return add_months(day.replace(day=1), months_left) - ONE_DAY


def fiscal_year(day: ColumnOrName, rules: Rules) -> Column:
    """Return the calendar year in which a date's fiscal year starts."""
    return F.year(day) - (F.month(day) < rules.fiscal_start_month).cast("int")


def last_sunday(day: date) -> date:
    """Return the latest Sunday on or before ``day``, which ends the last complete week."""
    return day - timedelta(days=day.isoweekday() % 7)


def week_end(day: ColumnOrName) -> Column:
    """Return the first Sunday on or after ``day``."""
    return next_day(date_sub(day, 1), "Sunday")


def utc_midnight(day: date) -> datetime:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def utc_date(timestamp: ColumnOrName, day_starts: timedelta = timedelta(0)) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone.

    ``day_starts`` is the offset of the day boundary from midnight UTC.
    """
    seconds = unix_seconds(timestamp) - day_starts.total_seconds()
    return date_from_unix_date(floor(seconds / ONE_DAY.total_seconds()).cast("int"))
