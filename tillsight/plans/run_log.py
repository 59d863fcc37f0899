"""Operational logging for refresh jobs."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from tillsight.functions.periods import Period

log = logging.getLogger(__name__)

_TIME_FORMAT = "%Y-%m-%d %H:%M:%S UTC"


class ReconciliationError(RuntimeError):
    """Raised when a job's output totals do not match its input totals."""


@contextmanager
def logged_run(job: str) -> Iterator[None]:
    """Log a job's start time, end time, status and duration."""
    start_time = datetime.now(UTC)
    log.info("%s started at %s", job, start_time.strftime(_TIME_FORMAT))
    status = "failed"
    try:
        yield
        status = "finished"
    finally:
        end_time = datetime.now(UTC)
        elapsed_seconds = int((end_time - start_time).total_seconds())
        log.info(
            "%s %s at %s after %d seconds (%d whole minutes)",
            job,
            status,
            end_time.strftime(_TIME_FORMAT),
            elapsed_seconds,
            elapsed_seconds // 60,
        )


def log_periods(periods: Iterable[Period]) -> None:
    """Log the date boundaries of each reporting period."""
    for period in periods:
        log.info(
            "%s %s runs from %s through %s, known customers from %s",
            period.year_code,
            period.name,
            period.start,
            period.end,
            period.known.start,
        )
