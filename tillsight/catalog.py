"""Registry of all jobs and reports, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight import (
    customers,
    dashboard,
    merchandise,
    models,
    plans,
    quality,
    streaming,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (
        plans,
        dashboard,
        customers,
        merchandise,
        quality,
        models,
        streaming,
    )
    for name in package.__all__
}
