"""Reference implementations in plain SQL for every job with an exact result.

The queries are written for readability rather than scale, use the DuckDB dialect, and assume the
default run date and rules. The tests compare each job's output against its query. A job's query is
in its package's ``sql`` folder and may use the shared CTEs in ``operators/definitions.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable) -> str | None:
    """Return a job's full query, or None if its result is approximate, model-based or random."""
    package = job.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return prepend_shared_ctes(sql_file.read_text()) if sql_file.is_file() else None


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``purchases`` and ``periods``, to a query."""
    shared_ctes = (files("tillsight.operators") / "definitions.sql").read_text()
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"
