"""Helpers for comparing results with each other and with the reference SQL."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from tillsight.plain_sql import get_job_sql, prepend_shared_ctes
from tillsight.sources.schemas import SOURCE_SCHEMAS


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SOURCE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def query_rows(data_dir, query):
    """Run a query that may reference the shared CTEs and return its rows as sorted tuples."""
    return _to_sorted_tuples(run_sql(data_dir, prepend_shared_ctes(query)))


def collect_rows(df, *columns):
    """Collect the given columns of a DataFrame (all by default) as sorted tuples."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def collect_by_key(df, *key_cols):
    """Collect a DataFrame into a dict of rows by key, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[c] for c in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(found, expected):
    """Floating-point numbers may differ by rounding, everything else must be equal."""
    for found_row, expected_row in zip(found, expected):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert len(found) == len(expected)


def assert_matches_sql(result_df, job, data_dir):
    """Assert that a job's result has the same columns and rows as its reference SQL."""
    expected = run_sql(data_dir, get_job_sql(job))
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_rows(result_df), _to_sorted_tuples(expected))


def _to_sorted_tuples(table):
    columns = [
        [_to_utc(value) for value in column.to_pylist()] for column in table.columns
    ]
    return sorted(
        zip(*columns), key=lambda row: [(value is not None, value) for value in row]
    )


def _to_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7)
    return type(found) is type(expected) and found == expected
