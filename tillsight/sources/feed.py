"""Parsing and validation of the daily sales extract.

Each record is a semicolon-delimited line: an action (``U`` to upsert or ``D`` to delete) followed
by the ten sales line columns. Fields are not quoted or trimmed, and an empty field is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, size, split, struct, when

from tillsight.sources.schemas import LINE_KEY, SALES_LINE_SCHEMA, Schema

DELIMITER = ";"
UPSERT = "U"
DELETE = "D"

RECORD_SCHEMA: Schema = {"action": "string", **SALES_LINE_SCHEMA}
REQUIRED_FIELDS = (*LINE_KEY, "customer_id", "transaction_date_key")

QUARANTINE_SCHEMA: Schema = {
    "feed_id": "bigint",
    "file_name": "string",
    "raw_line": "string",
    "reason": "string",
    "field_count": "int",
}

# Accepted format for each numeric type. Spark's casts are more permissive: they allow padding and
# exponents, and round off extra decimal places.
NUMBER_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "int": r"-?[0-9]{1,9}",
    "decimal(18,2)": r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
}


def parse_valid_records(feed: DataFrame) -> DataFrame:
    """Parse valid records into typed columns plus ``feed_id``, ``file_name`` and ``received_at``."""
    cast_exprs = [
        f"try_cast({_field_sql(name)} AS {type_name}) AS {name}"
        for name, type_name in RECORD_SCHEMA.items()
    ]
    valid_records = _with_fields(feed.filter(_is_valid()))
    return valid_records.selectExpr("feed_id", "file_name", "received_at", *cast_exprs)


def get_rejected_records(feed: DataFrame) -> DataFrame:
    """Return the invalid records, each with the first matching rejection reason."""
    field_count = when(col("raw_line") != "", size("fields")).otherwise(0)
    key_is_missing = expr(
        " OR ".join(f"{_field_sql(name)} IS NULL" for name in REQUIRED_FIELDS)
    )
    reason = (
        when(field_count == 0, "empty")
        .when(field_count != len(RECORD_SCHEMA), "field_count")
        .when(~get("fields", 0).isin(UPSERT, DELETE), "bad_action")
        .when(key_is_missing, "missing_key")
        .otherwise("bad_number")
    )
    invalid_records = _with_fields(feed.filter(~_is_valid().eqNullSafe(True)))
    return invalid_records.withColumns(
        {"reason": reason, "field_count": field_count}
    ).select(*QUARANTINE_SCHEMA)


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest valid record (by ``feed_id``) and the version count for each sales line.

    Uses an aggregate rather than a window, so frequently resent lines are partially aggregated
    before the shuffle. Results can be unioned and passed to this function again.
    """
    value_columns = [
        name
        for name in records.columns
        if name not in ("feed_id", "versions", *LINE_KEY)
    ]
    version_count = F.sum("versions") if "versions" in records.columns else count("*")
    return (
        records.groupBy(*LINE_KEY)
        .agg(
            F.max(struct("feed_id", *value_columns)).alias("latest"),
            version_count.alias("versions"),
        )
        .select(*LINE_KEY, "latest.*", "versions")
    )


def _is_valid() -> Column:
    """Validate the whole record with one regex, so only rejected records need per-field checks."""
    patterns = [f"[{UPSERT}{DELETE}]"]
    for name, type_name in SALES_LINE_SCHEMA.items():
        pattern = NUMBER_PATTERNS.get(type_name, f"[^{DELIMITER}]++")
        patterns.append(pattern if name in REQUIRED_FIELDS else f"(?:{pattern})?")
    return col("raw_line").rlike(rf"\A{DELIMITER.join(patterns)}\z")


def _with_fields(records: DataFrame) -> DataFrame:
    return records.withColumn("fields", split("raw_line", DELIMITER))


def _field_sql(name: str) -> str:
    return f"nullif(get(fields, {list(RECORD_SCHEMA).index(name)}), '')"
