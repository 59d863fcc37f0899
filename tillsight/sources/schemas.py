"""Schema definitions and validation for the source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

Schema = Mapping[str, str]

# Columns recorded by the point of sale or online store; the warehouse adds the load time.
SALES_LINE_SCHEMA: Schema = {
    "transaction_id": "bigint",
    "line_number": "int",
    "customer_id": "bigint",
    "customer_code": "bigint",
    "transaction_date_key": "bigint",
    "store_id": "string",
    "product_id": "bigint",
    "quantity": "int",
    "net_amount": "decimal(18,2)",
    "data_source": "string",
}
LINE_KEY = ("transaction_id", "line_number")

SOURCE_SCHEMAS: Mapping[str, Schema] = {
    "fact_sales": {**SALES_LINE_SCHEMA, "loaded_at": "timestamp"},
    "sales_feed": {
        "feed_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "raw_line": "string",
    },
    "dim_customer": {
        "customer_id": "bigint",
        "first_purchase_date": "date",
        "first_purchase_date_key": "bigint",
        "data_source": "string",
    },
    "customer_cards": {
        "card_number": "bigint",
        "customer_id": "bigint",
        "valid_from": "date",
    },
    "dim_product": {
        "product_id": "bigint",
        "department_code": "string",
        "category_age_desc": "string",
        "category_name": "string",
        "product_name": "string",
    },
    "dim_store": {
        "store_id": "string",
        "data_source": "string",
        "store_name": "string",
        "store_region": "string",
    },
    "dim_date": {"date_key": "bigint", "date_value": "date", "season_id": "int"},
}
STAR_TABLES = tuple(name for name in SOURCE_SCHEMAS if name != "sales_feed")

# Columns that no KPI depends on. If missing from a table, they are read as null.
OPTIONAL_COLUMNS = (
    "line_number",
    "loaded_at",
    "valid_from",
    "category_name",
    "product_name",
    "store_name",
    "store_region",
)

# Columns that business rules compare against fixed codes.
CODE_COLUMNS = ("store_id", "data_source", "department_code", "category_age_desc")

# Stored types that Spark can losslessly widen to each declared type.
NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "decimal(18,2)": tuple(f"decimal({precision},2)" for precision in range(2, 18)),
    "timestamp": ("timestamp_ntz",),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {type_name}" for name, type_name in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    actual_types = dict(df.dtypes)
    if list(actual_types.items()) == list(schema.items()):
        return df
    return df.select(
        *(
            name if actual_types.get(name) == type_name else col(name).cast(type_name)
            for name, type_name in schema.items()
        )
    )


def find_schema_mismatches(df: DataFrame, schema: Schema) -> list[str]:
    """Return a message for each declared column that is missing or has an incompatible type."""
    actual_types = {name.lower(): type_name for name, type_name in df.dtypes}
    return [
        f"{name} should be {type_name} but is {actual_types.get(name, 'missing')}"
        for name, type_name in schema.items()
        if actual_types.get(name) not in (type_name, *NARROWER_TYPES.get(type_name, ()))
    ]
