"""Catalog views that give SQL clients a stable name for files that change with every run."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def build_parquet_query(schema: StructType, folder: str | None) -> str:
    """Build SQL selecting the schema's columns from a Parquet folder, or no rows if it is None."""
    if folder is None:
        return f"SELECT {', '.join(null_column_exprs(schema).values())} WHERE false"
    columns = ", ".join(map(_quote_identifier, schema.names))
    return f"SELECT {columns} FROM parquet.{_quote_identifier(folder)}"


def null_column_exprs(schema: StructType) -> dict[str, str]:
    """Return a typed, aliased SQL NULL expression for each column, keyed by column name."""
    return {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
        for field in schema
    }


def create_or_alter_view(spark: SparkSession, view: str, query: str) -> None:
    """Create a view, or alter it if it exists, since replacing it would briefly drop it."""
    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{command} VIEW {view} AS {query}")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
