"""Access to the retailer's star schema."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tillsight.functions.text import fold_code
from tillsight.rules import Rules
from tillsight.sources import folders, schemas
from tillsight.sources.schemas import (
    CODE_COLUMNS,
    OPTIONAL_COLUMNS,
    SOURCE_SCHEMAS,
    SchemaMismatchError,
)

log = logging.getLogger(__name__)

CATALOG_PREFIX = "catalog:"
ANSI_MODE_SETTING = "spark.sql.ansi.enabled"


@dataclass(frozen=True, eq=False)
class Warehouse:
    """The source tables, read with their declared schemas, and the rules that apply to them.

    Opening a warehouse enables ANSI mode on the session, which is Spark's default. Without it, a
    total too large for its type would overflow silently instead of raising.

    Attributes:
        spark: The session that reads the tables.
        location: A folder with a Parquet file or folder ``<table>.parquet`` for each table, or
            ``catalog:<database>`` for tables of those names in one of the session's catalogs.
        rules: The business rules.
        overrides: DataFrames to use in place of source tables, keyed by table name.
    """

    spark: SparkSession
    location: str
    rules: Rules = Rules()
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self):
        if self.spark.conf.get(ANSI_MODE_SETTING).lower() != "true":
            log.warning(
                "Turning %s on, so that no total overflows unnoticed", ANSI_MODE_SETTING
            )
            self.spark.conf.set(ANSI_MODE_SETTING, "true")

    @classmethod
    def open(cls, spark: SparkSession, source: "Source") -> "Warehouse":
        """Open a location with the default rules, or return an existing warehouse unchanged."""
        return source if isinstance(source, cls) else cls(spark, fspath(source))

    def with_tables(self, **tables: DataFrame) -> "Warehouse":
        """Return a copy of this warehouse with the given tables overridden."""
        return replace(self, overrides={**self.overrides, **tables})

    @cached_property
    def sales(self) -> DataFrame:
        """The sales fact table, with one row per point-of-sale or web order line."""
        return self._read("fact_sales")

    @cached_property
    def feed(self) -> DataFrame:
        """Raw records from the daily sales extracts."""
        return self._read("sales_feed")

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        return self._read("dim_customer")

    @cached_property
    def cards(self) -> DataFrame:
        """The loyalty card history, with one row per card assignment."""
        return self._read("customer_cards")

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension."""
        return self._read("dim_product")

    @cached_property
    def calendar(self) -> DataFrame:
        """The date dimension, with one row per day including its season."""
        return self._read("dim_date")

    @cached_property
    def stores(self) -> DataFrame:
        """The store dimension, deduplicated by store id when lenient matching normalises ids."""
        stores_df = self._read("dim_store")
        if not self.rules.lenient_codes:
            return stores_df
        first_store = F.min(struct(*stores_df.columns)).alias("store")
        return stores_df.groupBy("store_id").agg(first_store).select("store.*")

    def streaming(self, table_name: str, files_per_batch: int) -> "Warehouse":
        """Return a warehouse that reads one table as a stream of its existing and new files."""
        if table_name in self.overrides:
            if not self.overrides[table_name].isStreaming:
                raise ValueError(
                    f"{table_name} was exchanged for a table that is not a stream"
                )
            return self
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if self._in_catalog:
            return self.with_tables(
                **{table_name: reader.table(self._address(table_name))}
            )
        path = self._address(table_name)
        if folders.is_file(self.spark, path):
            # A file stream source rejects a single file path but accepts a glob that matches one.
            path = f"{path[:-1]}[{path[-1]}]"
        stream_df = reader.schema(schemas.to_ddl(SOURCE_SCHEMAS[table_name])).parquet(
            path
        )
        return self.with_tables(**{table_name: stream_df})

    def check_schemas(self, *table_names: str, ignore: Collection[str] = ()) -> None:
        """Raise :class:`SchemaMismatchError` if any table does not match its declared schema."""
        errors = []
        for table_name in table_names:
            expected_schema = {
                c: dtype
                for c, dtype in SOURCE_SCHEMAS[table_name].items()
                if c not in ignore
            }
            mismatches = schemas.find_schema_mismatches(
                self._as_stored(table_name), expected_schema
            )
            errors += [f"{table_name}.{mismatch}" for mismatch in mismatches]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    @property
    def _in_catalog(self) -> bool:
        return self.location.startswith(CATALOG_PREFIX)

    def _address(self, table_name: str) -> str:
        if self._in_catalog:
            return f"{self.location.removeprefix(CATALOG_PREFIX)}.{table_name}"
        return f"{self.location.rstrip('/')}/{table_name}.parquet"

    def _as_stored(self, table_name: str) -> DataFrame:
        if table_name in self.overrides:
            return self.overrides[table_name]
        read = self.spark.table if self._in_catalog else self.spark.read.parquet
        return read(self._address(table_name))

    def _read(self, table_name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS[table_name]
        if table_name in self.overrides or self._in_catalog:
            df = self._as_stored(table_name)
            missing_columns = (schema.keys() & OPTIONAL_COLUMNS) - set(
                map(str.lower, df.columns)
            )
            df = df.withColumns(dict.fromkeys(missing_columns, lit(None)))
        else:
            df = self.spark.read.schema(schemas.to_ddl(schema)).parquet(
                self._address(table_name)
            )
        return self._fold_codes(schemas.conform_to_schema(df, schema))

    def _fold_codes(self, df: DataFrame) -> DataFrame:
        if not self.rules.lenient_codes:
            return df
        return df.withColumns(
            {c: fold_code(c) for c in CODE_COLUMNS if c in df.columns}
        )


Source = Warehouse | str | PathLike
