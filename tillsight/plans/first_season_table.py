"""Incrementally maintained table of first-season sales lines."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.first_season import (
    FIRST_SEASON_LINE_SCHEMA,
    get_eligible_lines,
    get_first_season_days,
    get_first_season_lines,
    filter_to_first_season,
)
from tillsight.operators.joins import NO_HOT_KEYS, lookup_join
from tillsight.operators.purchases import filter_by_sale_days
from tillsight.plans.daily_sales import read_last_changes, get_sales_table
from tillsight.sources.schemas import LINE_KEY
from tillsight.sources.scratch import materialize, create_scratch_folder
from tillsight.sources.stored import KeyedTable, StoredTable
from tillsight.sources.warehouse import Warehouse


class FirstSeasonTable(StoredTable):
    """A scratch table of first-season lines, synced with the stored sales and customer master.

    Whether a line qualifies depends only on the line and its customer's row in the master. After
    one full scan of sales, only changed lines and customers need to be reprocessed.
    """

    def __init__(self, spark: SparkSession, sales_table: str, master: KeyedTable):
        super().__init__(
            spark,
            create_scratch_folder(spark, "first-season"),
            FIRST_SEASON_LINE_SCHEMA,
        )
        self._sales_table = sales_table
        self._master = master
        self._sales_version = self._master_version = 0

    def refresh(self, warehouse: Warehouse) -> None:
        """Refresh the table. ``warehouse`` must hold the currently stored sales and master."""
        sales_version = get_sales_table(self.spark, self._sales_table).version()
        merge_count = sales_version - self._sales_version
        changed_customers = self._master.changes_after(self._master_version)
        if changed_customers is None or merge_count > 1:
            self.replace(get_first_season_lines(warehouse, numbered=True))
        else:
            self.replace(
                self._updated(warehouse, changed_customers, was_merged=merge_count == 1)
            )
        self._sales_version, self._master_version = (
            sales_version,
            self._master.version(),
        )

    def _updated(
        self, warehouse: Warehouse, changed_customers: DataFrame, was_merged: bool
    ) -> DataFrame:
        """Return the stored lines, recomputing those of the latest merge and changed customers."""
        retained_lines = self.read()
        upserts = warehouse.sales.limit(0)
        if was_merged:
            changed_keys, upserts = read_last_changes(self.spark, self._sales_table)
            retained_lines = lookup_join(
                retained_lines, changed_keys, LINE_KEY, "left_anti", NO_HOT_KEYS
            )

        customer_ids = changed_customers.select("customer_id")
        season_days = get_first_season_days(
            warehouse.with_tables(dim_customer=changed_customers)
        )
        customer_lines = lookup_join(
            filter_by_sale_days(warehouse.sales, season_days),
            customer_ids,
            "customer_id",
            "left_semi",
        )
        candidate_lines = customer_lines.unionByName(
            lookup_join(upserts, customer_ids, "customer_id", "left_anti")
        )
        # Materialize this small result so the join's hot key detection does not rescan sales.
        eligible_lines = materialize(
            get_eligible_lines(warehouse.with_tables(fact_sales=candidate_lines))
        )
        recomputed_lines = filter_to_first_season(warehouse, eligible_lines).select(
            retained_lines.columns
        )
        return lookup_join(
            retained_lines, customer_ids, "customer_id", "left_anti"
        ).unionByName(recomputed_lines)
