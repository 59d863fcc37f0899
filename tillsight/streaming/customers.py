"""Streaming jobs that keep customer tables up to date between weekly refreshes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, datediff, when

from tillsight.functions.channels import channel_class
from tillsight.functions.money import MONEY, to_euros, sum_if
from tillsight.functions.periods import LOOKBACK_MONTHS, fiscal_year
from tillsight.operators.cards import repeated_cards
from tillsight.operators.changes import compute_row_changes
from tillsight.operators.first_season import (
    get_eligible_lines,
    filter_to_first_season,
    summarise_tickets,
    aggregate_tickets,
)
from tillsight.operators.purchases import read_purchases
from tillsight.operators.totals import (
    last_date,
    revenue,
    revenue_by_side,
    aggregate_measures,
)
from tillsight.sources.schemas import Schema
from tillsight.sources.scratch import create_scratch_folder
from tillsight.sources.stored import BatchLog, KeyedTable
from tillsight.sources.warehouse import Source, Warehouse
from tillsight.streaming.runner import FILES_PER_BATCH, kept, filter_by_batch_keys, run

CHANNEL_STATE_SCHEMA: Schema = {
    "customer_id": "bigint",
    "fiscal_year": "int",
    "online_revenue": MONEY,
    "offline_revenue": MONEY,
    "channel": "string",
    "last_purchase_date": "date",
}
VALIDATION_STATUS_SCHEMA: Schema = {
    "customer_id": "bigint",
    "first_purchase_season": "int",
    "transactions": "bigint",
    "best_transaction_amount": MONEY,
    "is_qualified": "boolean",
}
ACTIVITY_INTERVAL_SCHEMA: Schema = {
    "customer_id": "bigint",
    "first_date": "date",
    "last_date": "date",
    "first_day_cents": "bigint",
    "previous_date": "date",
}
DUPLICATE_CARDS_SCHEMA: Schema = {
    "card_number": "bigint",
    "dedupe_id": "bigint",
    "duplicate_count": "bigint",
}
EXCLUSIONS_SCHEMA: Schema = {
    "customer_id": "bigint",
    "repeated_cards": "bigint",
    "card_rows": "bigint",
}


def stream_channel_state(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain online and offline revenue and the channel class per customer and fiscal year.

    The state store holds one small row per customer and year, and each batch upserts the rows that
    it changed. A later negative amount can revoke a classification.
    """
    warehouse = Warehouse.open(spark, source).streaming("fact_sales", files_per_batch)
    target = target or create_scratch_folder(spark, "channel-state")
    channel_table = KeyedTable(
        spark, f"{target}/classes", CHANNEL_STATE_SCHEMA, ["customer_id", "fiscal_year"]
    )
    year = fiscal_year("sale_date", warehouse.rules)
    lines_df = read_purchases(warehouse).withColumn("fiscal_year", year)
    yearly_df = aggregate_measures(
        lines_df, channel_table.key, **revenue_by_side(), last_purchase_date=last_date()
    )
    state_df = yearly_df.withColumns(
        {
            "online_revenue": to_euros("online_cents"),
            "offline_revenue": to_euros(col("cents") - col("online_cents")),
            "channel": channel_class(),
        }
    )
    run(state_df, target, lambda batch_df, _: channel_table.merge(batch_df), every)
    return channel_table.read()


def stream_new_customer_validation(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate new customers against the transaction threshold as their sales lines arrive.

    A transaction's lines may arrive many batches apart, and a late return can revoke a
    qualification. Each batch appends its partial aggregates of first-season transactions, then
    recomputes the status of the affected customers from all of their stored aggregates.
    """
    warehouse = Warehouse.open(spark, source).streaming("fact_sales", files_per_batch)
    rules = warehouse.rules
    target = target or create_scratch_folder(spark, "new-customer-validation")
    ticket_log = BatchLog(spark, f"{target}/tickets")
    status_table = KeyedTable(
        spark, f"{target}/status", VALIDATION_STATUS_SCHEMA, ["customer_id"]
    )

    def update_status(batch_df: DataFrame, batch_id: int) -> None:
        with kept(batch_df):
            customers_df = filter_by_batch_keys(
                warehouse.customers, batch_df, "customer_id"
            )
            first_season_df = filter_to_first_season(
                warehouse.with_tables(dim_customer=customers_df), batch_df
            )
            ticket_totals_df = aggregate_tickets(first_season_df).sortWithinPartitions(
                "customer_id"
            )
            appended_df = ticket_log.append(ticket_totals_df, batch_id)
        status_table.merge(
            summarise_tickets(
                filter_by_batch_keys(ticket_log.read(), appended_df, "customer_id"),
                rules,
            ).withColumns(
                {
                    "best_transaction_amount": to_euros("best_cents"),
                    "is_qualified": col("qualifying_transactions") > 0,
                }
            )
        )

    lines_df = get_eligible_lines(warehouse).select(
        "customer_id", "season_id", "transaction_id", "cents"
    )
    run(lines_df, target, update_status, every)
    return status_table.read()


def stream_reactivations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Record each customer reactivation after more than twelve months without a purchase.

    The stored table has one row per activity interval, a period of purchases with no such gap.
    Every interval after a customer's first starts with a reactivation. No other history is needed:
    each batch's purchase dates are merged into its customers' intervals, which can create, move or
    remove a reactivation.
    """
    warehouse = Warehouse.open(spark, source).streaming("fact_sales", files_per_batch)
    target = target or create_scratch_folder(spark, "reactivations")
    intervals_table = KeyedTable(
        spark,
        f"{target}/spells",
        ACTIVITY_INTERVAL_SCHEMA,
        ["customer_id", "first_date"],
    )

    def update_intervals(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = aggregate_measures(
            batch_df, ["customer_id", "sale_date"], first_day_cents=revenue()
        ).selectExpr(
            "customer_id",
            "sale_date AS first_date",
            "sale_date AS last_date",
            "first_day_cents",
        )
        with kept(daily_df):
            existing_df = filter_by_batch_keys(intervals_table, daily_df, "customer_id")
            merged_df = _merge_activity_intervals(
                existing_df.drop("previous_date").unionByName(daily_df)
            )
            intervals_table.merge(
                compute_row_changes(existing_df, merged_df, intervals_table.key),
                batch_id,
            )

    lines_df = read_purchases(warehouse).select("customer_id", "sale_date", "cents")
    run(lines_df, target, update_intervals, every)
    reactivations_df = intervals_table.read().filter("previous_date IS NOT NULL")
    return reactivations_df.select(
        "customer_id",
        col("first_date").alias("comeback_date"),
        "previous_date",
        datediff("first_date", "previous_date").alias("dormant_days"),
        to_euros("first_day_cents").alias("comeback_revenue"),
    )


def stream_card_exclusions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the customer ids excluded due to duplicate cards as card assignments arrive.

    The state store holds a row count for every card, but only duplicate cards are written. Each
    batch recomputes the counts for the previous and new highest customer id on each of its cards.
    An id is no longer excluded once all of its cards have been assigned to higher ids.
    """
    card_history_df = (
        Warehouse.open(spark, source).streaming("customer_cards", files_per_batch).cards
    )
    target = target or create_scratch_folder(spark, "card-exclusions")
    cards_table = KeyedTable(
        spark, f"{target}/repeated_cards", DUPLICATE_CARDS_SCHEMA, ["card_number"]
    )
    exclusions_table = KeyedTable(
        spark, f"{target}/exclusions", EXCLUSIONS_SCHEMA, ["customer_id"]
    )

    def update_exclusions(batch_df: DataFrame, _: int) -> None:
        with kept(batch_df) as changed_df, kept(
            filter_by_batch_keys(cards_table, changed_df, "card_number")
        ) as previous_df:
            affected_ids_df = (
                previous_df.unionByName(changed_df).select("dedupe_id").dropna()
            )
            unchanged_df = filter_by_batch_keys(
                cards_table.read(), affected_ids_df, "dedupe_id"
            ).subtract(previous_df)
            recomputed_df = (
                unchanged_df.unionByName(changed_df.dropna(subset="dedupe_id"))
                .groupBy(col("dedupe_id").alias("customer_id"))
                .agg(count("*"), F.sum("duplicate_count"))
                .toDF(*EXCLUSIONS_SCHEMA)
            )
            existing_df = filter_by_batch_keys(
                exclusions_table, affected_ids_df.toDF("customer_id"), "customer_id"
            )
            # Merge the cards last so that a replayed batch still finds their previous customer ids.
            exclusions_table.merge(
                compute_row_changes(existing_df, recomputed_df, exclusions_table.key)
            )
            cards_table.merge(changed_df)

    run(repeated_cards(card_history_df), target, update_exclusions, every)
    return exclusions_table.read()


def _merge_activity_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each customer's activity intervals that overlap or are at most twelve months apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_date")
    max_previous_end = F.max("last_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_reactivation = col("reached") < add_months("first_date", -LOOKBACK_MONTHS)
    new_interval_start = when(
        col("reached").isNull() | is_reactivation, col("first_date")
    )
    is_first_day = col("first_date") == col("start")
    return (
        intervals_df.withColumn("reached", max_previous_end)
        .withColumn("start", F.max(new_interval_start).over(customer_window))
        .groupBy("customer_id", "start")
        .agg(
            F.max("last_date").alias("last_date"),
            sum_if(is_first_day, "first_day_cents").alias("first_day_cents"),
            F.max(when(is_reactivation, col("reached"))).alias("previous_date"),
        )
        .withColumnRenamed("start", "first_date")
    )
