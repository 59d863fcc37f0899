"""Customer churn, reactivation and win-back campaign measurement."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    sqrt,
    when,
    xxhash64,
)

from tillsight.functions.channels import UNCLASSIFIED, channel_class
from tillsight.functions.money import MONEY, to_euros, safe_divide, sum_if
from tillsight.functions.periods import (
    ONE_DAY,
    ONE_WEEK,
    Period,
    DateRange,
    add_months,
    get_current_and_prior_periods,
    first_date_months_after,
    trailing_months_range,
    period,
    get_year_periods,
)
from tillsight.operators.cohorts import (
    build_history_layout,
    read_purchase_history,
    with_cohort_flags,
)
from tillsight.operators.ranking import with_positions
from tillsight.operators.totals import (
    RowLayout,
    first_date,
    last_date,
    revenue,
    revenue_by_side,
    distinct_ticket_count,
    aggregate_measures,
    aggregate_by_period,
)
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.schemas import Schema
from tillsight.sources.scratch import create_scratch_folder
from tillsight.sources.stored import PartitionedTable
from tillsight.sources.warehouse import Source, Warehouse

WINBACK_LISTS_SCHEMA: Schema = {
    "customer_id": "bigint",
    "channel": "string",
    "lookback_revenue": MONEY,
    "is_control": "boolean",
}


def reactivated_customers(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    history_table: str | None = None,
) -> DataFrame:
    """Return each period's customers reactivated after a dormant year, with dormant days and spend.

    If ``history_table`` is set, the stored activity history is read instead of older sales.
    """
    warehouse = Warehouse.open(spark, source)
    periods = get_current_and_prior_periods(run_date, warehouse.rules)
    history = aggregate_by_period(
        read_purchase_history(warehouse, periods, history_table),
        periods,
        lambda p: {
            **build_history_layout(p),
            "comeback_date": first_date(p),
            "tickets": distinct_ticket_count(p),
        },
    )
    return (
        with_cohort_flags(history)
        .filter("is_reactivated")
        .select(
            "year_code",
            "period",
            "customer_id",
            "last_date_before",
            "comeback_date",
            datediff("comeback_date", "last_date_before").alias("dormant_days"),
            to_euros("cents").alias("revenue"),
            "tickets",
        )
    )


def lost_customers(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return, per period, the known customers with no purchases, ranked by lookback revenue."""
    warehouse = Warehouse.open(spark, source)
    lost_df = _get_lost_customers(
        warehouse, get_year_periods(run_date, warehouse.rules), with_tickets=True
    )
    return with_positions(lost_df, ["period"], [desc("cents"), "customer_id"]).select(
        "period",
        "customer_id",
        "last_purchase_date",
        to_euros("cents").alias("lookback_revenue"),
        "lookback_tickets",
        channel_class().alias("known_channel"),
        col("position").alias("value_rank"),
    )


def expiring_customers(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    weeks: int = 8,
) -> DataFrame:
    """Return active customers who will count as lost within ``weeks`` weeks unless they buy again.

    ``lost_on`` is the first date with no purchases in its trailing twelve months. Channel class and
    revenue cover the twelve months ending on the run date.
    """
    trailing_year = trailing_months_range(run_date, 12)
    active_customers = aggregate_measures(
        Warehouse.open(spark, source),
        last_purchase_date=last_date(trailing_year),
        **revenue_by_side(trailing_year),
    )
    return active_customers.select(
        "customer_id",
        "last_purchase_date",
        first_date_months_after(col("last_purchase_date") + 1, 12).alias("lost_on"),
        channel_class().alias("channel"),
        to_euros("cents").alias("revenue"),
    ).filter(col("lost_on") <= run_date + weeks * ONE_WEEK)


def winback_control_sample(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    seed: int = 0,
    control_percent: int = 10,
    target: str | None = None,
) -> DataFrame:
    """Split lost customers into win-back contact and control groups, stratified by channel class.

    Customers are ordered by a hash of the seed and their id, and the first ``control_percent``
    percent of each class, rounded up, form the control group. The result is written to ``target``
    in ``contact`` and ``control`` partitions.
    """
    warehouse = Warehouse.open(spark, source)
    lost_df = _get_lost_customers(
        warehouse, [period("L12M", run_date, warehouse.rules)], with_tickets=False
    ).select(
        "customer_id",
        channel_class(otherwise=UNCLASSIFIED).alias("channel"),
        to_euros("cents").alias("lookback_revenue"),
        xxhash64(lit(seed), "customer_id").alias("lot"),
    )
    is_control = (col("position") - 1) * 100 < col("group_size") * control_percent
    assignments = with_positions(lost_df, ["channel"], ["lot", "customer_id"]).select(
        "customer_id", "channel", "lookback_revenue", is_control.alias("is_control")
    )
    table = PartitionedTable(
        spark, target or create_scratch_folder(spark, "winback-lists")
    )
    table.write_parts(
        assignments, when(col("is_control"), "control").otherwise("contact")
    )
    return table.read()


def winback_campaign_lift(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    drawn_on: date | None = None,
    lists: str | None = None,
) -> DataFrame:
    """Measure a win-back campaign's reactivation lift over the control group, per channel class.

    ``lists`` is the target written by :func:`winback_control_sample` for the run date ``drawn_on``,
    which defaults to a year before ``run_date``. Only purchases after ``drawn_on`` count. ``lift``
    is the contact reactivation rate minus the control rate, and ``z_score`` is the lift divided by
    its standard error.

    If ``lists`` is omitted, the groups are sampled now and nobody was contacted (an A/A test).
    ``is_rehearsal`` flags these rows, whose lift reflects only sampling noise.
    """
    warehouse = Warehouse.open(spark, source)
    drawn_on = drawn_on or add_months(run_date, -12)
    if lists:
        assignments = (
            PartitionedTable(spark, lists, WINBACK_LISTS_SCHEMA).required().read()
        )
    else:
        assignments = winback_control_sample(spark, warehouse, drawn_on)
    customer_revenue = aggregate_measures(
        warehouse, cents=revenue(DateRange(drawn_on + ONE_DAY, run_date))
    )

    is_reactivated = col("cents").isNotNull()
    agg_exprs = []
    for group, in_group in (
        ("contact", ~col("is_control")),
        ("control", col("is_control")),
    ):
        group_size = count_if(in_group)
        agg_exprs += [
            group_size.alias(f"{group}s"),
            safe_divide(count_if(in_group & is_reactivated), group_size).alias(
                f"{group}_comeback_rate"
            ),
            safe_divide(to_euros(sum_if(in_group, "cents")), group_size).alias(
                f"revenue_per_{group}"
            ),
        ]
    lift = col("contact_comeback_rate") - col("control_comeback_rate")
    variance = expr(
        "rate * (1 - rate) * (try_divide(1, contacts) + try_divide(1, controls))"
    )
    return (
        assignments.join(customer_revenue, "customer_id", "left")
        .groupBy("channel")
        .agg(*agg_exprs, avg(is_reactivated.cast("int")).alias("rate"))
        .withColumns({"lift": lift, "z_score": safe_divide(lift, sqrt(variance))})
        .withColumn("is_rehearsal", lit(not lists))
        .drop("rate")
    )


def _get_lost_customers(
    warehouse: Warehouse, periods: Sequence[Period], with_tickets: bool
) -> DataFrame:
    """Return each period's lost customers with their totals over the lookback window."""

    def build_layout(period: Period) -> RowLayout:
        ticket_measures = (
            {"lookback_tickets": distinct_ticket_count(period.lookback)}
            if with_tickets
            else {}
        )
        return {
            "start_date": period.start,
            "last_purchase_date": last_date(period.known),
            **revenue_by_side(period.lookback),
            **ticket_measures,
        }

    customers = aggregate_by_period(warehouse, periods, build_layout)
    return customers.filter("last_purchase_date < start_date").drop(
        "year_code", "start_date"
    )
