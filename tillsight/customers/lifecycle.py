"""Customer lifecycle metrics: retention, repeat purchases and product range progression."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    median,
    min_by,
    product,
    row_number,
    sequence,
    sort_array,
    trunc,
    when,
)

from tillsight.functions.channels import OFFLINE, ONLINE
from tillsight.functions.money import to_euros, safe_divide, sum_if
from tillsight.functions.periods import LOOKBACK_MONTHS, DateRange
from tillsight.operators.first_season import with_first_season
from tillsight.operators.grids import compute_running_totals
from tillsight.operators.joins import lookup_join
from tillsight.operators.purchases import aggregate_daily_purchases, read_purchases
from tillsight.operators.totals import revenue, aggregate_measures
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.scratch import materialize
from tillsight.sources.stored import StoredTable
from tillsight.sources.warehouse import Source, Warehouse

BOTH_CHANNELS = "Both"
DAYS_PER_YEAR = 365


def monthly_lifecycle_counts(
    spark: SparkSession, source: Source, history_table: str | None = None
) -> DataFrame:
    """Count first-time, retained, reactivated and lost customers, and the customer base, by month.

    A customer stays in the base for twelve months from a purchase and is lost the following month,
    unless they purchase in that month. If ``history_table`` is set, the stored activity history is
    read instead of sales.
    """
    if history_table:
        active_months = StoredTable(spark, history_table).required().read()
    else:
        active_months = (
            read_purchases(Warehouse.open(spark, source))
            .select("customer_id", trunc("sale_date", "month").alias("month_start"))
            .distinct()
        )
    month = col("month_start")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    prev_active_month = lag(month).over(customer_window)
    next_active_month = lead(month).over(customer_window)
    year_before = add_months(month, -LOOKBACK_MONTHS)
    year_after = add_months(month, LOOKBACK_MONTHS)
    status_flags = {
        "first_time": prev_active_month.isNull(),
        "retained": prev_active_month >= year_before,
        "reactivated": prev_active_month < year_before,
        "lost": next_active_month.isNull() | (next_active_month > year_after),
    }
    monthly_counts = materialize(
        active_months.withColumns(status_flags)
        .groupBy(month)
        .agg(*(count_if(status).alias(status) for status in status_flags))
    )

    first_month, last_month = (
        lit(m).cast("date")
        for m in monthly_counts.agg(F.min(month), F.max(month)).first()
    )
    lost_counts = monthly_counts.select(year_after.alias("month_start"), "lost")
    changes = monthly_counts.drop("lost").unionByName(
        lost_counts, allowMissingColumns=True
    )
    month_spine = sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))
    return compute_running_totals(changes, "month_start", month_spine).select(
        month,
        *(col(f"{status}_change").alias(status) for status in status_flags),
        expr("first_time + reactivated - lost").alias("customer_base"),
    )


def season_cohort_retention(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute retention and revenue by season for each first-season cohort."""
    warehouse = Warehouse.open(spark, source)
    cohort_members = (
        with_first_season(warehouse, warehouse.customers.filter("customer_id > 0"))
        .selectExpr("customer_id", "first_purchase_season AS cohort_season")
        .filter(col("cohort_season") >= warehouse.rules.first_valid_season)
    )
    cohort_sizes = cohort_members.groupBy("cohort_season").agg(
        count("*").alias("cohort_size")
    )
    purchases = read_purchases(warehouse, DateRange(end=run_date)).filter(
        col("season_id") >= warehouse.rules.first_valid_season
    )
    cohort_activity = (
        aggregate_measures(purchases, ["customer_id", "season_id"], cents=revenue())
        .join(cohort_members, "customer_id")
        .filter("season_id >= cohort_season")
        .groupBy("cohort_season", "season_id")
        .agg(count("*").alias("active"), to_euros(F.sum("cents")).alias("revenue"))
    )

    all_seasons = warehouse.calendar.agg(sort_array(collect_set("season_id"))).scalar()
    seasons_since = expr(
        "int(array_position(seasons, season_id) - array_position(seasons, cohort_season))"
    )
    cumulative_window = Window.partitionBy("cohort_season").orderBy("season_id")
    return (
        cohort_activity.join(cohort_sizes, "cohort_season")
        .withColumns(
            {
                "seasons": all_seasons,
                "cumulative": F.sum("revenue").over(cumulative_window),
            }
        )
        .select(
            "cohort_season",
            "season_id",
            seasons_since.alias("seasons_since"),
            "cohort_size",
            "active",
            safe_divide("active", "cohort_size").alias("retention"),
            "revenue",
            safe_divide("cumulative", "cohort_size").alias(
                "cumulative_revenue_per_member"
            ),
        )
    )


def second_purchase_curve(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the time to second purchase, by first purchase channel.

    ``still_waiting`` is the Kaplan-Meier survival estimate. Customers without a second purchase
    are right-censored at the run date.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("sale_date")
    first_purchases = (
        aggregate_daily_purchases(
            read_purchases(Warehouse.open(spark, source), DateRange(end=run_date))
        )
        .withColumns(
            {
                "visit": row_number().over(customer_window),
                "next": lead("sale_date").over(customer_window),
            }
        )
        .filter("visit = 1")
    )
    duration_counts = first_purchases.groupBy(
        _classify_channel_usage(col("any_online"), col("any_offline")).alias(
            "first_side"
        ),
        datediff(coalesce("next", lit(run_date)), "sale_date").alias("wait_days"),
    ).agg(count("*").alias("customers"), count("next").alias("came_back"))

    channel_window = Window.partitionBy("first_side")
    at_risk = F.sum("customers").over(channel_window.orderBy(desc("wait_days")))
    survival = product(1 - safe_divide("came_back", "at_risk")).over(
        channel_window.orderBy("wait_days")
    )
    return (
        duration_counts.select(
            "first_side", "wait_days", at_risk.alias("at_risk"), "came_back"
        )
        .filter("came_back > 0")
        .withColumn("still_waiting", survival)
    )


def time_to_omni(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find when each customer became omnichannel, and their revenue in the year before and after.

    Both years exclude ``omni_date``. ``revenue_after`` is null until a full year has elapsed.
    """
    customer_window = Window.partitionBy("customer_id")
    first_online = col("first_online_date")
    first_offline = col("first_offline_date")
    daily_purchases = (
        aggregate_daily_purchases(
            read_purchases(Warehouse.open(spark, source), DateRange(end=run_date))
        )
        .withColumns(
            {
                f"first_{channel}_date": expr(
                    f"min(if(any_{channel}, sale_date, null))"
                ).over(customer_window)
                for channel in ("online", "offline")
            }
        )
        .filter(first_online.isNotNull() & first_offline.isNotNull())
        .withColumn("omni_date", greatest(first_online, first_offline))
    )
    days_since_omni = datediff("sale_date", "omni_date")
    year_is_complete = date_add("omni_date", DAYS_PER_YEAR) <= run_date
    revenue_after = to_euros(sum_if(days_since_omni.between(1, DAYS_PER_YEAR), "cents"))
    first_channel = _classify_channel_usage(
        first_online <= first_offline, first_offline <= first_online
    )
    return daily_purchases.groupBy(
        "customer_id", first_online, first_offline, "omni_date"
    ).agg(
        first_channel.alias("started_on"),
        F.abs(datediff(first_online, first_offline)).alias("days_to_omni"),
        to_euros(sum_if(days_since_omni.between(-DAYS_PER_YEAR, -1), "cents")).alias(
            "revenue_before"
        ),
        when(year_is_complete, revenue_after).alias("revenue_after"),
    )


def baby_to_kids_progression(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure how many baby-range buyers later buy from the rest of the kids range, and how soon.

    Customers are grouped by the season of their first baby purchase.
    """
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    is_baby = col("category_age_desc").contains(rules.baby_marker).eqNullSafe(True)
    baby_and_kids_products = warehouse.products.filter(
        is_baby | (col("department_code") == rules.kids_department)
    ).select("product_id", is_baby.alias("is_baby"))
    daily_purchases = (
        lookup_join(
            read_purchases(warehouse, DateRange(end=run_date)),
            baby_and_kids_products,
            "product_id",
        )
        .select("customer_id", "sale_date", "season_id", "is_baby")
        .distinct()
    )
    first_baby_date = expr("min(if(is_baby, sale_date, null))").over(
        Window.partitionBy("customer_id")
    )
    baby_range_customers = (
        daily_purchases.withColumn("days_in", datediff("sale_date", first_baby_date))
        .filter("days_in >= 0")
        .groupBy("customer_id")
        .agg(
            min_by("season_id", "days_in").alias("start_season"),
            expr("min(if(days_in > 0 AND NOT is_baby, days_in, null))").alias(
                "days_taken"
            ),
        )
    )
    return baby_range_customers.groupBy("start_season").agg(
        count("*").alias("customers"),
        count("days_taken").alias("progressed"),
        count_if(col("days_taken") <= DAYS_PER_YEAR).alias("within_one_year"),
        # The exact median stores a count per distinct value, so the calendar length bounds memory.
        median("days_taken").alias("median_days"),
    )


def _classify_channel_usage(used_online: Column, used_offline: Column) -> Column:
    return (
        when(used_online & used_offline, BOTH_CHANNELS)
        .when(used_online, ONLINE)
        .otherwise(OFFLINE)
    )
