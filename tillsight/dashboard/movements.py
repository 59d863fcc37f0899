"""Year-over-year customer movements, channel migration and channel mix projection."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    transform,
    when,
    zip_with,
)

from tillsight.functions.channels import (
    CLASSES,
    INACTIVE,
    channel_class,
    channel_status,
)
from tillsight.functions.money import to_euros, safe_divide, total, sum_if
from tillsight.functions.periods import (
    ONE_DAY,
    DateRange,
    add_months,
    period,
    get_prior_year_period,
    get_year_periods,
)
from tillsight.operators.totals import (
    first_date,
    line_count,
    revenue,
    revenue_by_side,
    aggregate_stacked,
    aggregate_by_period,
)
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.warehouse import Source, Warehouse

PROJECTED_CLASSES = [*CLASSES, INACTIVE]
OBSERVED_YEARS = 4


def customer_base_bridge(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Break down each period's customer and revenue change by gained, kept and dropped customers.

    Kept customers are split by whether they spent more or less than in the prior year, and gained
    customers by whether they have any earlier purchase.
    """
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    customers = aggregate_by_period(
        warehouse,
        get_year_periods(run_date, rules),
        lambda p: {
            "cy": revenue(p),
            "py": revenue(get_prior_year_period(p, rules)),
            "earliest": first_date(DateRange(end=run_date)),
            "start_date": p.start,
        },
    )
    cy, py = col("cy"), col("py")
    movement = (
        when(cy > py, "kept_up")
        .when(cy < py, "kept_down")
        .when(cy == py, "kept_flat")
        .when(cy.isNull(), "dropped")
        .when(col("earliest") < col("start_date"), "gained_returning")
        .otherwise("gained_first_time")
    )
    return (
        customers.filter(cy.isNotNull() | py.isNotNull())
        .groupBy("period", movement.alias("movement"))
        .agg(
            count("*").alias("customers"),
            to_euros(total(cy)).alias("cy_revenue"),
            to_euros(total(py)).alias("py_revenue"),
            to_euros(total(cy) - total(py)).alias("revenue_change"),
        )
    )


def channel_migration(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count customer transitions between channel classes since the prior year."""
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    transitions = (
        aggregate_by_period(
            warehouse,
            get_year_periods(run_date, rules),
            lambda p: revenue_by_side(p, "cy_")
            | revenue_by_side(get_prior_year_period(p, rules), "py_"),
        )
        .filter("cy_cents IS NOT NULL OR py_cents IS NOT NULL")
        .groupBy(
            "period",
            channel_status("py_", absent=INACTIVE).alias("py_channel"),
            channel_status("cy_", absent=INACTIVE).alias("cy_channel"),
        )
        .agg(
            count("*").alias("customers"),
            to_euros(F.sum("py_cents")).alias("py_revenue"),
            to_euros(F.sum("cy_cents")).alias("cy_revenue"),
        )
    )
    py_channel_total = F.sum("customers").over(
        Window.partitionBy("period", "py_channel")
    )
    return transitions.withColumn(
        "share_of_py_channel", safe_divide("customers", py_channel_total)
    )


def channel_mix_projection(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    years_ahead: int = 10,
) -> DataFrame:
    """Project how many existing customers will be Online, Offline, Omni or inactive each year.

    Fits a Markov chain to the class transitions in the last four complete fiscal years, counted
    from each customer's first purchase in that window. Steps run from 0, the last observed year, to
    ``years_ahead``. No customers are added, and a class with no observed transitions is absorbing.
    """
    warehouse = Warehouse.open(spark, source)
    current_start = period("FYTD", run_date, warehouse.rules).start
    year_starts = [
        add_months(current_start, -12 * offset)
        for offset in range(OBSERVED_YEARS, -1, -1)
    ]
    years = [
        DateRange(start, next_start - ONE_DAY)
        for start, next_start in pairwise(year_starts)
    ]
    layouts = [
        {
            "lines_so_far": line_count(DateRange(years[0].start, origin.end)),
            "arrives": destination.end,
            **revenue_by_side(origin, "origin_"),
            **revenue_by_side(destination, "destination_"),
        }
        for origin, destination in pairwise(years)
    ]
    transitions = (
        aggregate_stacked(warehouse, layouts)
        .groupBy(
            *(
                channel_class(
                    f"{prefix}_cents", f"{prefix}_online_cents", INACTIVE
                ).alias(prefix)
                for prefix in ("origin", "destination")
            )
        )
        .agg(
            count("lines_so_far").alias("moves"),
            count_if(col("arrives") == years[-1].end).alias("customers"),
        )
    )

    initial_mix = [
        sum_if(col("destination") == c, "customers") for c in PROJECTED_CLASSES
    ]
    inflow_rates = [
        array(*(_transition_rate(a, b) for a in PROJECTED_CLASSES))
        for b in PROJECTED_CLASSES
    ]
    markov_chain = transitions.agg(
        array(*initial_mix).cast("array<double>").alias("mix"),
        array(*inflow_rates).alias("inflows"),
    )
    projected_mixes = aggregate(
        array_repeat(lit(1), years_ahead),
        array("mix").cast("array<array<double>>"),
        lambda acc, _: array_append(acc, _project_next_year(element_at(acc, -1))),
    )
    customers_by_class = map_from_arrays(lit(PROJECTED_CLASSES), "mix")
    return markov_chain.select(posexplode(projected_mixes).alias("step", "mix")).select(
        "step", explode(customers_by_class).alias("channel", "expected_customers")
    )


def _transition_rate(origin: str, destination: str) -> Column:
    """Build an aggregate for the transition probability from ``origin`` to ``destination``."""
    from_origin = col("origin") == origin
    observed_rate = safe_divide(
        sum_if(from_origin & (col("destination") == destination), "moves"),
        sum_if(from_origin, "moves"),
    )
    return coalesce(observed_rate, lit(float(origin == destination)))


def _project_next_year(mix: Column) -> Column:
    def sum_inflows(rates: Column) -> Column:
        inflows = zip_with(mix, rates, lambda customers, rate: customers * rate)
        return aggregate(inflows, lit(0.0), lambda acc, x: acc + x)

    return transform("inflows", sum_inflows)
