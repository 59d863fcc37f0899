"""Statistical significance of year-over-year KPI changes.

Customers are treated as independent observations, each with paired totals for both years. By the
delta method, the variance of a KPI's change is the sum of squared customer influences. A customer's
influence is the first-order effect that removing them would have on the change.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt

from tillsight.functions.money import CENTS_PER_EURO, safe_divide
from tillsight.functions.periods import get_prior_year_period, get_year_periods
from tillsight.operators.figures import SALES_RATIOS
from tillsight.operators.joins import lookup_join
from tillsight.operators.totals import stack_layouts, aggregate_by_period, trade_totals
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.scratch import materialize
from tillsight.sources.warehouse import Source, Warehouse

# Critical value for a two-sided z-test at the 5% significance level.
CRITICAL_Z = 1.96

TESTED_MEASURES = ("active", "revenue", *SALES_RATIOS)


def kpi_change_significance(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the standard error and significance of each revenue KPI's year-over-year change.

    A change driven by one large account has a standard error about as large as the change itself.
    """
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    paired_totals = aggregate_by_period(
        warehouse,
        get_year_periods(run_date, rules),
        lambda p: trade_totals(p, "cy_")
        | trade_totals(get_prior_year_period(p, rules), "py_"),
    )
    contributions = _customer_contributions("cy") | _customer_contributions("py")
    customers = materialize(
        paired_totals.filter("cy_cents IS NOT NULL OR py_cents IS NOT NULL")
    )
    period_totals = customers.groupBy("period").agg(
        *(F.sum(column).alias(f"all_{name}") for name, column in contributions.items())
    )
    variances = [
        F.sum(
            (_influence_function(measure, "cy") - _influence_function(measure, "py"))
            ** 2
        ).alias(measure)
        for measure in TESTED_MEASURES
    ]
    period_stats = (
        lookup_join(
            customers.withColumns(contributions), materialize(period_totals), "period"
        )
        .groupBy(*period_totals.columns)
        .agg(*variances)
    )

    layouts = [
        {
            "measure": measure,
            "cy_value": _measure_value(measure, "cy"),
            "py_value": _measure_value(measure, "py"),
            "standard_error": sqrt(measure),
        }
        for measure in TESTED_MEASURES
    ]
    z_score = safe_divide(col("cy_value") - col("py_value"), "standard_error")
    return stack_layouts(period_stats, layouts, keep=["period"]).withColumns(
        {"z_score": z_score, "is_significant": F.abs(z_score) > CRITICAL_Z}
    )


def _customer_contributions(year: str) -> dict[str, Column]:
    """Build expressions for a customer's contribution to each of a year's totals."""
    sql_exprs = {
        "active": f"{year}_cents IS NOT NULL",
        "revenue": f"{year}_cents / {CENTS_PER_EURO}",
        "tickets": f"{year}_tickets",
        "items": f"{year}_items",
    }
    return {
        f"{year}_{name}": expr(f"zeroifnull(double({sql}))")
        for name, sql in sql_exprs.items()
    }


def _measure_value(measure: str, year: str) -> Column:
    if measure not in SALES_RATIOS:
        return col(f"all_{year}_{measure}")
    return safe_divide(
        *(_measure_value(operand, year) for operand in SALES_RATIOS[measure])
    )


def _influence_function(measure: str, year: str) -> Column:
    if measure not in SALES_RATIOS:
        return col(f"{year}_{measure}")
    numerator, denominator = SALES_RATIOS[measure]
    residual = _influence_function(numerator, year) - _measure_value(
        measure, year
    ) * _influence_function(denominator, year)
    return safe_divide(residual, _measure_value(denominator, year))
