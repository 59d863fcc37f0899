"""Point-in-time customer features at a cutoff, with labels from the following twelve months."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff

from tillsight.functions.periods import (
    ONE_DAY,
    DateRange,
    add_months,
    trailing_months_range,
)
from tillsight.operators.totals import (
    first_date,
    last_date,
    line_count,
    online_line_count,
    revenue,
    aggregate_stacked,
    distinct_ticket_count,
    distinct_week_count,
)
from tillsight.sources.warehouse import Warehouse

HORIZON_MONTHS = 12

# Feature expressions over the snapshot columns. Counts and amounts are log-transformed so that an
# outlier such as a house card cannot dominate the fit.
FEATURES = {
    "recency_years": "recency_days / 365",
    "log_tenure": "log1p(tenure_days)",
    "log_visits_3m": "log1p(visits_3m)",
    "log_visits_12m": "log1p(visits_12m)",
    "log_visits_24m": "log1p(visits_24m)",
    "log_visits": "log1p(visits)",
    "has_one_visit": "double(visits = 1)",
    "log_revenue_12m": "log1p(greatest(cents_12m, 0) / 100)",
    "log_visit_value": "log1p(greatest(cents, 0) / 100 / visits)",
    "online_share": "online_lines / lines",
    "has_bought_online": "double(online_lines > 0)",
    # Visits missed at the customer's usual rate. Adding 180 days smooths it for new customers.
    "log_visits_missed": "log1p(recency_days * visits / (tenure_days - recency_days + 180))",
}


def get_prediction_horizon(cutoff: date) -> DateRange:
    """Return the date range covered by a prediction made at the cutoff."""
    return DateRange(cutoff + ONE_DAY, add_months(cutoff, HORIZON_MONTHS))


def build_feature_snapshots(
    warehouse: Warehouse, cutoffs: Sequence[date], with_tickets: bool
) -> DataFrame:
    """Build one row per cutoff and customer with a purchase by that date, in a single scan.

    Only columns prefixed with ``future_`` depend on data after the cutoff. A visit is a week with
    a purchase. Unlike tickets, which ``with_tickets`` adds as ``tickets_12m``, distinct weeks can
    be counted without an extra shuffle.
    """
    layouts = []
    for cutoff in cutoffs:
        past = DateRange(end=cutoff)
        quarter, year, two_years = (
            trailing_months_range(cutoff, months) for months in (3, 12, 24)
        )
        layouts.append(
            {
                "cutoff_date": cutoff,
                "first_date": first_date(past),
                "last_date": last_date(past),
                "visits_3m": distinct_week_count(quarter),
                "visits_12m": distinct_week_count(year),
                "visits_24m": distinct_week_count(two_years),
                "visits": distinct_week_count(past),
                "cents": revenue(past),
                "cents_12m": revenue(year),
                "lines": line_count(past),
                "online_lines": online_line_count(past),
                "online_lines_12m": online_line_count(year),
                "future_cents": revenue(get_prediction_horizon(cutoff)),
                "future_online_lines": online_line_count(
                    get_prediction_horizon(cutoff)
                ),
                **(
                    {"tickets_12m": distinct_ticket_count(year)} if with_tickets else {}
                ),
            }
        )
    return (
        aggregate_stacked(warehouse, layouts)
        .filter("last_date IS NOT NULL")
        .withColumn("future_purchase", col("future_cents").isNotNull())
        .fillna(0)
        .withColumns(
            {
                "recency_days": datediff("cutoff_date", "last_date"),
                "tenure_days": datediff("cutoff_date", "first_date"),
            }
        )
    )
