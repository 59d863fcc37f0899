"""Executive dashboard metrics by period, channel and store, and trends over time."""

from tillsight.dashboard.channels import (
    channel_breakdown,
    channel_by_period,
    channel_matrix,
    channel_selection_view,
    channel_window_revenue,
    known_channel_crosstab,
)
from tillsight.dashboard.estimates import (
    approx_active_customers,
    approx_rolling_actives,
    approx_spend_percentiles,
)
from tillsight.dashboard.measures import (
    loyalty_by_period,
    new_customers_by_period,
    period_bounds,
    revenue_driver_split,
    revenue_metrics,
)
from tillsight.dashboard.movements import (
    channel_migration,
    channel_mix_projection,
    customer_base_bridge,
)
from tillsight.dashboard.release import dashboard_release
from tillsight.dashboard.root_causes import kpi_change_root_causes
from tillsight.dashboard.significance import kpi_change_significance
from tillsight.dashboard.stores import (
    like_for_like_growth,
    store_kpi_rollup,
    weekly_kpi_alerts,
    yoy_variance_by_store,
)
from tillsight.dashboard.summary import (
    cohort_drilldown,
    executive_summary,
    midweek_kpis,
)
from tillsight.dashboard.trends import (
    fytd_daily_pacing,
    rolling_l12m_trend,
    season_over_season,
)

__all__ = [
    "approx_active_customers",
    "approx_rolling_actives",
    "approx_spend_percentiles",
    "channel_breakdown",
    "channel_by_period",
    "channel_matrix",
    "channel_migration",
    "channel_mix_projection",
    "channel_selection_view",
    "channel_window_revenue",
    "cohort_drilldown",
    "customer_base_bridge",
    "dashboard_release",
    "executive_summary",
    "fytd_daily_pacing",
    "known_channel_crosstab",
    "kpi_change_root_causes",
    "kpi_change_significance",
    "like_for_like_growth",
    "loyalty_by_period",
    "midweek_kpis",
    "new_customers_by_period",
    "period_bounds",
    "revenue_driver_split",
    "revenue_metrics",
    "rolling_l12m_trend",
    "season_over_season",
    "store_kpi_rollup",
    "weekly_kpi_alerts",
    "yoy_variance_by_store",
]
