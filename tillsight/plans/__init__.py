"""Scheduled batch jobs that keep persisted tables up to date.

Each job writes under its ``target``. If none is given, it writes to scratch storage, which exists
for the lifetime of the Spark application.
"""

from tillsight.plans.activity_history import activity_history_refresh
from tillsight.plans.channel_tables import (
    channel_snapshot_backfill,
    channel_weekly_upsert,
)
from tillsight.plans.customer_kpis import (
    kpi_table_preview,
    refresh_run_summary,
    weekly_kpi_refresh,
)
from tillsight.plans.customer_master import first_purchase_upsert
from tillsight.plans.daily_sales import daily_sales_refresh, sales_feed_quarantine
from tillsight.plans.dashboard_model import dashboard_model_refresh
from tillsight.plans.refresh_cycle import scheduled_refresh_cycle

__all__ = [
    "activity_history_refresh",
    "channel_snapshot_backfill",
    "channel_weekly_upsert",
    "daily_sales_refresh",
    "dashboard_model_refresh",
    "first_purchase_upsert",
    "kpi_table_preview",
    "refresh_run_summary",
    "sales_feed_quarantine",
    "scheduled_refresh_cycle",
    "weekly_kpi_refresh",
]
