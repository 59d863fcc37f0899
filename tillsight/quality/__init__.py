"""Data quality checks that assess the reliability of the KPIs."""

from tillsight.quality.cards import card_duplicates, card_holder_timeline
from tillsight.quality.definitions import collation_impact, online_rule_conflicts
from tillsight.quality.keys import heavy_customer_ids, key_checks
from tillsight.quality.restatement import late_sales_restatement
from tillsight.quality.sales import (
    identified_sales_share,
    repeated_sales_lines,
    revenue_reconciliation,
    store_trading_gaps,
)

__all__ = [
    "card_duplicates",
    "card_holder_timeline",
    "collation_impact",
    "heavy_customer_ids",
    "identified_sales_share",
    "key_checks",
    "late_sales_restatement",
    "online_rule_conflicts",
    "repeated_sales_lines",
    "revenue_reconciliation",
    "store_trading_gaps",
]
