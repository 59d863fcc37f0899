"""Customer analyses: acquisition, lifecycle, value, win-back and identity."""

from tillsight.customers.identity import merged_customer_loyalty, shared_card_groups
from tillsight.customers.lifecycle import (
    baby_to_kids_progression,
    monthly_lifecycle_counts,
    season_cohort_retention,
    second_purchase_curve,
    time_to_omni,
)
from tillsight.customers.new_customers import (
    acquisition_by_store,
    family_segment_value,
    first_season_activity,
    first_season_segments,
    new_customer_funnel,
    new_customer_threshold_sweep,
    qualifying_new_customers,
)
from tillsight.customers.value import revenue_deciles, rfm_scores
from tillsight.customers.winback import (
    expiring_customers,
    lost_customers,
    reactivated_customers,
    winback_campaign_lift,
    winback_control_sample,
)

__all__ = [
    "acquisition_by_store",
    "baby_to_kids_progression",
    "expiring_customers",
    "family_segment_value",
    "first_season_activity",
    "first_season_segments",
    "lost_customers",
    "merged_customer_loyalty",
    "monthly_lifecycle_counts",
    "new_customer_funnel",
    "new_customer_threshold_sweep",
    "qualifying_new_customers",
    "reactivated_customers",
    "revenue_deciles",
    "rfm_scores",
    "season_cohort_retention",
    "second_purchase_curve",
    "shared_card_groups",
    "time_to_omni",
    "winback_campaign_lift",
    "winback_control_sample",
]
