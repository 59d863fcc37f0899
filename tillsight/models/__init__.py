"""Prediction and segmentation models, persisted with the artifacts for evaluation or reuse."""

from tillsight.models.clusters import behaviour_clusters
from tillsight.models.customers import (
    churn_propensity,
    customer_value_forecast,
    omni_conversion_propensity,
    winback_propensity,
)
from tillsight.models.recommendations import next_category_recommendations
from tillsight.models.store_forecast import season_revenue_forecast

__all__ = [
    "behaviour_clusters",
    "churn_propensity",
    "customer_value_forecast",
    "next_category_recommendations",
    "omni_conversion_propensity",
    "season_revenue_forecast",
    "winback_propensity",
]
