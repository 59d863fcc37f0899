"""Analyses of products, tickets and returns."""

from tillsight.merchandise.products import (
    department_kpi_cube,
    price_mix_split,
    top_products_by_channel,
)
from tillsight.merchandise.returns import return_matching, returns_by_channel
from tillsight.merchandise.tickets import category_cross_sell, ticket_value_distribution

__all__ = [
    "category_cross_sell",
    "department_kpi_cube",
    "price_mix_split",
    "return_matching",
    "returns_by_channel",
    "ticket_value_distribution",
    "top_products_by_channel",
]
