"""Sketch- and sample-based estimates with known error, for queries whose exact results need a large shuffle."""

from tillroll.estimates.sampling import sampled_revenue_estimate
from tillroll.estimates.sketches import (
    approx_active_buyers,
    approx_best_sellers,
    approx_category_buyer_overlap,
    approx_ltv_cut_points,
    approx_order_value_quantiles,
)

__all__ = [
    "approx_active_buyers",
    "approx_order_value_quantiles",
    "approx_ltv_cut_points",
    "approx_best_sellers",
    "approx_category_buyer_overlap",
    "sampled_revenue_estimate",
]
