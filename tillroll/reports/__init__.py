"""The ten business reports. Each is returned sorted for presentation."""

from tillroll.reports.customers import (
    basket_metrics,
    cohort_retention,
    ltv_distribution,
    repeat_buyer_share,
    top_customers,
)
from tillroll.reports.delivery import reports_after_delivery
from tillroll.reports.growth import country_yoy_growth, monthly_revenue_growth
from tillroll.reports.products import (
    category_profitability,
    category_return_rates,
    top_products_by_category,
)
from tillroll.reports.publish import publish_business_reports

__all__ = [
    "category_profitability",
    "monthly_revenue_growth",
    "ltv_distribution",
    "top_customers",
    "category_return_rates",
    "country_yoy_growth",
    "repeat_buyer_share",
    "basket_metrics",
    "cohort_retention",
    "top_products_by_category",
    "publish_business_reports",
    "reports_after_delivery",
]
