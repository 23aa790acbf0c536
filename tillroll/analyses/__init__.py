"""Detailed datasets and analyses that supplement the ten reports. Most do not guarantee row order."""

from tillroll.analyses.baskets import (
    frequent_product_sets,
    frequent_purchase_sequences,
    product_bundle_groups,
    product_centrality,
    product_pair_affinity,
    similar_products,
)
from tillroll.analyses.cohorts import (
    cohort_activity,
    cohort_value_curves,
    customer_cohorts,
    customer_growth_accounting,
    rolling_active_customers,
    second_order_survival,
    signup_conversion,
)
from tillroll.analyses.customer_ranks import (
    customer_ltv_quartiles,
    customer_revenue_pareto,
    ltv_quartile_migration,
    revenue_concentration,
    rfm_scores,
)
from tillroll.analyses.customers import (
    buyer_types,
    customer_category_pivot,
    customer_identity_groups,
    customer_lifetime_value,
    customer_order_sequence,
    customer_top_products,
)
from tillroll.analyses.orders import (
    order_baskets,
    order_status_mix,
    order_value_outliers,
    sales_lines,
)
from tillroll.analyses.pricing import (
    price_elasticity,
    price_realization,
    price_volume_bridge,
)
from tillroll.analyses.products import product_performance, product_rank_movers
from tillroll.analyses.returns import (
    category_completed_orders,
    category_returned_orders,
    net_revenue_after_returns,
    product_return_rates,
    return_reasons_by_category,
)
from tillroll.analyses.revenue import (
    country_year_revenue,
    cross_border_flows,
    daily_revenue_trend,
    monthly_revenue,
    revenue_cube,
)
from tillroll.analyses.swings import revenue_change_drivers

__all__ = [
    "buyer_types",
    "category_completed_orders",
    "category_returned_orders",
    "cohort_activity",
    "cohort_value_curves",
    "country_year_revenue",
    "cross_border_flows",
    "customer_category_pivot",
    "customer_cohorts",
    "customer_growth_accounting",
    "customer_identity_groups",
    "customer_lifetime_value",
    "customer_ltv_quartiles",
    "customer_order_sequence",
    "customer_revenue_pareto",
    "customer_top_products",
    "daily_revenue_trend",
    "frequent_product_sets",
    "frequent_purchase_sequences",
    "ltv_quartile_migration",
    "monthly_revenue",
    "net_revenue_after_returns",
    "order_baskets",
    "order_status_mix",
    "order_value_outliers",
    "price_elasticity",
    "price_realization",
    "price_volume_bridge",
    "product_bundle_groups",
    "product_centrality",
    "product_pair_affinity",
    "product_performance",
    "product_rank_movers",
    "product_return_rates",
    "return_reasons_by_category",
    "revenue_change_drivers",
    "revenue_concentration",
    "revenue_cube",
    "rfm_scores",
    "rolling_active_customers",
    "sales_lines",
    "second_order_survival",
    "signup_conversion",
    "similar_products",
]
