"""Predictive and clustering models.

Predictive jobs train only on data before their ``cutoff`` and are evaluated on the data that follows. Every
job saves two tables to its ``output``: the ``scores`` that it returns, and their ``quality`` metrics, which are
also logged.
"""

from tillroll.models.clusters import customer_clusters
from tillroll.models.forecast import category_revenue_forecast
from tillroll.models.loyalty import customer_value_forecast, repeat_purchase_scores
from tillroll.models.recommendations import product_recommendations
from tillroll.models.return_risk import return_risk_scores

__all__ = [
    "return_risk_scores",
    "repeat_purchase_scores",
    "customer_value_forecast",
    "customer_clusters",
    "product_recommendations",
    "category_revenue_forecast",
]
