"""Reports, data loads, streaming tables and forecasts for an online shop, built on Apache Spark."""

from tillroll.session import build_session
from tillroll.sources.shop import Shop

__all__ = ["Shop", "build_session"]
