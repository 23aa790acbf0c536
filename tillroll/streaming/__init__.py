"""Streaming jobs that incrementally update tables from the live feeds.

The final tables are independent of arrival order, batching and restarts; see ``tillroll.streaming.runner``.
"""

from tillroll.streaming.bookings import (
    stream_daily_category_bookings,
    stream_trending_products,
)
from tillroll.streaming.orders import stream_order_ingest, stream_order_upsert
from tillroll.streaming.returns import stream_return_matching
from tillroll.streaming.revenue import (
    stream_customer_lifetime_value,
    stream_monthly_revenue,
)
from tillroll.streaming.sessions import stream_order_sessions
from tillroll.streaming.stalled import stream_stalled_orders
from tillroll.streaming.tables import stream_shop_tables

__all__ = [
    "stream_order_ingest",
    "stream_order_upsert",
    "stream_shop_tables",
    "stream_monthly_revenue",
    "stream_customer_lifetime_value",
    "stream_daily_category_bookings",
    "stream_trending_products",
    "stream_return_matching",
    "stream_order_sessions",
    "stream_stalled_orders",
]
