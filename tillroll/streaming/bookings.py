"""Streaming aggregates of bookings, regardless of each order's eventual status.

Order lines are aggregated by product and day, even for unknown products, and each job stores the product-to-category
mapping it used. When a product is added, removed or recategorized, its daily totals are reattributed, so the tables
always match a full recompute against the current product catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, lit
from pyspark.sql.types import StructType

from tillroll.functions.dates import utc_day
from tillroll.functions.money import cents_to_amount, line_cents
from tillroll.operators.groups import top_per_group
from tillroll.operators.joins import join_parent
from tillroll.schema import (
    DATE,
    BOOLEAN,
    INTEGER,
    ORDER_ITEM_FEED,
    PRODUCTS,
    SCHEMAS,
    TEXT,
    columns,
)
from tillroll.sources.keyed import WAITING, KeyedTable, Update
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, process_feeds, is_late

TRENDING_DAYS = 7
TRENDING_TOP_N = 3

_LINE_SCHEMA = SCHEMAS[ORDER_ITEM_FEED]
_METRIC_TYPES = {"line_count": INTEGER, "units": INTEGER, "booked_cents": INTEGER}

SEEN_LINES = KeyedTable("seen_lines", _LINE_SCHEMA, key=("item_id",), append_only=True)
CATEGORIES = KeyedTable(
    "categories", columns(product_id=INTEGER, category=TEXT), key=("product_id",)
)
DAILY_PRODUCT_BOOKINGS = KeyedTable(
    "product_days",
    columns(product_id=INTEGER, day=DATE, **_METRIC_TYPES),
    key=("product_id", "day"),
    summed=True,
)
LATE_LINES = KeyedTable(
    "late_lines", StructType([*_LINE_SCHEMA]).add(WAITING, BOOLEAN), key=("item_id",)
)
DAILY_BOOKINGS = KeyedTable(
    "daily_bookings",
    columns(day=DATE, category=TEXT, **_METRIC_TYPES),
    key=("day", "category"),
)
WINDOW_BOOKINGS = KeyedTable(
    "window_bookings",
    columns(
        window_start=DATE,
        category=TEXT,
        product_id=INTEGER,
        line_count=INTEGER,
        booked_cents=INTEGER,
    ),
    key=("window_start", "category", "product_id"),
)
TRENDING_PRODUCTS = KeyedTable(
    "trending_products",
    columns(
        window_start=DATE,
        category=TEXT,
        product_id=INTEGER,
        booked_cents=INTEGER,
        rank_in_category=INTEGER,
    ),
    key=WINDOW_BOOKINGS.key,
)


def stream_daily_category_bookings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate streaming order lines by UTC day and category, excluding those more than two days late.

    Late lines are written in full to the ``late_lines`` table. Incomplete lines are dropped, and lines for an
    unknown product stay pending until it appears in the product catalog.
    """
    store = process_feeds(
        open_shop(spark, source),
        output,
        pace,
        feeds=[ORDER_ITEM_FEED],
        tables=[
            SEEN_LINES,
            CATEGORIES,
            DAILY_PRODUCT_BOOKINGS,
            LATE_LINES,
            DAILY_BOOKINGS,
        ],
        apply=_update_daily_bookings,
        stored=[PRODUCTS.stored_name],
        reconcile=_reconcile_daily_bookings,
    )
    return store.read(DAILY_BOOKINGS).select(
        "day",
        "category",
        "line_count",
        "units",
        cents_to_amount("booked_cents").alias("booked_value"),
    )


def _update_daily_bookings(update: Update, lines: DataFrame) -> None:
    new_lines = _filter_new_valid_lines(update, lines)
    categories = update.before.lookup(CATEGORIES, new_lines.select("product_id"))
    _upsert_late_lines(update, new_lines.filter(is_late()), categories)
    update.add(
        DAILY_BOOKINGS,
        _record_product_bookings(update, new_lines.filter(~is_late()), categories),
    )


def _reconcile_daily_bookings(shop: Shop, update: Update) -> None:
    if (category_changes := _record_category_changes(shop, update)) is not None:
        _upsert_late_lines(
            update,
            update.before.lookup(LATE_LINES, category_changes.select("product_id")),
            category_changes,
        )
        update.add(
            DAILY_BOOKINGS,
            _build_category_adjustments(update, category_changes),
            remove_when=col("line_count") == 0,
        )


def _upsert_late_lines(
    update: Update, late_lines: DataFrame, categories: DataFrame
) -> None:
    lines = join_parent(late_lines, categories, "product_id", "left")
    update.upsert(LATE_LINES, lines.withColumn(WAITING, col("category").isNull()))


def stream_trending_products(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each category's top three products by booked value over a sliding seven-day window.

    A window starts on every UTC day, and tied products share a rank. Each micro-batch re-ranks only the windows
    and categories affected by its order lines, however late they arrive.
    """
    store = process_feeds(
        open_shop(spark, source),
        output,
        pace,
        feeds=[ORDER_ITEM_FEED],
        tables=[
            SEEN_LINES,
            CATEGORIES,
            DAILY_PRODUCT_BOOKINGS,
            WINDOW_BOOKINGS,
            TRENDING_PRODUCTS,
        ],
        apply=_update_ranking,
        stored=[PRODUCTS.stored_name],
        reconcile=_reconcile_ranking,
    )
    return store.read(TRENDING_PRODUCTS).select(
        "window_start",
        "product_id",
        "category",
        cents_to_amount("booked_cents").alias("booked_value"),
        "rank_in_category",
    )


def _update_ranking(update: Update, lines: DataFrame) -> None:
    new_lines = _filter_new_valid_lines(update, lines)
    _rank_trending_products(
        update,
        _record_product_bookings(
            update,
            new_lines,
            update.before.lookup(CATEGORIES, new_lines.select("product_id")),
        ),
    )


def _reconcile_ranking(shop: Shop, update: Update) -> None:
    if (category_changes := _record_category_changes(shop, update)) is not None:
        _rank_trending_products(
            update, _build_category_adjustments(update, category_changes)
        )


def _rank_trending_products(update: Update, bookings: DataFrame) -> None:
    increments = (
        materialize(bookings)
        .withColumn("days_back", explode(lit(list(range(TRENDING_DAYS)))))
        .withColumn("window_start", date_sub("day", "days_back"))
    )
    updated_totals = update.add(
        WINDOW_BOOKINGS, increments, remove_when=col("line_count") == 0
    )
    # A negative amount can demote a top product, so re-rank all products in each affected window and category.
    affected_groups = increments.select("window_start", "category")
    unchanged_totals = update.before.lookup(WINDOW_BOOKINGS, affected_groups).join(
        increments, list(WINDOW_BOOKINGS.key), "left_anti"
    )
    candidates = unchanged_totals.unionByName(updated_totals)
    top_products = top_per_group(
        candidates,
        affected_groups.columns,
        "booked_cents",
        TRENDING_TOP_N,
        rank="rank_in_category",
    )
    update.upsert(
        TRENDING_PRODUCTS,
        top_products,
        replacing=update.before.lookup(TRENDING_PRODUCTS, affected_groups),
    )


def _filter_new_valid_lines(update: Update, lines: DataFrame) -> DataFrame:
    """Drop lines missing required fields, deduplicate across batches, and record and return the new lines."""
    return update.insert_new(
        SEEN_LINES,
        lines.dropna(subset=["event_time", "product_id", "quantity", "unit_price"]),
    )


def _record_product_bookings(
    update: Update, lines: DataFrame, categories: DataFrame
) -> DataFrame:
    """Record line totals by product and day, and return those for known products with their category."""
    totals = lines.groupBy("product_id", utc_day("event_time").alias("day")).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_cents()).alias("booked_cents"),
    )
    return join_parent(
        update.add(DAILY_PRODUCT_BOOKINGS, totals), categories, "product_id"
    )


def _record_category_changes(shop: Shop, update: Update) -> DataFrame | None:
    """Record and return the products whose category changed. Return None if no booking can be affected."""
    previous_categories = update.before.read(CATEGORIES).withColumnRenamed(
        "category", "earlier"
    )
    joined = shop.products.select("product_id", "category").join(
        previous_categories, "product_id", "full"
    )
    category_changes = materialize(
        joined.filter(~col("category").eqNullSafe(col("earlier")))
    )
    update.upsert(
        CATEGORIES,
        category_changes.dropna(subset="category"),
        replacing=category_changes,
    )
    return (
        category_changes
        if update.before.holds(SEEN_LINES) and not category_changes.isEmpty()
        else None
    )


def _build_category_adjustments(
    update: Update, category_changes: DataFrame
) -> DataFrame:
    """Build increments that add a product's daily totals to its new category and subtract them from the old one."""
    daily_totals = join_parent(
        update.before.lookup(
            DAILY_PRODUCT_BOOKINGS, category_changes.select("product_id")
        ),
        category_changes,
        "product_id",
    )
    reversals = daily_totals.withColumns(
        {"category": col("earlier"), **{name: -col(name) for name in _METRIC_TYPES}}
    )
    return daily_totals.unionByName(reversals).dropna(subset="category").drop("earlier")
