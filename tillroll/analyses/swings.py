"""Anomaly detection and root cause analysis for monthly revenue changes."""

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    lag,
    lit,
    median,
    nullifzero,
    percentile,
    signum,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.dates import days_in_month, format_month_number
from tillroll.functions.money import cents_to_amount, sum_if
from tillroll.functions.ratios import ratio
from tillroll.operators.groups import first_per_group, sum_columns, union_all
from tillroll.operators.series import fill_gaps
from tillroll.plans.customers import with_segment
from tillroll.plans.products import with_product
from tillroll.plans.sales import (
    completed_orders,
    join_order_lines,
    monthly_totals,
    with_month,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, Source, open_shop

DIMENSIONS = ("country", "segment", "category", "product_id")
UNKNOWN = "(unknown)"

# Number of months on each side of the centered window used to compute the baseline change.
TREND_MONTHS = 6
# Scales the median absolute deviation to a standard deviation estimate for normally distributed data.
_MAD_TO_STDDEV = 1.4826


def revenue_change_drivers(
    spark: SparkSession, source: Source, slices: int = 3, min_surprise: float = 2.0
) -> DataFrame:
    """Find the slices of country, segment, category and product that best explain each revenue anomaly.

    A month is anomalous if the change in its revenue per day is more than ``min_surprise`` robust standard
    deviations from both the median change of the surrounding months and the seasonal baseline from other
    years. This avoids flagging steady growth, short months or seasonality.

    A slice fixes some of the four dimensions; null means all values. Its ``excess_change`` is its change
    beyond that expected from the month's overall growth rate. Size alone therefore does not make a slice a
    driver, and a narrow cause outranks the broader slices that contain it. If every excess is small relative
    to ``month_change``, the change was uniform across the shop.

    For each anomalous month, up to ``slices`` slices are selected greedily by their excess in the direction of
    the anomaly. The selected slices are disjoint, so their shares of the change in revenue per day are additive.
    """
    shop = open_shop(spark, source)
    anomalies = materialize(_find_anomalous_months(monthly_totals(shop), min_surprise))
    # If either month has no revenue, all slices have the same growth rate, so treat their full change as excess.
    growth_factor = coalesce(nullifzero(ratio("month_after", "month_before")), lit(1.0))
    excess = F.round(col("after") - col("before") * growth_factor).cast("long")
    candidates = materialize(
        _aggregate_slice_revenue(shop, anomalies)
        .join(anomalies, "month")
        .withColumn("excess", excess)
        .withColumn("pull", col("excess") * col("direction"))
        .filter(col("pull") > 0)
    )
    drivers = _select_disjoint_slices(candidates, slices).orderBy("month", "rank")
    return drivers.select(
        format_month_number("month").alias("month"),
        cents_to_amount("month_after").alias("month_revenue"),
        cents_to_amount(col("month_after") - col("month_before")).alias("month_change"),
        "surprise",
        "rank",
        *DIMENSIONS,
        cents_to_amount("before").alias("revenue_before"),
        cents_to_amount("after").alias("revenue_after"),
        cents_to_amount("excess").alias("excess_change"),
        ratio(
            _daily_change("before", "after"),
            _daily_change("month_before", "month_after"),
        ).alias("share_of_change"),
    )


def _daily_change(before: str, after: str) -> Column:
    return col(after) / days_in_month("month") - col(before) / days_in_month(
        col("month") - 1
    )


def _find_anomalous_months(months: DataFrame, min_surprise: float) -> DataFrame:
    """Return anomalous months. Changes are relative to the two months' mean, so rises and falls are symmetric."""
    rate = col("rate")
    prev_rate = col("earlier_rate")
    month_window = Window.orderBy("month")
    global_window = Window.partitionBy()
    trend = percentile("change", 0.5).over(
        month_window.rowsBetween(-TREND_MONTHS, TREND_MONTHS)
    )
    return (
        fill_gaps(
            months.select("month", col("revenue_cents").alias("month_after")), "month"
        )
        .withColumn("rate", col("month_after") / days_in_month("month"))
        .withColumns(
            {
                "month_before": lag("month_after").over(month_window),
                "earlier_rate": lag(rate).over(month_window),
            }
        )
        .filter(prev_rate.isNotNull())
        .withColumn(
            "change",
            zeroifnull(ratio(rate - prev_rate, (F.abs(rate) + F.abs(prev_rate)) / 2)),
        )
        .withColumn("distance", col("change") - trend)
        .withColumn(
            "deviation", _MAD_TO_STDDEV * median(F.abs("distance")).over(global_window)
        )
        .withColumn("distance", _adjust_for_seasonality(col("distance")))
        .filter(F.abs("distance") > min_surprise * col("deviation"))
        .select(
            "month",
            "month_before",
            "month_after",
            ratio("distance", "deviation").alias("surprise"),
            signum("distance").cast("int").alias("direction"),
        )
    )


def _adjust_for_seasonality(distance: Column) -> Column:
    """Subtract the median for the same month in other years from ``distance``, if that reduces its magnitude."""
    same_month = collect_list(struct("month", distance)).over(
        Window.partitionBy(col("month") % 12)
    )
    other_years = sort_array(
        array_remove(same_month, struct("month", distance))["distance"]
    )
    median_index = (size(other_years) - 1) / 2
    adjusted = (
        distance
        - sum(
            get(other_years, round_func(median_index).cast("int"))
            for round_func in (floor, ceil)
        )
        / 2
    )
    return when(F.abs(adjusted) < F.abs(distance), adjusted).otherwise(distance)


def _aggregate_slice_revenue(shop: Shop, anomalies: DataFrame) -> DataFrame:
    """Aggregate revenue per slice for each anomalous month (``after``) and the previous month (``before``)."""
    comparison_months = anomalies.select(
        col("month").alias("swing"),
        explode(array(col("month") - 1, "month")).alias("month"),
    )
    # Safe to broadcast: only two rows per anomalous month.
    orders = with_month(completed_orders(shop)).join(
        broadcast(comparison_months), "month"
    )
    is_after = col("month") == col("swing")
    base_totals = (
        join_order_lines(with_segment(orders, shop, "left"), shop)
        .groupBy(
            "swing", col("shipping_country").alias("country"), "segment", "product_id"
        )
        .agg(
            sum_if(~is_after, "revenue_cents").alias("before"),
            sum_if(is_after, "revenue_cents").alias("after"),
        )
        .withColumnRenamed("swing", "month")
    )
    base_totals = with_product(base_totals, shop, "left").fillna(
        UNKNOWN, ["segment", "category"]
    )
    grouping_sets = [
        ["month", *dimensions]
        for count in range(1, len(DIMENSIONS) + 1)
        for dimensions in combinations(DIMENSIONS, count)
        if "category" in dimensions or "product_id" not in dimensions
    ]
    return base_totals.groupingSets(grouping_sets, "month", *DIMENSIONS).agg(
        *sum_columns("before", "after")
    )


def _select_disjoint_slices(candidates: DataFrame, max_slices: int) -> DataFrame:
    """Greedily select the top non-overlapping slices per month, breaking ties by fewest fixed dimensions."""
    num_fixed_dimensions = sum(col(name).isNotNull().cast("int") for name in DIMENSIONS)
    sort_order = [desc("pull"), num_fixed_dimensions, *DIMENSIONS]
    selected = []
    for rank in range(1, max_slices + 1):
        top_slices = first_per_group(
            candidates, ["month"], sort_order, 1, position="rank"
        )
        top_slices = materialize(top_slices.withColumn("rank", lit(rank).cast("long")))
        selected.append(top_slices)
        # Safe to broadcast: only one row per anomalous month.
        top_slice_keys = broadcast(
            top_slices.select("month", struct(*DIMENSIONS).alias("picked"))
        )
        candidates = (
            candidates.join(top_slice_keys, "month")
            .filter(_is_disjoint_from("picked"))
            .drop("picked")
        )
    return union_all(selected)


def _is_disjoint_from(other: str) -> Column:
    """Check whether a slice is disjoint from ``other``, i.e. they fix the same dimension to different values."""
    return reduce(or_, (col(name) != col(other)[name] for name in DIMENSIONS))
