"""Repeat purchase and customer value models.

Both models train on point-in-time customer snapshots taken at every whole number of forecast horizons before
the cutoff. Each snapshot is labelled with the customer's purchases in the following horizon.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    date_from_unix_date,
    datediff,
    first,
    floor,
    greatest,
    lag,
    lit,
    unix_date,
    var_pop,
    when,
)

from tillroll.functions.dates import month_number
from tillroll.functions.money import cents_to_amount, cents_to_amounts
from tillroll.functions.ratios import log_scale, ratio
from tillroll.models.evaluation import combine_metrics, publish_scores, compute_roc_auc
from tillroll.models.logistic import FittedModel, fit_logistic_regression
from tillroll.operators.series import fill_gaps
from tillroll.plans.customers import with_segment
from tillroll.plans.sales import filter_dated, sales
from tillroll.schema import SEGMENTS
from tillroll.sources.scratch import materialize, collect_aggregates
from tillroll.sources.shop import Shop, Source, open_shop

# Order count at which the previous horizon's spend gets the same weight as the lifetime spend rate.
_PRIOR_ORDERS = 20


@dataclass(frozen=True)
class _CustomerSnapshots:
    """Customer snapshots before the cutoff (``past``, for training) and at the cutoff (``present``, for scoring)."""

    past: DataFrame
    present: DataFrame


def repeat_purchase_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date = date(2023, 7, 1),
    months: int = 6,
) -> DataFrame:
    """Predict which customers will buy again within ``months`` of ``cutoff``, so retention can target the rest.

    Uses a logistic regression on each customer's recency, frequency and tenure. The quality table compares it
    with two baselines: ranking by last order date, and the best constant prediction.
    """
    snapshots = _build_snapshots(open_shop(spark, source), cutoff, months)
    model = _fit_repeat_model(snapshots)
    scores = snapshots.present.select(
        "customer_id",
        "last_order",
        "bought_again",
        model.probability.alias("repeat_probability"),
    )
    return publish_scores(
        "repeat purchase scores",
        scores,
        lambda df: model.described(_evaluate_repeat_model(df)),
        output,
    )


def customer_value_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date = date(2023, 7, 1),
    months: int = 6,
) -> DataFrame:
    """Predict each customer's revenue in the ``months`` from ``cutoff``, as a forward-looking lifetime value.

    The forecast is the customer's repeat purchase probability times their spend rate, calibrated so that the
    predicted total matches the actual total on past snapshots. The quality table compares its error with a
    naive baseline that repeats ``previous_revenue``.
    """
    snapshots = _build_snapshots(open_shop(spark, source), cutoff, months)
    model = _fit_repeat_model(snapshots)
    expected = model.probability * _spend_rate()
    scale = collect_aggregates(
        snapshots.past, scale=ratio(F.sum("actual_revenue_cents"), F.sum(expected))
    ).scale
    predicted = expected * (1.0 if scale is None else max(scale, 0.0))
    scores = snapshots.present.select(
        "customer_id",
        *cents_to_amounts("previous_revenue", "actual_revenue"),
        cents_to_amount(F.round(predicted)).alias("predicted_revenue"),
    )
    return publish_scores(
        "customer value forecasts",
        scores,
        lambda df: model.described(_evaluate_forecast(df)),
        output,
    )


def _build_snapshots(shop: Shop, cutoff: date, months: int) -> _CustomerSnapshots:
    """Build a snapshot for each known customer and each horizon after that of their first order.

    A snapshot summarises the history before its horizon and the purchases within it. Horizon 0 starts at the
    cutoff. Sales are pre-aggregated per horizon, so the number of horizons bounds each window partition's size.
    """
    order_date = col("order_date")
    as_of = col("as_of")
    cutoff_date = lit(cutoff)
    month_diff = month_number(order_date) - month_number(cutoff_date)
    whole_months = month_diff - (order_date < add_months(cutoff_date, month_diff)).cast(
        "int"
    )
    horizon_totals = (
        filter_dated(sales(shop))
        .filter(order_date < add_months(cutoff_date, months))
        .groupBy(
            "customer_id", floor(whole_months / months).cast("int").alias("horizon")
        )
        .agg(
            count("*").alias("sales"),
            F.sum("revenue_cents").alias("cents"),
            F.min(unix_date(order_date)).alias("first_day"),
            F.max(unix_date(order_date)).alias("last_day"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("horizon")
    has_sales = col("sales") > 0
    history_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    snapshots = (
        fill_gaps(horizon_totals, "horizon", ["customer_id"], last=lit(0))
        .select(
            "customer_id",
            add_months(cutoff_date, col("horizon") * months).alias("as_of"),
            date_from_unix_date(first("first_day").over(history_window)).alias(
                "first_order"
            ),
            date_from_unix_date(
                F.max(when(has_sales, col("last_day"))).over(history_window)
            ).alias("last_order"),
            F.sum("sales").over(history_window).alias("orders"),
            F.sum("cents").over(history_window).alias("revenue_cents"),
            lag("sales").over(customer_window).alias("previous_orders"),
            lag("cents").over(customer_window).alias("previous_revenue_cents"),
            has_sales.alias("bought_again"),
            col("cents").alias("actual_revenue_cents"),
        )
        .filter(col("orders") > 0)
        .withColumn("horizon_days", datediff(add_months(as_of, months), as_of))
    )
    snapshots = materialize(with_segment(snapshots, shop))
    return _CustomerSnapshots(
        past=snapshots.filter(as_of < cutoff), present=snapshots.filter(as_of == cutoff)
    )


def _fit_repeat_model(snapshots: _CustomerSnapshots) -> FittedModel:
    recency = datediff("as_of", "last_order")
    tenure = datediff("as_of", "first_order")
    features = [
        recency,
        log_scale(recency),
        log_scale(tenure),
        recency / tenure,
        # Expected number of orders since the last one, at the customer's historical order rate.
        log_scale(col("orders") * recency / tenure),
        log_scale("orders"),
        log_scale("previous_orders"),
        col("orders") == 1,
        *(col("segment") == segment for segment in SEGMENTS),
    ]
    return fit_logistic_regression(snapshots.past, col("bought_again"), features)


def _spend_rate() -> Column:
    """Estimate spend in cents per horizon.

    Half a horizon is added to the tenure so that a single recent order does not inflate the rate.
    """
    tenure_horizons = datediff("as_of", "first_order") / col("horizon_days") + 0.5
    weight = col("previous_orders") / (col("previous_orders") + _PRIOR_ORDERS)
    rate = (
        weight * col("previous_revenue_cents")
        + (1 - weight) * col("revenue_cents") / tenure_horizons
    )
    return greatest(rate, lit(0.0))


def _evaluate_repeat_model(scores: DataFrame) -> DataFrame:
    label = col("bought_again").cast("double")
    error_metrics = scores.select(
        count("*").alias("customers"),
        avg((col("repeat_probability") - label) ** 2).alias("squared_error"),
        var_pop(label).alias("squared_error_of_constant"),
    )
    auc_metrics = compute_roc_auc(
        scores,
        "bought_again",
        roc_area=col("repeat_probability"),
        roc_area_of_last_order=unix_date("last_order"),
    )
    return combine_metrics(error_metrics, auc_metrics)


def _evaluate_forecast(scores: DataFrame) -> DataFrame:
    actual = col("actual_revenue")
    return scores.select(
        count("*").alias("customers"),
        avg(F.abs(col("predicted_revenue") - actual)).alias("absolute_error"),
        avg(F.abs(col("previous_revenue") - actual)).alias(
            "absolute_error_of_previous"
        ),
        F.sum("predicted_revenue").alias("predicted_total"),
        F.sum(actual).alias("actual_total"),
    )
