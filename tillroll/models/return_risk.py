"""Predict the probability that an order is returned."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, log

from tillroll.functions.money import sum_if
from tillroll.functions.ratios import log_scale, ratio
from tillroll.models.evaluation import combine_metrics, publish_scores, compute_roc_auc
from tillroll.models.logistic import fit_logistic_regression
from tillroll.operators.groups import sum_columns, with_group_totals
from tillroll.operators.joins import join_parent
from tillroll.plans.products import with_product
from tillroll.plans.sales import (
    completed_orders,
    filter_dated,
    lines_with_revenue,
    with_returned,
)
from tillroll.schema import CATEGORIES, SEGMENTS
from tillroll.sources.scratch import materialize, collect_aggregates
from tillroll.sources.shop import Shop, Source, open_shop

# Smoothing prior: at this many orders, a customer's return rate has the same weight as the overall rate.
_PRIOR_ORDERS = 10


def return_risk_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date = date(2023, 7, 1),
) -> DataFrame:
    """Train a return risk model on orders before ``cutoff`` and score the orders on or after it.

    The model is a logistic regression on the order's category mix, size, value and cross-border flag, the
    customer's segment, and the return rate of the customer's other training orders. The metrics table
    compares its ROC AUC with a baseline that ranks by order value.
    """
    is_train = col("order_date") < cutoff
    orders = materialize(_enrich_sales(open_shop(spark, source)))
    overall_rate = (
        collect_aggregates(
            orders.filter(is_train), rate=avg(col("returned").cast("double"))
        ).rate
        or 0.0
    )
    past_return = (is_train & col("returned")).cast("int")
    orders = with_group_totals(
        orders,
        ["customer_id"],
        past_sales=count_if(is_train),
        past_returns=F.sum(past_return),
    )

    # Exclude each training order from its own customer's return rate to avoid target leakage.
    customer_return_rate = (
        col("past_returns") - past_return + _PRIOR_ORDERS * overall_rate
    ) / (col("past_sales") - is_train.cast("int") + _PRIOR_ORDERS)
    model = fit_logistic_regression(
        orders.filter(is_train),
        col("returned"),
        [log(customer_return_rate), *_order_features()],
    )
    scores = orders.filter(~is_train).select(
        "order_id",
        col("returned").alias("was_returned"),
        model.probability.alias("return_probability"),
        "revenue_cents",
    )
    published = publish_scores(
        "return risks",
        scores,
        lambda df: model.described(_evaluate_risk_model(df)),
        output,
    )
    return published.drop("revenue_cents")


def _enrich_sales(shop: Shop) -> DataFrame:
    """Return dated, completed orders with line item aggregates, including those with unknown customers or products."""
    in_category = [col("category") == label for label in CATEGORIES]
    amount = F.abs("revenue_cents")
    line_aggregates = (
        with_product(lines_with_revenue(shop), shop, "left")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_items"),
            *sum_columns("revenue_cents"),
            array(*(ratio(count_if(match), count("*")) for match in in_category)).alias(
                "line_shares"
            ),
            array(
                *(ratio(sum_if(match, amount), F.sum(amount)) for match in in_category)
            ).alias("value_shares"),
        )
    )
    orders = join_parent(
        filter_dated(completed_orders(shop)), shop.customers, "customer_id", "left"
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        "segment",
        (col("shipping_country") != col("country")).alias("cross_border"),
    )
    return with_returned(line_aggregates.join(orders, "order_id"), shop)


def _order_features() -> list[Column]:
    return [
        *(
            col(shares)[index]
            for shares in ("line_shares", "value_shares")
            for index in range(len(CATEGORIES))
        ),
        *(col("segment") == label for label in SEGMENTS),
        col("cross_border"),
        log_scale("line_items"),
        log_scale("revenue_cents"),
    ]


def _evaluate_risk_model(scores: DataFrame) -> DataFrame:
    auc_metrics = compute_roc_auc(
        scores,
        "was_returned",
        roc_area=col("return_probability"),
        roc_area_of_value=col("revenue_cents"),
    )
    calibration = scores.select(
        count("*").alias("scored_orders"),
        avg(col("was_returned").cast("double")).alias("returned_share"),
        avg("return_probability").alias("mean_probability"),
    )
    return combine_metrics(calibration, auc_metrics)
