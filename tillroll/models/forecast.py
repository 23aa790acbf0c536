"""Short-term forecasts of daily revenue per category."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from tillroll.functions.money import cents_to_amount, sum_if
from tillroll.functions.ratios import ratio
from tillroll.models.evaluation import publish_scores
from tillroll.operators.groups import sum_columns
from tillroll.plans.products import with_category
from tillroll.plans.sales import completed_lines
from tillroll.sources.scratch import materialize, collect_aggregates
from tillroll.sources.shop import Source, open_shop

DAYS_PER_WEEK = 7
DAYS_PER_YEAR = 52 * DAYS_PER_WEEK
# Exponential decay factor per week of history.
WEEKLY_DECAY = 0.8
# Exponential decay factor per year of history, used for annual and day-of-week seasonality.
YEARLY_DECAY = 0.5
# A shop's first months reflect its launch more than seasonality. Observations at this shop age get half weight.
LAUNCH_PERIOD_DAYS = 26 * DAYS_PER_WEEK


def category_revenue_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date = date(2023, 10, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast each category's daily revenue for ``days`` days from ``cutoff``, and return it with the actuals.

    A category's weekly level is an exponentially weighted mean of its past weeks. Annual and day-of-week
    seasonality are estimated from the whole shop's history, so they also work for categories with sparse
    history. The quality table compares the error with a seasonal naive baseline that repeats the last week.
    """
    shop = open_shop(spark, source)
    lines = completed_lines(shop).filter(
        col("order_date") < date_add(lit(cutoff), days)
    )
    daily_revenue = materialize(
        with_category(lines, shop)
        .groupBy("category", datediff("order_date", lit(cutoff)).alias("offset"))
        .agg(*sum_columns("revenue_cents"))
    )
    weekday = pmod("offset", lit(DAYS_PER_WEEK))
    history = daily_revenue.filter(col("offset") < 0).withColumn("weekday", weekday)
    last_week = history.filter(col("offset") >= -DAYS_PER_WEEK).select(
        "category", "weekday", "revenue_cents"
    )
    scores = (
        history.groupBy("category")
        .agg((_weekly_level() * _seasonal_lift(history, days)).alias("weekly_cents"))
        .withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("weekday", weekday)
        .join(_weekday_shares(history), "weekday", "left")
        .join(
            last_week.withColumnRenamed("revenue_cents", "last_week_cents"),
            ["category", "weekday"],
            "left",
        )
        .join(daily_revenue, ["category", "offset"], "left")
        .fillna(0)
        .select(
            "category",
            date_add(lit(cutoff), "offset").alias("day"),
            cents_to_amount("revenue_cents").alias("actual_revenue"),
            cents_to_amount(F.round(col("weekly_cents") * col("share"))).alias(
                "forecast_revenue"
            ),
            cents_to_amount("last_week_cents").alias("last_week_revenue"),
        )
    )
    return publish_scores("revenue forecasts", scores, _evaluate_forecast, output).drop(
        "last_week_revenue"
    )


def _weekly_level() -> Column:
    """Return an aggregate expression for the exponentially weighted mean of weekly revenue before offset 0.

    After the first sale, weeks without sales count as zero.
    """
    weeks_ago = when(col("offset") < 0, floor((-col("offset") - 1) / DAYS_PER_WEEK))
    weighted_sum = F.sum(col("revenue_cents") * F.pow(WEEKLY_DECAY, weeks_ago))
    total_weight = (1 - F.pow(WEEKLY_DECAY, F.max(weeks_ago) + 1)) / (1 - WEEKLY_DECAY)
    return greatest(weighted_sum / total_weight, lit(0.0))


def _seasonal_lift(history: DataFrame, days: int) -> float:
    """Estimate a seasonal multiplier by comparing the same period in each prior year with the level preceding it.

    Each year's contrast is a normalised difference from -1 to 1. Their weighted mean includes a prior of one year
    with zero contrast, so the lift shrinks towards 1 when data is sparse and stays finite even for extreme years.
    """
    days = min(days, DAYS_PER_YEAR)
    period_level = greatest(
        sum_if(col("offset") >= 0, "revenue_cents") * DAYS_PER_WEEK / days, lit(0.0)
    )
    shop_age = greatest(-F.min("offset"), lit(0)) / LAUNCH_PERIOD_DAYS
    yearly_contrasts = (
        history.filter(col("offset") < days - DAYS_PER_YEAR)
        .withColumn(
            "years_ago",
            explode(
                sequence(lit(1), floor((days - 1 - col("offset")) / DAYS_PER_YEAR))
            ),
        )
        .withColumn("offset", col("offset") + col("years_ago") * DAYS_PER_YEAR)
        .groupBy("years_ago")
        .agg(
            ratio(period_level - _weekly_level(), period_level + _weekly_level()).alias(
                "contrast"
            ),
            (
                F.pow(YEARLY_DECAY, col("years_ago") - 1)
                * shop_age**2
                / (1 + shop_age**2)
            ).alias("weight"),
        )
    )
    smoothed_mean = F.sum(col("weight") * col("contrast")) / (1 + F.sum("weight"))
    contrast = collect_aggregates(yearly_contrasts, mean=smoothed_mean).mean or 0.0
    return (1 + contrast) / (1 - contrast)


def _weekday_shares(history: DataFrame) -> DataFrame:
    decayed_revenue = col("revenue_cents") * F.pow(
        YEARLY_DECAY, -col("offset") / DAYS_PER_YEAR
    )
    weekday_totals = history.groupBy("weekday").agg(
        sum_if(col("revenue_cents") > 0, decayed_revenue).alias("cents")
    )
    return weekday_totals.select(
        "weekday",
        ratio("cents", F.sum("cents").over(Window.partitionBy())).alias("share"),
    )


def _evaluate_forecast(scores: DataFrame) -> DataFrame:
    actual = col("actual_revenue")
    return scores.select(
        F.sum(F.abs(col("forecast_revenue") - actual)).alias("absolute_error"),
        F.sum(F.abs(col("last_week_revenue") - actual)).alias(
            "absolute_error_of_last_week"
        ),
        F.sum("forecast_revenue").alias("forecast_total"),
        F.sum(actual).alias("actual_total"),
    )
