"""Customer ranking and scoring analyses. All are exact and avoid single-partition sorts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, when

from tillroll.functions.dates import in_years
from tillroll.functions.money import cents_to_amount, sum_if
from tillroll.functions.ratios import ratio, to_wide_decimal
from tillroll.operators.distribution import cumulative_counts, quantile
from tillroll.operators.windows import (
    GroupSize,
    GroupSum,
    Rank,
    RowNumber,
    RunningSum,
    ntile,
    sliced_window,
)
from tillroll.plans.customers import (
    buyers,
    with_revenue_position,
    rfm_metrics,
    with_segment,
)
from tillroll.plans.sales import sales, with_year
from tillroll.sources.shop import Source, open_shop

RFM_LEVELS = 5


def customer_ltv_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each buyer an exact lifetime-value quartile and percentile, for targeting."""
    customers = buyers(open_shop(spark, source)).select(
        "customer_id", "segment", "revenue_cents"
    )
    return with_revenue_position(customers).select(
        "customer_id",
        "segment",
        cents_to_amount("revenue_cents").alias("lifetime_revenue"),
        ntile("position", "customer_count", 4).alias("ltv_quartile"),
        ntile("position", "customer_count", 100).alias("ltv_percentile"),
    )


def customer_revenue_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all buyers by revenue, with running totals and cumulative share for Pareto analysis.

    Tied customers share a ``revenue_rank``; ``position`` and the running total break ties by customer id.
    """
    ranked = sliced_window(
        buyers(open_shop(spark, source)).select("customer_id", "revenue_cents"),
        order_by=["revenue_cents"],
        descending=True,
        tie_break=["customer_id"],
        position=RowNumber(),
        revenue_rank=Rank(),
        running_cents=RunningSum("revenue_cents"),
        all_cents=GroupSum("revenue_cents"),
    )
    return ranked.select(
        "customer_id",
        cents_to_amount("revenue_cents").alias("total_revenue"),
        "position",
        "revenue_rank",
        cents_to_amount("running_cents").alias("running_total"),
        ratio("running_cents", "all_cents").alias("cumulative_share"),
    )


def rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is 1 plus the number of whole fifths of all customers that rank strictly lower, so equal values
    share a score. That number equals the count of exact quintile cutoffs the customer exceeds, so scoring
    needs only twelve cutoffs and no global ranking of customers.
    """
    customers = rfm_metrics(open_shop(spark, source))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary_cents"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    cutoffs = array(
        *(quantile("merit", level, RFM_LEVELS) for level in range(1, RFM_LEVELS))
    )
    quintiles = dict(
        cumulative_counts(metric_values, ["score"], "merit")
        .groupBy("score")
        .agg(cutoffs)
        .collect()
    )

    def build_score_column(name: str) -> Column:
        above_cutoff_flags = [
            (metrics[name] > cutoff).cast("long") for cutoff in quintiles.get(name, [])
        ]
        return sum(above_cutoff_flags, lit(1).cast("long")).alias(name)

    return customers.select(
        "customer_id",
        "recency_days",
        "frequency",
        cents_to_amount("monetary_cents").alias("monetary"),
        *map(build_score_column, metrics),
    )


def ltv_quartile_migration(
    spark: SparkSession, source: Source, year: int = 2023
) -> DataFrame:
    """Count customer transitions between lifetime-value quartiles during one year, per segment.

    Customers with no purchase by the end of the previous year start in quartile 0.
    """
    shop = open_shop(spark, source)
    in_year = in_years("order_date", year)
    customers = (
        sales(shop)
        .filter(col("order_date") <= date(year, 12, 31))
        .groupBy("customer_id")
        .agg(
            F.sum(when(~in_year, col("revenue_cents"))).alias("start"),
            F.sum("revenue_cents").alias("end"),
            sum_if(in_year, "revenue_cents").alias("year_cents"),
        )
    )
    id_cols = ["customer_id", "segment", "year_cents"]
    ltv_snapshots = with_segment(customers, shop).unpivot(
        id_cols, ["start", "end"], "cutoff", "revenue_cents"
    )
    ranked = with_revenue_position(
        ltv_snapshots.dropna(subset=["revenue_cents"]), partition_by=["cutoff"]
    )
    quartile = ntile("position", "customer_count", 4)
    start_quartile_col = f"quartile_{year - 1}"
    end_quartile_col = f"quartile_{year}"
    transitions = ranked.groupBy(*id_cols).agg(
        sum_if(col("cutoff") == "start", quartile).alias(start_quartile_col),
        sum_if(col("cutoff") == "end", quartile).alias(end_quartile_col),
    )
    return transitions.groupBy("segment", start_quartile_col, end_quartile_col).agg(
        count("*").alias("customer_count"),
        cents_to_amount(F.sum("year_cents")).alias(f"revenue_{year}"),
    )


def revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure customer revenue concentration per year and segment.

    For customers with positive revenue, returns the share of the top 1%, the fewest customers that account
    for 80% of revenue, and the Gini coefficient. Gini is computed from row numbers to avoid a pairwise self-join.
    """
    shop = open_shop(spark, source)
    yearly_revenue = (
        with_year(sales(shop))
        .groupBy("customer_id", "year")
        .agg(F.sum("revenue_cents").alias("cents"))
    )
    ranked = sliced_window(
        with_segment(yearly_revenue.filter(col("cents") > 0), shop),
        partition_by=["year", "segment"],
        order_by=["cents"],
        descending=True,
        tie_break=["customer_id"],
        position=RowNumber(),
        running_cents=RunningSum("cents"),
        customer_count=GroupSize(),
        revenue_cents=GroupSum("cents"),
    )
    position = col("position")
    customer_count = col("customer_count")
    revenue = col("revenue_cents")
    in_top_percent = (position - 1) * 100 < customer_count
    reaches_80_pct = (
        to_wide_decimal("running_cents") * 100 >= to_wide_decimal(revenue) * 80
    )
    # An amount is added once for each smaller amount and subtracted once for each larger one.
    pairwise_diff_sum = F.sum(
        to_wide_decimal("cents") * (customer_count + 1 - 2 * position)
    )
    return (
        ranked.groupBy("year", "segment", "customer_count", "revenue_cents")
        .agg(
            cents_to_amount(revenue).alias("revenue"),
            ratio(sum_if(in_top_percent, "cents"), revenue).alias("top_percent_share"),
            F.min(when(reaches_80_pct, position)).alias("customers_for_80_pct"),
            ratio(pairwise_diff_sum, to_wide_decimal(revenue) * customer_count).alias(
                "gini"
            ),
        )
        .drop("revenue_cents")
    )
