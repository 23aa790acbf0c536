"""Cohort analyses of customer acquisition, retention and churn.

Orders are first aggregated to one row per customer and month, or day. Every window partition is therefore
bounded by the date range, regardless of how many orders an account places.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    first,
    inline,
    lag,
    lead,
    least,
    lit,
    median,
    product,
    row_number,
    struct,
    unix_date,
    when,
)

from tillroll.functions.dates import (
    format_month_number,
    month_number,
    parse_month_number,
)
from tillroll.functions.money import cents_to_amount, cents_to_amounts, sum_if
from tillroll.functions.ratios import ratio
from tillroll.operators.series import fill_gaps
from tillroll.operators.windows import running_frame
from tillroll.plans.customers import (
    active_days,
    active_months,
    with_cohort,
    with_segment,
)
from tillroll.plans.sales import completed_orders, sales, orders_with_totals, with_month
from tillroll.schema import COMPLETED
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Source, open_shop


def customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each customer id to a monthly cohort by first completed order, with active months and longest streak."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    # Gaps and islands: month minus row number is constant within a run of consecutive months.
    streaks = (
        active_months(open_shop(spark, source))
        .withColumn("streak", col("month") - row_number().over(customer_window))
        .groupBy("customer_id", "streak")
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            count("*").alias("months"),
        )
    )
    return streaks.groupBy("customer_id").agg(
        format_month_number(F.min("first")).alias("cohort_month"),
        format_month_number(F.max("last")).alias("last_month"),
        F.sum("months").alias("active_months"),
        F.max("months").alias("longest_streak"),
    )


def cohort_activity(
    spark: SparkSession,
    source: Source,
    first_cohort: str = "2022-01",
    last_cohort: str = "2022-06",
) -> DataFrame:
    """Count the customers with a completed order per first-purchase cohort and month.

    Cohorts are assigned over the full history, then filtered to the inclusive range of ``YYYY-MM`` months.
    """
    return (
        with_month(completed_orders(open_shop(spark, source)))
        .groupBy("customer_id")
        .agg(F.min("month").alias("cohort"), collect_set("month").alias("months"))
        .filter(
            col("cohort").between(
                parse_month_number(first_cohort), parse_month_number(last_cohort)
            )
        )
        .withColumn("month", explode("months"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"))
        .select(
            format_month_number("cohort").alias("cohort_month"),
            format_month_number("month").alias("order_month"),
            "active_customers",
        )
    )


def cohort_value_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Track activity and cumulative revenue per customer for every cohort, by months since first purchase.

    Each curve runs to the latest month with a completed order, including months without any activity.
    """
    customer_months = (
        with_month(orders_with_totals(open_shop(spark, source)))
        .filter(col("status") == COMPLETED)
        .groupBy("customer_id", "month")
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
    )
    activity = materialize(
        with_cohort(customer_months)
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("active_customers"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )
    curves = fill_gaps(
        activity, "month", ["cohort"], last=activity.select(F.max("month")).scalar()
    )
    cumulative_window = running_frame(Window.partitionBy("cohort").orderBy("month"))
    cohort_size = first("active_customers").over(cumulative_window)
    return curves.select(
        format_month_number("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).cast("long").alias("month_offset"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        cents_to_amount("revenue_cents").alias("revenue"),
        ratio(
            cents_to_amount(F.sum("revenue_cents").over(cumulative_window)), cohort_size
        ).alias("cumulative_revenue_per_customer"),
    )


def customer_growth_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month, and split revenue into new and returning."""
    months_since_previous = col("month") - lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    is_new = col("absence").isNull()
    monthly_metrics = (
        with_month(sales(open_shop(spark, source)))
        .groupBy("customer_id", "month")
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
        .withColumn("absence", months_since_previous)
        .groupBy("month")
        .agg(
            count("*").alias("active"),
            count_if(is_new).alias("new_customers"),
            count_if(col("absence") == 1).alias("retained"),
            count_if(col("absence") > 1).alias("reactivated"),
            sum_if(is_new, "revenue_cents").alias("new_revenue_cents"),
            sum_if(~is_new, "revenue_cents").alias("returning_revenue_cents"),
        )
    )
    previous_month_active = lag("active", default=0).over(Window.orderBy("month"))
    monthly_metrics = fill_gaps(monthly_metrics, "month").withColumn(
        "lapsed", previous_month_active - col("retained")
    )
    return monthly_metrics.select(
        format_month_number("month").alias("month"),
        "new_customers",
        "retained",
        "reactivated",
        "lapsed",
        *cents_to_amounts("new_revenue", "returning_revenue"),
    )


def signup_conversion(
    spark: SparkSession, source: Source, quick_days: int = 30
) -> DataFrame:
    """Compute signup-to-purchase conversions and time to convert, per signup month and segment.

    Time to convert is the days from signup to the first completed order on or after it. Spark's exact median
    keeps a count per distinct value, so its memory use does not grow with the number of customers.
    """
    shop = open_shop(spark, source)
    days_since_signup = datediff("order_date", "signup_date")
    conversion_times = (
        shop.customers.filter(col("signup_date").isNotNull())
        .join(active_days(shop), "customer_id", "left")
        .groupBy(
            "customer_id", "segment", month_number("signup_date").alias("signup_month")
        )
        .agg(F.min(when(days_since_signup >= 0, days_since_signup)).alias("wait"))
    )
    return (
        conversion_times.groupBy("signup_month", "segment")
        .agg(
            count("*").alias("signups"),
            count("wait").alias("buyers"),
            count_if(col("wait") <= quick_days).alias(
                f"buyers_within_{quick_days}_days"
            ),
            median("wait").alias("median_wait_days"),
        )
        .withColumn("signup_month", format_month_number("signup_month"))
    )


def second_order_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a Kaplan-Meier curve of the time from first to second order, per segment.

    Customers with one completed order are right-censored at the latest order date across all customers,
    so recent buyers do not bias the repeat rate downwards.
    """
    shop = open_shop(spark, source)
    cumulative_orders = F.sum("orders").over(
        running_frame(Window.partitionBy("customer_id").orderBy("order_date"))
    )
    customers = (
        active_days(shop)
        .withColumn("repeated", cumulative_orders >= 2)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first"),
            F.min(when(col("repeated"), col("order_date"))).alias("second"),
            F.max("order_date").alias("last"),
        )
    )
    # At most two rows per segment and day: repeat buyers are grouped by gap, one-time buyers by order date.
    customer_counts = materialize(
        with_segment(customers, shop)
        .groupBy(
            "segment",
            datediff("second", "first").alias("gap"),
            when(col("second").isNull(), col("first")).alias("only_order"),
        )
        .agg(count("*").alias("customers"), F.max("last").alias("last"))
    )
    observed_days = datediff(
        customer_counts.select(F.max("last")).scalar(), "only_order"
    )
    durations = (
        customer_counts.withColumn("days", coalesce("gap", observed_days).cast("long"))
        .groupBy("segment", "days")
        .agg(
            F.sum("customers").alias("customers"),
            sum_if(col("gap").isNotNull(), "customers").alias("repeaters"),
        )
    )
    segment_window = Window.partitionBy("segment")
    survival_probability = product(1 - col("repeaters") / col("at_risk")).over(
        running_frame(segment_window.orderBy("days"))
    )
    return (
        durations.withColumn(
            "at_risk",
            F.sum("customers").over(
                running_frame(segment_window.orderBy(desc("days")))
            ),
        )
        .filter(col("repeaters") > 0)
        .select(
            "segment",
            "days",
            "at_risk",
            "repeaters",
            survival_probability.alias("still_one_time"),
        )
    )


def rolling_active_customers(
    spark: SparkSession, source: Source, spans: Sequence[int] = (1, 30, 90, 365)
) -> DataFrame:
    """Compute exact daily counts of distinct customers with a completed order in each trailing window.

    Uses a running sum of deltas to avoid exploding customers to every day of a window. Each purchase day adds
    its customer to the count, and subtracts them when the window expires or at their next purchase day, if earlier.
    """
    days_to_next_purchase = lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    ) - col("day")
    active_intervals = (
        active_days(open_shop(spark, source))
        .withColumn("day", unix_date("order_date"))
        .withColumn("gap", least(days_to_next_purchase, lit(max(spans))))
        .groupBy("day", "gap")
        .agg(count("*").alias("customers"))
        .withColumn("span", explode(lit(list(spans))))
    )
    start_event = struct("day", col("customers").alias("change"))
    end_event = struct(
        (col("day") + least("gap", "span")).alias("day"),
        (-col("customers")).alias("change"),
    )
    daily_deltas = (
        active_intervals.select("span", inline(array(start_event, end_event)))
        .groupBy("day")
        .agg(
            count_if(col("change") > 0).alias("entries"),
            *(
                sum_if(col("span") == span, "change").alias(f"change_{span}")
                for span in spans
            ),
        )
    )
    cumulative_window = running_frame(Window.orderBy("day"))
    last_purchase_day = F.max(when(col("entries") > 0, col("day"))).over(
        Window.partitionBy()
    )
    counts = fill_gaps(daily_deltas, "day").select(
        date_from_unix_date("day").alias("day"),
        *(
            F.sum(f"change_{span}").over(cumulative_window).alias(f"active_{span}d")
            for span in spans
        ),
        (col("day") <= last_purchase_day).alias("in_calendar"),
    )
    return counts.filter("in_calendar").drop("in_calendar")
