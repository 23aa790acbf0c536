"""Publish the business reports as JSON."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tillroll.operators.groups import union_all
from tillroll.plans.customers import buyers
from tillroll.plans.products import product_sales
from tillroll.plans.reuse import precompute
from tillroll.plans.sales import order_outcomes
from tillroll.reports import customers, growth, products
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.sources.versions import (
    Version,
    read_committed_version,
    new_version,
    get_latest_version,
)
from tillroll.threads import parallel_map


class Report(NamedTuple):
    """A report builder and the control column that consumers sum to verify completeness."""

    build: Callable[[SparkSession, Source], DataFrame]
    control_column: str


REPORTS = {
    "category_profitability": Report(products.category_profitability, "gross_revenue"),
    "monthly_revenue_growth": Report(growth.monthly_revenue_growth, "revenue"),
    "ltv_distribution": Report(customers.ltv_distribution, "customer_count"),
    "top_customers": Report(customers.top_customers, "total_revenue"),
    "category_return_rates": Report(products.category_return_rates, "returned_orders"),
    "country_yoy_growth": Report(growth.country_yoy_growth, "rev_2023"),
    "repeat_buyer_share": Report(customers.repeat_buyer_share, "total_revenue"),
    "basket_metrics": Report(customers.basket_metrics, "order_count"),
    "cohort_retention": Report(customers.cohort_retention, "active_customers"),
    "top_products_by_category": Report(
        products.top_products_by_category, "total_revenue"
    ),
}


def publish_business_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Run all ten reports, or only ``report``, against one snapshot of the tables and save them as JSON.

    Each report is a directory of JSON Lines files that preserve row order when read in filename order; locate it
    with ``published_report_path``. A run's reports are published atomically and supersede earlier versions.
    Returns each report's ``row_count`` and ``control_total``, computed from the saved files.
    """
    if report is not None and report not in REPORTS:
        raise ValueError(f"Unknown report {report!r}; choose from {', '.join(REPORTS)}")
    saved_reports = save_reports(
        open_shop(spark, source), output, list(REPORTS) if report is None else [report]
    )
    return union_all(
        df.select(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            control_total(name),
        )
        for name, df in saved_reports.items()
    )


def save_reports(
    shop: Shop, output: str | None, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Save the named reports as one version of ``output`` and return DataFrames that read the saved files."""
    if len(names) > 1:
        # Share these intermediates so the ten reports aggregate order lines only once by order and once by product.
        shop = precompute(precompute(shop, order_outcomes), product_sales, buyers)
    previous = output and get_latest_version(shop.spark, output)
    with new_version(shop.spark, output, "business reports") as version:
        version.notes.update(
            previous.notes if previous else {}, **dict.fromkeys(names, version.number)
        )
        version.builds_on.extend(sorted(set(version.notes.values()) - {version.number}))
        return dict(
            zip(
                names,
                parallel_map(
                    shop.spark, lambda name: _save_report(shop, name, version), names
                ),
            )
        )


def control_total(report: str, weight: Column | int = 1) -> Column:
    """Return an aggregate expression for the exact sum of a report's control column, counting each row ``weight`` times."""
    total = F.sum(
        col(REPORTS[report].control_column).cast("decimal(22,2)")
        * lit(weight).cast("int")
    )
    return zeroifnull(total).cast("double").alias("control_total")


def published_report_path(spark: SparkSession, output: str, report: str) -> str:
    """Return the directory containing a report's latest published JSON."""
    latest = get_latest_version(spark, output)
    if latest is None or report not in latest.notes:
        raise FileNotFoundError(f"{report} has not been published in {output}")
    return _report_path(
        read_committed_version(spark, output, latest.notes[report]), report
    )


def _report_path(version: Version, report: str) -> str:
    return f"{version.folder}/{report}.json"


def _save_report(shop: Shop, name: str, version: Version) -> DataFrame:
    path = _report_path(version, name)
    df = REPORTS[name].build(shop.spark, shop)
    df.write.json(path, ignoreNullFields=False)
    return shop.spark.read.json(path, schema=df.schema, mode="FAILFAST")
