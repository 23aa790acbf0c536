"""Data quality checks to run on staged data before it is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, zeroifnull

from tillroll.operators.groups import union_all
from tillroll.plans.changes import CONVERSIONS, fails_conversion
from tillroll.schema import DATE, TABLES, Table
from tillroll.sources.shop import Source, open_shop


def check_column_types(spark: SparkSession, source: Source) -> DataFrame:
    """List the raw dates and amounts that fail conversion to their declared type, so they can be fixed upstream.

    Returns one row per change and failing column, with the error code in ``fault`` and, for a date, the ``raw_text``.
    Nulls are reported by ``check_not_null``.
    """
    shop = open_shop(spark, source)
    return union_all(
        _find_conversion_errors(shop.staged(table), table) for table in TABLES
    ).distinct()


def _find_conversion_errors(staged: DataFrame, table: Table) -> DataFrame:
    return union_all(
        staged.filter(fails_conversion(table, name)).select(
            lit(table.staged_name).alias("table_name"),
            "change_id",
            lit(name).alias("column_name"),
            lit(CONVERSIONS[data_type].fault).alias("fault"),
            (col(name) if data_type == DATE else lit(None).cast("string")).alias(
                "raw_text"
            ),
        )
        for name, data_type in table.types.items()
        if data_type in CONVERSIONS
    )


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the primary key violations each table would have if the raw rows were inserted as is.

    ``violations`` counts the duplicated keys, and ``surplus_rows`` counts the rows beyond one per key.
    """
    shop = open_shop(spark, source)
    return union_all(
        shop.staged(table)
        .filter(col(table.key).isNotNull())
        .groupBy(table.key)
        .count()
        .select(
            lit(table.staged_name).alias("table_name"),
            lit(table.key).alias("column_name"),
            count_if(col("count") > 1).alias("violations"),
            zeroifnull(F.sum(col("count") - 1)).alias("surplus_rows"),
        )
        for table in TABLES
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in every required column of the raw rows, in one scan per table."""
    shop = open_shop(spark, source)
    return union_all(
        shop.staged(table)
        .agg(
            count("*").alias("rows_checked"),
            *(count_if(isnull(name)).alias(name) for name in table.columns)
        )
        .unpivot("rows_checked", table.columns, "column_name", "violations")
        .select(
            lit(table.staged_name).alias("table_name"),
            "column_name",
            "violations",
            "rows_checked",
        )
        for table in TABLES
    )
