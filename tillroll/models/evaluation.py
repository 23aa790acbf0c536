"""Helpers for evaluating models and saving their results."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from tillroll.functions.ratios import ratio
from tillroll.operators.windows import RunningSum, sliced_window
from tillroll.sources.versions import new_version

SCORES = "scores"
QUALITY = "quality"

_log = logging.getLogger(__name__)


def publish_scores(
    model_name: str,
    scores: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output: str | None,
) -> DataFrame:
    """Save the scores and the small metrics table that ``evaluate`` computes from them. Returns the saved scores."""
    with new_version(scores.sparkSession, output, model_name) as version:
        saved_scores = version.write(SCORES, scores)
        metrics = version.write(QUALITY, evaluate(saved_scores))
    if _log.isEnabledFor(logging.INFO):
        for row in metrics.collect():
            _log.info("Quality of %s: %s", model_name, row.asDict())
    return saved_scores


def combine_metrics(metrics: DataFrame, extra_metrics: DataFrame) -> DataFrame:
    """Combine the columns of two single-row DataFrames into one row."""
    return metrics.withColumn(
        "more", extra_metrics.select(struct("*")).scalar()
    ).select(*metrics.columns, "more.*")


def compute_roc_auc(df: DataFrame, label_col: str, **score_cols: Column) -> DataFrame:
    """Return one row with the exact ROC AUC of each score column. Tied pairs count as 0.5."""
    score_counts = (
        df.withColumns(
            {name: score.cast("double") for name, score in score_cols.items()}
        )
        .unpivot(label_col, list(score_cols), "ranking", "score")
        .groupBy("ranking", "score")
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
    )
    cumulative = sliced_window(
        score_counts,
        partition_by=["ranking"],
        order_by=["score"],
        passed=RunningSum("negatives"),
    )
    concordant_pairs = col("positives") * (col("passed") - col("negatives") / 2)

    def compute_auc(name: str) -> Column:
        concordant_total, positives, negatives = (
            F.sum(when(col("ranking") == name, value).cast("double"))
            for value in (concordant_pairs, col("positives"), col("negatives"))
        )
        return ratio(concordant_total, positives * negatives).alias(name)

    return cumulative.agg(*map(compute_auc, score_cols))
