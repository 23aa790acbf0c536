"""Logistic regression, fitted with MLlib and applied as a plain column expression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit, zeroifnull

from tillroll.sources.scratch import materialize, collect_aggregates

# Floating-point sums across tasks vary slightly between runs. Rounding the weights keeps scores reproducible.
_WEIGHT_DIGITS = 6


@dataclass(frozen=True)
class FittedModel:
    """A model's training counts and ``probability`` expression, usable on any DataFrame with the feature columns."""

    probability: Column
    examples: int
    positives: int

    def described(self, metrics: DataFrame) -> DataFrame:
        """Add the training counts to ``metrics``, plus a ``fitted`` flag that is true if both classes were present."""
        return metrics.select(
            "*",
            lit(self.examples).cast("long").alias("training_examples"),
            lit(self.positives).cast("long").alias("training_positives"),
            lit(0 < self.positives < self.examples).alias("fitted"),
        )


def fit_logistic_regression(
    examples: DataFrame, label: Column, features: Sequence[Column]
) -> FittedModel:
    """Eagerly fit a logistic regression on ``examples`` to predict ``label``. Null features are treated as 0.

    If only one class is present, no model can be fitted and every row gets the Laplace-smoothed base rate.
    """
    features = [zeroifnull(feature.cast("double")) for feature in features]
    training = materialize(
        examples.select(
            label.cast("double").alias("label"), array(*features).alias("x")
        )
    )
    counts = collect_aggregates(
        training, rows=count("*"), positives=count_if(col("label") > 0)
    )
    if counts.positives in (0, counts.rows):
        return FittedModel(lit((counts.positives + 1) / (counts.rows + 2)), *counts)

    # With few features, Newton's method converges in a few passes, versus about a hundred for LogisticRegression.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1 / counts.rows, tol=1e-3
    )
    model = regression.fit(
        training.select("label", array_to_vector("x").alias("features"))
    )
    intercept, *weights = (
        round(float(weight), _WEIGHT_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, features)), lit(intercept)
    )
    return FittedModel(1 / (1 + exp(-log_odds)), *counts)
