"""Behavioural customer segmentation with k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expm1,
    lit,
    stddev_pop,
    struct,
    when,
)

from tillroll.functions.money import cents_to_amount
from tillroll.functions.ratios import log_scale
from tillroll.models.evaluation import publish_scores
from tillroll.plans.customers import rfm_metrics
from tillroll.sources.scratch import materialize, collect_aggregates
from tillroll.sources.shop import Source, open_shop
from tillroll.threads import parallel_map

MEASURES = ("recency_days", "frequency", "monetary")
NUM_INITS = 3

Point = tuple[float, ...]


def customer_clusters(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clusters: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM) using k-means.

    Each feature is log-scaled and standardised. The lowest-cost model from several initialisations is kept, and
    its clusters are numbered by ascending spend. The quality table reports each cluster's size and centre.
    """
    customers = rfm_metrics(open_shop(spark, source))
    customers = customers.withColumn(
        "monetary", cents_to_amount("monetary_cents")
    ).drop("monetary_cents")
    features = _standardise_features(customers)
    customers = customers.withColumn("point", array(*features))
    centres = sorted(
        _fit_centres(customers, clusters, seed), key=lambda centre: centre[::-1]
    )
    scores = customers.withColumn("cluster", _nearest_centre(col("point"), centres))
    return publish_scores(
        "customer clusters", scores, _build_cluster_profiles, output
    ).drop("point")


def _standardise_features(customers: DataFrame) -> list[Column]:
    log_features = {name: log_scale(name) for name in MEASURES}
    stats = collect_aggregates(
        customers,
        **{
            name: struct(avg(x), when(F.max(x) > F.min(x), stddev_pop(x)))
            for name, x in log_features.items()
        },
    )
    return [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_features.values(), stats)
    ]


def _fit_centres(customers: DataFrame, k: int, seed: int) -> list[Point]:
    points = materialize(customers.groupBy("point").agg(count("*").alias("weight")))
    sample_points = points.take(k + 1)
    if len(sample_points) <= k:
        return [tuple(row.point) for row in sample_points]

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        # Each initialisation step finds at least one new point, so even skewed data yields k clusters.
        kmeans = KMeans(
            k=k,
            initSteps=k,
            seed=seed + seed_offset,
            weightCol="weight",
            maxIter=50,
            tol=0.01,
        )
        return kmeans.fit(
            points.select(array_to_vector("point").alias("features"), "weight")
        )

    models = parallel_map(customers.sparkSession, fit_kmeans, range(NUM_INITS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(map(float, centre)) for centre in best_model.clusterCenters()]


def _nearest_centre(point: Column, centres: list[Point]) -> Column:
    distances = [
        sum((point[axis] - coord) ** 2 for axis, coord in enumerate(centre))
        for centre in centres
    ]
    distances = array(*distances).cast("array<double>")
    return array_position(distances, array_min(distances))


def _build_cluster_profiles(scores: DataFrame) -> DataFrame:
    """Summarise each cluster. ``centre`` is in standardised units; the ``typical_`` columns are in original units."""
    return scores.groupBy("cluster").agg(
        count("*").alias("customers"),
        array(*(avg(col("point")[axis]) for axis in range(len(MEASURES)))).alias(
            "centre"
        ),
        *(expm1(avg(log_scale(name))).alias(f"typical_{name}") for name in MEASURES),
    )
