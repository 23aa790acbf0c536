"""Computing a dataset once for several jobs."""

from collections.abc import Callable
from copy import copy
from functools import wraps

from pyspark.sql import DataFrame

from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop
from tillroll.threads import parallel_map

Dataset = Callable[[Shop], DataFrame]


def reusable(build: Dataset) -> Dataset:
    """Let a dataset be taken from a shop that has it precomputed."""

    @wraps(build)
    def dataset(shop: Shop) -> DataFrame:
        return (
            shop.precomputed[build.__name__]
            if is_precomputed(shop, build)
            else build(shop)
        )

    return dataset


def is_precomputed(shop: Shop, dataset: Dataset) -> bool:
    return dataset.__name__ in shop.precomputed


def precompute(shop: Shop, *datasets: Dataset) -> Shop:
    """Write the ``reusable`` datasets now. Jobs that are given the returned shop start from them."""
    written = parallel_map(
        shop.spark, materialize, [dataset(shop) for dataset in datasets]
    )
    prepared = copy(shop)
    prepared.precomputed = shop.precomputed | {
        dataset.__name__: rows for dataset, rows in zip(datasets, written)
    }
    return prepared
