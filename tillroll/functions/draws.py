"""Deterministic pseudorandom values derived from a row's key.

``rand`` depends on partitioning, so its output can change when a task is retried or the cluster is
resized. These expressions hash the seed, a salt and the key instead, so results are reproducible and
values generated with different salts are independent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, pmod, xxhash64

_FRACTION_STEPS = 2**53


@dataclass(frozen=True)
class KeyedRandom:
    """Deterministic random value generator for rows identified by the ``key`` column."""

    key: str
    seed: int

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniform random integer from ``low`` to ``high``, inclusive."""
        hashed = xxhash64(lit(f"{self.seed}:{salt}"), col(self.key).cast("long"))
        return pmod(hashed, lit(high - low + 1)) + low

    def fraction(self, salt: str) -> Column:
        """Return a uniform random double in [0, 1)."""
        return self.integer(salt, 0, _FRACTION_STEPS - 1) / _FRACTION_STEPS

    def choice(self, salt: str, labels: Sequence[str]) -> Column:
        """Select one of ``labels`` uniformly at random."""
        return get(
            lit(list(labels)), self.integer(salt, 0, len(labels) - 1).cast("int")
        )
