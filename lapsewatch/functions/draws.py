"""Deterministic pseudo-random values derived from a seed and a row's key.

Unlike ``rand()``, they are stable across task retries and do not depend on row order or
partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 2017


def seeded_hash(namespace: str, seed: int, *keys: str | Column) -> Column:
    """Return a seeded 64-bit hash of the keys. Hashes in different namespaces are independent."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *keys)


def seeded_uniform(namespace: str, seed: int, *keys: str) -> Column:
    """Return a deterministic value per key, uniformly distributed in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(namespace, seed, *keys), 11) / float(2**53)
