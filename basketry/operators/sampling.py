"""Exact-size, reproducible uniform samples without replacement.

Each row gets a pseudo-random key in [0, 1) from a seeded hash of its id;
the sample is the k rows with the smallest keys, which is a uniform sample
of size k. A plain ``orderBy(key).limit(k)`` would gather k rows from every
task into one task, so the rows are first thinned with a threshold chosen
so that, with overwhelming probability, more than k survive; if fewer do,
the threshold is dropped and the exact top-k runs over all rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def uniform_key(seed: int, *id_cols: str) -> Column:
    """Deterministic pseudo-uniform value in [0, 1) per row id."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))).cast("double") / F.lit(float(2**63))


def exact_sample(df: DataFrame, k: int, id_cols: list[str], seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(k, rows) rows of ``df`` drawn uniformly without replacement."""
    keyed = df.withColumn("_u", uniform_key(seed, *id_cols))
    total = df.count()
    if total > k:
        # Expected survivors k + 10 standard deviations (+ a constant floor).
        p = min(1.0, (k + 10.0 * math.sqrt(k) + 100.0) / total)
        thinned = keyed.where(F.col("_u") < F.lit(p))
        if thinned.count() >= k:
            keyed = thinned
    order = [F.col("_u")] + [F.col(c) for c in id_cols]
    return keyed.orderBy(*order).limit(k).drop("_u")
