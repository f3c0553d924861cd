"""Deterministic sampling that depends only on the seed and keys, not on row order or partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from shelfmatch.operators.ranking import top_n_per_group
from shelfmatch.sources.workspace import materialize

DEFAULT_SEED = 20


def _uniform_hash(keys: Sequence[str], seed: int) -> Column:
    """Hash the keys to a uniformly distributed value between 0 and 1."""
    return xxhash64(lit(seed), *keys) / 2.0**64 + 0.5


def stratified_sample(
    df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``size`` rows per group, or all rows of a smaller group, numbered in ``rank``."""
    return top_n_per_group(df, by, [_uniform_hash(keys, seed), *keys], size)


def simple_sample(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    row_count: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Materialise the ``size`` rows with the smallest hashes out of ``row_count`` distinct rows.

    A plain top-k would send k rows from every task to a single task. To avoid this, rows are
    prefiltered to slightly more than needed. In the unlikely case that too few remain, the query
    is retried with double the sampling fraction.
    """
    fraction = (size + 6 * math.sqrt(size) + 10) / max(row_count, 1)
    key_hash = _uniform_hash(keys, seed)
    while True:
        sampled = materialize(
            df.filter(key_hash <= fraction).orderBy(key_hash, *keys).limit(size)
        )
        if fraction >= 1 or sampled.count() == size:
            return sampled
        fraction *= 2
