"""Reproducible samples and fixed previews.

A sample ranks rows by the MD5 of '<seed>:<key>' and keeps the first n, ties
by key. The rank depends only on the key, so the sample is the same under
any partitioning or row order, and it has exactly min(n, rows) rows. Spark
plans ``orderBy().limit(n)`` as a per-partition top-n followed by one merge
of at most n rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import sample_key


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """The ``n`` rows with the smallest seeded hash of ``key`` (ties by key)."""
    ranked = df.orderBy(sample_key(seed, F.col(key)), F.col(key))
    return ranked.limit(n)


def sample_keys(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Every row whose ``key`` is among the ``n`` sampled distinct keys, repeats kept."""
    chosen = sample_rows(df.select(key).distinct(), key, n, seed)
    # At most n keys: a broadcast with a known bound.
    return df.join(F.broadcast(chosen), key, "left_semi").select(*df.columns)


def preview_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` ascending, NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
