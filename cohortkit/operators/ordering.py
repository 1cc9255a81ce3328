"""Per-person ordering without gathering a person in one task.

Two patterns keep a very active person (or a block of repeated rows) from
landing whole in a single task:

* ``first_per_group`` picks each group's first row by an ordering with a
  ``min`` over a struct. That is an aggregate with map-side partial
  aggregation: each task reduces its share of a hot group to one row before
  the shuffle.

* ``number_within`` numbers rows 1..n per group in a given order. Rows are
  range-partitioned on (group, order) into chunks, so a hot group spans
  several chunks; each chunk numbers its rows locally, and the count of a
  group's rows in earlier chunks is added. Only the first and last group of
  a chunk can continue into another chunk, so the offset table has at most
  two rows per chunk and is broadcast with that bound. The chunked rows are
  checkpointed to the shared folder: that fixes the chunk assignment for
  both uses and cuts the lineage before the second stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.joins import materialize
from cohortkit.session import default_partitions


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    keep: Sequence[str]) -> DataFrame:
    """Each group's first row by ``order`` (ascending), keeping ``keep`` columns.

    Ties on the whole ordering are broken by the kept columns, so the result
    is deterministic.
    """
    rest = [c for c in keep if c not in order and c not in keys]
    ordered = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.min(ordered).alias("_first"))
    return best.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in keep if c not in keys])


def range_chunks(df: DataFrame, columns: Sequence[str], chunks: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``columns`` and record each row's chunk number.

    The result is checkpointed, so the chunk numbers are fixed for every later
    use of the returned DataFrame.
    """
    n = chunks or default_partitions(df.sparkSession)
    ranged = (df.repartitionByRange(n, *[F.col(c) for c in columns])
              .withColumn("_chunk", F.spark_partition_id()))
    return materialize(ranged)


def number_within(df: DataFrame, key: str, order: Sequence[str], name: str = "ordinal",
                  chunks: int | None = None) -> DataFrame:
    """Add ``name`` = position 1..n of each row within its ``key`` group by ``order``.

    Rows that tie on the whole ordering get consecutive numbers in either order.
    """
    chunked = range_chunks(df, [key, *order], chunks)
    local = chunked.withColumn(
        "_local", F.row_number().over(Window.partitionBy(key, "_chunk").orderBy(*order)))
    edges = (chunked.groupBy("_chunk")
             .agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
             .select("_chunk", F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias(key)))
    sizes = (chunked.join(F.broadcast(edges), [key, "_chunk"], "left_semi")
             .groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_rows")))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_chunk",
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), [key, "_chunk"], "left")
    value: Column = F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))
    return numbered.withColumn(name, value.cast("long")).drop("_chunk", "_local", "_offset")
