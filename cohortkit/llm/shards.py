"""A uniform random shuffle into shards of exact size.

Rows lie in blocks (by a hash of their identity) and go to cells, which are
equal parts of the shards. How many rows each block sends to each cell is
drawn first, from the multivariate hypergeometric distribution: these are the
counts that a uniform shuffle of all rows would give, and they add up to the
exact size of every block and cell. Each block then permutes its rows and
deals them out by its counts, the rows are exchanged, and each cell permutes
what it received. Since the cells' sizes are known in advance, so is every
row's slot in its shard: no second count and no global sort is needed.

Only DataFrame operations touch rows; the driver handles one number per
block and cell, at most ``MOST_PARTS`` squared.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_IN_PART = 50_000
LEAST_PARTS, MOST_PARTS = 64, 512


def _log_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls are good, by inversion from the likeliest count outwards."""
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    down = up = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    p_up = p_down = math.exp(_log_choose(good, up) + _log_choose(bad, draws - up)
                             - _log_choose(good + bad, draws))
    left = rng.random() - p_up
    likeliest = up
    while left > 0 and (up < high or down > low):
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return likeliest


def communication_matrix(rng: random.Random, blocks: Sequence[int],
                         cells: Sequence[int]) -> list[list[int]]:
    """Rows that each block sends to each cell, as a uniform shuffle would; sums are exact."""
    free, matrix = list(cells), []
    for rows in blocks:
        others, counts = sum(free), []
        for i, room in enumerate(free):
            others -= room
            taken = hypergeometric(rng, room, others, rows) if rows else 0
            counts.append(taken)
            free[i] -= taken
            rows -= taken
        matrix.append(counts)
    return matrix


def _even(total: int, parts: int) -> list[int]:
    return [total // parts + (i < total % parts) for i in range(parts)]


def shard_rows(df: DataFrame, shards: int, identity: Sequence[str] = ("doc_id",),
               seed: int = 11) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most. Every assignment of rows to slots
    is equally likely over the seeds; one seed always gives the same one, as
    long as ``identity`` tells rows apart. Rows that agree in it, nulls
    included, are dealt out like all others but may swap places between runs.
    An empty table stays empty. Columns named shard or slot are replaced.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    wide = F.xxhash64(F.lit(seed), *identity)
    counts = {r.fine: r["count"] for r in df.groupBy(
        F.pmod(wide, F.lit(MOST_PARTS)).alias("fine")).count().collect()}
    total = sum(counts.values())
    n = 1 << (min(MOST_PARTS, max(LEAST_PARTS, total // ROWS_IN_PART)).bit_length() - 1)  # a power of two, so fine blocks merge evenly
    blocks = [sum(counts.get(i, 0) for i in range(b, MOST_PARTS, n)) for b in range(n)]
    cells, rows = [], []
    for shard, size in enumerate(_even(total, shards)):
        at = 0
        for room in _even(size, max(1, n // shards)):
            cells.append((shard, at, room))
            at += room
    matrix = communication_matrix(random.Random(seed), blocks, [c[2] for c in cells])
    for block, sent in enumerate(matrix):
        at = 0
        for cell, count in enumerate(sent):
            if count:
                rows.append((block, at, at + count, cell, cells[cell][0], cells[cell][1]))
                at += count
    plan = spark.createDataFrame(
        rows, "_block int, _from long, _to long, _cell int, shard int, _start long")

    def permuted(by: str, turn: int):
        order = F.xxhash64(F.lit(seed + turn), *identity)
        return F.row_number().over(Window.partitionBy(by).orderBy(order, *identity)) - 1

    dealt = (df.withColumn("_block", F.pmod(wide, F.lit(n)).cast("int"))
             .withColumn("_rank", permuted("_block", 1)))
    sent = dealt.join(F.broadcast(plan.withColumnRenamed("_block", "_owner")),
                      F.expr("_block = _owner and _rank >= _from and _rank < _to"))
    return (sent.withColumn("slot", (F.col("_start") + permuted("_cell", 2)).cast("long"))
            .select(*df.columns, "shard", "slot"))
