"""Intervals and eras.

An era is a maximal run of a person's intervals in which each interval
starts no later than ``gap_days`` after the latest end seen so far. Nested
intervals count by their end; eras of a person are more than ``gap_days``
apart; ends are reported unpadded.

Scale: merging depends only on the latest end of each start day, so every
era computation first aggregates to one row per (person, start day), with
map-side partial aggregation. The per-person window that follows therefore
sees at most one row per calendar day, however many rows (or copies of a
row) a person has.

The boundary form (``interval_boundaries`` -> ``interval_balance`` ->
``next_boundary`` -> ``era_bounds``) computes the same eras through a
running balance of open intervals and a forward as-of lookup; it is kept
for callers that want the boundary rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one (person, date, type) block are generated in pieces of at most
# this many rows, each piece in its own task.
PIECE_ROWS = 1_000_000


def proper_intervals(df: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Intervals with both dates set and end on or after start."""
    return df.where(F.col(start).isNotNull() & F.col(end).isNotNull()
                    & (F.col(end) >= F.col(start)))


def collapse_eras(intervals: DataFrame, gap_days: int = 0, key: str = "person_id",
                  start: str = "start_date", end: str = "end_date",
                  count_as: str | None = None) -> DataFrame:
    """Merge each person's intervals into eras (key, start_date, end_date[, count_as]).

    ``count_as`` names an optional column with the number of input rows in
    each era. Intervals must end on or after their start (see
    ``proper_intervals``).
    """
    per_day = (intervals.groupBy(key, start)
               .agg(F.max(end).alias("_end"), F.count(F.lit(1)).alias("_rows")))
    in_order = Window.partitionBy(key).orderBy(start)
    latest_before = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (latest_before.isNull()
             | (F.col(start) > F.date_add(latest_before, gap_days))).cast("int")
    numbered = (per_day.withColumn("_opens", opens)
                .withColumn("_era", F.sum("_opens").over(
                    in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    aggs = [F.min(start).alias("start_date"), F.max("_end").alias("end_date")]
    if count_as:
        aggs.append(F.sum("_rows").cast("long").alias(count_as))
    return numbered.groupBy(key, "_era").agg(*aggs).drop("_era")


def interval_boundaries(intervals: DataFrame, gap_days: int = 0, key: str = "person_id",
                        start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Two rows per interval: (start, -1) and (end + gap, +1), repeats kept."""
    points = F.array(
        F.struct(F.col(start).alias("event_date"), F.lit(-1).alias("event_type")),
        F.struct(F.date_add(F.col(end), gap_days).alias("event_date"),
                 F.lit(1).alias("event_type")))
    return (intervals.select(key, F.inline(points))
            .select(key, "event_date", F.col("event_type").cast("int")))


def interval_balance(boundaries: DataFrame, key: str = "person_id",
                     spread: bool = True) -> DataFrame:
    """Running sum of event_type per person, starts before ends on a shared date.

    Rows equal in (date, type) form a block: blocks are counted with partial
    aggregation, the running sum runs over blocks (at most two per day per
    person), and each block's rows are then regenerated with consecutive
    balances, split into pieces so a huge block spreads over many tasks.
    Callers that go on per ``key`` and keep few of the rows turn ``spread``
    off: the rows then stay in their key's partition and need no shuffle.
    """
    # A block's change of the balance also tells its type and its number of rows, so it
    # moves alone: ends (positive) sort after starts (negative) as their types do.
    blocks = (boundaries.groupBy(key, "event_date", "event_type")
              .agg(F.sum("event_type").alias("_change")).drop("event_type"))
    in_order = Window.partitionBy(key).orderBy("event_date", "_change")
    blocks = (blocks.withColumn("_after", F.sum("_change").over(
                  in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_before", F.col("_after") - F.col("_change"))
              .withColumn("event_type", F.when(F.col("_change") < 0, -1).otherwise(1))
              .withColumn("_n", F.abs("_change")))
    last_piece = F.floor((F.col("_n") - 1) / F.lit(PIECE_ROWS)).cast("long")
    pieces = blocks.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), last_piece)))
    if spread:
        pieces = pieces.repartition(key, "event_date", "event_type", "_piece")
    first = F.col("_piece") * PIECE_ROWS + 1
    last = F.least(F.col("_n"), (F.col("_piece") + 1) * PIECE_ROWS)
    rows = pieces.withColumn("_i", F.explode(F.sequence(first, last)))
    return rows.select(key, "event_date", "event_type",
                       (F.col("_before") + F.col("event_type") * F.col("_i")).alias("balance"))


def next_boundary(starts: DataFrame, boundaries: DataFrame, key: str = "person_id") -> DataFrame:
    """For each distinct (key, start_date), the earliest boundary date on or after it.

    A forward as-of join written as one ordered pass: starts and boundary
    dates are stacked, starts sort before boundaries on the same date, and
    each start takes the minimum boundary date at or after its position.
    Starts are made distinct per (person, date) first and ``era_boundaries``
    gives each date once, so the per-person window is bounded by the calendar.
    """
    targets = starts.select(key, F.col("start_date").alias("_date")).distinct()
    marks = boundaries.select(key, F.col("event_date").alias("_date"))
    stacked = (targets.withColumn("_kind", F.lit(0))
               .unionByName(marks.withColumn("_kind", F.lit(1))))
    ahead = (Window.partitionBy(key).orderBy("_date", "_kind")
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = stacked.withColumn(
        "padded_end", F.min(F.when(F.col("_kind") == 1, F.col("_date"))).over(ahead))
    return found.where(F.col("_kind") == 0).select(
        key, F.col("_date").alias("start_date"), "padded_end")


def era_bounds(next_ends: DataFrame, gap_days: int = 0, key: str = "person_id") -> DataFrame:
    """One era per (person, padded end): earliest start, end = padded end - gap."""
    return (next_ends.groupBy(key, "padded_end")
            .agg(F.min("start_date").alias("start_date"))
            .select(key, "start_date",
                    F.date_sub(F.col("padded_end"), gap_days).alias("end_date")))


def era_boundaries(balances: DataFrame) -> DataFrame:
    """Dates where the balance returns to zero on an end row: the padded era ends."""
    return balances.where((F.col("event_type") == 1) & (F.col("balance") == 0))
