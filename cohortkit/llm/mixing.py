"""Mixing sources to target weights by systematic sampling.

A source's target is its share of all words, by weight, but at most a
multiple of what it has; what is cut off there is shared out again. Target
over size is the number of copies expected of each of the source's documents.
Laying those numbers end to end, with one random offset, a document is taken
once for every whole number crossed within its stretch. So its copies are the
expected number rounded down or up, and the source's total is right to one
copy. Documents lie in random order. Since a few very long ones can move a
source's words, several offsets are drawn and the one that comes nearest the
target is used.

Positions within a source are numbered over range chunks, so a source with a
third of all rows is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import materialize
from cohortkit.operators.ordering import number_within

#: A word is a run of characters other than space and 0x09 to 0x0D.
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """Settings: the most copies of a source or document, and the random draws."""

    most: int = 3
    # Offsets drawn per source; the one whose words come nearest the target is used.
    offsets: int = 64
    seed: int = 5


def word_count(text: str | Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for sources by code point, null last."""
    ordered = sources.select("source", F.lit(0).alias("_all"),
                             F.col("source").isNull().alias("_missing"))
    return (number_within(ordered, "_all", ["_missing", "source"], "place")
            .select("source", ((F.col("place") - 1) % cycle + 1).alias("weight")))


def share_out(sources: DataFrame, most: int) -> DataFrame:
    """Adds ``target``: all words shared by weight, none above ``most`` times its own size.

    Raises the level that every source gets per unit of weight until the
    capped sources and the rest use up all words. Each step is one small
    aggregate; a source once capped stays so.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap, level, before = F.col("source_size") * most, 0.0, -1.0
    while level > before:
        before = level
        full = cap <= F.col("weight") * before
        used, weights = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if weights:
            level = max(before, (total - (used or 0)) / float(weights))
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(level)))


def draw_copies(docs: DataFrame, weights: DataFrame | None = None, mix: Mix = Mix()) -> DataFrame:
    """(doc_id, text_hash, size, source_size, target, copies) for each row of ``docs``.

    Takes doc_id, text and source. ``weights`` (source, weight) defaults to
    the cyclic weights; documents of a source without a weight stay once each and
    take no part in the sharing. A null source is a source of its own; a null or empty
    text has size 0 and adds nothing whatever its copies. Equal inputs give
    equal draws.
    """
    rows = materialize(docs.select("doc_id", "source", word_count("text").alias("size"),
                                   F.xxhash64("text").alias("text_hash")))
    sources = materialize(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    weights = cyclic_weights(sources) if weights is None else weights.select("source", "weight")
    named = weights.withColumnRenamed("source", "_source")
    weighted = materialize(
        sources.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"))
    targets = share_out(weighted.where("weight is not null"), mix.most).unionByName(
        weighted.where("weight is null").withColumn("target", F.col("source_size").cast("double")))
    # A number instead of the name: equal for null sources, too.
    targets = materialize(targets.withColumns({
        "_number": F.xxhash64(F.lit(mix.seed), F.col("source").isNull(), "source"),
        "_rate": F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0.0)}).withColumnRenamed("source", "_source"))
    rows = rows.join(targets.drop("weight"), F.col("source").eqNullSafe(F.col("_source")))
    rows = rows.drop("source", "_source").withColumn(
        "_tie", F.xxhash64(F.lit(mix.seed), "doc_id", "text_hash"))
    placed = number_within(rows, "_number", ["_tie"], "_place")

    whole, part = F.floor("_rate"), F.col("_rate") - F.floor("_rate")

    def copies(turn: Column) -> Column:
        offset = F.pmod(F.xxhash64(F.col("_number"), turn), F.lit(1 << 30)) / float(1 << 30)
        crossed = F.floor(part * F.col("_place") + offset) - F.floor(part * (F.col("_place") - 1) + offset)
        return (whole + crossed).cast("long")

    # A row for each offset instead of a column keeps the plan, and so the driver's memory, small.
    sums = (placed.withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(mix.offsets - 1))))
            .groupBy("_number", "_turn").agg(F.abs(F.sum(copies(F.col("_turn")) * F.col("size"))
                                                   - F.first("target")).alias("_off")))
    best = sums.groupBy("_number").agg(F.min(F.struct("_off", "_turn"))["_turn"].alias("_turn"))
    return placed.join(best, "_number").select(
        "doc_id", "text_hash", "size", "source_size", "target", copies(F.col("_turn")).alias("copies"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, mix: Mix = Mix()) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it (0 to ``most`` times).

    Rows that share id and text together get the copies drawn for them, as evenly as
    whole numbers allow. See ``draw_copies`` for missing values and weights.
    """
    drawn = (draw_copies(docs, weights, mix).groupBy("doc_id", "text_hash")
             .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows")).where("copies > 0"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.xxhash64("row.text").eqNullSafe(F.col("text_hash"))
    taken = whole.join(drawn, same).withColumns({
        "each": F.expr("copies div rows"), "more": F.expr("copies % rows")})
    # Only where copies don't divide evenly must equal rows be told apart.
    uneven = number_within(
        taken.where("more > 0").withColumns({"group": F.xxhash64("doc_id", "text_hash"),
                                             "at": F.monotonically_increasing_id()}), "group", ["at"], "place")
    times = taken.where("more = 0").select("row", "each").unionByName(
        uneven.select("row", (F.col("each") + (F.col("place") <= F.col("more")).cast("long")).alias("each")))
    return times.where("each > 0").select("row", F.explode(F.expr("sequence(1L, each)"))).select("row.*")
