"""Bounded samples of labelled texts for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int,
                    seed: int = 3) -> tuple[DataFrame, dict]:
    """Texts of about ``rows`` documents per label at most, and the share taken of each label.

    ``labels`` has doc_id and label; null labels and ids are left out, and a
    document with several labels gets the largest. The choice depends on the
    ids alone. Only the sampled ids are broadcast, at most twice ``rows`` per
    label whatever the size of the tables. Returns (doc_id, label, text).
    """
    labels = (labels.where("doc_id is not null and label is not null")
              .groupBy("doc_id").agg(F.max("label").alias("label")))
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    if not counts:
        return docs.sparkSession.createDataFrame([], "doc_id long, label string, text string"), {}
    shares = {label: min(1.0, rows / n) for label, n in counts.items()}
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    chosen = labels.where(place < share[F.col("label")]).limit(2 * rows * len(counts))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "label", "text"), shares
