"""Current versions of re-delivered note metadata.

Notes can be delivered again with a corrected type or date. The current
version of a note is its delivery with the latest ``loaded_at``; exact
repeats count once, and ties on ``loaded_at`` go to the first row by
(patientepicid, deid_service_date, note_type), NULLs first.

Choosing the winner is a single ``min`` over an ordering struct per key,
an aggregate with map-side partial aggregation, so a key delivered
millions of times never gathers its rows in one task. Because the choice
is a commutative, idempotent merge, an upsert gives the same table whatever
order the batches arrive in, and an older delivery never replaces a newer
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.sinks import current_version, read_table, save_table

VERSION_COLUMNS = ("deid_note_key", "patientepicid", "deid_service_date", "note_type",
                   "loaded_at")


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """One row per deid_note_key: its current delivery."""
    rank = F.struct(
        (-F.unix_micros(F.col("loaded_at"))).alias("newest_first"),
        F.col("patientepicid").isNotNull().alias("p_set"),
        F.col("patientepicid").alias("p"),
        F.col("deid_service_date").isNotNull().alias("d_set"),
        F.col("deid_service_date").alias("d"),
        F.col("note_type").isNotNull().alias("t_set"),
        F.col("note_type").alias("t"),
    )
    best = (deliveries
            .groupBy("deid_note_key")
            .agg(F.min(F.struct(rank.alias("rank"),
                                F.struct(*[F.col(c) for c in VERSION_COLUMNS[1:]]).alias("row")))
                 .alias("best")))
    return best.select("deid_note_key", *[F.col(f"best.row.{c}").alias(c)
                                          for c in VERSION_COLUMNS[1:]])


def upsert_current_versions(spark: SparkSession, location: str,
                            deliveries: DataFrame) -> DataFrame:
    """Merge a batch of deliveries into the current-version table at ``location``.

    Writes a new version of the table and returns it.
    """
    batch = deliveries.select(*VERSION_COLUMNS)
    if current_version(spark, location) is not None:
        batch = read_table(spark, location).select(*VERSION_COLUMNS).unionByName(batch)
    return save_table(latest_versions(batch), location)
