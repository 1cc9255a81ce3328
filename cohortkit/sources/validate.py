"""Input validation with a quarantine.

Each table is read once. Every row gets its declared columns cast with
``try_cast``; a row is rejected when a non-nullable declared column is NULL
or a stored value does not fit its declared type. Nothing else is checked:
repeated rows, reversed periods and unmatched keys are accepted.

Accepted rows are written as a typed table of the declared columns, rejected
ones (with their stored values as JSON and the reason) to a quarantine folder
beside it. Neither write moves rows between tasks.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.sources.schemas import DECLARED, INPUT_TABLES
from cohortkit.sources.tables import read_raw

ACCEPTED = "accepted"
REJECTED = "rejected"


def classify_rows(raw: DataFrame, declared: T.StructType) -> DataFrame:
    """Typed declared columns plus ``_reject_reason``, ``_raw`` and ``_status``."""
    by_lower = {c.lower(): c for c in raw.columns}
    typed, reasons, stored = [], [], []
    for field in declared.fields:
        name = by_lower.get(field.name.lower())
        if name is None:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
            if not field.nullable:
                reasons.append(F.lit(f"missing {field.name}"))
            continue
        source = F.col(f"`{name}`")
        cast = source.try_cast(field.dataType)
        typed.append(cast.alias(field.name))
        stored.append(source.alias(field.name))
        if not field.nullable:
            reasons.append(F.when(source.isNull(), F.lit(f"null {field.name}")))
        reasons.append(F.when(source.isNotNull() & cast.isNull(),
                              F.lit(f"type {field.name}")))
    reason = F.concat_ws("; ", *reasons) if reasons else F.lit("")
    rejected = reason != F.lit("")
    return raw.select(
        *typed,
        F.when(rejected, reason).alias("_reject_reason"),
        F.when(rejected, F.to_json(F.struct(*stored))).alias("_raw"),
        F.when(rejected, F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)).alias("_status"),
    )


def write_classified(classified: DataFrame, folder: str) -> None:
    """Write ``<folder>/_status=accepted`` and ``<folder>/_status=rejected``.

    Neither may exist yet; an earlier run's output is never replaced.
    """
    for status, extra in ((ACCEPTED, ("_reject_reason", "_raw")), (REJECTED, ())):
        (classified.where(F.col("_status") == status).drop("_status", *extra)
         .write.mode("errorifexists").parquet(f"{folder}/_status={status}"))


def accepted_rows(spark: SparkSession, folder: str, declared: T.StructType) -> DataFrame:
    return spark.read.schema(declared).parquet(f"{folder}/_status={ACCEPTED}")


def _status_counts(spark: SparkSession, folder: str, name: str,
                   declared: T.StructType) -> DataFrame:
    schema = T.StructType(declared.fields + [
        T.StructField("_reject_reason", T.StringType()),
        T.StructField("_raw", T.StringType()),
        T.StructField("_status", T.StringType()),
    ])
    written = spark.read.schema(schema).option("basePath", folder).parquet(folder)
    return written.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col("_status") == ACCEPTED, 1)).alias("rows_accepted"),
        F.count(F.when(F.col("_status") == REJECTED, 1)).alias("rows_rejected"),
    )


def validate_inputs(spark: SparkSession, source_folder: str, output_folder: str,
                    tables: tuple[str, ...] = INPUT_TABLES, parallel_jobs: int = 4) -> DataFrame:
    """Validate each input table, write accepted and quarantined rows, report counts.

    The tables are independent, so their write jobs are submitted
    concurrently (``parallel_jobs`` at a time) and share the cluster.
    Returns one row per table: table_name, rows_read, rows_accepted,
    rows_rejected (read = accepted + rejected).
    """
    folders = {name: f"{output_folder.rstrip('/')}/{name}" for name in tables}

    def write(name: str) -> None:
        raw = read_raw(spark, source_folder, name)
        write_classified(classify_rows(raw, DECLARED[name]), folders[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        list(pool.map(write, tables))
    reports = [_status_counts(spark, folders[name], name, DECLARED[name]) for name in tables]
    return reduce(DataFrame.unionByName, reports)
