"""Keeping the mention cohort current as note text arrives.

Note text is an append-only stream of Parquet files. Each micro-batch keeps
the rows that name a study drug (the test runs on the text as it is read,
so only matching keys go further), finds their record numbers, drops numbers
already seen, and joins the rest to the cohort's people (stream-static joins
with tables stored before the stream starts). People already reported are
dropped too. The state of both steps (streaming ``dropDuplicates``) holds one
key per mentioned number or person. The file sink commits each batch exactly once
through its metadata log, and the checkpoint stores offsets and state, so
a stopped stream resumes where it left off, losing and repeating nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.functions.columns import contains_any
from cohortkit.operators.joins import bounded_broadcast, materialize
from cohortkit.sources.schemas import NOTE_TEXT_SCHEMA
from cohortkit.sources.tables import Tables
from cohortkit.spec import STUDY, StudyDefinition


def read_text_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Note text files arriving in ``folder`` as a stream of (deid_note_key, note_text)."""
    reader = spark.readStream.schema(NOTE_TEXT_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def cohort_records(cohort: DataFrame, person: DataFrame) -> DataFrame:
    """Distinct (person_source_value, person_id) of the cohort's people, stored once."""
    people = person.select("person_source_value", "person_id").where("person_source_value is not null")
    return materialize(people.join(cohort.select("person_id"), "person_id", "left_semi")
                       .select("person_source_value", "person_id").distinct())


def mention_stream(text_stream: DataFrame, cohort: DataFrame, person: DataFrame,
                   metadata: DataFrame, keywords) -> DataFrame:
    """Distinct person_id of cohort people whose streamed notes name a keyword.

    A note leads to its record number, and each number leads to its people only
    once. The many notes and people of a shared number are so never paired.
    The notes filed under the cohort's numbers and the cohort's people are
    stored before the stream starts, and broadcast when within the bound.
    """
    matched = (text_stream.where(contains_any(F.col("note_text"), keywords))
               .select("deid_note_key"))
    people = cohort_records(cohort, person)
    notes = materialize(metadata.select("deid_note_key", F.col("patientepicid").alias("person_source_value"))
                        .join(people, "person_source_value", "left_semi").distinct())
    records = (matched.join(bounded_broadcast(notes), "deid_note_key")
               .select("person_source_value").dropDuplicates(["person_source_value"]))
    return (records.join(bounded_broadcast(people), "person_source_value")
            .select("person_id").dropDuplicates(["person_id"]))


def start_mention_stream(mentions: DataFrame, sink_folder: str, checkpoint_folder: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append new mentions to a Parquet table, exactly once per batch."""
    writer = (mentions.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_folder)
              .option("path", sink_folder))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def text_stream_source(spark: SparkSession, data_folder: str,
                       table: str = "note_text") -> tuple[str, str | None]:
    """Where to stream a table of a data folder from: (folder, file-name filter).

    A table stored as a folder of part files streams from that folder; a
    table stored as one file streams from the data folder, filtered to that
    file's name.
    """
    path = f"{data_folder.rstrip('/')}/{table}.parquet"
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet"):
        return data_folder, f"{table}.parquet"
    return path, None


def run_mention_stream(spark: SparkSession, data_folder: str, cohort: DataFrame,
                       tables: Tables, work_folder: str,
                       study: StudyDefinition = STUDY) -> DataFrame:
    """Stream all note text available in ``data_folder`` and return the mention table."""
    folder, file_pattern = text_stream_source(spark, data_folder)
    stream = read_text_stream(spark, folder, file_pattern)
    mentions = mention_stream(stream, cohort, tables.person, tables.note_metadata,
                              study.keywords)
    sink = f"{work_folder}/mentions"
    query = start_mention_stream(mentions, sink, f"{work_folder}/checkpoint")
    query.awaitTermination()
    return read_mentions(spark, sink)


def read_mentions(spark: SparkSession, sink_folder: str) -> DataFrame:
    """The committed rows of a mention sink."""
    return spark.read.schema("person_id bigint").parquet(sink_folder)
