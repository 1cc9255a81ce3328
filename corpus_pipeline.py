"""A corpus from raw documents to training shards, stage by stage.

Each stage takes all documents that the one before kept, and its result is
written as Parquet and read again, so a failed run can be looked into and no
plan grows across stages. All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.decontamination import remove_leaks
from cohortkit.llm.language import UNDETERMINED, identify_languages, train_languages
from cohortkit.llm.mixing import mix_sources
from cohortkit.llm.shards import shard_rows
from cohortkit.llm.shingle_join import near_duplicates
from cohortkit.operators.joins import bounded_broadcast, materialize
from cohortkit.session import run_folder
from cohortkit.sources.tables import read_raw


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a letter; where the language is missing, the model's is filled in.

    Without any known language there is nothing to learn from, and missing ones stay null.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    found = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
    # The model adds columns; those of the documents keep other names until it is done.
    names = [c if c in ("text", "lang") else f"own_{i}" for i, c in enumerate(docs.columns)]
    return (identify_languages(lettered.toDF(*names), train_languages(docs))
            .withColumn("lang", F.coalesce("lang", found)).select(*names).toDF(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id.

    Ids may be missing or shared, so rows are told apart by their place in the
    stored files; ``docs`` must be read from Parquet.
    """
    rows = docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_row"))
    linked = materialize(near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
                         .where("doc_id <> component_id")
                         .select(F.col("doc_id").alias("_row"), F.col("component_id").alias("group")))
    members = linked.unionByName(linked.select(F.col("group").alias("_row"), "group").distinct())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row")
    firsts = (rows.select("_row", order.alias("order")).join(members, "_row")
              .groupBy("group").agg(F.min("order").alias("first")).select("first._row"))
    copies = materialize(members.select("_row").join(firsts, "_row", "left_anti"))
    # Up to some millions of row numbers go to the texts; beyond that the texts are shuffled.
    return rows.join(bounded_broadcast(copies, 8_000_000), "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark text; missing or shared ids make no difference."""
    return remove_leaks(docs, read_raw(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights.

    Repeated rows share the copies drawn for them; rows without a source are a source.
    """
    return mix_sources(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it; an empty table has neither."""
    # The text's hash tells rows apart whose ids are missing or shared, and spreads them over all blocks.
    return shard_rows(docs.withColumn("_text", F.xxhash64("text")), 8, ("doc_id", "_text")).drop("_text")


STAGES = [
    ("language ID", keep_identified),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_weights),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the last one's stored rows."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_raw(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
