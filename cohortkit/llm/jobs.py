"""The corpus operators applied to the tables of a data folder.

Every job takes (spark, data_dir) and reads its whole tables. Where a model
is learned, the rows held out for measuring it are chosen by a checksum of
the document's id, so they are the same in every run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.decontamination import find_leaks
from cohortkit.llm.embedding_links import link_embeddings
from cohortkit.llm.id_files import read_ids, write_ids
from cohortkit.llm.language import identify_languages, train_languages
from cohortkit.llm.mixing import draw_copies
from cohortkit.llm.perplexity import judge_quality
from cohortkit.llm.shards import shard_rows
from cohortkit.llm.shingle_join import near_duplicates
from cohortkit.llm.toxicity import score_toxicity, train_toxicity
from cohortkit.llm.url_rules import judge_urls
from cohortkit.session import run_folder
from cohortkit.sources.tables import read_raw

#: Hosts with their subdomains and beginnings of paths that are allowed or blocked.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id written as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from the labelled documents outside fold 0 of 5."""
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_raw(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by one at most."""
    docs = read_raw(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    return shard_rows(docs, 8, ("doc_id", "text_crc32")).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                                      "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of shingles and its group of near-duplicates."""
    return near_duplicates(read_raw(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's perplexity under the text labelled good, and whether it is kept."""
    return judge_quality(read_raw(spark, data_dir, "documents"),
                         read_raw(spark, data_dir, "labels").where("quality = 1"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the documents outside fold 2 of 4."""
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = train_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_runs")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 1, 2, 3 takes."""
    return draw_copies(read_raw(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark text, also with other numbers, names or units."""
    return find_leaks(read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host, path, deciding rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_raw(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links and group among vectors of its label with a cosine of 0.98 or more."""
    return link_embeddings(read_raw(spark, data_dir, "embeddings"))


def document_token_ids(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's token ids lie in the compact files written for it, and their checksum.

    ``tokenizers`` is the folder of the vocabulary files; by default the
    environment variable TOKENIZER_DIR names it.
    """
    path = run_folder(spark, "token_ids")
    write_ids(read_raw(spark, data_dir, "documents"),
              os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_ids(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
