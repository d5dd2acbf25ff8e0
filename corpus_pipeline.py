"""From raw documents to token ids: keep known languages, one of each group of near copies and clean texts; mix; encode.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import read_corpus, saved, scratch_tables
from civitas.llm.decontaminate import find_benchmark_passages
from civitas.llm.language_id import fit_languages, identify_languages
from civitas.llm.mixing import take_mix
from civitas.llm.near_texts import near_text_groups
from civitas.llm.token_shards import read_documents, write_token_shards
from civitas.session import new_run_path


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages the labelled documents teach."""
    return identify_languages(docs, fit_languages(docs)).where("lang_accepted").select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: of the smallest id, or without id if none has one.

    Rows are told apart by id and text, since ids can be missing or shared.  A row that is repeated stays once.
    """
    key = ["_no_id", "_id", "_text"]
    id_ = F.col("doc_id")
    keyed = docs.withColumns(dict(zip(key, (id_.isNull(), F.coalesce(id_, F.lit(0)), F.xxhash64("text")), strict=True)))
    path = new_run_path(spark, "corpus", "copies")
    with scratch_tables(spark):
        groups = near_text_groups(keyed.select(F.struct(*key).alias("doc_id"), "text")).where("n_shingles > 0")
        rows = groups.groupBy("doc_id").agg(F.max(F.col("component_id") != id_).alias("other"), F.count("*").alias("n"))
        rows.where("other or n > 1").select("doc_id.*", "other").write.parquet(path)
    marked = spark.read.parquet(path)
    repeated = keyed.join(marked.where("not other"), key, "left_semi").dropDuplicates(key)
    return keyed.join(marked, key, "left_anti").unionByName(repeated).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions or answers; the text alone decides, as ids can be missing or shared."""
    digest = F.md5("text")
    found = find_benchmark_passages(docs.select(digest.alias("doc_id"), "text"), read_corpus(spark, data_dir, "benchmark"))
    texts = found.where("contaminated").select(F.col("doc_id").alias("_text")).distinct()
    return docs.withColumn("_text", digest).join(texts, "_text", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return take_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token shards; returns where each document lies in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_documents(write_token_shards(docs, tokenizer))


STAGES = [
    ("language_id", known_languages),
    ("near_copies", one_of_near_copies),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents, each saved before the next one starts."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
