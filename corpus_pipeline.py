"""Clean a text corpus for training: filter, deduplicate, decontaminate, mask, tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as
Parquet below the session's shared folder and read again as the next stage's ``docs``.
All stages but the last return the columns of ``documents``. An interrupted run loses
at most the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.benchmark_overlap import measure_overlap
from voltaic.llm.bpe import bpe_ids, default_vocabulary
from voltaic.llm.near_duplicates import keep_one_of_each
from voltaic.llm.personal_data import masked
from voltaic.llm.quality_rules import apply_rules
from voltaic.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return apply_rules(docs).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text")
    bad = measure_overlap(docs, benchmark).where("contaminated").select("doc_id", "text_key")
    same = docs["doc_id"].eqNullSafe(bad["doc_id"]) & (F.xxhash64(docs["text"]) == bad["text_key"])
    return docs.join(bad, same, "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    changed = docs.withColumn("text", masked(F.col("text")))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return docs.withColumn("token_ids", bpe_ids("text", default_vocabulary()))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_texts),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is read from the last stage's files."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
