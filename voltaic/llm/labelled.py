"""Labelled documents for training text classifiers, and which ones are held out."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAINING_DOCUMENTS = 10_000  # the most labelled texts that a model is fitted on
TRAINING_BYTES = 25_000_000  # and the most text they may hold together
LONGEST_TEXT = 200_000  # bytes; longer texts are not trained on


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is kept for testing and never shown to training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, documents: int = TRAINING_DOCUMENTS,
                    text_bytes: int = TRAINING_BYTES, longest: int = LONGEST_TEXT) -> pa.Table:
    """Columns ``text`` and ``label`` of labelled documents that aren't held out.

    Texts of more than ``longest`` bytes are passed over. Of the others the first ``documents`` by key
    hash are taken, or fewer where they hold more than ``text_bytes`` of text: the same on every run.
    They are chosen by id and size alone; only texts that were chosen leave their task. Rows without a
    label are left out. Of documents with the same id, the shortest one stands for all.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    sizes = docs.select("doc_id", size.alias("size")).groupBy("doc_id").agg(F.min("size").alias("size")).where(F.col("size") <= longest)
    order = F.xxhash64("doc_id", F.lit("sample"))
    first = sizes.join(known, "doc_id").withColumn("_order", order).orderBy("_order", "doc_id").limit(documents)
    before = F.sum("size").over(Window.orderBy("_order", "doc_id")) - F.col("size")  # over ``documents`` rows at most
    chosen = first.withColumn("_before", before).where(F.col("_before") < text_bytes).drop("_before")
    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
             .where(F.octet_length("text") == F.col("size")).groupBy("doc_id", "label", "_order").agg(F.min("text").alias("text")))
    return texts.orderBy("_order", "doc_id").select("text", "label").toArrow()
