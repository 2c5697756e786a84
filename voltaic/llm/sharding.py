"""Stable shards for a corpus by jump consistent hashing.

The shard of a row depends only on its key and the number of shards; there is no
table of shards to keep. When one shard is appended, a row either stays where it is
or moves into the new shard, and only about one row in ``n + 1`` moves.

Rows with equal keys share a shard. A null key is a key like any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOT_GROUPS = 4096  # per shard; bounds the table of group sizes that is sent to every task


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard of each 64-bit key: jumps ahead at random until past the last shard (Lamping and Veach, 2014)."""
    keys = keys.astype(np.uint64)
    shard = np.zeros(len(keys), dtype=np.int64)
    jump = np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        fraction = float(1 << 31) / ((keys[moving] >> np.uint64(33)).astype(np.float64) + 1)
        jump[moving] = ((shard[moving] + 1) * fraction).astype(np.int64)
        moving = moving[jump[moving] < n_shards]
    return shard


def shard_of(key: Column, n_shards: int) -> Column:
    """The shard (0 to ``n_shards`` - 1) of a key of any type."""
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")

    @F.pandas_udf("int")
    def shard(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(dtype=np.int64), n_shards))

    return shard(F.xxhash64(key))


def number_slots(df: DataFrame, key: Column) -> DataFrame:
    """Add ``slot``, numbering the rows of each ``shard`` from 0 without gaps.

    Rows are dealt by key hash into a fixed number of groups per shard. The groups are
    numbered in parallel, each beginning where the groups before it end, so no task
    ever holds a whole shard.
    """
    grouped = df.withColumn("_hash", F.xxhash64(key, F.lit("slot"))).withColumn("_group", F.pmod("_hash", F.lit(SLOT_GROUPS)))
    sizes = grouped.groupBy("shard", "_group").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("shard", "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("shard", "_group").orderBy("_hash")
    return (grouped.join(F.broadcast(first), ["shard", "_group"])
            .withColumn("slot", F.col("_first") + F.row_number().over(within) - 1)
            .drop("_hash", "_group", "_first"))


def write_shards(df: DataFrame, key: Column, n_shards: int, path: str) -> None:
    """Write the rows to one new folder per shard (``shard=0``, ``shard=1`` ...)."""
    (df.withColumn("shard", shard_of(key, n_shards)).hint("rebalance", "shard")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, folder: str, n_shards: int = 16) -> DataFrame:
    """Per document: size, text checksum, shard, place in the shard, and shard if one more were appended."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    sharded = docs.withColumns({
        "law": F.lit("key"), "shard": shard_of(F.col("doc_id"), n_shards), "grown_shard": shard_of(F.col("doc_id"), n_shards + 1)})
    return number_slots(sharded, F.col("doc_id")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
