"""Benchmark passages in training texts, found by winnowing.

Every run of ``WINDOW`` benchmark words that occurs in a document is found. Each text is
reduced to fingerprints: of the hashes of all 8-word runs, the lowest in each sliding
window of six (Schleimer et al., 2003). Two texts that share 13 words in a row share the
six 8-word runs in them, hence also the lowest, so joining on fingerprints misses
nothing. Around each common fingerprint, the 13-word windows it stands for are compared.

The benchmark is the small side: its windows are sent to all tasks in blocks of bounded
size, and the documents are read once per block without a shuffle of their text.

Items of fewer than 13 words count as one window of all their words. They are found by
their longest word. Null texts and texts without words match nothing.

Everything is column expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 13
BLOCK_ROWS = 200_000  # benchmark windows sent to the tasks at a time (about 10 MB)

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = r"[\x00-/:-`{-\x7F]+"


def _shifted(values: Column, by: int, size: Column) -> Column:
    return F.slice(values, F.lit(by + 1), F.greatest(size, F.lit(0)))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other characters stay (``lower`` alone would change them too)."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower())))


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: runs of digits, letters a-z in either case, and non-ASCII characters."""
    words = F.split(lower_ascii(F.coalesce(text, F.lit(""))), _SEPARATORS, -1)
    return F.array_remove(F.transform(words, lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))


def _joined(df: DataFrame, name: str, left: str, right: str, by: int, lowest: bool = False) -> DataFrame:
    """Combine two arrays of runs, the second taken ``by`` places later: a hash of both, or the lower."""
    size = F.least(F.size(left), F.size(right) - by)
    both = (lambda a, b: F.least(a, b)) if lowest else (lambda a, b: F.xxhash64(a, b))
    return df.withColumn(name, F.zip_with(_shifted(F.col(left), 0, size), _shifted(F.col(right), by, size), both))


def add_fingerprints(df: DataFrame) -> DataFrame:
    """From ``words`` (hashes), add ``windows`` and ``prints``: each 13-word window's hash and fingerprint."""
    df = _joined(df, "_two", "words", "words", 1)
    df = _joined(df, "_four", "_two", "_two", 2)
    df = _joined(df, "_eight", "_four", "_four", 4)
    df = _joined(df, "_twelve", "_eight", "_four", 8)
    df = _joined(df, "windows", "_twelve", "words", 12)
    df = _joined(df, "_low2", "_eight", "_eight", 1, lowest=True)
    df = _joined(df, "_low4", "_low2", "_low2", 2, lowest=True)
    df = _joined(df, "prints", "_low4", "_low4", 2, lowest=True)
    return df.drop("_two", "_four", "_eight", "_twelve", "_low2", "_low4")


def _blocks(rows: DataFrame, key: str) -> list[DataFrame]:
    n = -(-rows.count() // BLOCK_ROWS)
    return [rows.where(F.pmod(F.xxhash64(key), F.lit(n)) == i) if n > 1 else rows for i in range(n)]


def item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of each item: fingerprint, hash and item_id."""
    words = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") >= WINDOW)
    return (add_fingerprints(words).select("item_id", F.inline_outer(F.arrays_zip("prints", "windows")))
            .select(F.col("prints").alias("print"), F.col("windows").alias("window"), "item_id").where("window IS NOT NULL").distinct())


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, key: list[str]) -> DataFrame:
    """Every occurrence of a benchmark window: the ``key`` columns of the document, first and end word, and the window.

    A window stands for all items that hold it, so one that many items share is sent and found once.
    Items shorter than a window have ``item_id`` instead.
    """
    # The outer forms of explode keep Spark from deriving a filter that would compute the fingerprints many times over.
    items = benchmark.select("item_id", "text", word_hashes(F.col("text")).alias("words"))
    windows = item_windows(benchmark).select("print", "window").distinct()
    item_type = benchmark.schema["item_id"].dataType
    hashed = docs.select(*key, word_hashes(F.col("text")).alias("words"))
    printed = add_fingerprints(hashed.where(F.size("words") >= WINDOW)).drop("words")
    # Neighbouring windows often have the same fingerprint: each run of them is looked up once.
    starts = F.filter(F.sequence(F.lit(0), F.size("prints") - 1),
                      lambda i: (i == 0) | (F.get("prints", i) != F.get("prints", i - 1)))
    runs = (printed.withColumn("_starts", starts).select("*", F.posexplode_outer("_starts").alias("_run", "_start"))
            .withColumn("print", F.get("prints", F.col("_start"))))
    last = F.coalesce(F.get("_starts", F.col("_run") + 1), F.size("windows")) - 1
    found = [
        runs.join(F.broadcast(block), "print")
        .select(*key, "window", F.lit(None).cast(item_type).alias("item_id"), F.explode_outer(F.filter(
            F.sequence("_start", last), lambda i: F.get("windows", i) == F.col("window"))).alias("first"))
        .where("first IS NOT NULL").withColumn("end", F.col("first") + WINDOW)
        for block in _blocks(windows, "window")]
    return reduce(DataFrame.unionByName, [*found, *_short_hits(hashed, items, key)],
                  docs.sparkSession.createDataFrame([], hashed.select(*key).schema)
                  .join(items.select("item_id").limit(0), how="cross").selectExpr(*key, "0L AS window", "item_id", "0 AS first", "0 AS end"))


def _short_hits(hashed: DataFrame, items: DataFrame, key: list[str]) -> list[DataFrame]:
    """Occurrences of items that are shorter than a window."""
    spelled = F.array_remove(F.split(lower_ascii(F.col("text")), _SEPARATORS, -1), "")
    longest = F.array_max(F.transform(spelled, lambda w, i: F.struct(F.length(w).alias("length"), i.alias("at"))))["at"]
    short = (items.where(F.size("words").between(1, WINDOW - 1))
             .select("item_id", F.col("words").alias("item_words"), longest.alias("at"))
             .withColumn("word", F.get("item_words", F.col("at"))))
    first, size = F.col("_at") - F.col("at"), F.size("item_words")
    return [
        hashed.select("*", F.posexplode_outer("words").alias("_at", "word")).join(F.broadcast(block), "word")
        .where((first >= 0) & (F.slice("words", F.greatest(first, F.lit(0)) + 1, size) == F.col("item_words")))
        .select(*key, F.lit(None).cast("long").alias("window"), "item_id", first.alias("first"), (first + size).alias("end"))
        for block in _blocks(short, "word")]


def covered_words(spans: Column) -> Column:
    """How many words an array of (first, end) spans covers."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach")),
        lambda sofar, s: F.struct((sofar["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(sofar["reach"], s["first"]))).alias("total"),
                                  F.greatest(sofar["reach"], s["end"]).alias("reach")),
        lambda sofar: sofar["total"])


def measure_overlap(docs: DataFrame, benchmark: DataFrame, min_percent: int = 5) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key, n_words, n_hit, item_ids, and whether it is contaminated.

    Contaminated are texts of whose words at least ``min_percent`` percent, and one at
    least, stand in benchmark windows. Rows are told apart by id and text.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    hits = (benchmark_hits(keyed, benchmark, ["doc_id", "text_key"])
            .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
            .agg(covered_words(F.collect_set(F.struct("first", "end"))).cast("long").alias("n_hit"),
                 F.collect_set("window").alias("windows"), F.collect_set("item_id").alias("short_items")))
    # Which items hold the windows is looked up once per document and window.
    owners = item_windows(benchmark).select("window", F.col("item_id").alias("owner")).distinct()
    hits = (hits.withColumn("window", F.explode_outer("windows")).join(owners, "window", "left").groupBy("_id", "_key")
            .agg(F.first("n_hit").alias("n_hit"), F.array_union(F.first("short_items"), F.collect_set("owner")).alias("item_ids")))
    counted = keyed.select("doc_id", "text_key", F.size(F.array_remove(F.split(
        F.lower(F.coalesce("text", F.lit(""))), _SEPARATORS, -1), "")).cast("long").alias("n_words"))
    joined = counted.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined.select(
        "doc_id", "text_key", "n_words", n_hit.alias("n_hit"), "item_ids",
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated"))


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words stand in benchmark passages, and of which items."""
    overlap = measure_overlap(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                              spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text"))
    items = F.coalesce(F.array_sort(F.col("item_ids").cast("array<string>")), F.array().cast("array<string>"))
    return overlap.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
