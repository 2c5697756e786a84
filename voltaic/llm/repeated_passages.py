"""Remove passages that an earlier document already holds.

A window is 13 consecutive words. A word goes if it lies in a window whose words also
stand, in this order, in a document with a smaller id. Windows are judged on the texts as
they came in, so the result doesn't depend on the order of the work.

Equal texts are compared once; of a later copy no window is left. Each window has a
fingerprint, the lowest hash of the 8-word runs in it; neighbouring windows mostly share
theirs. Only fingerprints that occur in two or more different texts can belong to a
repeated window, so only their windows are compared.

Words are separated by blanks, tabs and line breaks. Null and empty texts have no words.
Documents without an id count as the last ones. Ids that are text are ordered as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.near_duplicates import stored
from voltaic.llm.text_arrays import Spans, TextBatch, covered, n_gram_hashes, slices, within_one_text
from voltaic.session import new_run_dir

WINDOW = 13
RUN = 8  # words in the runs whose lowest hash is a window's fingerprint


def _fingerprints(hashes: np.ndarray, words: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows' first words, their fingerprints, and which of them differ from the window before."""
    at = np.flatnonzero(within_one_text(words.owner, WINDOW))
    if not len(at):
        return at, np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=bool)
    runs = n_gram_hashes(hashes, RUN)
    prints = np.minimum.reduce([runs[i:i + len(hashes) - WINDOW + 1] for i in range(WINDOW - RUN + 1)])[at]
    owner = words.owner[at]
    return at, prints, np.concatenate(([True], (np.diff(owner) > 0) | (prints[1:] != prints[:-1])))


def _list_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of windows with the same fingerprint: its value, and the place of the first window."""
    for batch in slices(batches):
        texts = TextBatch(batch.column("text"))
        words = texts.words()
        at, prints, new = _fingerprints(texts.hashes(words), words)
        owner = words.owner[at[new]]
        place = at[new] - words.first_of(len(texts))[owner]
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key").take(pa.array(owner)), pa.array(prints[new].view(np.int64)), pa.array(place.astype(np.int32))],
            ["text_key", "print", "place"])


def _marked(places: pa.Array, first: np.ndarray) -> np.ndarray:
    """Which words stand at the listed places of their texts."""
    owner = np.repeat(np.arange(len(places)), np.asarray(pa.compute.fill_null(pa.compute.list_value_length(places), 0)))
    marked = np.zeros(first[-1], dtype=bool)
    marked[np.asarray(places.flatten(), dtype=np.int64) + first[owner]] = True
    return marked


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of all windows in the runs that begin at ``places``."""
    for batch in slices(batches):
        texts = TextBatch(batch.column("text"))
        words = texts.words()
        hashes, first = texts.hashes(words), words.first_of(len(texts))
        at, _, new = _fingerprints(hashes, words)
        if not len(at):
            continue
        wanted = at[_marked(batch.column("places"), first)[at[new]][np.cumsum(new) - 1]]
        owner = words.owner[wanted]
        rows = pa.array(owner)
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key").take(rows), batch.column("first_id").take(rows),
             pa.array((wanted - first[owner]).astype(np.int32)), pa.array(n_gram_hashes(hashes, WINDOW)[wanted].view(np.int64))],
            ["text_key", "first_id", "place", "window"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of each text, and join those outside the windows that begin at ``places``."""
    for batch in slices(batches):
        texts = TextBatch(batch.column("text"))
        words = texts.words()
        first = words.first_of(len(texts))
        gone = covered(_marked(batch.column("places"), first), WINDOW, len(words))
        later_copy = np.asarray(batch.column("first_id").is_null()) & (np.diff(first) >= WINDOW)
        gone |= later_copy[words.owner]
        data, kept = texts.bytes.tobytes(), []
        for start, end in zip(first[:-1], first[1:], strict=True):
            at = np.flatnonzero(~gone[start:end]) + start
            kept.append(b" ".join([data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(first), pa.int64()),
             pa.array(np.bincount(words.owner[gone], minlength=len(texts)), pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"])


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and kept_text."""
    folder = new_run_dir(docs.sparkSession, "repeated-passages")
    text_ids = docs.schema["doc_id"].dataType.simpleString() == "string"
    id_type, last = ("string", "\U0010FFFF") if text_ids else ("long", 2**63 - 1)
    order = F.coalesce(F.col("doc_id").cast(id_type), F.lit(last))
    texts = docs.select("doc_id", order.alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    firsts = stored(texts.groupBy("text_key").agg(F.min("id").alias("first_id")), f"{folder}/firsts")
    runs = texts.select("text_key", "text").mapInArrow(_list_fingerprints, "text_key long, print long, place int")
    # Both lists are written first: Spark splits a frequent key only in joins of tables that come fresh from a shuffle.
    repeated = stored(runs.groupBy("print").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
                      .where("low < high").select("print"), f"{folder}/prints")
    suspects = stored(runs.join(repeated, "print", "left_semi").groupBy("text_key").agg(F.collect_set("place").alias("places"))
                      .join(firsts, "text_key"), f"{folder}/suspects")
    # Joined by id as well, the copies of a text spread over all tasks, and only the first of them finds its places.
    windows = stored(texts.join(suspects.withColumnRenamed("first_id", "id"), ["text_key", "id"])
                     .select("text_key", F.col("id").alias("first_id"), "text", "places")
                     .mapInArrow(_list_windows, f"text_key long, first_id {id_type}, place int, window long"), f"{folder}/windows")
    earliest = stored(windows.groupBy("window").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high"))
                      .where("low < high").select("window", "low"), f"{folder}/earliest")
    hits = (windows.join(earliest, "window").where("first_id > low")
            .groupBy("text_key").agg(F.collect_set("place").alias("places")))
    known = firsts.join(hits, "text_key", "left").select("text_key", F.col("first_id").alias("id"), "first_id", "places")
    return texts.join(known, ["text_key", "id"], "left").select("doc_id", "text", "first_id", "places").mapInArrow(
        _cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many of them stand in earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return cut_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
