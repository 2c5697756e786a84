"""Near-duplicate texts: a similarity join on word shingles with a MinHash LSH forest.

Two texts are linked if the Jaccard similarity of their sets of five-word shingles is at
least 0.8. Words are runs of letters and digits, whatever their case; a text of fewer
than five words is one shingle.

1. Texts with equal shingle sets are one *text class*; everything below sees it once.
2. Each class has a MinHash signature in a forest of prefix tries. Pairs at the threshold
   share a short prefix in one of a few tries, or a long one in one of many, with the same
   recall. A class uses short prefixes, unless it shares them with a crowd of others that
   longer ones tell apart, as texts from one template do. A pair of classes counts by its
   long prefixes only if both use them, so each pair keeps the full recall.
3. Classes that share such a prefix are compared exactly, in blocks of bounded size. A
   block reports the number of links of each class and one link towards its group, so a
   group of thousands of near copies never becomes a table of all its pairs.
4. Groups are the connected components of these links.

Nulls count as empty texts. Texts without words are linked only to equal texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.text_arrays import LETTERS, TextBatch, mix, n_gram_hashes, slices
from voltaic.session import new_run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.998  # of pairs at exactly that similarity; higher for closer ones
SHORT, LONG = 4, 7  # lengths of the prefixes
CROWD = 500  # texts met by short prefixes, above which long ones are tried
BLOCK_WEIGHT = 300_000  # shingles, plus 200 for each text, that one side of a comparison holds


def tries_needed(depth: int, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Tries in which pairs of this similarity share a prefix of this length with the wanted probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


SHORT_TRIES, LONG_TRIES = tries_needed(SHORT), tries_needed(LONG)
_FACTORS = np.random.default_rng(5).integers(1, 2**63, (LONG_TRIES, LONG), dtype=np.uint64) | np.uint64(1)


def text_key(docs: DataFrame) -> Column:
    return F.xxhash64(F.coalesce(docs["text"], F.lit("")))


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    texts = TextBatch(column)
    words = texts.spans(LETTERS[texts.bytes])
    hashes, first = texts.hashes(words, lower_case=True), words.first_of(len(texts))
    sets = []
    for start, end in zip(first[:-1], first[1:], strict=True):
        own = hashes[start:end]
        sets.append(np.unique(n_gram_hashes(own, min(SHINGLE_WORDS, len(own)))) if len(own) else own)
    return sets


def _set_keys(sets: list[np.ndarray], text_keys: np.ndarray) -> np.ndarray:
    """One number per shingle set; texts without words keep the key of their text."""
    return np.array([mix(mix(s).sum(keepdims=True) + np.uint64(len(s)))[0] if len(s) else np.uint64(key)
                     for s, key in zip(sets, text_keys.view(np.uint64), strict=True)], dtype=np.uint64).view(np.int64)


def _prefixes(sets: list[np.ndarray]) -> np.ndarray:
    """Per set, hashes of its short prefixes, then of its long ones (a row of zeros for an empty set)."""
    sizes = np.array([len(s) for s in sets])
    result = np.zeros((len(sets), SHORT_TRIES + LONG_TRIES), dtype=np.int32)
    filled = np.flatnonzero(sizes)
    if len(filled):
        data = np.concatenate(sets)
        first = (np.cumsum(sizes) - sizes)[filled]
        for trie in range(LONG_TRIES):
            total = np.zeros(len(filled), dtype=np.uint64)
            for depth, factor in enumerate(_FACTORS[trie], start=1):
                total = mix(total + np.minimum.reduceat(data * factor, first))
                if depth == LONG or depth == SHORT and trie < SHORT_TRIES:
                    column = trie if depth == SHORT else SHORT_TRIES + trie
                    result[filled, column] = (total >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return result


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"))
        keys = _set_keys(sets, np.asarray(batch.column("text_key")))
        prefixes = _prefixes(sets)
        ends = np.arange(len(sets) + 1) * prefixes.shape[1]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(keys), pa.array([len(s) for s in sets], pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(prefixes.ravel()))],
            ["doc_id", "text_key", "set_key", "n_shingles", "prefixes"])


def _add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"))
        ends = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
        flat = np.concatenate(sets).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("set_key"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
            ["set_key", "shingles"])


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other."""
    sizes = [len(s) for s in sets]
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(4_000_000 // len(sets), 1)
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), min(width, int(shared.sum()) - start)), dtype=np.float32)
        part[row[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def _compare(table: pa.Table) -> pa.Table:
    """Links between the text classes of one block pair: per linked class their number and one member of its group."""
    table = table.combine_chunks()
    keys, trie = np.asarray(table["set_key"]), table["trie"][0].as_py()
    shingles = table["shingles"].combine_chunks()
    offsets = np.asarray(shingles.offsets)
    flat = np.asarray(shingles.values)
    sets = [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    sizes = np.diff(offsets)
    common = common_counts(sets)
    linked = common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    block = np.asarray(table["block"])
    if table["low"][0].as_py() != table["high"][0].as_py():
        linked &= block[:, None] != block[None, :]
    prefixes = np.asarray(table["prefixes"].combine_chunks().flatten()).reshape(len(keys), -1)
    if trie < SHORT_TRIES:  # pairs that both use long prefixes count there
        uses_long = table["uses_long"].to_numpy()
        linked &= ~(uses_long[:, None] & uses_long[None, :])
    for earlier in range(0 if trie < SHORT_TRIES else SHORT_TRIES, trie):  # a pair counts in the first trie where it meets
        linked &= prefixes[:, None, earlier] != prefixes[None, :, earlier]
    at = np.flatnonzero(linked.any(axis=1))
    root = _local_groups(linked)
    documents = linked.astype(np.float64) @ np.asarray(table["n_copies"], dtype=np.float64)
    return pa.table({"set_key": keys[at], "root": keys[root[at]], "n_texts": linked.sum(axis=1)[at].astype(np.int64),
                     "n_documents": documents[at].astype(np.int64)})


def _local_groups(linked: np.ndarray) -> np.ndarray:
    """For each row, the first row of its connected component."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            reached = np.zeros(len(linked), dtype=bool)
            reached[start] = True
            new = np.array([start])
            while len(new):
                near = linked[new].any(axis=0) & ~reached
                reached |= near
                new = np.flatnonzero(near)
            root[reached] = start
    return root


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back: its lineage ends there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_groups(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``label`` of every node in ``links`` (a, b): nodes with a path between them share a label.

    Every round each node joins its lowest neighbour and links are redrawn between the
    joined nodes. Nodes are hashes, so the number of links falls by a fixed share a round.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), f"{folder}/links-0")
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("label", F.col("node"))
    step = 0
    while not links.isEmpty():
        step += 1
        both = links.union(links.select("b", "a"))
        joined = stored(both.groupBy(F.col("a").alias("old")).agg(F.least(F.min("b"), F.first("a")).alias("new")),
                         f"{folder}/joined-{step}")
        labels = stored(labels.join(joined, F.col("label") == F.col("old"), "left")
                         .select("node", F.coalesce("new", "label").alias("label")), f"{folder}/labels-{step}")
        moved = links.join(joined.toDF("a", "new_a"), "a").join(joined.toDF("b", "new_b"), "b")
        links = stored(moved.where("new_a <> new_b").select(F.least("new_a", "new_b").alias("a"),
                                                             F.greatest("new_a", "new_b").alias("b")).distinct(),
                        f"{folder}/links-{step}")
    return labels


def _buckets(classes: DataFrame, first: int, tries: int) -> DataFrame:
    """One row per text class and prefix that it shares with others, with the number of texts that share it."""
    spread = classes.select("set_key", "n_shingles", F.posexplode(F.slice("prefixes", first + 1, tries)).alias("trie", "prefix")
                            ).withColumn("trie", F.col("trie") + first)
    buckets = (spread.groupBy("trie", "prefix")
               .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_key")).alias("members"),
                    F.sum(F.col("n_shingles") + 200).alias("weight")).where("n > 1")
               # Tries often hold the same bucket: the first of them finds all its pairs.
               .groupBy("n", "members").agg(F.min(F.struct("trie", "prefix", "weight")).alias("bucket"))
               .select("n", "bucket.*")
               .withColumn("n_blocks", F.ceil(F.col("weight") / BLOCK_WEIGHT).cast("int")).drop("weight"))
    return spread.join(buckets, ["trie", "prefix"]).select("set_key", "trie", "prefix", "n", "n_blocks")


def _choose_prefixes(classes: DataFrame, folder: str) -> DataFrame:
    """The buckets in which text classes are compared: by short prefixes, or by long ones where these meet fewer texts."""
    short = stored(_buckets(classes, 0, SHORT_TRIES), f"{folder}/short")
    crowded = short.groupBy("set_key").agg(F.sum(F.col("n") - 1).alias("met")).where(F.col("met") > CROWD)
    crowded = stored(classes.join(crowded, "set_key"), f"{folder}/crowded")
    met = _buckets(crowded, SHORT_TRIES, LONG_TRIES).groupBy("set_key").agg(F.sum(F.col("n") - 1).alias("met_by_long"))
    users = stored(crowded.join(met, "set_key", "left").where(F.coalesce("met_by_long", F.lit(0)) < F.col("met"))
                   .drop("met", "met_by_long"), f"{folder}/long-users")
    flagged = short.join(users.select("set_key", F.lit(True).alias("uses_long")), "set_key", "left").withColumn(
        "uses_long", F.coalesce("uses_long", F.lit(False)))
    needed = flagged.where(~F.col("uses_long")).select("trie", "prefix").distinct()
    long = _buckets(users, SHORT_TRIES, LONG_TRIES).withColumn("uses_long", F.lit(True))
    return flagged.join(needed, ["trie", "prefix"], "left_semi").unionByName(long).drop("n")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key, group_key, class_id, n_links and n_linked_texts.

    ``class_id`` is the lowest doc_id of the group. ``n_links`` counts the other documents
    that this one is linked to, ``n_linked_texts`` the different texts among them.
    """
    folder = new_run_dir(docs.sparkSession, "near-duplicates")
    keyed = docs.select("doc_id", text_key(docs).alias("text_key"), "text")
    sketches = stored(keyed.mapInArrow(
        _sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, set_key long, n_shingles long, "
                 "prefixes array<int>"), f"{folder}/sketches")
    classes = stored(sketches.groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.count("*").alias("n_copies"),
        F.first("n_shingles").alias("n_shingles"), F.first("prefixes").alias("prefixes")), f"{folder}/classes")

    members = stored(_choose_prefixes(classes.where("n_shingles > 0"), folder), f"{folder}/members")
    candidates = classes.join(members.select("set_key").distinct(), "set_key").select(
        "set_key", F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
    shingles = (keyed.join(candidates, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
                .select("set_key", "text").mapInArrow(_add_shingles, "set_key long, shingles array<long>")
                .dropDuplicates(["set_key"]))
    block = F.pmod(F.xxhash64("set_key", F.lit("block")), F.col("n_blocks")).cast("int")
    pairs = (members.withColumn("block", block)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .select("set_key", "uses_long", "trie", "prefix", "block", F.least("block", "_other").alias("low"),
                     F.greatest("block", "_other").alias("high")))
    compared = stored(
        pairs.join(shingles, "set_key").join(classes.select("set_key", "prefixes", "n_copies"), "set_key")
        .groupBy("trie", "prefix", "low", "high")
        .applyInArrow(_compare, "set_key long, root long, n_texts long, n_documents long"), f"{folder}/compared")

    labels = connected_groups(compared.select(F.col("set_key").alias("a"), F.col("root").alias("b")), folder)
    links = compared.groupBy("set_key").agg(F.sum("n_texts").alias("n_texts"), F.sum("n_documents").alias("n_documents"))
    grouped = (classes.select("set_key", "first", "n_copies").join(links, "set_key", "left")
               .join(labels.withColumnRenamed("node", "set_key"), "set_key", "left")
               .withColumn("group_key", F.coalesce("label", "set_key")))
    lowest = grouped.groupBy("group_key").agg(F.min("first.doc_id").alias("class_id"))
    known = grouped.join(lowest, "group_key").select(
        "set_key", "group_key", "class_id", (F.coalesce("n_documents", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
        F.coalesce("n_texts", F.lit(0)).alias("n_linked_texts"))
    return sketches.select("doc_id", "text_key", "set_key").join(known, "set_key").drop("set_key")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document, that of the lowest id, for each group of near duplicates."""
    kept = (group_near_duplicates(docs).groupBy("group_key").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
            .select("first.doc_id", "first.text_key"))
    same = docs["doc_id"].eqNullSafe(kept["doc_id"]) & (text_key(docs) == kept["text_key"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its group of near duplicates, and how many documents and texts it is linked to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(docs).select("doc_id", "class_id", "n_links", "n_linked_texts")
