"""Rank all documents for many search items at once, by the words they share.

A term is a run of letters and digits, whatever the case of A-Z. A document scores, for each
distinct term of an item, by the term's rarity and by how often it holds the term for its length.

Items share many terms, and whole sets of them. So their scores are not computed one by one:

1. Terms that stand next to each other in two or more items (ordered by how many items hold
   them) are joined to a *shared set*; sets join with terms and other sets likewise, until
   nothing is shared any more. That is done once, before any document is read.
2. A task adds up, for a block of documents, the scores of each shared set from its two parts,
   and the score of each item from the sets that it is left with. Nothing is added twice.
3. Each task keeps the best documents of each item; the best of these are the result.

Items are handled in groups with a bounded number of terms. Documents with equal scores rank
by id. Null and empty texts have no terms. Documents without an id count in the statistics but
are not returned; rows with the same item_id are one item.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.near_duplicates import stored
from voltaic.llm.text_arrays import LETTERS, TextBatch, slices
from voltaic.session import new_run_dir

BEST = 50
GROUP_TERMS = 200_000  # terms of the items that are searched together
BLOCK_BYTES = 64_000_000  # memory for the scores of one block of documents


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms (as hashes) of each ``item_id``."""
    def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = TextBatch(batch.column("text"))
            words = texts.spans(LETTERS[texts.bytes])
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(words.owner)),
                                              pa.array(texts.hashes(words, lower_case=True).view(np.int64))], ["item_id", "term"])

    item_type = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(list_terms, f"item_id {item_type}, term long").distinct()


def count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per document: ``n_terms`` with repeats, and which of the (sorted) ``terms`` it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = TextBatch(batch.column("text"))
            words = texts.spans(LETTERS[texts.bytes])
            hashes = texts.hashes(words, lower_case=True).view(np.int64)
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = terms[at] == hashes
            held, times = np.unique(words.owner[known] * len(terms) + at[known], return_counts=True)
            ends = pa.array(np.searchsorted(held, np.arange(len(texts) + 1) * len(terms)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(words.owner, minlength=len(texts)), pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array((held % len(terms)).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], ["doc_id", "n_terms", "terms", "times"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_terms long, terms array<int>, times array<int>")


class SharedSets:
    """How the scores of items are added up: from terms to shared sets, and from these to items.

    Nodes are numbered: first the terms, then each round's sets. ``rounds`` holds the two parts of
    each new set; ``parts`` and ``first`` list the nodes that each item is the sum of.
    """

    def __init__(self, items: list[list[int]], n_terms: int):
        frequency = Counter(term for item in items for term in item)
        lists = [sorted(item, key=lambda term: (-frequency[term], term)) for item in items]
        self.rounds: list[np.ndarray] = []
        self.n_terms = self.n_nodes = n_terms
        while True:
            pairs = Counter(pair for nodes in lists for pair in pairwise(nodes))
            joined: dict[tuple[int, int], int] = {}
            for nodes in lists:
                at = 0
                while at + 1 < len(nodes):
                    times, next_times = pairs[tuple(nodes[at:at + 2])], pairs[tuple(nodes[at + 1:at + 3])]
                    if times > 1 and times >= next_times:
                        nodes[at:at + 2] = [joined.setdefault(tuple(nodes[at:at + 2]), self.n_nodes + len(joined))]
                    at += 1
            if not joined:
                break
            self.rounds.append(np.array(list(joined)).T)
            self.n_nodes += len(joined)
        self.parts = np.array([node for nodes in lists for node in nodes], dtype=np.int64)
        self.first = np.cumsum([0] + [len(nodes) for nodes in lists])[:-1]

    def add_up(self, scores: np.ndarray) -> np.ndarray:
        """Scores of the items, from a table whose first rows are the scores of the terms."""
        low = self.n_terms
        for one, other in self.rounds:
            scores[low:low + len(one)] = scores[one] + scores[other]
            low += len(one)
        return np.add.reduceat(scores[self.parts], self.first, axis=0)


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, best: int) -> np.ndarray:
    """Places of the ``best`` highest scores of each item; equal scores by document."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    return order[np.arange(len(item)) - np.searchsorted(item, item) < best]


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: item_id, rank, doc_id and score."""
    folder = new_run_dir(docs.sparkSession, "search")
    terms = stored(item_terms(items), f"{folder}/items")
    n_groups = -(-terms.count() // GROUP_TERMS)
    grouped = terms.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(n_groups or 1)))
    found = [_rank_group(docs, grouped.where(F.col("part") == part), best, f"{folder}/{part}") for part in range(n_groups or 1)]
    return reduce(DataFrame.unionByName, found)


def _rank_group(docs: DataFrame, item_terms: DataFrame, best: int, folder: str) -> DataFrame:
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_field = item_terms.schema["item_id"]
    rows = item_terms.groupBy("item_id").agg(F.collect_list("term").alias("terms")).collect()  # GROUP_TERMS bounds them
    if not rows:
        return spark.createDataFrame([], f"item_id {item_field.dataType.simpleString()}, rank int, doc_id {id_type}, score long")
    vocabulary = np.unique(np.concatenate([np.array(row.terms, dtype=np.int64) for row in rows]))
    counted = stored(count_terms(docs, vocabulary), f"{folder}/counted")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    n_docs, n_terms = n_docs or 0, n_terms or 1
    held_by = np.zeros(len(vocabulary), dtype=np.int64)
    for term, times in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[term] = times
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held_by + 1))).astype(np.int64)
    sets = SharedSets([np.searchsorted(vocabulary, np.array(row.terms, dtype=np.int64)).tolist() for row in rows], len(vocabulary))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, score, ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), None
        size = max(1, BLOCK_BYTES // (8 * (sets.n_nodes + len(sets.parts))))
        for batch in batches:
            for low in range(0, batch.num_rows, size):
                block = batch.slice(low, size)
                held, times = (block.column(name).flatten().to_numpy() for name in ("terms", "times"))
                owner = np.repeat(np.arange(block.num_rows), block.column("terms").value_lengths().to_numpy())
                length = 50 + 50 * block.column("n_terms").to_numpy() * n_docs // n_terms
                times = times.astype(np.int64)
                scores = np.zeros((sets.n_nodes, block.num_rows), dtype=np.int64)
                scores[held, owner] = weights[held] * (1_000_000_000 * times // (1000 * times + 20 * length[owner]))
                totals = sets.add_up(scores)
                new_item, column = np.nonzero(totals)
                new_score = totals[new_item, column]
                # Only scores that reach an item's worst kept one matter.
                worst = np.zeros(len(rows), dtype=np.int64)
                full = np.bincount(item, minlength=len(rows)) >= best
                lowest = np.full(len(rows), np.iinfo(np.int64).max)
                np.minimum.at(lowest, item, score)
                worst[full] = lowest[full]
                keep = new_score >= worst[new_item]
                item, score = np.concatenate((item, new_item[keep])), np.concatenate((score, new_score[keep]))
                new_ids = block.column("doc_id").take(pa.array(column[keep]))
                ids = new_ids if ids is None else pa.concat_arrays([ids, new_ids])
                rank_of_id = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]
                chosen = _best(item, score, rank_of_id, best)
                item, score, ids = item[chosen], score[chosen], ids.take(pa.array(chosen))
        if ids is not None:
            yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), ids, pa.array(score)], ["item", "doc_id", "score"])

    found = counted.where("n_terms > 0 and doc_id is not null").mapInArrow(search, f"item int, doc_id {id_type}, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"item int, item_id {item_field.dataType.simpleString()}")
    return found.withColumn("rank", place).where(F.col("rank") <= best).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
