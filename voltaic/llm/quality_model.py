"""Quality classifier on learned subword vectors.

Words, pairs of neighbouring words and character n-grams are hashed into buckets; each
bucket has a learned vector. A document is the average of its vectors, and a softmax
layer on top tells good from bad. Vectors and layer are trained together by stochastic
gradient descent (after Joulin et al., 2016).

As the average and the layer are both linear, a trained model needs only one number per
bucket: the difference of the two classes' products with its vector.

A text without words has no features; its score follows from the layer's offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.labelled import is_held_out, training_sample
from voltaic.llm.text_arrays import NOT_BLANK, TextBatch, mix, slices, with_columns

BUCKET_BITS = 16
DIMENSIONS = 8
GRAM_BYTES = 3
TRAINING_DOCUMENTS, TRAINING_BYTES = 3000, 10_000_000  # bounds of the labelled sample


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of a batch of texts, and the text each belongs to."""
    texts = TextBatch(column)
    words = texts.words()
    hashes = texts.hashes(words)
    same_text = words.owner[1:] == words.owner[:-1]
    pairs = mix(hashes[1:] + mix(hashes[:-1]))[same_text]
    data = texts.bytes.astype(np.uint64)
    blank = ~NOT_BLANK[texts.bytes]
    n = max(len(data) - GRAM_BYTES + 1, 0)
    grams = data[:n] | data[1:n + 1] << np.uint64(8) | data[2:n + 2] << np.uint64(16)
    at = np.flatnonzero(~blank[1:n + 1])  # a blank may only be at either side: it marks the word's edge
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    at = at[owner[at] == owner[at + GRAM_BYTES - 1]]
    found = np.concatenate((hashes, pairs, mix(grams[at] + np.uint64(1 << 40))))
    return ((mix(found) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64),
            np.concatenate((words.owner, words.owner[1:][same_text], owner[at])))


class QualityModel:
    """One number per bucket, and an offset: the log-odds of good quality."""

    def __init__(self, values: np.ndarray, offset: float):
        self.values, self.offset = values, offset

    def scores(self, column: pa.Array) -> np.ndarray:
        buckets, owner = features(column)
        total = np.bincount(owner, self.values[buckets], len(column))
        count = np.maximum(np.bincount(owner, minlength=len(column)), 1)
        return 1 / (1 + np.exp(-np.clip(total / count + self.offset, -30, 30)))


def train_model(column: pa.ChunkedArray, labels: np.ndarray, passes: int = 25, batch: int = 50, rate: float = 0.5) -> QualityModel:
    """Fit bucket vectors and the softmax layer to labelled texts; without any, every score is one half."""
    size, n, counted = 1 << BUCKET_BITS, len(labels), []
    if not n:
        return QualityModel(np.zeros(size, dtype=np.float32), 0.0)
    done = 0
    for part in slices([pa.record_batch([chunk], ["text"]) for chunk in column.chunks]):
        buckets, owner = features(part.column("text"))
        keys, times = np.unique((owner + done) * size + buckets, return_counts=True)  # a text's distinct buckets
        counted.append((keys, times))
        done += part.num_rows
    keys = np.concatenate([k for k, _ in counted])
    times = np.concatenate([t for _, t in counted]).astype(np.float32)
    text, bucket = (keys // size).astype(np.int32), (keys % size).astype(np.int32)
    shares = times / np.bincount(text, times, n)[text]
    first = np.searchsorted(text, np.arange(n + 1))
    random = np.random.default_rng(11)
    vectors = random.uniform(-0.5, 0.5, (size, DIMENSIONS)) / DIMENSIONS
    layer, offsets = random.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    steps, at_step = passes * -(-n // batch), 0
    for _ in range(passes):
        order = random.permutation(n)
        for start in range(0, n, batch):
            some = order[start:start + batch]
            now = rate * (1 - at_step / steps)
            at_step += 1
            sizes = first[some + 1] - first[some]
            ends = np.cumsum(sizes)
            index = np.arange(ends[-1]) + np.repeat(first[some] - (ends - sizes), sizes)
            own, weight = bucket[index], shares[index]
            row = np.repeat(np.arange(len(some)), sizes)
            gathered = vectors[own] * weight[:, None]
            mean = np.stack([np.bincount(row, gathered[:, d], len(some)) for d in range(DIMENSIONS)], axis=1)
            logits = mean @ layer + offsets
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(some)), labels[some]] -= 1
            back = p @ layer.T
            layer -= now * mean.T @ p / len(some) * 10
            offsets -= now * p.mean(axis=0)
            for d in range(DIMENSIONS):
                vectors[:, d] -= now * np.bincount(own, back[row, d] * weight, size)
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(offsets[1] - offsets[0]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast((model.values, model.offset))  # of fixed size
    rest = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = QualityModel(*shared.value)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.scores(batch.column("text")))],
                                             [*batch.schema.names, "score"])

    return rest.mapInArrow(score, with_columns(rest.schema, "score double"))


def rate_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Per document: quality score, learned from the labels of documents that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    sample = training_sample(docs, spark.read.parquet(f"{folder}/labels.parquet"), "quality",
                             TRAINING_DOCUMENTS, TRAINING_BYTES)
    model = train_model(sample["text"], np.asarray(sample["label"]).astype(np.int64))
    return score_quality(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
