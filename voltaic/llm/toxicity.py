"""Toxicity by multiple-instance learning: document labels teach a sentence scorer.

A text is toxic if at least one of its sentences is. Each sentence gets a probability
from a linear model over hashed words and word beginnings; the noisy-or
``1 - product(1 - p)`` of a text's sentences is its score. Training sees document
labels only, but the trained scorer also tells which sentences are at fault.

A text without words has one empty sentence, whose score is the model's base rate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.labelled import is_held_out, training_sample
from voltaic.llm.text_arrays import LETTERS, TextBatch, mix, slices, with_columns

BUCKET_BITS = 18
BEGINNINGS = (4, 5, 6)  # bytes of a word's beginning that are features beside the whole word
LEAST_DOCUMENTS = 8  # features in fewer training texts carry no weight
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[list(b".!?\n")] = True


class Sentences:
    """Hashed features of the sentences of a batch of texts."""

    def __init__(self, column: pa.Array):
        texts = TextBatch(column)
        words = texts.spans(LETTERS[texts.bytes])
        ends = np.concatenate(([0], np.cumsum(_SENTENCE_END[texts.bytes])))[words.starts]
        new = np.ones(len(words), dtype=bool)
        new[1:] = (np.diff(ends) > 0) | (np.diff(words.owner) > 0)
        sentence_of_word = np.cumsum(new) - 1
        parts, owners = [], []
        for order, size in enumerate((None, *BEGINNINGS)):
            chosen = np.arange(len(words)) if size is None else np.flatnonzero(words.ends - words.starts >= size)
            part = type(words)(words.starts[chosen], words.ends[chosen] if size is None else words.starts[chosen] + size,
                               words.owner[chosen])
            parts.append(mix(texts.hashes(part, lower_case=True) + np.uint64(order)) >> np.uint64(64 - BUCKET_BITS))
            owners.append(sentence_of_word[chosen])
        self.features = np.concatenate(parts).astype(np.int64)
        self.sentence = np.concatenate(owners)  # of each feature
        first = np.flatnonzero(new)
        self.text = words.owner[first]  # of each sentence
        self.starts = words.starts[first] - texts.offsets[self.text]  # in bytes
        last = np.append(first[1:], len(words)) - 1 if len(first) else first
        self.ends = words.ends[last] - texts.offsets[self.text]
        self.n_texts = len(texts)


class SentenceScorer:
    """The trained model: one weight per feature bucket, and a base rate."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def sentence_scores(self, found: Sentences) -> np.ndarray:
        sums = np.bincount(found.sentence, self.weights[found.features], len(found.text))
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))

    def text_scores(self, found: Sentences, scores: np.ndarray) -> np.ndarray:
        clean = np.bincount(found.text, np.log1p(-np.minimum(scores, 1 - 1e-9)), found.n_texts)
        empty = np.bincount(found.text, minlength=found.n_texts) == 0
        return np.where(empty, 1 / (1 + np.exp(-self.bias)), -np.expm1(clean))


def _training_features(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features by sentence, the sentence of each, and the text of each sentence.

    Features that few texts have are left out: they would only describe single texts.
    """
    size, n_sentences, n_texts = 1 << BUCKET_BITS, 0, 0
    seen, features, sentences, texts = np.zeros(size, dtype=np.int64), [], [], []
    for part in slices([pa.record_batch([chunk], ["text"]) for chunk in column.chunks]):
        found = Sentences(part.column("text"))
        order = np.argsort(found.sentence, kind="stable")
        features.append(found.features[order].astype(np.int32))
        sentences.append((found.sentence[order] + n_sentences).astype(np.int32))
        texts.append(found.text + n_texts)
        seen += np.bincount(np.unique(found.text[found.sentence] * size + found.features) % size, minlength=size)
        n_sentences, n_texts = n_sentences + len(found.text), n_texts + found.n_texts
    if not features:
        return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int64)
    all_features, all_sentences = np.concatenate(features), np.concatenate(sentences)
    keep = (seen >= LEAST_DOCUMENTS)[all_features]
    return all_features[keep], all_sentences[keep], np.concatenate(texts)


def train_scorer(column: pa.ChunkedArray, labels: np.ndarray, passes: int = 30, batch: int = 200, rate: float = 0.5,
                 shrink: float = 1e-3, toxic_weight: float = 5.0) -> SentenceScorer:
    """Fit the sentence scorer to document labels by noisy-or likelihood (AdaGrad on small batches).

    Toxic texts are rare, so each counts ``toxic_weight`` times. Without any labelled
    text the scorer calls everything clean.
    """
    features, sentence, text_of_sentence = _training_features(column)
    size, n_texts = 1 << BUCKET_BITS, len(labels)
    sentence_from = np.searchsorted(text_of_sentence, np.arange(n_texts + 1))
    feature_from = np.searchsorted(sentence, np.arange(len(text_of_sentence) + 1))
    weights, squares = np.zeros(size), np.full(size, 1e-4)
    bias, bias_square = -5.0, 1e-3
    random = np.random.default_rng(7)
    for _ in range(passes):
        texts = random.permutation(n_texts)
        for at in range(0, n_texts, batch):
            some = texts[at:at + batch]
            counts = sentence_from[some + 1] - sentence_from[some]
            sentences = _ranges(sentence_from[some], counts)
            owner = np.repeat(np.arange(len(some)), counts)
            n_features = feature_from[sentences + 1] - feature_from[sentences]
            own = features[_ranges(feature_from[sentences], n_features)]
            place = np.repeat(np.arange(len(sentences)), n_features)
            p = 1 / (1 + np.exp(-np.clip(np.bincount(place, weights[own], len(sentences)) + bias, -30, 30)))
            clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-9)), len(some)))
            clean = np.clip(clean, 1e-9, 1 - 1e-9)
            pull = np.where(labels[some] == 1, -toxic_weight * clean / (1 - clean), 1.0)
            slope = p * pull[owner]
            gradient = np.bincount(own, slope[place], size) / len(some)
            touched = np.flatnonzero(gradient)
            squares[touched] += gradient[touched] ** 2
            moved = weights[touched] - rate * (gradient[touched] + shrink) / np.sqrt(squares[touched])
            weights[touched] = np.maximum(moved, 0)  # a word can only add suspicion
            total = slope.sum() / len(some)
            bias_square += total * total
            bias -= rate * total / np.sqrt(bias_square)
    return SentenceScorer(weights.astype(np.float32), float(bias))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The whole numbers of many ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def score_toxicity(docs: DataFrame, scorer: SentenceScorer, sentence_threshold: float = 0.5) -> DataFrame:
    """Add ``score`` and ``toxic_sentences``, the byte ranges and scores of sentences at fault.

    Columns of the input with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((scorer.weights, scorer.bias))  # of fixed size
    rest = docs.drop("score", "toxic_sentences")
    sentence = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    schema = with_columns(rest.schema, "score double, toxic_sentences array<struct<start:bigint,end:bigint,score:double>>")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentenceScorer(*shared.value)
        for batch in slices(batches):
            found = Sentences(batch.column("text"))
            scores = model.sentence_scores(found)
            at = np.flatnonzero(scores >= sentence_threshold)
            spans = pa.StructArray.from_arrays([pa.array(found.starts[at]), pa.array(found.ends[at]), pa.array(scores[at])],
                                               fields=list(sentence))
            ends = np.searchsorted(found.text[at], np.arange(len(batch.column("text")) + 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.text_scores(found, scores)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)],
                [*batch.schema.names, "score", "toxic_sentences"])

    return rest.mapInArrow(score, schema)


def rate_toxicity(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Per document: toxicity score, learned from the labels of documents that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    sample = training_sample(docs, spark.read.parquet(f"{folder}/labels.parquet"), "toxic")
    scorer = train_scorer(sample["text"], np.asarray(sample["label"]))
    return score_toxicity(docs, scorer).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        F.size("toxic_sentences").alias("n_toxic_sentences"))

