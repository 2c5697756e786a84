"""Rule-based quality filter that runs its rules in the cheapest order.

A document is kept if it breaks no rule, so the order of the rules does not change
the result, only the work. The cost of each rule and the share of documents it
rejects are measured on a small sample; rules then run by rejections per second, and
a document that one rule has rejected is not shown to the next ones.

Null and empty texts have no words and are rejected as too short.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.text_arrays import (
    NOT_BLANK, TextBatch, covered, mix, n_gram_hashes, slices, with_columns, within_one_text)

SAMPLE_ROWS = 1000  # documents on which costs and rejections are measured; they only decide the order
REPEAT_WINDOW = 5

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_CAPITALS = np.zeros(256, dtype=bool)
_CAPITALS[0x41:0x5B] = True
_SMALL = np.zeros(256, dtype=bool)
_SMALL[0x61:0x7B] = True


class Measured:
    """Measures of a batch of texts, each computed when first asked for."""

    def __init__(self, column: pa.Array):
        self.texts = TextBatch(column)

    @cached_property
    def words(self):
        return self.texts.words()

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.bincount(self.words.owner, minlength=len(self.texts))

    @cached_property
    def word_chars(self) -> np.ndarray:
        data = self.texts.bytes  # bytes 0x80-0xBF continue a character
        return self.texts.count(NOT_BLANK[data] & ((data & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.texts.count(_SYMBOLS[self.texts.bytes])

    @cached_property
    def lines(self):
        """Lines that hold a word."""
        lines = self.texts.spans(self.texts.bytes != 0x0A)
        filled = np.concatenate(([0], np.cumsum(NOT_BLANK[self.texts.bytes])))
        keep = filled[lines.ends] > filled[lines.starts]
        return type(lines)(lines.starts[keep], lines.ends[keep], lines.owner[keep])

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.bincount(self.lines.owner, minlength=len(self.texts))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines equal to an earlier line of the same text."""
        keys = _own_keys(self.texts.hashes(self.lines), self.lines.owner)
        _, first = np.unique(keys, return_index=True)
        return self.n_lines - np.bincount(self.lines.owner[first], minlength=len(self.texts))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in five-word windows that the text holds at least twice."""
        words, n = self.words, REPEAT_WINDOW
        if len(words) < n:
            return np.zeros(len(self.texts), dtype=np.int64)
        at = np.flatnonzero(within_one_text(words.owner, n))
        keys = _own_keys(n_gram_hashes(self.texts.hashes(words), n)[at], words.owner[at])
        _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
        marked = np.zeros(len(words), dtype=bool)
        marked[at[times[which] > 1]] = True
        return np.bincount(words.owner[covered(marked, n, len(words))], minlength=len(self.texts))

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self.texts.count(_CAPITALS[self.texts.bytes])

    @cached_property
    def n_small(self) -> np.ndarray:
        return self.texts.count(_SMALL[self.texts.bytes])


def _own_keys(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Make hashes of different texts differ."""
    return mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1)))


Rule = Callable[[Measured], np.ndarray]

# Each rule marks the documents it rejects.
BASE_RULES: dict[str, Rule] = {
    "too_short": lambda m: m.n_words < 10,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
}
RULES: dict[str, Rule] = BASE_RULES | {
    "symbols": lambda m: m.n_symbols > 0.2 * m.n_words,
    "capitals": lambda m: m.n_capitals > m.n_small,
    "repeated_lines": lambda m: (m.n_dup_lines > 2) & (m.n_dup_lines > 0.5 * m.n_lines),
    "word_length": lambda m: (m.word_chars > 20 * m.n_words) | (m.word_chars < 2 * m.n_words),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def order_rules(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names, most rejected documents per second first, as measured on a sample."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for name, rule in rules.items():
                started = time.perf_counter()
                rejected = int(rule(Measured(batch.column("text"))).sum())
                yield pa.RecordBatch.from_pydict(
                    {"rule": [name], "rejected": [rejected], "seconds": [time.perf_counter() - started]})

    sample = docs.select("text").limit(sample_rows)
    totals = (sample.mapInArrow(measure, "rule string, rejected long, seconds double")
              .groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("gain")).collect())
    gain = {row.rule: row.gain for row in totals}
    return sorted(rules, key=lambda name: -gain.get(name, 0.0))


def apply_rules(docs: DataFrame, rules: dict[str, Rule] = RULES, order: list[str] | None = None,
                measures: tuple[str, ...] = ()) -> DataFrame:
    """Add ``kept`` (no rule rejects the text) and the named measures to every row.

    Columns of the input with the names of added ones are replaced.
    """
    order = order or order_rules(docs, rules)
    added = ["kept", *measures]
    rest = docs.drop(*added)
    schema = with_columns(rest.schema, ", ".join(["kept boolean", *[f"{name} bigint" for name in measures]]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = batch.column("text")
            measured = Measured(text)
            columns = [pa.array(getattr(measured, name), pa.int64()) for name in measures]
            shown, kept = np.arange(len(text)), np.ones(len(text), dtype=bool)
            for name in order:
                rejected = rules[name](measured)
                kept[shown[rejected]] = False
                open_ = kept[shown]
                if not open_.any():
                    break
                if open_.mean() < 0.8:  # worth a smaller batch: later rules measure only what is left
                    shown = shown[open_]
                    measured = Measured(text.take(pa.array(shown)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kept), *columns], [*batch.schema.names, *added])

    return rest.mapInArrow(judge, schema)


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the measures behind the rules, whether a basic rule fails, and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    order = order_rules(docs)
    narrow = apply_rules(docs, order=order, measures=MEASURES)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return narrow.select("doc_id", *MEASURES, failed.alias("base_failed"), "kept")
