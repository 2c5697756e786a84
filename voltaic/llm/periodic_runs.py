"""Find stretches of a text that repeat with a fixed period, and cut them to one period.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
equal) that no neighbouring word extends. It counts from 12 words and two periods on.

In a run, the words from its start on equal those ``q`` later, over a length that the period
alone guarantees: 6 words at least, and ``q`` from 12 on. So texts are searched by seeds:

1. The word n-grams of that length are indexed by the places where a text holds them.
2. Two places of the same n-gram whose distance (*lag*) fits it are a seed. Long n-grams
   are only looked up at every n-th place, as the guaranteed length always holds such a
   place; this keeps the seeds of any text, however repetitive, in proportion to its words.
3. Seeds of one lag are taken in order. One that begins inside what the lag has covered
   already is not extended again; nor is one inside a known run whose period divides the lag.

Nulls count as empty texts; texts without words have no runs. Words are separated by
blanks, tabs and line breaks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltaic.llm.text_arrays import TextBatch, mix, n_gram_hashes, slices, with_columns, within_one_text

LEAST_WORDS = 12
LEAST_OVERLAP = 6  # min over q of max(LEAST_WORDS - q, q)
COMPARED_AT_ONCE = 4_000_000  # pairs of words


class Runs:
    """The runs found so far, as places in the joined words of all texts."""

    def __init__(self, n_words: int):
        self.n_words = n_words
        self.starts = self.ends = self.periods = np.zeros(0, dtype=np.int64)
        self._set_furthest()

    def add(self, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> None:
        """Add those stretches that no known run contains; in one that does, a smaller period holds."""
        new = self.furthest_end(starts) < ends
        if new.any():
            joined = zip((self.starts, self.ends, self.periods), (starts, ends, periods), strict=True)
            self.starts, self.ends, self.periods = (np.concatenate((old, more[new])) for old, more in joined)
            self._set_furthest()

    def _set_furthest(self) -> None:
        """For each word, which run from there or before reaches furthest."""
        self._by_end = np.lexsort((-self.periods, self.ends))
        furthest = np.full(self.n_words, -1, dtype=np.int32)
        np.maximum.at(furthest, self.starts[self._by_end], np.arange(len(self._by_end), dtype=np.int32))
        self._furthest = np.maximum.accumulate(furthest)

    def furthest_end(self, at: np.ndarray) -> np.ndarray:
        which = self._furthest[at]
        return np.where(which < 0, -1, self.ends[self._by_end][which]) if len(self.starts) else np.full(len(at), -1)

    def explain(self, at: np.ndarray, ends: np.ndarray, lags: np.ndarray) -> np.ndarray:
        """Which stretches lie in a known run whose period divides the lag."""
        if not len(self.starts):
            return np.zeros(len(at), dtype=bool)
        periods = self.periods[self._by_end][self._furthest[at]]
        return (self.furthest_end(at) >= ends) & (lags % periods == 0)


def _equal_words(words: np.ndarray, at: np.ndarray, lags: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """From each place on (or backwards), how many words in a row equal those ``lag`` later."""
    found = np.zeros(len(at), dtype=np.int64)
    open_, width = np.flatnonzero(room > 0), 8
    while len(open_):
        width = max(8, min(width, COMPARED_AT_ONCE // len(open_)))
        going = []
        for part in np.array_split(open_, -(-len(open_) * width // COMPARED_AT_ONCE)):
            ahead = np.arange(width)
            inside = found[part, None] + ahead < room[part, None]
            here = np.where(inside, at[part, None] + step * (found[part, None] + ahead), 0)
            equal = inside & (words[here] == words[np.where(inside, here + lags[part, None], 0)])
            all_equal = equal.all(axis=1)
            found[part] += np.where(all_equal, width, equal.argmin(axis=1))
            going.append(part[all_equal])
        open_, width = np.concatenate(going), width * 2
    return found


def _seeds(grams: np.ndarray, at: np.ndarray, every: int, lags: range, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose n-gram occurs again at a lag in the range, and those lags."""
    index = np.sort(grams * (n_words + 1) + at)
    looked_up = at % every == 0
    first, gram = at[looked_up], grams[looked_up] * (n_words + 1)
    low = np.searchsorted(index, gram + np.minimum(first + lags.start, n_words))
    times = np.searchsorted(index, gram + np.minimum(first + lags.stop, n_words)) - low
    place = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    first = np.repeat(first, times)
    return first, index[place] % (n_words + 1) - first


def _repeated(grams: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the n-grams, leaving out those that occur once."""
    _, number, times = np.unique(grams, return_inverse=True, return_counts=True)
    keep = times[number] > 1
    return number[keep], at[keep]


def runs_of(words: np.ndarray, owner: np.ndarray) -> Runs:
    """All runs in texts given as one array of word hashes and one of the text each word is in."""
    runs, n = Runs(len(words)), len(words)
    at = np.flatnonzero(within_one_text(owner, LEAST_OVERLAP))
    if not len(at):
        return runs
    text_end = np.searchsorted(owner, owner, side="right")
    text_start = np.searchsorted(owner, owner)
    grams, at = _repeated(mix(n_gram_hashes(words, LEAST_OVERLAP)[at] + mix(owner[at].astype(np.uint64))), at)
    size = LEAST_OVERLAP
    lag_ranges = [range(lag, lag + 1) for lag in range(1, LEAST_WORDS)]
    while len(at):
        for lags in lag_ranges:
            every = 1 if lags.start < LEAST_WORDS else size
            first, lag = _seeds(grams, at, every, lags, n)
            unexplained = ~runs.explain(first, first + lag + size, lag)
            first, lag = first[unexplained], lag[unexplained]
            if not len(first):
                continue
            order = np.lexsort((first, lag))
            first, lag = first[order], lag[order]
            new = np.concatenate(([True], (np.diff(lag) > 0) | (np.diff(first) > size)))
            last = np.concatenate((np.flatnonzero(new)[1:], [len(first)])) - 1
            low, high, lag = first[new], first[last] + size, lag[new]
            high = high + _equal_words(words, high, lag, text_end[low] - lag - high, 1)
            low = low - _equal_words(words, low - 1, lag, low - text_start[low], -1)
            long = high - low >= np.maximum(LEAST_WORDS - lag, lag)
            found = np.unique(np.stack((lag[long], low[long], high[long])), axis=1)
            runs.add(found[1], found[2] + found[0], found[0])
        if lag_ranges[-1].start >= LEAST_WORDS:  # next: n-grams of twice the length
            number = np.full(n + size, -1, dtype=np.int64)
            number[at] = grams
            longer = (number[at + size] >= 0) & (at + 2 * size <= text_end[at])
            grams, at = _repeated(grams[longer] * (n + 1) + number[at[longer] + size], at[longer])
            size *= 2
            lag_ranges = [range(2 * size, 4 * size)]
        else:
            lag_ranges = [range(LEAST_WORDS, 2 * LEAST_WORDS)]
    return runs


def find_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` (start, length and period in words, by start and period) and ``collapsed_text``.

    ``collapsed_text`` holds the words that no run repeats: of each run the first period stays.
    Input columns with the names of added ones are replaced.
    """
    added = ["runs", "collapsed_text"]
    rest = docs.drop(*added)
    schema = with_columns(rest.schema, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = TextBatch(batch.column("text"))
            words = texts.words()
            first = words.first_of(len(texts))
            runs = runs_of(texts.hashes(words), words.owner)
            order = np.lexsort((runs.periods, runs.starts))
            starts, ends, periods = runs.starts[order], runs.ends[order], runs.periods[order]
            owner = words.owner[starts]
            change = np.zeros(len(words) + 1, dtype=np.int32)
            np.add.at(change, starts + periods, 1)
            np.add.at(change, ends, -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            data, collapsed = texts.bytes.tobytes(), []
            cuts = np.searchsorted(kept, first)
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                at = kept[low:high]
                collapsed.append(b" ".join([data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]))
            fields = [pa.array(starts - first[owner]), pa.array(ends - starts), pa.array(periods)]
            found = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)),
                                             pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([*batch.columns, found, pa.array(collapsed, pa.binary()).cast(pa.string())],
                                             [*batch.schema.names, *added])

    return rest.mapInArrow(search, schema)
