"""Whole batches of texts as flat numpy arrays: words, lines, hashes, n-grams.

A batch of texts is one array of UTF-8 bytes with a start and an end per text.
Words and lines are found for all texts at once, and each gets a 64-bit hash, so
that later steps compare numbers instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql.types import StructType

CHUNK_BYTES = 2_000_000  # texts are worked on in slices of about this size; a longer text is one slice
HASHED_BYTES = 1 << 16  # bytes hashed at once, few enough to stay in the processor cache

# Word characters are all but the space and the bytes 0x09-0x0D.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
# ASCII letters, digits and every byte of a non-ASCII character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[0x30:0x3A] = LETTERS[0x41:0x5B] = LETTERS[0x61:0x7B] = LETTERS[0x80:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a bucket."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Spans:
    """Parts of texts (words or lines): start and end byte, and the text each is in."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray):
        self.starts, self.ends, self.owner = starts, ends, owner

    def __len__(self) -> int:
        return len(self.starts)

    def first_of(self, n_texts: int) -> np.ndarray:
        """Index of each text's first part; entry ``n_texts`` is the number of parts."""
        return np.searchsorted(self.owner, np.arange(n_texts + 1))


class TextBatch:
    """The texts of an Arrow string column; a null counts as an empty text."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
        column = column.cast(pa.large_string()).fill_null("")
        self.column = column
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        first, last = (int(offsets[0]), int(offsets[-1])) if len(column) else (0, 0)
        data = column.buffers()[2]
        self.bytes = (np.frombuffer(data, dtype=np.uint8)[first:last] if data is not None and last > first
                      else np.zeros(0, dtype=np.uint8))
        self.offsets = offsets - first if len(column) else np.zeros(1, dtype=np.int64)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are marked."""
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def spans(self, inside: np.ndarray) -> Spans:
        """Maximal runs of marked bytes; a run never crosses into the next text."""
        n = len(self.bytes)
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.offsets] = True
        edge[n] = True
        before = np.concatenate(([False], inside[:-1])) if n else inside
        after = np.concatenate((inside[1:], [False])) if n else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return Spans(starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1)

    def words(self) -> Spans:
        return self.spans(NOT_BLANK[self.bytes])

    def hashes(self, spans: Spans, lower_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each part's bytes; equal bytes give equal hashes in any batch.

        Each byte is mixed with its place in the part, and these values are added up. The bytes are
        worked on in pieces, so memory doesn't grow with the length of a text.
        """
        result = np.zeros(len(spans), dtype=np.uint64)
        after = np.cumsum(spans.ends - spans.starts)
        before = after - (spans.ends - spans.starts)
        for low in range(0, int(after[-1]) if len(after) else 0, HASHED_BYTES):
            high = min(low + HASHED_BYTES, int(after[-1]))
            parts = slice(np.searchsorted(after, low, side="right"), np.searchsorted(before, high))
            starts = np.maximum(before[parts], low)
            which = np.repeat(np.arange(parts.start, parts.stop), np.minimum(after[parts], high) - starts)
            place = np.arange(low, high) - before[which]
            data = self.bytes[spans.starts[which] + place]
            values = _BYTE_VALUES[LOWER[data] if lower_case else data] + place.astype(np.uint64) * _MULTIPLIER
            values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            result[parts] += np.add.reduceat(values ^ (values >> np.uint64(32)), starts - low)
        return mix(result + (spans.ends - spans.starts).astype(np.uint64))


def n_gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive values, by index of the first one."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    size = len(hashes) - n + 1
    total = hashes[:size].copy()
    for i in range(1, n):
        total *= _MULTIPLIER
        total += hashes[i:i + size]
    return mix(total)


def within_one_text(owner: np.ndarray, n: int) -> np.ndarray:
    """Which runs of ``n`` consecutive parts lie in a single text."""
    return owner[:len(owner) - n + 1] == owner[n - 1:] if len(owner) >= n else np.zeros(0, dtype=bool)


def covered(marked: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` parts lie in a marked run, a run being ``n`` parts from a marked index on."""
    change = np.zeros(size + 1, dtype=np.int64)
    at = np.flatnonzero(marked)
    np.add.at(change, at, 1)
    np.add.at(change, at + n, -1)
    return np.cumsum(change[:-1]) > 0


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, but whole rows."""
    for batch in batches:
        sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0), dtype=np.int64)
        group = (np.cumsum(sizes) - sizes) // limit
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def with_columns(schema: StructType, added: str) -> StructType:
    """A schema with more columns at its end, given as ``"name type, ..."``."""
    return StructType([*schema.fields, *StructType.fromDDL(added).fields])
