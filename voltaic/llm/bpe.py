"""Byte-level BPE: texts to token ids and back, with a public vocabulary file.

Encoding splits a text into pieces (the usual letters / digits / punctuation /
white-space pattern) and merges pairs of symbols inside each piece. The merging is
done for all new pieces of a batch at once: their symbols lie in one flat numpy
array, a binary search over the sorted keys of all known pairs gives each
neighbouring pair its rank, and each round joins the lowest-ranked pair of every
piece. Pieces already seen by the task are looked up.

Nulls and empty texts have no tokens and decode to an empty text.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.text_arrays import slices

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KNOWN_PIECES = 400_000  # pieces a task remembers before it starts afresh
KNOWN_IDS = 4_000_000  # and the ids they may have together, as single pieces can be long
NO_PAIR = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable letter that vocabulary files use for each byte value."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class Vocabulary:
    """Token ids, merge ranks and special tokens of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _byte_letters()
        byte_of = {letter: value for value, letter in enumerate(letters)}
        ids: dict[str, int] = content["model"]["vocab"]
        self.byte_ids = np.array([ids[letter] for letter in letters], dtype=np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        self.special = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
        tokens = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        tokens |= {i: text.encode() for text, i in self.special.items()}
        size = max(tokens) + 1
        spelled = [tokens.get(i, b"") for i in range(size)]
        self.token_bytes = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.token_ends = np.cumsum([len(s) for s in spelled])
        self.token_sizes = np.array([len(s) for s in spelled], dtype=np.int64)
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) \
            if self.special else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; NO_PAIR where the file has no such merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in one flat array, and the number of ids of each piece."""
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        symbols = self.byte_ids[data]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        done_symbols, done_owner = [], []
        ranks = self._pair_ranks(symbols, owner)
        while len(symbols):
            first = np.concatenate(([0], np.flatnonzero(np.diff(owner)) + 1))
            lowest = np.minimum.reduceat(ranks, first)
            sizes = np.diff(np.append(first, len(symbols)))
            open_piece = np.repeat(lowest < NO_PAIR, sizes)
            if not open_piece.all():
                done_symbols.append(symbols[~open_piece])
                done_owner.append(owner[~open_piece])
                keep = lowest < NO_PAIR
                symbols, owner, ranks = symbols[open_piece], owner[open_piece], ranks[open_piece]
                lowest, sizes = lowest[keep], sizes[keep]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a run such as "aaaa" the pairs overlap: every second one is joined, from the left.
            follows = np.concatenate(([False], np.diff(at) == 1))
            run_start = np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            changed = np.zeros(len(symbols), dtype=bool)
            changed[at] = True
            symbols, owner, ranks, changed = symbols[keep], owner[keep], ranks[keep], changed[keep]
            # Only pairs next to a joined symbol have a new rank.
            stale = np.flatnonzero(changed | np.concatenate((changed[1:], [False])))
            ranks[stale] = self._pair_ranks(symbols, owner, stale)
        if not done_symbols:
            return np.zeros(0, dtype=np.int64), np.zeros(len(pieces), dtype=np.int64)
        all_owner = np.concatenate(done_owner)
        order = np.argsort(all_owner, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(all_owner, minlength=len(pieces))

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Rank of the pair that begins at each index (or at the given ones)."""
        at = np.arange(len(symbols)) if at is None else at
        after = np.minimum(at + 1, max(len(symbols) - 1, 0))
        inside = (at + 1 < len(symbols)) & (owner[at] == owner[after]) if len(symbols) else np.zeros(0, dtype=bool)
        return np.where(inside, self.ranks(symbols[at], symbols[after]), NO_PAIR)


class Encoder:
    """Encodes texts, remembering the ids of pieces it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.split = vocabulary, regex.compile(PIECES)
        self.forget()

    def forget(self) -> None:
        special = self.vocabulary.special
        self.known = dict(zip(special, range(len(special)), strict=True))
        self.ids = np.array(list(special.values()), dtype=np.int32)
        self.sizes = np.ones(len(special), dtype=np.int64)

    def pieces(self, text: str) -> list[str]:
        special = self.vocabulary.special_pattern
        if special is None or not any(token in text for token in self.vocabulary.special):
            return self.split.findall(text)
        found, start = [], 0
        for match in special.finditer(text):
            found += [*self.split.findall(text[start:match.start()]), match[0]]
            start = match.end()
        return found + self.split.findall(text[start:])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one flat array, and the number of ids of each text."""
        if len(self.known) > KNOWN_PIECES or len(self.ids) > KNOWN_IDS:
            self.forget()
        split = [self.pieces(text) for text in texts]
        new = list({piece for pieces in split for piece in pieces}.difference(self.known))
        if new:
            ids, sizes = self.vocabulary.merge([piece.encode() for piece in new])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
            self.sizes = np.concatenate((self.sizes, sizes))
        n_pieces = [len(pieces) for pieces in split]
        at = np.fromiter((self.known[piece] for pieces in split for piece in pieces), dtype=np.int64, count=sum(n_pieces))
        ends = np.cumsum(self.sizes)
        ids = gather(self.ids, ends[at] - self.sizes[at], self.sizes[at])
        total = np.concatenate(([0], np.cumsum(self.sizes[at])))
        last = np.cumsum(n_pieces)
        return ids, total[last] - total[last - n_pieces]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values of many ranges, one range after the other."""
    ends = np.cumsum(sizes)
    if not len(ends):
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    return Encoder(Vocabulary(path))


def bpe_ids(text: Column | str, vocabulary_file: str) -> Column:
    """The token ids of a text as ``array<int>``."""

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        encoder = load_encoder(vocabulary_file)
        parts = []
        for part in slices([pa.record_batch([column], ["text"])]):
            ids, sizes = encoder.encode(part.column(0).fill_null("").to_pylist())
            parts.append(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(ids)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def bpe_text(ids: Column | str, vocabulary_file: str) -> Column:
    """The text that token ids stand for; bytes that are not UTF-8 become U+FFFD, unknown ids nothing."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        words = load_encoder(vocabulary_file).vocabulary
        parts = []
        for start in range(0, len(column), 256):
            part = column.slice(start, 256)
            flat = np.asarray(part.flatten().fill_null(-1), dtype=np.int64)
            flat = np.where((flat >= 0) & (flat < len(words.token_sizes)), flat, -1)
            sizes = np.where(flat >= 0, words.token_sizes[flat], 0)
            data = gather(words.token_bytes, words.token_ends[flat] - words.token_sizes[flat], sizes).tobytes()
            counts = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(part), 0), dtype=np.int64)
            total = np.concatenate(([0], np.cumsum(sizes)))
            ends = total[np.cumsum(counts)]
            parts.append(pa.array([data[a:b].decode("utf-8", "replace") for a, b in
                                   zip([0, *ends[:-1]], ends, strict=True)], pa.string()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode(ids)


def default_vocabulary(folder: str | None = None) -> str:
    """The 50k byte-level vocabulary in a tokenizer folder (by default the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    vocabulary = default_vocabulary()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = docs.select("doc_id", bpe_ids("text", vocabulary).alias("token_ids"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe_text("token_ids", vocabulary).cast("binary"), 256).alias("decoded_sha256"))
