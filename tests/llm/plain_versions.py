"""What the text operators compute, one document at a time and by the plainest means."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def blank_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def without_repeats(docs: list[tuple[int, str | None]], n: int = 13) -> dict[int, tuple[int, int, str]]:
    """doc_id: (words, words removed, digest of the others)."""
    first: dict[tuple, int] = {}
    words = {i: blank_words(text) for i, text in docs}
    for i, own in words.items():
        for at in range(len(own) - n + 1):
            key = tuple(own[at:at + n])
            first[key] = min(first.get(key, i), i)
    result = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - n + 1):
            if first[tuple(own[at:at + n])] < i:
                gone.update(range(at, at + n))
        result[i] = (len(own), len(gone), digest(" ".join(w for at, w in enumerate(own) if at not in gone)))
    return result


def benchmark_words(docs: list[tuple[int, str | None]], items: list[tuple], n: int = 13) -> dict[int, tuple]:
    """doc_id: (words, words hit, items, digest of the item ids, contaminated)."""
    windows: dict[tuple, set] = {}
    for item, text in items:
        own = ascii_words(text)
        for at in range(max(len(own) - n + 1, 1) if own else 0):
            windows.setdefault(tuple(own[at:at + n]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    result = {}
    for i, text in docs:
        own, hit, found = ascii_words(text), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                which = windows.get(tuple(own[at:at + size]))
                if which:
                    hit.update(range(at, at + size))
                    found |= which
        result[i] = (len(own), len(hit), len(found), digest(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(own))
    return result


def luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def personal_spans(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, rank of the kind, end, kind) of the basic kinds, by start."""
    def digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    ]
    return sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, valid) in enumerate(kinds)
                  for m in re.finditer(pattern, text or "") if valid(m[0]))


def quality_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines equal to an earlier one, words in repeated five-word windows."""
    own = blank_words(text)
    lines = [line for line in (text or "").split("\n") if blank_words(line)]
    windows = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def shingles(text: str | None) -> frozenset:
    own = ascii_words(text)
    size = min(5, len(own))
    return frozenset(tuple(own[i:i + size]) for i in range(len(own) - size + 1)) if own else frozenset()


def near_pairs(docs: list[tuple[int, str | None]], similarity: float = 0.8) -> set[tuple[int, int]]:
    """All pairs of documents with similar shingle sets, or with equal texts."""
    sets = [(i, shingles(text), text or "") for i, text in docs]
    by_shingle: dict[tuple, list[int]] = {}
    for at, (_, own, _) in enumerate(sets):
        for shingle in own:
            by_shingle.setdefault(shingle, []).append(at)
    common = Counter((a, b) for group in by_shingle.values() for k, a in enumerate(group) for b in group[k + 1:])
    pairs = {(sets[a][0], sets[b][0]) for (a, b), n in common.items()
             if n >= similarity * (len(sets[a][1]) + len(sets[b][1]) - n)}
    wordless = [(i, text) for i, own, text in sets if not own]
    return pairs | {(i, j) for k, (i, a) in enumerate(wordless) for j, b in wordless[k + 1:] if a == b}


def periodic_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every stretch of 12 words and two periods or more, by trying all periods."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_run_copies(words: list[str]) -> str:
    gone = {i for start, length, period in periodic_runs(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def ranked(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], best: int = 50) -> list[tuple]:
    """(item, rank, document, score), scoring every document for every item."""
    terms = {i: Counter(ascii_words(text)) for i, text in docs}
    n_docs, n_terms = sum(map(bool, terms.values())), sum(map(Counter.total, terms.values()))
    held_by = Counter(term for own in terms.values() for term in own)
    result = []
    for item, text in items:
        scores = []
        for doc, own in terms.items():
            length = 50 + 50 * own.total() * n_docs // max(n_terms, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[term] + 1)))
                                * (1_000_000_000 * own[term] // (1000 * own[term] + 20 * length)) for term in set(ascii_words(text)) & set(own)), doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1) if score < 0]
    return sorted(result)
