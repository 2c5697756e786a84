"""Periodic runs, ranked search and source mixing against plain versions, on small made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pytest
from plain_versions import blank_words, periodic_runs, ranked, without_run_copies

from voltaic.llm import lexical_search, periodic_runs as runs_module, source_mixing
from voltaic.llm.text_arrays import TextBatch

DOCS = "doc_id long, text string, runs string, score double"  # the last two clash with added columns


def repetitive_texts() -> list[str | None]:
    """Made up for the test: few different words, and stretches that repeat."""
    chance = random.Random(8)
    texts: list[str | None] = [None, "", " \t\n", "one", "a" * 3000, " ".join(["same"] * 500), "x y z " * 4, "a b c d e f " * 2,
                               "a b c d e f " * 2 + "a", " ".join(["a", "b"] * 6), " ".join(["a"] * 11), " ".join(["a"] * 12)]
    for _ in range(150):
        different = chance.choice([1, 2, 2, 3, 40])
        words = [str(chance.randrange(different)) for _ in range(chance.randint(1, 160))]
        for _ in range(chance.randint(0, 3)):
            low = chance.randrange(len(words))
            high, period = chance.randint(low, len(words)), chance.randint(1, len(words) // 3 + 1)
            words[low:high] = islice(cycle(words[low:low + period]), high - low)
        texts.append(chance.choice([" ", "\n", "  \t"]).join(words))
    return texts


def test_runs(spark):
    texts = repetitive_texts()
    rows = runs_module.find_runs(spark.createDataFrame([(i, t, "x", 1.0) for i, t in enumerate(texts)], DOCS)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = blank_words(texts[row.doc_id])
        assert [tuple(run) for run in row.runs] == periodic_runs(words), words
        assert row.collapsed_text == without_run_copies(words)
    assert sum(len(row.runs) for row in rows) > 100


def test_runs_of_long_repetitive_texts():
    for words in (np.zeros(200_000), np.tile(np.arange(70_000), 3), np.tile(np.r_[np.zeros(50), 1], 2000)):
        runs = runs_module.runs_of(words.astype(np.uint64) + np.uint64(1), np.zeros(len(words), dtype=np.int64))
        assert max(runs.ends - runs.starts) == len(words)


def test_regular_words_have_different_hashes():
    one = "a"
    while len(one) < 2048:
        one += one.translate({97: 98, 98: 97})
    texts = TextBatch(pa.array([one, one.translate({97: 98, 98: 97}), "z " + one]))
    first, other, _, again = texts.hashes(texts.words())
    assert first == again != other


def search_tables() -> tuple[list, list]:
    chance = random.Random(4)
    words = ["Ärger", "the", "THE", "of", "k9", "日本"] + [f"w{i}" for i in range(60)]
    docs = [" ".join(chance.choices(words, weights=[9] * 6 + [1] * 60, k=chance.randint(1, 80))) for _ in range(150)]
    docs += [None, "", "!!! --", docs[0], docs[0], "the" * 4000, "w1 " * 3000, "w1,w2;W3_w4"]
    common = "the of w1 w2 w3"
    items = [f"{common} {' '.join(chance.sample(words, 8))}" for _ in range(25)] + [None, "", "nowhere found", "w5", "the the the", common, common]
    return list(enumerate(docs)), list(enumerate(items))


@pytest.mark.parametrize("group_terms", [lexical_search.GROUP_TERMS, 60])
def test_search(spark, monkeypatch, group_terms):
    docs, items = search_tables()
    monkeypatch.setattr(lexical_search, "GROUP_TERMS", group_terms)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 20_000)
    found = lexical_search.rank_documents(
        spark.createDataFrame([(i, t, "x", 1.0) for i, t in docs], DOCS).repartition(3), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect())) == ranked(docs, items)


def test_items_share_sets():
    items = [[0, 1, 2, 3], [0, 1, 2, 4], [0, 1, 2], [5], [0, 1, 5]]
    sets = lexical_search.SharedSets([list(item) for item in items], 6)
    assert len(sets.parts) < sum(map(len, items)) and sets.rounds
    scores = np.zeros((sets.n_nodes, 2), dtype=np.int64)
    scores[:6] = np.array([[1, 10, 100, 1000, 10000, 100000], [2] * 6]).T
    assert sets.add_up(scores).tolist() == [[1111, 8], [10111, 8], [111, 6], [100000, 2], [100011, 6]]


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id int, text string")
    assert lexical_search.rank_documents(docs, items).count() == 0
    assert lexical_search.rank_documents(docs, spark.createDataFrame([(1, "a")], items.schema)).count() == 0
    assert lexical_search.rank_documents(spark.createDataFrame([(None, "a", "", 1.0), (2, "a", "", 1.0)], DOCS),
                                         spark.createDataFrame([(None, "a"), (None, "b")], items.schema)).collect() == [(None, 1, 2, 182 * 333333)]


def plain_targets(sizes: dict, weights: dict) -> dict:
    """Deal words out by weight; sources over their limit stop there and the rest is dealt again."""
    targets, total = {}, sum(sizes.values())
    while len(targets) < len(sizes):
        free = [s for s in sizes if s not in targets]
        left = total - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        targets |= over or share
    return targets


def test_mixing(spark):
    chance = random.Random(6)
    docs = [(i, chance.choice([None, "a", "B", "b", "c", "c", "c", "c", "é"]), chance.choice([0, 1, 5, 40, None])) for i in range(800)]
    docs += [(1000, "tiny", 2), (1001, "none", 0), (1002, "none", None), (1003, "huge", 3000), (None, "a", 4), (7, "a", 5), (7, "a", 5)]
    table = spark.createDataFrame([(*doc, 9) for doc in docs], "doc_id long, source string, size int, taken int")
    names = sorted({s for _, s, _ in docs}, key=lambda s: (s is None, s))
    weights = dict(zip(names, cycle([1, 2, 3])))
    weight_table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    rows = source_mixing.mix_sources(table, weight_table).collect()
    assert len(rows) == len(docs)
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row["size"]
    targets = plain_targets(sizes, weights)
    assert all(row.target == pytest.approx(targets[row.source]) and row.source_size == sizes[row.source] for row in rows)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    again = source_mixing.mix_sources(table.repartition(5), weight_table).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


def test_mixing_keeps_sources_without_weight_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", 4), (2, "b", 6)], "doc_id long, source string, size int")
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert {r.doc_id: (r.taken, r.target) for r in source_mixing.mix_sources(docs, weights).collect()} == {1: (10, 10.0), 2: (0, 0.0)}
    assert source_mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_repeated_texts(spark):
    mixed = spark.createDataFrame([(1, " a  b c", 3, 8), (2, "d", 1, 0), (3, "e\nf", 2, 2), (4, None, 0, 0)], "doc_id int, text string, size long, taken long")
    found = source_mixing.repeat_texts(mixed).orderBy("doc_id", "copy").select("doc_id", "text").collect()
    assert list(map(tuple, found)) == [(1, " a  b c"), (1, " a  b c"), (1, "a b"), (3, "e\nf")]


def test_documents_are_mixed_by_source_order(spark, tmp_path):
    spark.createDataFrame([(1, "b", "x y"), (2, "a", "x y z"), (3, None, None)], "doc_id long, source string, text string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    rows = source_mixing.mix_documents(spark, str(tmp_path)).orderBy("doc_id").select("doc_id", "size", "target", "taken").collect()
    assert [(r.doc_id, r["size"], r.taken) for r in rows] == [(1, 2, 3), (2, 3, 1), (3, 0, 0)]
