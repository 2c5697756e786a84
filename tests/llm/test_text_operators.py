"""Text operators against plain versions, on small made-up documents with odd rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from plain_versions import (
    benchmark_words, blank_words, digest, near_pairs, personal_spans, quality_measures, without_repeats)
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltaic.llm import benchmark_overlap, bpe, licences, near_duplicates, personal_data, quality_model, quality_rules
from voltaic.llm import repeated_passages, sharding, toxicity
from voltaic.llm.labelled import is_held_out, training_sample

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta", "Ré") for b in ("ron", "vel", "dis", "pu", "n", "x", "日")]


def made_up_documents() -> list[tuple[int, str | None]]:
    chance = random.Random(3)
    texts = [" ".join(chance.choices(WORDS, k=chance.randint(1, 120))) for _ in range(30)]
    near = texts[0].split() * 2
    texts += [None, "", " \n\t ", "!!!", "one", texts[1], texts[1], " ".join(near), " ".join(near[:-1] + ["other"])]
    texts += [texts[2] + " " + texts[3], "a" * 5000, " ".join(["same"] * 40), texts[4] + "\n" + texts[4]]
    # Addresses and numbers are made up for the test.
    texts += ["Write to a.b@mail.example, call +49 (30) 1234-5678, card 4111 1111 1111 1111, host 10.0.0.1 or 999.1.1.1",
              "1.2.3.4.5.6.7.8 a@b@c.d.e +1 2 3 4111-1111-1111-1112"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Tables with a clashing extra column, and an item shorter than a window."""
    path = str(tmp_path_factory.mktemp("texts"))
    docs = made_up_documents()
    spark.createDataFrame([(i, t, "x", 1.5) for i, t in docs], "doc_id long, text string, kept string, score double") \
        .write.parquet(f"{path}/documents.parquet")
    items = [(1, " ".join(docs[5][1].split()[:20])), (2, "one"), (3, None), (4, ""), (5, docs[2][1])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(df, *columns) -> dict:
    return {row[0]: tuple(row[1:]) if len(row) > 2 else row[1] for row in df.select("doc_id", *columns).collect()}


def test_tokens(spark, folder):
    tokenizer = Tokenizer.from_file(bpe.default_vocabulary())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    wanted = {}
    for i, text in made_up_documents():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        wanted[i] = (len(ids), digest(",".join(map(str, ids))), digest(text or ""))
    assert by_id(bpe.tokenize_documents(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == wanted


def test_near_duplicates(spark, folder):
    links = dict.fromkeys((i for i, _ in made_up_documents()), 0)
    pairs = near_pairs([(i, text or "") for i, text in made_up_documents()])
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    found = by_id(near_duplicates.find_near_duplicates(spark, folder), "class_id", "n_links")
    assert {i: n for i, (_, n) in found.items()} == links
    assert all(found[a][0] == found[b][0] for a, b in pairs)
    kept = near_duplicates.keep_one_of_each(spark.read.parquet(f"{folder}/documents.parquet"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({group for group, _ in found.values()})


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    base = [f"w{i}" for i in range(100)]
    docs = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1:]])) for i in range(0, 100, 2)]
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 4000)
    rows = near_duplicates.group_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    links = dict.fromkeys((i for i, _ in docs), 0)
    for a, b in near_pairs(docs):
        links[a] += 1
        links[b] += 1
    assert {r.class_id for r in rows} == {0}
    assert sum(r.n_links for r in rows) >= 0.98 * sum(links.values())
    assert all(r.n_links <= links[r.doc_id] for r in rows)


def test_texts_of_one_template_keep_their_near_copies(spark, monkeypatch, tmp_path):
    chance = random.Random(8)
    frame, docs = [f"w{i}" for i in range(150)], []
    for i in range(0, 160, 2):  # 60% of the words are the same in all, then each text has a copy at a similarity near 0.8
        words = frame + [f"own{i}-{k}" for k in range(60)]
        copy = words.copy()
        for place in chance.sample(range(2, 205), 4):
            copy[place] = f"new{i}-{place}"
        docs += [(i, " ".join(words)), (i + 1, " ".join(copy))]
    monkeypatch.setattr(near_duplicates, "CROWD", 20)
    rows = near_duplicates.group_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    linked = {r.doc_id: r.class_id for r in rows}
    pairs = near_pairs(docs)
    assert len(pairs) >= 70
    assert sum(linked[a] == linked[b] for a, b in pairs) >= 0.98 * len(pairs)
    assert sum(r.n_links for r in rows) <= 2 * len(pairs)
    classes = spark.createDataFrame(
        [(i, len(words), near_duplicates._prefixes([words])[0].tolist()) for i, words in enumerate(
            near_duplicates.shingle_sets(pa.array([text for _, text in docs])))], "set_key long, n_shingles long, prefixes array<int>")
    chosen = near_duplicates._choose_prefixes(classes, str(tmp_path / "forest"))
    assert chosen.where("uses_long").select("set_key").distinct().count() > 80


def test_repeated_passages(spark, folder):
    found = by_id(repeated_passages.remove_repeated_passages(spark, folder), "n_words", "n_removed", "kept_sha256")
    assert found == without_repeats(made_up_documents())


def test_repeated_passages_with_text_ids(spark):
    docs = [(f"doc-{i:03}", text) for i, text in made_up_documents()]
    found = repeated_passages.cut_repeated_passages(spark.createDataFrame([*docs, (None, docs[0][1])], "doc_id string, text string"))
    rows = {r.doc_id: (r.n_words, r.n_removed, digest(r.kept_text)) for r in found.collect()}
    assert rows.pop(None)[1] == rows["doc-000"][0]
    assert rows == without_repeats(docs)


def test_benchmark_passages(spark, folder):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    found = by_id(benchmark_overlap.find_benchmark_text(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found == benchmark_words(made_up_documents(), items)


def test_personal_data(spark, folder):
    wanted = {i: digest(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in personal_spans(text)))
              for i, text in made_up_documents()}
    assert by_id(personal_data.find_personal_data(spark, folder), "base_sha256") == wanted


def test_bank_numbers_before_other_words(spark):
    # The bank numbers are published examples.
    german, british = "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819"
    texts = [f"{german} BIC COBADEFFXXX", f"IBAN {german} EUR 20", f"{german} 2027 01", f"{british} {german} {british}", f"{german}1", german[:-1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = by_id(docs.select("doc_id", F.transform(personal_data.personal_data(F.col("text")), lambda s: F.when(
        s["kind"] == "iban", s["value"])).alias("found")), "found")
    assert [[v for v in found[i] if v] for i in range(len(texts))] == [[german]] * 3 + [[british, german, british], [], []]


def test_masks_cover_all_spans(spark):
    # Numbers and addresses are made up for the test.
    texts = {"+33.6.12.34.56.78": "[PHONE]", "Call +33.6.12.34.56.78, é 日 a.b@mail.example!": "Call [PHONE], é 日 [EMAIL]!",
             "nothing": "nothing", "": "", None: None, "10.0.0.1 10.0.0.2": "[IP] [IP]",
             "é 10.0.0.1, a@b.example; " * 300 + "end": "é [IP], [EMAIL]; " * 300 + "end"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert by_id(docs.withColumn("text", personal_data.masked(F.col("text"))), "text") == dict(enumerate(texts.values()))


def test_quality_measures_and_verdict(spark, folder):
    rows = by_id(quality_rules.rate_documents(spark, folder), *quality_rules.MEASURES, "base_failed", "kept")
    for i, text in made_up_documents():
        n_words, chars, symbols, lines, repeated = quality_measures(text)
        assert rows[i][:5] == (n_words, chars, symbols, lines, repeated)
        assert rows[i][5] == (n_words < 10 or 100 * repeated > 20 * n_words)
        assert not (rows[i][5] and rows[i][6])


def test_shards(spark, folder):
    rows = sharding.shard_documents(spark, folder, 4).collect()
    assert len(rows) == len(made_up_documents())
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("rate, column", [(toxicity.rate_toxicity, "toxic"), (quality_model.rate_quality, "quality")])
def test_classifiers_rank_held_out_documents(spark, data_root, rate, column):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", F.col(column).alias("label"))
    rows = rate(spark, f"{data_root}/sf0.01").where("held_out").join(labels, "doc_id").collect()
    good, bad = [r.score for r in rows if r.label == 1], [r.score for r in rows if r.label == 0]
    assert sum(g > b for g in good for b in bad) > 0.85 * len(good) * len(bad)


def test_licences(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n"
           "list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above "
           "copyright notice, this list of conditions and the following disclaimer in the documentation\nand/or other "
           "materials provided with the distribution.")
    texts = [(bsd, ["BSD-2-Clause"]), ("Some text\nReleased under the MIT License.", ["MIT"]), (None, []), ("", []),
             ("She had a license to sail.", []), ("This work is licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"])]
    found = licences.find_licences(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id int, text string"))
    assert {r.doc_id: r.licences for r in found.collect()} == {i: wanted for i, (_, wanted) in enumerate(texts)}


# The notices that the licences themselves ask for, wrapped as in source files.
NOTICES = {
    "GPL-2.0-or-later": """/*
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.
 */""",
    "GPL-3.0-or-later": """# tool.py
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "Apache-2.0": """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.""",
    "MIT": """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.""",
    "LGPL-2.1-or-later": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    "LGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU Affero General Public License as published
    by the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.""",
    "CC0-1.0": "This work is dedicated to the public domain under CC0 1.0 Universal.",
    "GPL-2.0-only": "This file is licensed under the GNU General Public License, version 2.",
    "GPL-3.0-only": "This file is licensed under the GNU General Public License, version 3.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
}


def licences_of(spark, texts: list[str]) -> list[list[str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.licences for r in sorted(licences.find_licences(docs).collect())]


def test_standard_licence_notices(spark):
    assert dict(zip(NOTICES, licences_of(spark, list(NOTICES.values())))) == {name: [name] for name in NOTICES}
    assert {name for name, _ in licences.RULES} == {*NOTICES, "BSD-2-Clause"}


def test_licence_titles_and_spellings(spark):
    gpl2 = "  GNU GENERAL PUBLIC LICENSE\n    Version 2, June 1991\n\n Copyright (C) 1989, 1991\n\n"
    gpl3 = "  GNU GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n"
    texts = {gpl2: "GPL-2.0-only", gpl2 + NOTICES["GPL-2.0-or-later"]: "GPL-2.0-only", gpl3 + NOTICES["GPL-3.0-or-later"]: "GPL-3.0-only",
             "Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/": "Apache-2.0",
             "Mozilla Public License Version 2.0\n=====\n\n1. Definitions": "MPL-2.0",
             "Creative Commons Attribution-ShareAlike 4.0 International Public\nLicense\n\nBy exercising": "CC-BY-SA-4.0",
             "Licensed under the Apache License 2.0": "Apache-2.0", "Foo is released under the GPLv3.": "GPL-3.0-only"}
    assert licences_of(spark, list(texts)) == [[name] for name in texts.values()]


def test_names_tags_and_choices_of_licences(spark):
    bsd = NOTICES["BSD-3-Clause"]
    texts = {bsd.replace("the copyright holder nor", holder): ["BSD-3-Clause"] for holder in (
        "Google Inc. nor", "the University nor", "Some Firm, Ltd. nor")}
    texts |= {f"// SPDX-License-Identifier: {name}\nint main;": [name] for name in (*NOTICES, "BSD-2-Clause")}
    texts |= {"Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
              "The public domain of law.": [], "SPDX-License-Identifier: none": []}
    assert licences_of(spark, list(texts)) == list(texts.values())


def test_one_huge_labelled_text_removes_no_other(spark):
    docs = spark.createDataFrame([(i, "x" * (500_000 if i % 7 == 0 else 10 + i)) for i in range(100)] + [(3, "longer" * 9), (5, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(3, 0), (None, 1)], "doc_id int, toxic int")
    wanted = [r.doc_id for r in docs.where(~is_held_out(F.col("doc_id"))).select("doc_id").distinct().collect() if r.doc_id % 7]
    sample = training_sample(docs, labels, "toxic").to_pylist()
    assert sorted(len(r["text"]) for r in sample) == sorted(0 if i == 5 else 10 + i for i in wanted)
    assert all(r["label"] == len(r["text"]) % 2 for r in sample if r["text"])
    some = training_sample(docs, labels, "toxic", documents=20, text_bytes=300).to_pylist()
    assert some == sample[:len(some)] and 3 < len(some) < 20 and sum(len(r["text"]) for r in some[:-1]) < 300


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.keep_one_of_each(none).count() == 0
    assert repeated_passages.cut_repeated_passages(none).count() == 0
    assert quality_rules.apply_rules(none).count() == 0
    assert benchmark_overlap.measure_overlap(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert blank_words(None) == []
