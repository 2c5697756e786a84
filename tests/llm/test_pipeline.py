"""The corpus pipeline on small made-up documents: every stage's decision takes effect."""

from __future__ import annotations

import random

from plain_versions import digest
from tokenizers import Tokenizer

import corpus_pipeline
from voltaic.llm import bpe


def test_each_stage_decides(spark, tmp_path):
    chance = random.Random(12)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne") for b in ("ron", "vel", "dis", "pu", "mar", "tes", "lin")]

    def prose(n: int) -> str:
        return " ".join(chance.choices(words, k=n)) + "."

    item, clean = prose(30), [prose(80) for _ in range(6)]
    texts = [*clean, "too short", None, "", "spam " * 60, "#$% " * 40,  # 6 to 10: rejected
             clean[0], clean[1].replace("ka", "ka", 1) + " more",  # 11 and 12: an exact and a near copy
             f"{prose(40)} {item} {prose(40)}", f"{prose(900)} {item}",  # 13 is contaminated, 14 holds too little of the item
             prose(60) + " Write to made.up@mail.example or 10.0.0.1"]
    rows = [(i, text, "en", "s", len(text or ""), "id", "key") for i, text in enumerate(texts)]
    # The last two columns have names that joins might use.
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _id string, _key string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, item), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [0, 1, 2, 3, 4, 5, 14, 15]
    assert all(digest(found[i].text) == digest(texts[i]) for i in found if i != 15)
    assert found[15].text.endswith(" Write to [EMAIL] or [IP]") and found[15].n_chars == len(found[15].text)
    tokenizer = Tokenizer.from_file(bpe.default_vocabulary())
    tokenizer.no_truncation()
    assert all(list(r.token_ids) == tokenizer.encode(r.text, add_special_tokens=False).ids for r in found.values())
    assert found[0]._id == "id" and found[0]._key == "key"


def test_nothing_to_clean(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
