"""The stages in turn on small, made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijk", k=5)) for _ in range(400)]
    write = lambda n: " ".join(rng.choices(words, k=n))
    passage, text = write(80), write(120)
    rows = [(1, text), (2, text), (3, None), (4, "12 34"), (5, write(60) + " " + passage), (6, passage + " " + write(60)), (7, "write to me@home.example " + write(50)), (8, "Kürzer é")]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en" if i != 8 else None, "s", len(t or "")) for i, t in rows], columns)
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        seen[name] = {r.doc_id: r for r in docs.collect()}
        if name != "best-fit packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert set(seen["language ID"]) == {1, 2, 5, 6, 7, 8} and seen["language ID"][8].lang == "en"
    assert set(seen["SimHash near-dedup"]) == {1, 5, 6, 7, 8}
    assert not any(passage[:200] in r.text for r in seen["suffix-array dedup"].values())
    assert seen["suffix-array dedup"][1].text == text
    assert seen["PII"][7].text.startswith("write to [email] ")
    assert set(seen["best-fit packing"]) == {1, 5, 6, 7, 8}


def test_replacement_characters_of_the_input_stay(spark):
    # Made up for the test: U+FFFD in whole texts, and characters cut in the middle.
    docs = spark.createDataFrame([(1, "a \ufffd b\x01b", "en", "s", 7)], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.repeated_text(spark, docs, "").first().text == "a \ufffd b\x01b"
    cut = spark.createDataFrame([(bytearray(b"\x82a\xef\xbf\xbdb\x01b\xe2\x82"),)], "kept binary")
    assert cut.select(corpus_pipeline.without_cut_characters(cut["kept"].cast("string"))).first()[0] == "a\ufffdb\x01b"


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
