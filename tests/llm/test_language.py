"""Held-out accuracy of the language network, on invented words."""

from __future__ import annotations

import random

from evenkeel.llm.language import identify_languages, train_network, training_texts

SYLLABLES = {"aa": ["tha", "ing", "sh", "wh", "er"], "bb": ["ción", "lla", "ñe", "os", "que"], "cc": ["sch", "ung", "ß", "ei", "zu"]}


def made_up(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_predicts_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, lang, rng.randint(3, 400)), lang) for i in range(600) for lang in [rng.choice(list(SYLLABLES))]]
    docs = spark.createDataFrame([*rows[:400], (900, None, "aa"), (901, "text", None)], "doc_id long, text string, lang string")
    network = train_network(*training_texts(docs), epochs=5)
    assert network.languages == list(SYLLABLES)
    odd = [(700, None, None), (701, "", "aa"), (702, "12 !?", "aa")]
    asked = spark.createDataFrame([*rows[400:], *odd], "doc_id long, text string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(asked, network).collect()}
    assert [found[i] for i in (700, 701, 702)] == [("und", 0.0)] * 3
    assert sum(found[i][0] == lang for i, _, lang in rows[400:]) >= 0.97 * 200
    assert all(0 <= score <= 1 for _, score in found.values())


def test_copies_are_learnt_from_once(spark):
    rows = [("one text", "aa")] * 3000 + [(f"other {i}", "aa") for i in range(5)] + [(f"text {i}", "bb") for i in range(300)]
    texts, labels = training_texts(spark.createDataFrame(rows, "text string, lang string"), limit=20)
    assert len(set(texts)) == len(texts)
    assert (labels.count("aa"), labels.count("bb")) == (6, 10)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert training_texts(docs) == ([], [])
    assert identify_languages(docs, None).first().lang_pred == "und"


def test_signs_that_are_no_letters_and_very_long_texts(spark):
    texts = ["10² ½ ①", "٣٤", "the of and " * 100_000, "x"]
    network = train_network(["the of and", "der die und"], ["en", "de"])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.lang_pred for r in identify_languages(table, network).orderBy("doc_id").collect()]
    assert found[:2] == ["und", "und"] and set(found[2:]) <= {"en", "de"}
