"""Ranked documents against SQL over whole tables and a plain computation of every score."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from evenkeel.llm import ranked_search as module
from evenkeel.llm.ranked_search import RANKED_SEARCH_SQL, QueryTile, ranked_search, run_ranked_search, terms
from tests.oracle import assert_same

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def test_terms():
    text = "Ärger, ÄRGER naïve wORD_x2\x00y\x85z \U0001f600!½-9\x7f"
    assert [t.decode() for t in terms(text)] == lowered(text)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_sql(spark, scale):
    tables = str(Path(os.environ["TEST_DATA_DIR"]) / scale)
    assert_same(run_ranked_search(spark, tables), RANKED_SEARCH_SQL, tables)


def expected(docs, items, k):
    counts = [(i, Counter(lowered(t))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = set()
    for item, text in items:
        scored = []
        for i, own in counts:
            spread = 25 + 75 * own.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 8 * spread))
                for w in lowered(text)
                if own[w]
            )
            scored += [(-score, i)] if score else []
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)}
    return out


def test_ties_passes_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "PASS_BYTES", 60)
    monkeypatch.setattr(module, "QUERY_TILE", 2)
    rng = np.random.default_rng(5)
    docs = [(i, " ".join(f"w{x}" for x in rng.zipf(1.5, 30) % 40)) for i in range(300)]
    docs += [(i, "same W1 text, same w2 text") for i in range(300, 360)]
    docs += [(400, None), (401, ""), (402, "?!"), (403, "w3 " * 200_000), (None, "w1 w2")]
    items = [("a", "w1 w2 w1"), ("b", "same"), ("c", "nowhere"), ("d", ""), ("e", "w3 " * 50), ("f", "W5 w6 text"), ("g", "w7 w8 w9")]
    table = spark.createDataFrame([(i, t, 1.5) for i, t in docs], "doc_id long, text string, score double").repartition(5)
    asked = spark.createDataFrame([*items, items[0], ("h", None)], "item_id string, text string")
    found = [tuple(r) for r in ranked_search(table, asked, 7).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(docs, items, 7)


def test_sums_beyond_a_double_are_exact():
    weights = np.array([28_001, 3])
    tile = QueryTile([Counter({0: 1_000_003, 1: 1})], weights)
    scores = tile.scores(np.array([0, 0]), np.array([0, 1]), np.array([999_999, 999_983]), 1)
    assert len(tile.parts) > 1 and scores[0, 0] == 28_001 * 1_000_003 * 999_999 + 3 * 999_983 > 1 << 53


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(docs, some).collect() == ranked_search(some.toDF("doc_id", "text"), items).collect() == []
