"""Repeated word runs against a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from evenkeel.llm import blocks
from evenkeel.llm.repeated_words import remove_repeated_words


def brute_force(rows, window):
    docs = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in docs:
        for s in range(len(words) - window + 1):
            key = tuple(words[s : s + window])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, words in docs:
        gone = set()
        for s in range(len(words) - window + 1):
            if first[tuple(words[s : s + window])] < i:
                gone.update(range(s, s + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out[i] = (len(words), len(gone), kept)
    return out


def made_up_rows(n=120, seed=3):
    rng = random.Random(seed)
    words = [f"w{i}é" for i in range(60)]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 40))) for _ in range(12)]
    rows = []
    for i in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.4 else "\n ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(rng.randint(0, 5))]
        rows.append((i * 3, "  ".join(parts)))
    rows += [(1000, None), (1001, ""), (1002, " \t"), (1003, "same " * 50), (1004, "same " * 20), (1005, rows[7][1]), (1006, rows[7][1]), (1007, "a b " * 14)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("window", "block_bytes"), [(13, 1 << 20), (13, 2000), (4, 3000)])
def test_equals_brute_force(spark, window, block_bytes):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_words(docs, window, block_bytes).collect()}
    assert got == brute_force(rows, window)


def test_empty_table(spark):
    assert remove_repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, text), (1, text), (None, text)]
    got = remove_repeated_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.n_removed) for r in got) == [(-1, 20), (1, 0), (1, 0)]


def test_buckets_of_hashes_follow_their_value():
    """Whole numbers of any size give the same buckets; a block only names those that it uses."""
    rng = np.random.default_rng(3)
    keys = np.unique(np.concatenate([rng.integers(0, 2**64, 500, np.uint64), np.array([0, 2**63, 2**64 - 1], np.uint64)]))
    for n in (1, 3, 64, 12_500_000):
        used, edges = blocks.bucket_edges(keys, n)
        found = np.repeat(used, np.diff(edges))
        assert found.tolist() == [int(k) * n >> 64 for k in keys.tolist()]
    assert [len(x) for x in blocks.bucket_edges(keys[:0], 5)] == [0, 1]
