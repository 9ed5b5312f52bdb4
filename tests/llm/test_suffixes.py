"""Repeated byte strings against a brute-force search."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from evenkeel.llm.suffixes import multikey_order, remove_repeated_bytes


def brute_force(rows, window):
    docs = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[s : s + window] for _, d in docs for s in range(len(d) - window + 1))
    out = {}
    for i, d in docs:
        gone = np.zeros(len(d) + 2, bool)
        for s in range(len(d) - window + 1):
            if seen[d[s : s + window]] > 1:
                gone[s + 1 : s + 1 + window] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1])
        kept = bytes(b for b, g in zip(d, gone[1:], strict=False) if not g)
        out[i] = (len(d), int(gone.sum()), edges[::2].tolist(), edges[1::2].tolist(), kept)
    return out


def made_up_rows(seed):
    rng = random.Random(seed)
    letters = "abcdeé \n"
    passages = ["".join(rng.choices(letters, k=rng.randint(20, 700))) for _ in range(15)]
    rows = []
    for i in range(90):
        parts = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            cut = rng.randint(0, len(p) // 2)
            parts.append(p[cut : rng.randint(cut, len(p))] if rng.random() < 0.6 else "".join(rng.choices(letters, k=rng.randint(1, 300))))
        rows.append((i, "".join(parts)))
    rows += [(1000, None), (1001, ""), (1002, "x" * 450), (1003, "xy" * 150), (1004, "z" * 200), (1005, "q" * 201), (1006, rows[5][1]), (1007, rows[5][1])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("window", "block_bytes", "seed"), [(200, 1 << 20, 1), (200, 4000, 2), (50, 3000, 3), (37, 9000, 4)])
def test_equals_brute_force(spark, window, block_bytes, seed):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, kept int")
    found = remove_repeated_bytes(docs, window, block_bytes).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.starts, r.stops, bytes(r.kept)) for r in found}
    assert got == brute_force(rows, window)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_multikey_order_sorts_by_all_tokens():
    rng = np.random.default_rng(1)
    tokens = [rng.integers(0, 9, 60_000).astype(np.uint64), rng.integers(0, 2**60, 60_000).astype(np.uint64)]
    order = multikey_order(tokens)
    assert (np.stack(tokens)[:, order] == np.stack(tokens)[:, np.lexsort(tokens[::-1])]).all()
