"""SimHash groups against all pairs, and the code's covering property."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from evenkeel.llm import simhash
from evenkeel.llm.components import components
from evenkeel.llm.simhash import fingerprint, fuzzy_keys, similar_components


def plain_simhash(text, words=4):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not parts:
        return 0
    shingles = [" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(rows, most):
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    prints = [(i, plain_simhash(t)) for i, t in rows]
    for i, a in prints:
        for j, b in prints:
            if i < j and (a ^ b).bit_count() <= most:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i in root}


def made_up_rows():
    rng = random.Random(5)
    words = [f"Wort{i}é" for i in range(300)]
    rows = []
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(60, 300))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" \n".join(copy))
    rows += [None, "", "  ", "one", "One", "one two three", "ONE TWO three four five", "  \x1c"]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("key_prints", [1 << 16, 3])
def test_groups_equal_all_pairs(spark, key_prints):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    found = similar_components(docs, key_prints=key_prints).collect()
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in found} == {i: plain_simhash(t) for i, t in rows}
    assert {r.doc_id: r.component_id for r in found} == groups_by_all_pairs(rows, 4)


def test_split_keys_reach_blocks_with_few_of_them(spark, monkeypatch):
    """All share 43 bits and their keys. One of two near fingerprints is alone in its block."""
    rng = random.Random(6)
    block = lambda p: xxhash.xxh64_intdigest(p.to_bytes(8, "little"), 42) % 4
    far = lambda p, others: all((p ^ o).bit_count() > 5 for o in others)
    alone = near = 0
    while block(alone) != 0 or block(near) == 0 or not only_first_keys(alone, near):
        alone = near = rng.getrandbits(20) << 43 | 12345
        for bit in rng.sample(range(43, 63), 5):
            near ^= 1 << bit
    prints = [alone, near]
    while len(prints) < 62:
        p = rng.getrandbits(20) << 43 | 12345
        if block(p) != 0 and far(p, prints):
            prints.append(p)
    monkeypatch.setattr(simhash, "BLOCK_PRINTS", 16)
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, words: docs.select("doc_id", F.col("text").cast("long").alias("fingerprint")))
    docs = spark.createDataFrame([(i, str(p)) for i, p in enumerate(prints)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar_components(docs, most=5, key_prints=40).collect()}
    assert found == {i: i for i in range(62)} | {1: 0}


def only_first_keys(a, b):
    keys, rows = fuzzy_keys(np.array([a, b], np.uint64))
    return all(k >> 24 == 0 for k in set(keys[rows == 0].tolist()) & set(keys[rows == 1].tolist()))


def test_near_fingerprints_always_share_a_key():
    rng = random.Random(2)
    for _ in range(400):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 5):
            b ^= 1 << bit
        keys, rows = fuzzy_keys(np.array([a, b], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_repeated_missing_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(4, text), (4, text), (4, "other words"), (None, text), (9, "other words"), (None, "alone here")]
    found = similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in found if r.component_id is not None) == [(-1, 4), (4, 4), (4, 4), (4, 4), (9, 4)]
    assert similar_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chains_join(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 201)} | {501: 500}


def test_long_text():
    assert fingerprint("a b c d " * 50_000, 4) == plain_simhash("a b c d " * 50_000)
