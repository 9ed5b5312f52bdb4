"""Shards against the best cut of all groups, found by walking over every one of them."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash

from evenkeel.llm.shards import even_shards, run_even_shards


def smallest_maximum(sizes, shards):
    """The best largest range of ``sizes`` in ``shards`` ranges, by walking the whole list per capacity."""
    low, high = max(sizes), sum(sizes)
    while low < high:
        middle, used, room = (low + high) // 2, 1, (low + high) // 2
        for size in sizes:
            if size > room:
                used, room = used + 1, middle
            room -= size
        low, high = (low, middle) if used <= shards else (middle + 1, high)
    return low


def check(found, docs, shards):
    texts = dict(docs)
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in docs)
    groups, sizes, slots = {}, Counter(), {}
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert groups.setdefault(data, r.shard) == r.shard
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    whole = Counter()
    for r in found:
        whole[(texts[r.doc_id] or "").encode()] += r.size
    left, total = shards, sum(whole.values())
    for data, size in whole.most_common():
        if size * left < total:
            break
        assert sizes[groups[data]] == size  # alone in its shard
        left, total = left - 1, total - size
        del whole[data]
    if whole:
        order = sorted(whole, key=lambda data: xxhash.xxh64_intdigest(data, seed=42))
        most = max(sizes[s] for s in {groups[data] for data in whole})
        assert most == smallest_maximum([whole[data] for data in order], left)


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_real_documents(spark, shards):
    table = spark.read.parquet(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1" / "documents.parquet")).select("doc_id", "text")
    check(even_shards(table, shards).collect(), [tuple(r) for r in table.collect()], shards)


def test_hot_groups_and_odd_texts(spark):
    rng = np.random.default_rng(2)
    docs = [(i, "x" * int(size)) for i, size in enumerate(rng.integers(0, 3000, 2000))]
    docs += [(i, "the same text " * 30) for i in range(2000, 4000)] + [(i, None if i % 2 else "") for i in range(4000, 4300)]
    docs += [(5000, "é" * 1_000_000), (5001, "\0"), (5002, " ")]
    table = spark.createDataFrame([(i, t, 7, "x") for i, t in docs], "doc_id long, text string, size int, shard string").repartition(6)
    for shards in (3, 40):
        check(even_shards(table, shards).collect(), docs, shards)


def test_repeated_rows_few_groups_and_empty_table(spark):
    schema = "doc_id long, text string"
    found = even_shards(spark.createDataFrame([(1, "a")] * 5 + [(None, "b")], schema), 40).collect()
    assert sorted((r.doc_id or 0, r.slot) for r in found) == [(0, 0), *[(1, n) for n in range(5)]]
    assert even_shards(spark.createDataFrame([], schema), 40).collect() == []


def test_query_columns_and_plan(spark, small_dir, capsys):
    found = run_even_shards(spark, small_dir)
    assert found.dtypes == [
        ("doc_id", "bigint"), ("size", "bigint"), ("text_crc32", "bigint"), ("law", "string"),
        ("shard", "int"), ("slot", "bigint"), ("grown_shard", "int"),
    ]
    found.explain()
    assert "Python" not in capsys.readouterr().out
