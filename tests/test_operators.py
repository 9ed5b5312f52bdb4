"""Operators on small frames built here, odd rows included.

Each mitigated operator is compared with its plain form or a brute-force answer.
"""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from evenkeel.operators.layout import frequency_buckets, greedy_frequency_groups, salted_spread


def same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def measures(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = rng.choice(["SKEWED_KEY"] * 8 + ["SKEWED", "SKEWED_KEY_3", "normal_key_1", None])
        x = None if i % 17 == 0 else Decimal(rng.randint(-500, 50000)) / 100
        rows.append((i, key, x, rng.randint(0, 40)))
    rows.append((9999, "all_null", None, 1))
    rows.append((9998, "all_null", None, 2))
    return spark.createDataFrame(rows, "id long, k string, x decimal(18,2), o int")


def _greedy(counts, groups):
    items = sorted(counts.items(), key=lambda kv: (kv[1], kv[0] is not None, kv[0] or ""))
    target = sum(counts.values()) // groups
    out, gid, total = {}, 0, 0
    for k, c in items:
        if total >= target and out:
            gid, total = gid + 1, 0
        out[k] = gid
        total += c
    return out


@pytest.mark.parametrize("groups,seed", [(10, 1), (100, 2), (3, 3), (1000, 4)])
def test_greedy_groups_equal_sequential_walk(spark, groups, seed):
    rng = random.Random(seed)
    counts = {f"k{i:03d}": rng.choice([1, 1, 2, 3, 5, 40, 300]) for i in range(300)}
    counts[None] = 7
    rows = [(k,) for k, c in counts.items() for _ in range(c)]
    df = spark.createDataFrame(rows, "k string")
    got = {r.k: r.group_id for r in greedy_frequency_groups(df, "k", groups).collect()}
    assert got == _greedy(counts, groups)


def test_frequency_buckets_never_split_a_key(spark, measures):
    b = frequency_buckets(measures, "k", 4)
    rows = b.collect()
    assert len(rows) == measures.select("k").distinct().count()
    assert all(0 <= r.bucket < 4 for r in rows)


def test_salted_spread_ids(spark, measures):
    spread = salted_spread(measures, "k", 16)
    assert spread.rdd.getNumPartitions() == 16
    hot = spread.filter(F.col("k") == "SKEWED_KEY").select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot == 16
    same(spread, measures)
