"""As-of joins and windows over recent rows against plain forms, with keys cut into many slices."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenkeel.operators.asof import as_of_join


def day(n):
    return None if n is None else dt.date(2024, 1, 1) + dt.timedelta(days=int(n))


@pytest.mark.parametrize("sorted_together", [False, True])
def test_as_of_join_with_a_hot_key_and_ties(spark, sorted_together):
    rng = np.random.default_rng(1)
    keys = ["hot"] * 400 + ["a", "b", None, "unchanged"] * 20
    rows = [(i, k, day(rng.integers(40)) if i % 50 else None, "own") for i, k in enumerate(keys)]
    changes = [(i, k, day(rng.integers(5, 40)), int(v) if v else None, f"v{i}") for i, (k, v) in enumerate(zip(["hot"] * 60 + ["a", "b", None] * 5, rng.integers(0, 3, 75)))]
    changes += [(100, "hot", None, 9, "undated"), (101, "late", day(3), 1, "v101")]
    left = spark.createDataFrame(rows, "id long, k string, day date, value string")
    right = spark.createDataFrame(changes, "change long, key string, since date, noted int, value string")
    limit = {"broadcast_rows": 0} if sorted_together else {}
    found = as_of_join(left, right, "k", "key", "day", "since", ["value"], ["noted", "change"], matched="found", slices=16, **limit)
    assert found.columns == ["id", "k", "day", "value", "found"]

    def expected(k, at):
        earlier = [(since, -1 if noted is None else noted, n, value) for n, key, since, noted, value in changes if since and at and key == k and since <= at]
        return max(earlier)[-1] if k and earlier else None

    want = [(i, k, at, expected(k, at), expected(k, at) is not None) for i, k, at, _ in rows]
    assert sorted(found.collect(), key=lambda r: r.id) == want


def test_rows_stay_where_they_are_beside_few_changes(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("at"))
    changes = spark.range(70).select((F.col("id") % 7).alias("key"), F.col("id").alias("since"), F.col("id").alias("value"))
    found = as_of_join(rows, changes, "k", "key", "at", "since", ["value"])
    moved = found.select("k", "at", "value", F.spark_partition_id().alias("part")).exceptAll(rows.select("k", "at", F.least("at", F.col("k") + 63).alias("value"), F.spark_partition_id()))
    assert moved.isEmpty()
