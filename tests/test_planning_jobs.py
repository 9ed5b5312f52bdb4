"""Fact load, profiles, forecasts, baskets and cohorts: against SQL, and their handling of hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from evenkeel.plans import forecast, quality


def test_forecast_of_a_join_without_matches(spark):
    a, b = spark.createDataFrame([(1,), (None,)], "k long"), spark.createDataFrame([(2,), (None,)], "k long")
    assert tuple(forecast.join_forecast(a, "k", b, "k").first()) == (0, 0, None, 0, None, "broadcast")


def test_profiles_count_values_in_small_parts(spark):
    """A task holds the values of its rows, so the rows of one large file are shared out."""
    rows = spark.range(0, 8000, 1, 1).select("id", F.col("id").cast("string").alias("name"))
    sizes = [r["count"] for r in quality.in_parts(rows, 1000).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1300
    found = quality.column_profiles({"t": rows}, 1000).select("column_name", "row_count", "distinct_count", "blank_count").collect()
    assert sorted(map(tuple, found)) == [("id", 8000, 8000, None), ("name", 8000, 8000, 0)]
