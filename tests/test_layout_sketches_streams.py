"""Layout, approximate statistics and streaming jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from evenkeel.operators.layout import partition_profile, repartition_by_key
from evenkeel.operators.sizing import row_bytes
from evenkeel.plans import approx, layout
from evenkeel.sources.landing import read_order_rows
from tests.oracle import assert_same, duck, rows_of_spark


def _same_rows_as_input(spark, df, tables_dir):
    assert_same(df, layout.ORDER_LINES_SQL, tables_dir)


def test_repartition_by_key(spark, odd_dir):
    df = layout.run_repartition_by_key(spark, odd_dir)
    assert df.rdd.getNumPartitions() == 4
    _same_rows_as_input(spark, df, odd_dir)
    tagged = df.select("partition_key", F.spark_partition_id().alias("pid"))
    spread = tagged.groupBy("partition_key").agg(F.countDistinct("pid").alias("p"))
    assert spread.filter(F.col("p") > 1).isEmpty()


def test_frequency_buckets(spark, odd_dir):
    assert_same(layout.run_frequency_balanced_partition(spark, odd_dir), layout.FREQUENCY_BUCKETS_SQL, odd_dir)


def test_salted_spread(spark, odd_dir):
    df = layout.run_salted_spread_partition(spark, odd_dir)
    assert df.rdd.getNumPartitions() == 100
    _same_rows_as_input(spark, df, odd_dir)
    tagged = df.select("partition_key", F.spark_partition_id().alias("pid"))
    assert tagged.select("pid").distinct().count() == 100
    hot = tagged.filter(F.col("partition_key") == "pk_00001").select("pid").distinct().count()
    assert hot == 100
    again = layout.run_salted_spread_partition(spark, odd_dir)
    assert _layout(df) == _layout(again)


def _layout(df):
    return rows_of_spark(df.select(F.spark_partition_id().alias("pid"), F.xxhash64(*df.columns).alias("h")))


def test_compaction_and_round_trip(spark, odd_dir):
    _same_rows_as_input(spark, layout.run_size_targeted_compaction(spark, odd_dir), odd_dir)
    _same_rows_as_input(spark, layout.run_parquet_roundtrip(spark, odd_dir), odd_dir)


def test_partition_profile_accounts_for_every_row(spark, odd_dir):
    prof = layout.run_partition_profile(spark, odd_dir).collect()
    assert len(prof) == 8 and {r["partition_count"] for r in prof} == {8}
    assert sum(r["rows"] for r in prof) == read_order_rows(spark, odd_dir).count()


def test_a_profile_takes_sizes_measured_before_rows_moved(spark, small_dir):
    rows = read_order_rows(spark, small_dir)
    want = partition_profile(repartition_by_key(rows, "partition_key", 5)).collect()
    sized = repartition_by_key(rows.select("partition_key", row_bytes(rows).alias("size")), "partition_key", 5)
    assert sorted(partition_profile(sized, "size").collect()) == sorted(want)


def test_approx_distinct_customers_within_tolerance(spark, mid_dir):
    got = {r[0]: (r[1], r[2]) for r in approx.run_approx_distinct_customers_per_key(spark, mid_dir).collect()}
    con = duck(mid_dir)
    exact = con.execute(
        "SELECT partition_key, COUNT(*), COUNT(DISTINCT customer_id) FROM order_rows GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for key, rows, distinct in exact:
        g_rows, g_est = got[key]
        assert g_rows == rows
        if distinct <= 100:
            assert g_est == distinct
        else:
            assert math.floor(distinct * 0.95) <= g_est <= math.ceil(distinct * 1.05)


def test_approx_quantiles_are_near_ranks(spark, mid_dir):
    got = {r[0]: r for r in approx.run_approx_amount_quantiles_per_key(spark, mid_dir).collect()}
    con = duck(mid_dir)
    values = {}
    for key, amount in con.execute("SELECT partition_key, amount FROM order_rows WHERE amount IS NOT NULL").fetchall():
        values.setdefault(key, []).append(amount)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row["amount_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ok = {vals[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert row[col] in ok, (key, q, row[col])


def test_hot_key_detection_matches_exact_shares(spark, odd_dir):
    assert_same(approx.run_approx_hot_key_detection(spark, odd_dir), approx.HOT_KEYS_SQL, odd_dir)


def test_sampled_skew_estimate(spark, mid_dir):
    first = approx.run_sampled_skew_estimate(spark, mid_dir).first()
    again = approx.run_sampled_skew_estimate(spark, mid_dir).first()
    assert first == again
    total = read_order_rows(spark, mid_dir).count()
    assert 0.005 * total < first["sample_rows"] < 0.015 * total
    assert first["top_key"] == "pk_00001"
