"""Plan shape and balance: what a value comparison cannot show."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from evenkeel.operators.layout import compact, compaction_partitions, frequency_buckets, lay_out_by_bucket, stored_bytes
from evenkeel.operators.sizing import parts_for
from evenkeel.plans import  enrich, keys
from evenkeel.plans.common import salted_order_rollup
from evenkeel.sources.landing import read_order_rows

PYTHON_NODES = ("EvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, small_dir):
    rows = read_order_rows(spark, small_dir)
    plan = plan_of(salted_order_rollup(rows, hot_keys=["pk_00001"]))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_bucketed_join_reads_without_exchange(spark, small_dir):
    plan = plan_of(enrich.run_bucketed_join(spark, small_dir))
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_lookup_join_broadcasts_and_prunes(spark, small_dir):
    df = enrich.run_pruned_lookup_join(spark, small_dir)
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
    # Only the three needed columns of the order lines reach the scan, and the
    # lookup filter is pushed into its scan.
    assert "ReadSchema: struct<order_id:bigint,partition_key:string,amount:double>" in plan
    assert "PushedFilters: [IsNotNull(active), EqualTo(active,true)" in plan


def test_frequency_buckets_land_in_their_partitions(spark, small_dir):
    rows = read_order_rows(spark, small_dir)
    assignment = frequency_buckets(rows, "partition_key", 10)
    laid = lay_out_by_bucket(rows, "partition_key", assignment, 10)
    assert laid.rdd.getNumPartitions() == 10
    tagged = laid.select("partition_key", F.spark_partition_id().alias("pid"))
    check = tagged.join(assignment, tagged["partition_key"].eqNullSafe(assignment["partition_key"]))
    assert check.filter(F.col("pid") != F.col("bucket")).isEmpty()
    assert check.count() == rows.count()


def test_buckets_are_read_from_files(spark, small_dir, tmp_path):
    """Rows reach their bucket's partition with no exchange."""
    rows = read_order_rows(spark, small_dir)
    assignment = frequency_buckets(rows, "partition_key", 10)
    laid = lay_out_by_bucket(rows, "partition_key", assignment, 10, str(tmp_path / "staged"))
    assert "Exchange" not in laid._jdf.queryExecution().executedPlan().toString()
    bucket = {r.partition_key: r.bucket for r in assignment.collect()}
    found = laid.select("partition_key", F.spark_partition_id()).collect()
    assert len(found) == rows.count() and all(bucket[key] == place for key, place in found)


def test_compaction_follows_the_stored_size(spark, small_dir, tmp_path):
    rows = read_order_rows(spark, small_dir)
    rows.union(rows).union(rows).repartition(3).write.option("compression", "none").parquet(f"{tmp_path}/order_rows.parquet")
    table = read_order_rows(spark, str(tmp_path))
    size = sum(f.stat().st_size for f in (tmp_path / "order_rows.parquet").glob("*.parquet"))
    assert stored_bytes(table) == size
    assert max(1, size >> 20) == compaction_partitions(size, 1)
    compact(table, f"{tmp_path}/out", 1)
    assert len(list((tmp_path / "out").glob("*.parquet"))) == max(1, size >> 20)


def test_compaction_deals_rows_by_their_values(spark, small_dir, tmp_path):
    """Dealing rows in turn would sort every input partition first, and spread copies."""
    rows = read_order_rows(spark, small_dir).distinct()
    rows.union(rows).union(rows).repartition(3).write.option("compression", "none").parquet(f"{tmp_path}/order_rows.parquet")
    done = compact(read_order_rows(spark, str(tmp_path)), f"{tmp_path}/out", 0.1)
    copies = done.withColumn("file", F.input_file_name()).groupBy(*rows.columns).agg(F.count("*").alias("n"), F.count_distinct("file").alias("files"))
    assert [tuple(r) for r in copies.select("n", "files").distinct().collect()] == [(3, 1)]
    assert len(done.inputFiles()) > 2


def test_joins_are_sized_by_their_rows(spark, small_dir):
    assert parts_for(10, 8) == 8 and parts_for(20_000_001, 8) == 21
    want = enrich.run_salted_join(spark, small_dir)
    got = enrich.run_salted_join(spark, small_dir, rows_per_part=20)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
