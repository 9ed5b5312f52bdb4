"""Approximate key statistics over order lines: distinct customers, amount quantiles,
hot-key detection and sampled skew. Each runs in one or two bounded-memory passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators import sketches
from evenkeel.sources.landing import read_order_rows


def run_approx_distinct_customers_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition key: rows and an estimate of distinct customers (exact up to 16,384)."""
    out = sketches.approx_distinct_per_key(read_order_rows(spark, tables_dir), "partition_key", "customer_id")
    return out.withColumnRenamed("approx_distinct", "approx_customers")


def run_approx_amount_quantiles_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition key: non-NULL amount count and approximate median, p90 and p99."""
    out = sketches.approx_quantiles_per_key(read_order_rows(spark, tables_dir), "partition_key", "amount")
    return out.select(
        "partition_key",
        F.col("value_count").alias("amount_count"),
        F.col("q0").alias("p50"),
        F.col("q1").alias("p90"),
        F.col("q2").alias("p99"),
    )


def run_approx_hot_key_detection(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Partition keys holding at least ``share`` of order lines."""
    return sketches.heavy_hitters(read_order_rows(spark, tables_dir), "partition_key", share)


HOT_KEYS_SQL = """
SELECT partition_key, COUNT(*) AS est_rows, COUNT(*) / (SELECT CAST(COUNT(*) AS DOUBLE) FROM order_rows) AS est_share
FROM order_rows GROUP BY partition_key
HAVING COUNT(*) / (SELECT CAST(COUNT(*) AS DOUBLE) FROM order_rows) >= 0.01"""


def run_sampled_skew_estimate(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """The heaviest partition key and its share, estimated from a 1% row sample."""
    return sketches.sampled_top_key(read_order_rows(spark, tables_dir), "partition_key", fraction, seed)
