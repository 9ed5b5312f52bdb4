"""Layout jobs over order lines: key hashing, frequency buckets, spreading, compaction."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators import layout
from evenkeel.operators.sizing import row_bytes
from evenkeel.session import new_run_dir
from evenkeel.sources.landing import read_order_rows
from evenkeel.sources.tables import parquet_round_trip

log = logging.getLogger(__name__)

ORDER_LINES_SQL = """
SELECT order_id, partition_key, customer_id, product, amount, order_date, batch_id, ingested_at
FROM order_rows"""


def run_repartition_by_key(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    """Order lines hashed into ``partitions`` partitions by partition key."""
    path = new_run_dir(spark, "repartition_by_key")
    return layout.stored_by_key(read_order_rows(spark, tables_dir), "partition_key", path, partitions)


def run_frequency_balanced_partition(spark: SparkSession, tables_dir: str, buckets: int = 100) -> DataFrame:
    """Bucket per partition key by cumulative frequency, and the lines written one
    bucket per partition (so one file per bucket). Returns the key assignment."""
    rows = read_order_rows(spark, tables_dir)
    assignment = layout.frequency_buckets(rows, "partition_key", buckets)
    out = new_run_dir(spark, "frequency_balanced_partition")
    laid = layout.lay_out_by_bucket(rows, "partition_key", assignment, buckets, f"{out}/staged")
    laid.write.parquet(f"{out}/orders")
    return assignment


FREQUENCY_BUCKETS_SQL = """
WITH c AS (SELECT partition_key, COUNT(*) AS row_count FROM order_rows GROUP BY partition_key),
o AS (SELECT *, coalesce(SUM(row_count) OVER (ORDER BY row_count, partition_key NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rows_before FROM c)
SELECT partition_key, row_count, CAST(rows_before AS BIGINT) AS rows_before,
       CAST(floor(rows_before * 100 / (SELECT SUM(row_count) FROM c)) AS INTEGER) AS bucket
FROM o"""


def run_greedy_frequency_grouping(spark: SparkSession, tables_dir: str, groups: int = 100) -> DataFrame:
    """Partition keys grouped by a rare-to-frequent walk that closes groups at equal shares."""
    return layout.greedy_frequency_groups(read_order_rows(spark, tables_dir), "partition_key", groups)


GREEDY_KEY_GROUPS_SQL = """
WITH RECURSIVE c AS (SELECT partition_key, COUNT(*) AS row_count FROM order_rows GROUP BY partition_key),
o AS (SELECT *, row_number() OVER (ORDER BY row_count, partition_key NULLS FIRST) AS rk FROM c),
t AS (SELECT SUM(row_count) // 100 AS target FROM c),
walk(rk, partition_key, row_count, group_id, open_total) AS (
  SELECT rk, partition_key, row_count, 0, row_count FROM o WHERE rk = 1
  UNION ALL
  SELECT o.rk, o.partition_key, o.row_count,
         CASE WHEN w.open_total >= t.target THEN w.group_id + 1 ELSE w.group_id END,
         CASE WHEN w.open_total >= t.target THEN o.row_count ELSE w.open_total + o.row_count END
  FROM walk w JOIN o ON o.rk = w.rk + 1 CROSS JOIN t)
SELECT partition_key, row_count, CAST(group_id AS INTEGER) AS group_id FROM walk"""


def run_salted_spread_partition(spark: SparkSession, tables_dir: str, partitions: int = 100) -> DataFrame:
    """Order lines scattered over ``partitions`` partitions by key and row hash."""
    return layout.salted_spread(read_order_rows(spark, tables_dir), "partition_key", partitions)


def run_size_targeted_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines rewritten in about 128 MB files, the count measured from the data."""
    out = new_run_dir(spark, "size_targeted_compaction")
    return layout.compact(read_order_rows(spark, tables_dir), f"{out}/orders", 128, 5_000_000)


def run_partition_profile(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """Rows and estimated bytes of each partition of order lines hashed by partition key."""
    rows = read_order_rows(spark, tables_dir)
    sized = rows.select("partition_key", row_bytes(rows).alias("row_size"))
    return layout.partition_profile(layout.repartition_by_key(sized, "partition_key", partitions), "row_size")


def run_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines written in each save mode and read back."""
    out = new_run_dir(spark, "parquet_roundtrip")
    return parquet_round_trip(read_order_rows(spark, tables_dir), f"{out}/orders")
