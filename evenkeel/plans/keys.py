"""Key profiling jobs over order lines: distribution, ranking, skew, monitoring, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators import profile
from evenkeel.sources.landing import LANDING_TABLES, read_landing, read_order_rows

MONITORED_COLUMNS = ["partition_key", "customer_id", "product"]


def run_key_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines per partition key; NULL is a key."""
    return profile.key_counts(read_order_rows(spark, tables_dir), "partition_key")


KEY_DISTRIBUTION_SQL = """
SELECT partition_key, COUNT(*) AS row_count FROM order_rows GROUP BY partition_key"""


def run_sort_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partition key ranked from most to fewest lines."""
    return profile.sort_by_frequency(read_order_rows(spark, tables_dir), "partition_key")


KEYS_BY_FREQUENCY_SQL = """
SELECT partition_key, COUNT(*) AS row_count,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, partition_key ASC NULLS LAST) AS INTEGER)
         AS frequency_rank
FROM order_rows GROUP BY partition_key"""


def run_top_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 partition keys with the most lines."""
    return profile.top_keys(read_order_rows(spark, tables_dir), "partition_key", 20)


TOP_20_KEYS_SQL = f"""
SELECT * FROM ({KEYS_BY_FREQUENCY_SQL}) WHERE frequency_rank <= 20"""


def run_skew_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly lines spread over partition keys, classified high/moderate/low."""
    return profile.skew_profile(read_order_rows(spark, tables_dir), "partition_key")


PARTITION_KEY_SKEW_SQL = """
WITH c AS (SELECT partition_key, COUNT(*) AS n FROM order_rows GROUP BY partition_key),
s AS (
  SELECT COUNT(*) AS key_count, SUM(n) AS total, MAX(n) AS max_count, MIN(n) AS min_count,
         SUM(CAST(n AS DECIMAL(38,0)) * n) AS q
  FROM c)
SELECT key_count,
       CAST(total AS DOUBLE) / key_count AS mean_count,
       max_count, min_count,
       CASE WHEN key_count > 1 THEN sqrt(greatest(
         CAST(key_count * q - CAST(total AS DECIMAL(38,0)) * total AS DOUBLE)
         / (CAST(key_count AS DOUBLE) * (key_count - 1)), 0.0)) END AS stddev_count,
       coalesce(max_count / (CAST(total AS DOUBLE) / key_count), 0.0) AS skew_ratio,
       max_count / CAST(total AS DOUBLE) AS top_share,
       CASE WHEN coalesce(max_count / (CAST(total AS DOUBLE) / key_count), 0.0) > 10 THEN 'high'
            WHEN coalesce(max_count / (CAST(total AS DOUBLE) / key_count), 0.0) > 3 THEN 'moderate'
            ELSE 'low' END AS level
FROM s"""


def run_skew_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skew statistics and alert level for partition_key, customer_id and product, one scan."""
    return profile.skew_monitor(read_order_rows(spark, tables_dir), MONITORED_COLUMNS)


KEY_COLUMN_SKEW_SQL = """
WITH long AS (
  SELECT 'partition_key' AS column_name, partition_key AS value FROM order_rows
  UNION ALL SELECT 'customer_id', customer_id FROM order_rows
  UNION ALL SELECT 'product', product FROM order_rows),
c AS (SELECT column_name, value, COUNT(*) AS n FROM long GROUP BY column_name, value),
s AS (SELECT column_name, COUNT(*) AS k, SUM(n) AS total, MAX(n) AS max_count,
             SUM(CAST(n AS DECIMAL(38,0)) * n) AS q FROM c GROUP BY column_name),
m AS (SELECT *, CAST(total AS DOUBLE) / k AS mean_count,
             CASE WHEN k > 1 THEN sqrt(greatest(
               CAST(k * q - CAST(total AS DECIMAL(38,0)) * total AS DOUBLE)
               / (CAST(k AS DOUBLE) * (k - 1)), 0.0)) END AS sd FROM s)
SELECT column_name, k AS distinct_values, max_count, mean_count,
       max_count / mean_count AS skew_ratio,
       coalesce(sd / mean_count, 0.0) AS variation,
       CASE WHEN max_count / mean_count > 10 THEN 'critical'
            WHEN max_count / mean_count > 3 THEN 'warning' ELSE 'ok' END AS level
FROM m"""


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every landing table, blank, repeated and control rows included."""
    counts = [
        read_landing(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in LANDING_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_table_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_row_counts(spark, tables_dir)


LANDING_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in LANDING_TABLES
)
