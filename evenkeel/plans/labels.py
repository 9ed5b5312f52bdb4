"""Labels of partition keys over time: the label of each order line's day, and each key's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.functions.dates import iso_day
from evenkeel.operators.asof import as_of_join
from evenkeel.operators.windows import slice_count
from evenkeel.plans.common import ISO_DAY_SQL
from evenkeel.sources.landing import read_landing, read_order_rows


def order_labels_as_of(order_rows: DataFrame, changes: DataFrame, target_slice_rows: int = 1_000_000) -> DataFrame:
    """Every order line with the label that its partition key had on the order day."""
    lines = order_rows.select("order_id", "partition_key", iso_day("order_date").alias("order_day"), "amount", "batch_id")
    return as_of_join(
        lines,
        changes,
        "partition_key",
        "key",
        "order_day",
        "effective_from",
        ["value", "active"],
        ["recorded_at", "change_id"],
        matched="labelled",
        slices=slice_count(lines.count(), target_slice_rows),
    )


def run_order_label_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_labels_as_of(read_order_rows(spark, tables_dir), read_landing(spark, tables_dir, "key_label_changes"))


ORDER_LABELS_SQL = f"""
WITH lines AS (
  SELECT order_id, partition_key, {ISO_DAY_SQL.format(col="order_date")} AS order_day, amount, batch_id FROM order_rows),
changes AS (
  SELECT * FROM key_label_changes WHERE effective_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key, effective_from ORDER BY recorded_at DESC NULLS LAST, change_id DESC) = 1)
SELECT order_id, partition_key, order_day, amount, batch_id, value, active, change_id IS NOT NULL AS labelled
FROM lines ASOF LEFT JOIN changes ON partition_key = key AND order_day >= effective_from"""


def key_label_versions(changes: DataFrame) -> DataFrame:
    """Each key's label history: one row per version, valid from its first day up to the next one's.

    Of several changes for one day the one recorded last counts. A change that restates the label starts no version.
    """
    last = F.max(F.struct("recorded_at", "change_id", "value", "active")).alias("last")
    dated = changes.filter("effective_from IS NOT NULL").groupBy("key", "effective_from").agg(last)
    state = F.struct("last.value", "last.active")
    by_day = Window.partitionBy("key").orderBy("effective_from")
    new = F.lag(F.lit(1)).over(by_day).isNull() | ~state.eqNullSafe(F.lag(state).over(by_day))
    return dated.withColumn("new", new).filter("new").select(
        "key",
        F.col("effective_from").alias("valid_from"),
        F.lead("effective_from").over(by_day).alias("valid_to"),
        "last.value",
        "last.active",
        "last.change_id",
    )


def run_key_label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_label_versions(read_landing(spark, tables_dir, "key_label_changes"))


KEY_LABEL_HISTORY_SQL = """
WITH counted AS (
  SELECT * FROM key_label_changes WHERE effective_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key, effective_from ORDER BY recorded_at DESC NULLS LAST, change_id DESC) = 1),
versions AS (
  SELECT * FROM counted WINDOW w AS (PARTITION BY key ORDER BY effective_from)
  QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w OR active IS DISTINCT FROM lag(active) OVER w)
SELECT key, effective_from AS valid_from, lead(effective_from) OVER (PARTITION BY key ORDER BY effective_from) AS valid_to,
       value, active, change_id
FROM versions"""
