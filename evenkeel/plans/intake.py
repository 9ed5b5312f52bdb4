"""Order intake: conform landed lines to the typed target table and quarantine bad dates."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from evenkeel.functions.dates import iso_day
from evenkeel.plans.common import ISO_DAY_SQL, RUN_STAMP, RUN_STAMP_SQL
from evenkeel.session import new_run_dir, unique_table_name
from evenkeel.sources.landing import read_order_rows
from evenkeel.sources.tables import append_table

log = logging.getLogger(__name__)

# The declared order target table: typed, all columns nullable.
ORDER_TARGET = StructType(
    [
        StructField("partition_key", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("order_id", LongType(), True),
        StructField("amount", DoubleType(), True),
        StructField("product", StringType(), True),
        StructField("order_date", DateType(), True),
        StructField("processed_timestamp", TimestampType(), True),
    ]
)


def conform_orders(order_rows: DataFrame, stamp: datetime | None = None) -> DataFrame:
    """Landed lines in the target schema: text unchanged, ``order_date`` a real date or
    NULL, and ``processed_timestamp`` the given stamp (NULL when none is given)."""
    stamp_col = F.lit(stamp).cast("timestamp") if stamp else F.lit(None).cast("timestamp")
    typed = order_rows.select(
        "partition_key",
        "customer_id",
        "order_id",
        "amount",
        "product",
        iso_day("order_date").alias("order_date"),
        stamp_col.alias("processed_timestamp"),
    )
    return typed.to(ORDER_TARGET)


def run_conform_to_target_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_orders(read_order_rows(spark, tables_dir))


CONFORMED_ORDERS_SQL = f"""
SELECT partition_key, customer_id, order_id, amount, product,
       {ISO_DAY_SQL.format(col="order_date")} AS order_date,
       CAST(NULL AS TIMESTAMPTZ) AS processed_timestamp
FROM order_rows"""


def validate_orders(
    order_rows: DataFrame, out_dir: str, stamp: datetime | None = RUN_STAMP
) -> tuple[DataFrame, DataFrame]:
    """Write readable lines to the target table and unreadable dates to quarantine.

    A line is quarantined when its order date is present but not a real
    ``yyyy-MM-dd`` day; it keeps its raw values and the reason ``bad_order_date``.
    Valid and quarantined rows together equal the input, which is checked after
    writing. Returns (target table, quarantine table).
    """
    spark = order_rows.sparkSession
    checked = order_rows.withColumn(
        "__bad", F.col("order_date").isNotNull() & iso_day("order_date").isNull()
    )
    valid = conform_orders(checked.filter(~F.col("__bad")), stamp)
    rejected = checked.filter(F.col("__bad")).drop("__bad").withColumn(
        "reason", F.lit("bad_order_date")
    )
    target = append_table(valid, unique_table_name("order_target"), f"{out_dir}/target")
    quarantine = append_table(
        rejected, unique_table_name("order_quarantine"), f"{out_dir}/quarantine"
    )
    counts = (
        target.select(F.lit(1).alias("t"))
        .unionByName(quarantine.select(F.lit(2).alias("t")))
        .unionByName(order_rows.select(F.lit(3).alias("t")))
        .groupBy("t")
        .count()
        .collect()
    )
    n = {r["t"]: r["count"] for r in counts}
    if n.get(1, 0) + n.get(2, 0) != n.get(3, 0):
        raise RuntimeError(f"intake lost rows: valid {n.get(1, 0)} + rejected {n.get(2, 0)} != {n.get(3, 0)}")
    log.info("order intake: %d valid, %d quarantined", n.get(1, 0), n.get(2, 0))
    return target, quarantine


def run_order_intake_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "order_intake_validation")
    target, _ = validate_orders(read_order_rows(spark, tables_dir), out)
    return target


VALID_ORDERS_SQL = f"""
SELECT partition_key, customer_id, order_id, amount, product,
       {ISO_DAY_SQL.format(col="order_date")} AS order_date,
       {RUN_STAMP_SQL} AS processed_timestamp
FROM order_rows
WHERE order_date IS NULL OR {ISO_DAY_SQL.format(col="order_date")} IS NOT NULL"""
