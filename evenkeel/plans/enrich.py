"""Enrichment jobs: order lines joined to lookups, customers, returns and products.

Every join is an inner equi-join on exact values (NULL matches nothing) unless
stated otherwise. The strategy differs per job (checked broadcast, co-partitioned,
size-routed, salted, bucketed) but never the rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.money import money
from evenkeel.operators.joins import (
    bucketed_join,
    checked_broadcast_join,
    copartitioned_join,
    size_routed_join,
    sized_salted_join,
)
from evenkeel.operators.profile import key_counts
from evenkeel.operators.sizing import parts_for
from evenkeel.plans.products import PRODUCT_DIMENSION_SQL, product_dimension
from evenkeel.session import new_run_dir
from evenkeel.sources.landing import read_landing, read_order_rows

log = logging.getLogger(__name__)

LOOKUP_COLUMNS = ["order_id", "partition_key", "customer_id", "amount", "value", "active"]
CUSTOMER_JOIN_COLUMNS = ["order_id", "partition_key", "customer_id", "amount", "city", "country"]


def lines_with_key_attributes(order_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Order lines with their key's label and active flag, the lookup broadcast after a size check."""
    joined = checked_broadcast_join(order_rows, lookup, "partition_key", "key")
    return joined.select(*LOOKUP_COLUMNS)


def run_broadcast_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_with_key_attributes(
        read_order_rows(spark, tables_dir), read_landing(spark, tables_dir, "key_lookup")
    )


KEY_ATTRIBUTES_JOIN_SQL = """
SELECT o.order_id, o.partition_key, o.customer_id, o.amount, k.value, k.active
FROM order_rows o JOIN key_lookup k ON o.partition_key = k.key"""


def lines_with_active_labels(order_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Order lines joined to labels of active keys; the lookup is filtered and narrowed
    to two columns before it is broadcast."""
    active = lookup.filter(F.col("active")).select("key", "value")
    joined = checked_broadcast_join(order_rows.select("order_id", "partition_key", "amount"), active, "partition_key", "key")
    return joined.select("order_id", "partition_key", "amount", "value")


def run_pruned_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_with_active_labels(
        read_order_rows(spark, tables_dir), read_landing(spark, tables_dir, "key_lookup")
    )


ACTIVE_LABELS_JOIN_SQL = """
SELECT o.order_id, o.partition_key, o.amount, k.value
FROM order_rows o JOIN key_lookup k ON o.partition_key = k.key AND k.active"""


def run_copartitioned_join(spark: SparkSession, tables_dir: str, rows_per_part: int = 1_000_000) -> DataFrame:
    """Order lines joined to raw customer rows after hashing both sides by customer id."""
    orders = read_order_rows(spark, tables_dir).select("order_id", "partition_key", "customer_id", "amount")
    customers = read_landing(spark, tables_dir, "retail_customers").select("customer_id", "city", "country")
    partitions = parts_for(orders.count(), 16, rows_per_part)
    return copartitioned_join(orders, customers, "customer_id", partitions).select(*CUSTOMER_JOIN_COLUMNS)


CUSTOMER_JOIN_SQL = """
SELECT o.order_id, o.partition_key, o.customer_id, o.amount, c.city, c.country
FROM order_rows o JOIN retail_customers c ON o.customer_id = c.customer_id"""


def run_salted_join(spark: SparkSession, tables_dir: str, rows_per_part: int = 1_000_000) -> DataFrame:
    """Order lines joined to customers; customers with more than ``rows_per_part`` lines are salted."""
    orders = read_order_rows(spark, tables_dir).select("order_id", "partition_key", "customer_id", "amount")
    customers = read_landing(spark, tables_dir, "retail_customers").select("customer_id", "city", "country")
    return sized_salted_join(orders, customers, "customer_id", rows_per_part).select(*CUSTOMER_JOIN_COLUMNS)


def run_size_routed_join(spark: SparkSession, tables_dir: str, threshold: int = 1_000_000) -> DataFrame:
    """Return lines joined to the order lines they came from; the order side is broadcast
    only when it has fewer than ``threshold`` rows."""
    returns = read_landing(spark, tables_dir, "return_lines").select(
        "return_order_line_id", "sales_order_id", F.col("product_id").alias("return_product_id"), "quantity"
    )
    orders = read_order_rows(spark, tables_dir).select(
        "order_id", F.col("product").alias("order_product"), "amount", "batch_id"
    )
    joined, route = size_routed_join(returns, orders, "sales_order_id", "order_id", threshold)
    log.info("size routed join took the %s route", route)
    return joined.select(
        "return_order_line_id", "sales_order_id", "return_product_id", "quantity", "order_product", "amount", "batch_id"
    )


RETURN_ORDER_LINES_SQL = """
SELECT r.return_order_line_id, r.sales_order_id, r.product_id AS return_product_id, r.quantity,
       o.product AS order_product, o.amount, o.batch_id
FROM return_lines r JOIN order_rows o ON r.sales_order_id = o.order_id"""


def run_bucketed_join(spark: SparkSession, tables_dir: str, rows_per_part: int = 1_000_000) -> DataFrame:
    """Order and return lines stored bucketed by order id, then joined without an exchange."""
    out = new_run_dir(spark, "bucketed_join")
    orders = read_order_rows(spark, tables_dir).select("order_id", "partition_key", "amount")
    returns = read_landing(spark, tables_dir, "return_lines").select(
        "sales_order_id", "return_order_line_id", "quantity"
    )
    buckets = parts_for(orders.count(), 16, rows_per_part)
    joined = bucketed_join(orders, returns, "order_id", "sales_order_id", buckets, out)
    return joined.select("order_id", "partition_key", "amount", "return_order_line_id", "quantity")


ORDER_RETURN_PAIRS_SQL = """
SELECT o.order_id, o.partition_key, o.amount, r.return_order_line_id, r.quantity
FROM order_rows o JOIN return_lines r ON o.order_id = r.sales_order_id"""


def uncovered_keys(order_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Non-NULL partition keys without an exact lookup row, with their line counts.

    Lines are counted per key first, so the anti-join sees one row per key.
    """
    counts = key_counts(order_rows.filter(F.col("partition_key").isNotNull()), "partition_key")
    return counts.join(lookup.select(F.col("key").alias("partition_key")), "partition_key", "left_anti")


def run_lookup_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uncovered_keys(read_order_rows(spark, tables_dir), read_landing(spark, tables_dir, "key_lookup"))


UNCOVERED_KEYS_SQL = """
SELECT partition_key, COUNT(*) AS row_count FROM order_rows
WHERE partition_key IS NOT NULL AND partition_key NOT IN (SELECT key FROM key_lookup)
GROUP BY partition_key"""


def sales_by_product_group(order_rows: DataFrame, increments: DataFrame) -> DataFrame:
    """Amount, lines and products per product group of the current product dimension.

    Lines are reduced to one row per product before the join, and the dimension has
    one row per product, so no line is counted twice.
    """
    per_product = order_rows.groupBy("product").agg(
        F.sum(money("amount")).alias("amount"), F.count(F.lit(1)).alias("lines")
    )
    dim = product_dimension(increments).select(F.col("product_id").alias("product"), "product_group")
    joined = per_product.join(dim, "product", "left")
    return joined.groupBy("product_group").agg(
        F.sum("amount").cast("double").alias("total_amount"),
        F.sum("lines").cast("bigint").alias("line_count"),
        F.count("product").alias("product_count"),
    )


def run_product_sales_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_product_group(
        read_order_rows(spark, tables_dir), read_landing(spark, tables_dir, "product_increments")
    )


PRODUCT_GROUP_SALES_SQL = f"""
WITH dim AS ({PRODUCT_DIMENSION_SQL.strip()})
SELECT d.product_group, CAST(SUM(CAST(o.amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       COUNT(*) AS line_count, COUNT(DISTINCT o.product) AS product_count
FROM order_rows o LEFT JOIN dim d ON o.product = d.product_id
GROUP BY d.product_group"""
