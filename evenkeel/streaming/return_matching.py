"""Return lines with the order each came from, whichever of the two lands first.

An order is open for ever: a delivery may be repeated with corrections at any time, and a return may come before
its order. A join of the two streams would have to hold or forget such rows. Here each stream adds what it got to
a table of its own, and the match is a join of both tables as they stand when somebody reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructType, TimestampType

from evenkeel.functions.money import money
from evenkeel.operators.joins import sized_salted_join
from evenkeel.operators.sizing import NARROW_ROW_LIMIT, fits_broadcast
from evenkeel.plans.common import current_lines
from evenkeel.session import shared_work_dir
from evenkeel.sources.landing import RETURN_LINES, landing_stream
from evenkeel.sources.stream_log import read_log, start_log
from evenkeel.streaming.key_totals import order_stream

RETURNS = (
    StructType().add("return_order_line_id", StringType()).add("sales_order_id", LongType()).add("product_id", StringType()).add("quantity", IntegerType())
)
ORDER_LINES = (
    StructType()
    .add("batch_id", LongType())
    .add("ingested_at", TimestampType())
    .add("order_id", LongType())
    .add("product", StringType())
    .add("amount", DecimalType(18, 2))
    .add("customer_id", StringType())
)


def matched_columns(lines: DataFrame) -> DataFrame:
    """What a return needs to know of order lines."""
    return lines.withColumn("amount", money("amount")).select(*ORDER_LINES.fieldNames())


def start_return_matching(
    spark: SparkSession,
    returns: str,
    orders: str,
    work_dir: str,
    processing_time: str | None = "10 seconds",
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start both streams, with their tables and checkpoints in ``work_dir``."""
    return_lines = landing_stream(spark, returns, RETURN_LINES, max_files_per_trigger)
    order_lines = order_stream(spark, orders, max_files_per_trigger)
    return [
        start_log(return_lines, f"{work_dir}/returns", f"{work_dir}/returns_checkpoint", lambda b: b.select(*RETURNS.fieldNames()), processing_time),
        start_log(order_lines, f"{work_dir}/orders", f"{work_dir}/orders_checkpoint", matched_columns, processing_time),
    ]


def returned_lines(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """The current lines of the orders that ``returns`` name.

    Few orders are returned, so the others are left out where they are read, before any line moves.
    """
    shared_work_dir(lines.sparkSession)
    returned = returns.select(F.col("sales_order_id").alias("order_id")).dropna().distinct()
    if fits_broadcast(returned, NARROW_ROW_LIMIT):
        returned = F.broadcast(returned)
    return current_lines(lines, lines.join(returned, "order_id", "left_semi")).checkpoint()


def match_returns(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per return line, with its order's current lines, amount, customer, and whether it held the product."""
    lines = returned_lines(returns, lines)
    orders = lines.groupBy(F.col("order_id").alias("sales_order_id")).agg(
        F.count("*").alias("order_lines"), F.sum("amount").cast("double").alias("order_amount"), F.min("customer_id").alias("customer_id")
    )
    # A pair with a missing half matches nothing, so it is no key at all.
    pair = F.when(F.col("sales_order_id").isNotNull() & F.col("product_id").isNotNull(), F.struct("sales_order_id", "product_id"))
    products = lines.select(F.col("order_id").alias("sales_order_id"), F.col("product").alias("product_id"))
    products = products.select(pair.alias("pair"), F.lit(True).alias("ordered")).dropna(subset=["pair"]).distinct()
    found = sized_salted_join(returns, orders, "sales_order_id", how="left").withColumn("pair", pair)
    return sized_salted_join(found, products, "pair", how="left").select(
        *RETURNS.fieldNames(),
        F.coalesce("order_lines", F.lit(0)).alias("order_lines"),
        "order_amount",
        "customer_id",
        F.coalesce("ordered", F.lit(False)).alias("product_ordered"),
    )


def matched_returns(spark: SparkSession, work_dir: str) -> DataFrame:
    """The matches so far; both streams may be running."""
    return match_returns(read_log(spark, f"{work_dir}/returns", RETURNS), read_log(spark, f"{work_dir}/orders", ORDER_LINES))


def run_return_matching(spark: SparkSession, returns: str, orders: str, work_dir: str) -> DataFrame:
    """Match on a 10-second trigger until all files that are there have been read."""
    queries = start_return_matching(spark, returns, orders, work_dir)
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return matched_returns(spark, work_dir)
