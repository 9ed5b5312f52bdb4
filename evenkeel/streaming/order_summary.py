"""Streaming order roll-up that replaces a batch's contribution when it is redelivered.

Every micro-batch summarises its lines per (batch_id, delivery, group) and writes
those partials into its own ``epoch`` partition of a partial store (dynamic
partition overwrite, so a replayed micro-batch rewrites the same files). It then
updates a maintained summary table with one row per group: new partials are added
to it, unless a batch was delivered again. Then its earlier delivery no longer
counts, and the summary is merged anew from the latest delivery of every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from evenkeel.functions.dates import iso_day
from evenkeel.functions.money import money
from evenkeel.plans.common import ROLLUP_KEYS
from evenkeel.streaming.key_totals import order_stream
from evenkeel.sources.versions import read_version, start_maintained_table

STORE_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), True),
        StructField("delivered_at", TimestampType(), True),
        StructField("partition_key", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("product", StringType(), True),
        StructField("total", DecimalType(28, 2), True),
        StructField("lines", LongType(), True),
        StructField("first_day", DateType(), True),
        StructField("epoch", LongType(), True),
    ]
)

# One row per group: what the partials of all current deliveries add up to.
SUMMARY = StructType([STORE_SCHEMA[c] for c in (*ROLLUP_KEYS, "total", "lines", "first_day")])


def micro_batch_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy("batch_id", F.col("ingested_at").alias("delivered_at"), *ROLLUP_KEYS).agg(
        F.sum(money("amount")).alias("total"),
        F.count(F.lit(1)).alias("lines"),
        F.min(iso_day("order_date")).alias("first_day"),
    )


def _merged(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*ROLLUP_KEYS).agg(
        F.sum("total").cast(SUMMARY["total"].dataType).alias("total"),
        F.sum("lines").alias("lines"),
        F.min("first_day").alias("first_day"),
    )


def _current(partials: DataFrame) -> DataFrame:
    """Partials of each batch's latest delivery."""
    latest = partials.groupBy("batch_id").agg(F.max("delivered_at").alias("delivered_at"))
    return partials.join(latest, ["batch_id", "delivered_at"], "left_semi")


def start_order_summary(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Start the stream, with its partials and its summary in the folder ``store``; see :func:`start_maintained_table`."""
    partial_store = f"{store}/partials"

    def update(old: DataFrame, batch: DataFrame, epoch: int) -> DataFrame:
        (
            micro_batch_partials(batch)
            .withColumn("epoch", F.lit(epoch).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(partial_store)
        )
        partials = batch.sparkSession.read.schema(STORE_SCHEMA).parquet(partial_store).filter(F.col("epoch") <= epoch)
        new = partials.filter(F.col("epoch") == epoch)
        deliveries = partials.join(new.select("batch_id").distinct(), "batch_id", "left_semi").groupBy("batch_id")
        again = deliveries.agg(F.min("delivered_at").alias("first"), F.max("delivered_at").alias("last")).filter("first < last")
        if again.isEmpty():
            return _merged(old.unionByName(new.select(*SUMMARY.fieldNames())))
        return _merged(_current(partials))

    stream = order_stream(spark, source, max_files_per_trigger, file_glob)
    return start_maintained_table(stream, f"{store}/summary", checkpoint, SUMMARY, update, processing_time)


def current_summary(spark: SparkSession, store: str) -> DataFrame:
    """The roll-up over the latest delivery of every batch seen so far."""
    total = F.col("total").cast("double")
    return read_version(spark, f"{store}/summary", SUMMARY).select(
        *ROLLUP_KEYS,
        total.alias("total_amount"),
        F.col("lines").alias("order_count"),
        F.col("first_day").alias("order_date"),
        (total / F.col("lines")).alias("avg_amount"),
    )


def run_stream_order_summary(
    spark: SparkSession,
    source: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Drain the stream, restart it on the same checkpoint, and read the summary."""
    store, checkpoint = f"{work_dir}/store", f"{work_dir}/checkpoint"
    for _ in range(2):
        start_order_summary(
            spark, source, store, checkpoint, max_files_per_trigger=max_files_per_trigger, file_glob=file_glob
        ).awaitTermination()
    return current_summary(spark, store)
