"""A table that a stream adds rows to, each exactly once.

For what grows with the input, such as rows to be joined later. A micro-batch writes its own rows only, and
then a one-row note; readers take the rows of noted micro-batches. One that is repeated after a restart writes
to a place of its own, and readers take either copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from evenkeel.sources.versions import new_run

PLACE = ["run", "epoch"]


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows below ``path`` with their run and micro-batch; none if nothing was written yet."""
    schema = StructType(list(schema.fields)).add("run", StringType()).add("epoch", LongType())
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_log(spark: SparkSession, log: str, schema: StructType) -> DataFrame:
    """All rows of finished micro-batches."""
    notes = _read(spark, f"{log}/notes", StructType().add("id", LongType()))
    finished = notes.groupBy("epoch").agg(F.max("run").alias("run"))
    return _read(spark, f"{log}/rows", schema).join(finished, PLACE, "left_semi").select(*schema.fieldNames())


def start_log(
    stream: DataFrame,
    log: str,
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame],
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start adding ``prepare(batch)`` of every micro-batch to ``log``.

    Without ``processing_time`` the stream reads what is there and stops; with it (for example
    ``"10 seconds"``) it runs on that trigger.
    """
    run = new_run()

    def write_batch(batch: DataFrame, epoch: int) -> None:
        place = f"run={run}/epoch={epoch}"
        prepare(batch).write.parquet(f"{log}/rows/{place}")
        batch.sparkSession.range(1).write.parquet(f"{log}/notes/{place}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
