"""Physical layout: hash by key, balance by key frequency, scatter hot keys, size files.

Layouts change where rows live, never which rows exist. Partition ids are set
with ``repartitionById`` when the caller computes them, so the id a row gets is
the partition it lands in.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from evenkeel.functions.salt import row_salt
from evenkeel.operators.ordering import with_prefix_sum
from evenkeel.operators.profile import key_counts
from evenkeel.operators.sizing import fits_broadcast, row_bytes
from evenkeel.operators.windows import cuts_at_or_below


def repartition_by_key(df: DataFrame, key: str, partitions: int = 4) -> DataFrame:
    """Hash rows into exactly ``partitions`` partitions by ``key``; a key never splits."""
    return df.repartition(partitions, key)


def stored_parts(df: DataFrame, part: Column, parts: int, path: str) -> DataFrame:
    """The rows of ``df`` in exactly ``parts`` partitions, numbered by ``part``, from files written below ``path``.

    For few partitions that hold much. Stored columns take about a third of the room that exchanged rows take, and
    rows are filed where they are read, with no exchange at all.
    """
    filed = df.withColumn("stored_part", part.cast("int"))
    filed.write.option("compression", "zstd").partitionBy("stored_part").parquet(path)
    schema = StructType(list(df.schema.fields)).add("stored_part", IntegerType())
    stored = df.sparkSession.read.schema(schema).parquet(path)
    each = [stored.filter(F.col("stored_part") == n).coalesce(1) for n in range(parts)]
    # Spark makes one partition of a union of single ones. This scan of no files is none, and prevents that.
    each.append(stored.filter(F.col("stored_part") == -1))
    return reduce(DataFrame.union, each).drop("stored_part")


def stored_by_key(df: DataFrame, key: str, path: str, partitions: int = 4) -> DataFrame:
    """:func:`repartition_by_key` for large tables, by way of files below ``path``."""
    return stored_parts(df, F.pmod(F.hash(key), F.lit(partitions)), partitions, path)


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that hold the rows of ``df``, a table as read from files."""
    files = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    return int(files.agg(F.sum("file_size")).first()[0] or 0)


def partition_profile(df: DataFrame, size: str | None = None) -> DataFrame:
    """Rows and estimated bytes per physical partition, with the partition count.

    Empty partitions appear with zero rows. ``size`` names a column that holds each row's bytes, for rows
    that were measured before they were moved; then the text they were measured by needn't move.
    """
    spark = df.sparkSession
    placed = df.select(F.spark_partition_id().alias("partition_id"), (F.col(size) if size else row_bytes(df)).alias("b"))
    count = placed.rdd.getNumPartitions()
    seen = placed.groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("b").alias("estimated_bytes"))
    every = spark.range(count).select(F.col("id").cast("int").alias("partition_id"))
    return every.join(seen, "partition_id", "left").select(
        "partition_id",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("estimated_bytes", F.lit(0)).alias("estimated_bytes"),
        F.lit(count).alias("partition_count"),
    )


def frequency_buckets(df: DataFrame, key: str, buckets: int = 100) -> DataFrame:
    """Assign keys to ``buckets`` buckets by cumulative row counts, rare keys first.

    Keys are ordered by row count ascending, then key (NULL first);
    ``bucket = floor(rows_before * buckets / total)``. A key is never split, and a
    bucket's share stays near ``1 / buckets`` unless one key alone is larger.
    The ordering runs distributed (see :mod:`evenkeel.operators.ordering`).
    """
    counts = key_counts(df, key)
    total = counts.agg(F.sum("row_count")).first()[0] or 0
    ordered = with_prefix_sum(
        counts, [F.col("row_count").asc(), F.col(key).asc_nulls_first()], "row_count", "rows_before"
    )
    bucket = F.floor(F.col("rows_before") * F.lit(buckets) / F.lit(max(total, 1))).cast("int")
    return ordered.select(key, "row_count", F.col("rows_before").cast("bigint").alias("rows_before"), bucket.alias("bucket"))


def greedy_frequency_groups(df: DataFrame, key: str, groups: int = 100) -> DataFrame:
    """Group keys walking from rare to frequent, closing a group once it holds ``total // groups`` rows.

    Keys are ordered by row count ascending, then key (NULL first); each key joins the
    open group, which closes as soon as its total reaches the target. A key is never
    split.

    The walk runs without gathering keys in one place. Once a key alone reaches the
    target, every later key (counts ascend) is a group of its own, so only the small
    keys need walking; their groups each close between the target and twice it, so
    there are at most about ``groups`` of them. Each group end is one distributed
    lookup on the checkpointed prefix sums: the first key whose running total reaches
    the previous end's total plus the target.
    """
    counts = key_counts(df, key)
    total = counts.agg(F.sum("row_count")).first()[0] or 0
    target = total // max(1, groups)
    order = [F.col("row_count").asc(), F.col(key).asc_nulls_first()]
    walked = with_prefix_sum(counts, order, "row_count", "rows_before", rank_col="rank")
    walked = walked.withColumn("reached", F.col("rows_before") + F.col("row_count")).checkpoint(eager=True)
    ends: list[int] = []
    reached = 0
    singles_after = False
    while True:
        nxt = (
            walked.filter(F.col("reached") >= F.lit(reached + target))
            .agg(F.min(F.struct("reached", "rank", "row_count")).alias("e"))
            .first()["e"]
        )
        if nxt is None:
            break
        ends.append(int(nxt["rank"]))
        reached = int(nxt["reached"])
        if nxt["row_count"] >= target:
            singles_after = True
            break
    rank = F.col("rank")
    if not ends:
        group = F.lit(0)
    else:
        last = ends[-1]
        within = cuts_at_or_below(rank - 1, ends, 0, len(ends))
        after = F.lit(len(ends)) + (rank - F.lit(last) - 1) if singles_after else F.lit(len(ends))
        group = F.when(rank <= F.lit(last), within).otherwise(after)
    return walked.select(key, "row_count", group.cast("int").alias("group_id"))


def lay_out_by_bucket(df: DataFrame, key: str, assignment: DataFrame, buckets: int, staged: str | None = None) -> DataFrame:
    """Move each row to the partition numbered by its key's bucket.

    With ``staged``, a new folder, by way of files there, for buckets that hold much; see :func:`stored_parts`.
    """
    a = assignment.select(F.col(key).alias("__bkey"), F.col("bucket").alias("__bucket"))
    if fits_broadcast(a):
        a = F.broadcast(a)
    joined = df.join(a, df[key].eqNullSafe(a["__bkey"]), "left")
    if staged:
        return stored_parts(joined, F.col("__bucket"), buckets, staged).drop("__bkey", "__bucket")
    return joined.repartitionById(buckets, F.col("__bucket")).drop("__bkey", "__bucket")


def salted_spread(
    df: DataFrame, key: str, partitions: int = 100, noise: Sequence[str] | None = None
) -> DataFrame:
    """Scatter rows over ``partitions`` partitions by a hash of key and per-row noise.

    The noise is a hash of the row's own values, so the layout is reproducible and
    even a hot key's rows spread over every partition.
    """
    cols = list(noise) if noise else list(df.columns)
    pid = row_salt(partitions, [F.col(key), F.xxhash64(*[F.col(c) for c in cols])])
    return df.repartitionById(partitions, pid)


def compaction_partitions(total_bytes: int, target_mb: int = 128) -> int:
    """``max(1, floor(total_mb / target_mb))`` for a measured size."""
    return max(1, int((total_bytes / (1024 * 1024)) // target_mb))


def compact(df: DataFrame, path: str, target_mb: int = 128, max_records_per_file: int = 0) -> DataFrame:
    """Rewrite ``df``, a table as read from files, in a file count set by its stored size.

    Rows are dealt by a hash of their values. Dealing them in turn would sort every input partition first.
    """
    n = compaction_partitions(stored_bytes(df), target_mb)
    writer = df.repartitionById(n, row_salt(n, df.columns)).write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
