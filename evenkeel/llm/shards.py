"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts stand in the order of their hashes, and every shard is a range of that order.
The smallest capacity that lets the ranges fit is found by bisection; a capacity is checked by filling
one shard after the other. The corpus has far too many groups to walk, so the search sees cells:
ranges of hashes with their total sizes. A cut inside a cell is a guess, and each capacity gets a
cautious and a hopeful answer. Only cells where these differ are split, until both name the same
capacity. A handful of small aggregations thus finds the same optimum as a walk over all groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.llm.storage import stored

# Hashes have HASH_BITS bits, the first cells share their upper CELL_BITS, and a cell is split in 2**SPLIT_BITS.
HASH_BITS = 62
CELL_BITS = 14
SPLIT_BITS = 4
ROW_BYTES = 16


@dataclass(frozen=True, order=True)
class Cell:
    """The groups whose hashes begin with the ``bits`` bits that ``first`` begins with."""

    first: int
    bits: int
    size: int
    groups: int


def _cells(groups: DataFrame, bits: int) -> list[Cell]:
    cell = F.shiftright("hash", HASH_BITS - bits)
    found = groups.groupBy(cell.alias("cell")).agg(F.sum("size").alias("size"), F.count("*").alias("groups")).collect()
    return [Cell(row.cell << HASH_BITS - bits, bits, row.size, row.groups) for row in found]


def _filled(cells: list[Cell], ends: list[int], shards: int, capacity: int, hopeful: bool) -> list[int]:
    """How far each shard reaches when filled up to ``capacity``.

    A cell of several groups can't be cut, or with ``hopeful`` anywhere.
    """
    reached, at = [], 0
    for _ in range(shards):
        n = bisect_right(ends, at + capacity)
        if n < len(cells) and hopeful and cells[n].groups > 1:
            at += capacity
        else:
            at = ends[n - 1] if n else 0
        reached.append(at)
    return reached


def even_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The first hash of every range but the first, for at most ``shards`` ranges with the smallest possible maximum.

    ``groups`` has ``hash`` (distinct, 0 to 2**62) and ``size``. At most some 100,000 cells are on the driver, whatever the number of groups.
    """
    cells = sorted(_cells(groups, CELL_BITS))
    while cells:
        ends, total = [], 0
        for cell in cells:
            total += cell.size
            ends.append(total)
        wide = [c for c in cells if c.groups > 1 and c.size << CELL_BITS - 1 > total]
        if not wide:
            least = max(-(-total // shards), *(c.size for c in cells if c.groups == 1), 0)
            span = range(least, total + 1)

            def fits(capacity: int, hopeful: bool = False) -> bool:
                return _filled(cells, ends, shards, capacity, hopeful)[-1] == total

            sure = span[bisect_left(span, True, key=fits)]
            hoped = span[bisect_left(span, True, key=lambda c: fits(c, True))]
            if sure == hoped:
                reached = _filled(cells, ends, shards, sure, False)
                return [cells[bisect_right(ends, at)].first for at in reached if at < total]
            near = zip(_filled(cells, ends, shards, hoped, False), _filled(cells, ends, shards, sure, True), strict=True)
            places = {n for low, high in near for n in range(bisect_right(ends, low), min(bisect_left(ends, high) + 1, len(cells)))}
            wide = [cells[n] for n in places if cells[n].groups > 1]
        bits = min(c.bits for c in wide)
        split = {c for c in wide if c.bits == bits}
        chosen = groups.sparkSession.createDataFrame([(c.first >> HASH_BITS - bits,) for c in split], "cell long")
        inside = groups.join(F.broadcast(chosen), F.shiftright("hash", HASH_BITS - bits) == F.col("cell"), "left_semi")
        cells = sorted([c for c in cells if c not in split] + _cells(inside, min(HASH_BITS, bits + SPLIT_BITS)))
    return []


def _oversized(groups: DataFrame, shards: int) -> tuple[list[int], int]:
    """Hashes of the groups larger than an even share of what is left without them, and the shards left."""
    left, hashes = groups.agg(F.sum("size")).first()[0] or 0, []
    for row in groups.orderBy(F.desc("size"), "hash").limit(shards).collect():
        if row.size * (shards - len(hashes)) < left:
            break
        hashes.append(row.hash)
        left -= row.size
    return hashes, shards - len(hashes)


def _shard(oversized: list[int], cuts: list[int]) -> Column:
    own = F.array_position(F.array(*map(F.lit, oversized)).cast("array<bigint>"), F.col("hash"))
    before = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda cut: cut <= F.col("hash")))
    return F.when(own > 0, own - 1).otherwise(before + len(oversized)).cast("int")


def even_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Deal documents to ``shards`` shards of nearly equal size; equal texts share one.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document's size is the UTF-8 bytes of
    its text and 16 more; a null text counts as an empty one. A group of equal texts that is larger than an
    even share gets a shard of its own, and the others share the rest: no other cut of their order has a
    smaller largest shard. With few groups some shards stay empty.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``, the place in the shard,
    from 0 without gaps. Each repeated row has a place of its own. An empty table gives no rows.

    Texts are read once. Rows are numbered by stored file, so no shard passes through one task.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - HASH_BITS).alias("hash"),
    )
    rows = stored(rows, "sizes")
    groups = stored(rows.groupBy("hash").agg(F.sum("size").alias("size")), "groups")
    oversized, left = _oversized(groups, shards)
    cuts = even_cuts(groups.where(~F.col("hash").isin(oversized)), left) if left else []

    placed = rows.select(
        "doc_id",
        "size",
        "text_crc32",
        _shard(oversized, cuts).alias("shard"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    # Slots: the shard's rows in earlier files, and those before in the same file.
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = placed.groupBy("shard", "file").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("shard", "file").orderBy("row"))
    return (
        placed.withColumn("place", place)
        .join(files, ["shard", "file"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
    )


def run_even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    found = even_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), 40)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
