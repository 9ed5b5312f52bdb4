"""Token ids as raw binary shards, with constant-time access by document key.

A store is a folder:

* ``ids/*.bin``: unsigned little-endian ids (16 bits if the vocabulary allows, else 32), one
  document after another in ascending doc_id order;
* ``index/*.npz``: per bucket of keys a minimal perfect hash and, by its slots, each document's
  fingerprint, shard, first id there and number of ids. The fingerprint exposes unknown keys;
* ``shards`` and ``buckets``: tables that name the files in force. A retried task writes a new
  file, so those of lost attempts are never read.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.llm.hashing import scramble
from evenkeel.llm.perfect_hash import PerfectHash
from evenkeel.llm.tokens import encoder, vocabulary_path
from evenkeel.session import new_run_dir

SHARD_BYTES = 16 << 20
BUCKET_KEYS = 1 << 20
ENTRY = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("begin", "<i8"), ("size", "<i8")])


def _create(folder: str, name: str):
    files, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    files.create_dir(path.rpartition("/")[0], recursive=True)
    return files.open_output_stream(path)


def _read(folder: str, name: str) -> bytes:
    files, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    with files.open_input_file(path) as f:
        return f.read()


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (scramble(scramble(keys)) >> np.uint64(32)).astype(np.uint32)


def _write_shard(folder: str, vocabulary: str, end_id: int, dtype: str):
    """Write a partition's documents to one file; give each one's place in it."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, begin = TaskContext.get().partitionId(), 0
        name, out = f"ids/{shard:08d}-{uuid.uuid4().hex}.bin", None
        for batch in batches:
            out = out or _create(folder, name)
            sizes = []
            for ids in encoder(vocabulary).encode(batch["text"].to_pylist()):
                whole = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                out.write(whole.astype(dtype).tobytes())
                sizes.append(len(whole))
            ends = np.cumsum(sizes, dtype=np.int64) + begin
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": pa.array([shard] * len(batch), pa.int64()),
                    "file": pa.array([name] * len(batch)),
                    "begin": pa.array(ends - sizes),
                    "size": pa.array(sizes, pa.int64()),
                }
            )
            begin = int(ends[-1]) if sizes else begin
        if out:
            out.close()

    return write


def _write_index(folder: str):
    def write(key: tuple[pa.Scalar, ...], places: pa.Table) -> pa.Table:
        places = places.sort_by([("doc_id", "ascending"), ("shard", "ascending"), ("begin", "ascending")])
        keys, first = np.unique(places["doc_id"].to_numpy().view(np.uint64), return_index=True)
        found = PerfectHash.of(keys)
        entries = np.zeros(len(keys), ENTRY)
        slots = found.slots(keys)
        entries["fingerprint"][slots] = _fingerprints(keys)
        for name in ("shard", "begin", "size"):
            entries[name][slots] = places[name].to_numpy()[first]
        name, data = f"index/{key[0].as_py():08d}-{uuid.uuid4().hex}.npz", io.BytesIO()
        np.savez(data, words=found.words, sizes=found.sizes, entries=entries)
        with _create(folder, name) as out:
            out.write(data.getvalue())
        return pa.table({"bucket": [key[0].as_py()], "index": [name]})

    return write


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, end_id: int, shard_bytes: int = SHARD_BYTES) -> None:
    """Encode all documents into a new store at ``folder``, a path that every executor can write.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Each document ends with
    ``end_id``; a null text has that alone. Rows without doc_id have no key and aren't stored. Of
    rows with equal doc_id all ids are stored, and the key leads to one of them. An empty table
    makes an empty store.
    """
    spark = docs.sparkSession
    own = docs.select("doc_id", "text").where("doc_id is not null")
    rows, size = own.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    dtype = "<u2" if max(encoder(vocabulary).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    ranges = own.repartitionByRange(max(1, -(-(size or 0) // shard_bytes)), "doc_id").sortWithinPartitions("doc_id")
    places = ranges.mapInArrow(_write_shard(folder, vocabulary, end_id, dtype), "doc_id long, shard long, file string, begin long, size long")
    places.write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    # One row per shard; the ids before it are those of all shards with smaller keys.
    shards = places.groupBy("shard", "file").agg(F.sum("size").alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("ids_before", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).withColumn("dtype", F.lit(dtype))
    shards.write.parquet(f"{folder}/shards")
    buckets = max(1, -(-rows // BUCKET_KEYS))
    index = places.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    index = index.groupBy("bucket").applyInArrow(_write_index(folder), "bucket long, index string")
    index.withColumn("buckets", F.lit(buckets)).write.parquet(f"{folder}/buckets")


def _look_up(folder: str):
    def look_up(key: tuple[pa.Scalar, ...], asked: pa.Table) -> pa.Table:
        with np.load(io.BytesIO(_read(folder, asked["index"][0].as_py()))) as data:
            found, entries = PerfectHash(data["words"], data["sizes"]), data["entries"]
        keys = asked["doc_id"].to_numpy().view(np.uint64)
        slots = found.slots(keys)
        known = (slots >= 0) & (entries["fingerprint"][slots] == _fingerprints(keys))
        own = entries[slots[known]]
        return pa.table({"doc_id": keys[known].view(np.int64)} | {n: own[n].astype(np.int64) for n in ("shard", "begin", "size")})

    return look_up


def _fetch(folder: str):
    def fetch(key: tuple[pa.Scalar, ...], places: pa.Table) -> pa.Table:
        ids = np.frombuffer(_read(folder, places["file"][0].as_py()), places["dtype"][0].as_py())
        begins, sizes = places["begin"].to_numpy(), places["size"].to_numpy()
        return pa.table(
            {
                "doc_id": places["doc_id"],
                "start": pa.array(begins + places["ids_before"].to_numpy()),
                "n_tokens": places["size"],
                "ids": pa.array([ids[a : a + n].astype("<u4").tobytes() for a, n in zip(begins, sizes, strict=True)], pa.binary()),
            }
        )

    return fetch


def read_tokens(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The ids of the documents that ``keys`` (doc_id) names, read from a store.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit) for each row of ``keys``. Unknown keys have no row, but for
    one in four billion, which the fingerprints can't tell.
    """
    buckets = spark.read.parquet(f"{folder}/buckets")
    n = buckets.agg(F.max("buckets")).first()[0] or 1
    asked = keys.select("doc_id").where("doc_id is not null").withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(n)))
    places = (
        asked.join(buckets.select("bucket", "index"), "bucket")
        .groupBy("bucket")
        .applyInArrow(_look_up(folder), "doc_id long, shard long, begin long, size long")
    )
    return (
        places.join(spark.read.parquet(f"{folder}/shards"), "shard")
        .groupBy("shard")
        .applyInArrow(_fetch(folder), "doc_id long, start long, n_tokens long, ids binary")
    )


def run_token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to a store, then report what its files hold for each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "tokens")
    write_tokens(docs, folder, vocabulary_path("byte_bpe_50k.json"), end_id=0)
    return read_tokens(spark, folder, docs).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
