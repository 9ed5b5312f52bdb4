"""Documents in blocks, and the question pages that blocks send to key buckets.

Finding what repeats across a corpus takes two exchanges. Every block of documents
hashes its candidates, keeps one entry per distinct key and sends each bucket of the
key space one page of them. A bucket compares the pages it got and answers each with a
bit per key. A key thus reaches its bucket at most once per block: a passage that a
third of all documents share is no larger there than any other. Both numbers follow the
size of the corpus, so the memory of a task does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
PAGE = "bucket long, block long, keys binary, extra binary"
# Pages with a negative bucket carry a block's own notes to its next step.
NOTE = -1


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """(doc_id, text, block) and the number of blocks of about ``block_bytes`` of text.

    Documents are dealt by a hash of doc_id, so that a retried task sees the same block.
    """
    size = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    n = max(1, -(-int(size) // block_bytes))
    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias("block")), n


def in_order(block: pa.Table) -> pa.Table:
    """A block's rows by doc_id, then text: positions in it mean the same on every read."""
    return block.take(pc.sort_indices(block, sort_keys=[("doc_id", "ascending"), ("text", "ascending")]))


def flat(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (with the end as last entry)."""
    whole = pa.concat_arrays([pa.array([], pa.large_binary()), *texts.cast(pa.large_binary()).fill_null(b"").chunks])
    _, offsets, data = whole.buffers()
    begins = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1] if len(whole) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[begins[0] : begins[-1]], begins - begins[0]


def stretches(begins: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes each, to bound the arrays in use."""
    first, n = 0, len(begins) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(begins, begins[first] + size, "right")) - 1)
        yield first, last
        first = last


def by_planes(values: np.ndarray) -> bytes:
    """8-byte values by byte plane: the equal high bytes of small numbers compress away."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(dtype).ravel()


def bucket_edges(keys: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that hold any of the sorted 64-bit hashes, and where each begins (with the end as last entry).

    A hash's bucket is floor(hash * n_buckets / 2**64), in two halves that don't overflow. The work follows the
    hashes of a block, not the number of buckets.
    """
    n, half = np.uint64(n_buckets), np.uint64(32)
    bucket = ((keys >> half) * n + ((keys & np.uint64(2**32 - 1)) * n >> half)) >> half
    heads = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
    return bucket[heads].astype(np.int64), np.append(heads, len(keys))


def pages(block: int, keys: np.ndarray, n_buckets: int, extra: np.ndarray | None = None) -> pa.Table:
    """One row per bucket that gets any of the sorted, distinct ``keys``."""
    used, edges = bucket_edges(keys, n_buckets)
    parts = [slice(a, b) for a, b in pairwise(edges)]
    return page_table(
        used,
        block,
        [keys[part].tobytes() for part in parts],
        [by_planes(extra[part]) if extra is not None else b"" for part in parts],
    )


def page_table(buckets, block: int, keys: list[bytes], extra: list[bytes]) -> pa.Table:
    return pa.table(
        {
            "bucket": pa.array(buckets, pa.int64()),
            "block": pa.array([block] * len(keys), pa.int64()),
            "keys": pa.array(keys, pa.binary()),
            "extra": pa.array(extra, pa.binary()),
        }
    )


def answered(got: pa.Table, hits: np.ndarray, sizes: list[int]) -> pa.Table:
    """The pages a bucket got, each with one bit per key in place of its keys."""
    ends = np.cumsum([0, *sizes])
    bits = [np.packbits(hits[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.table(
        {
            "bucket": got["bucket"],
            "block": got["block"],
            "keys": pa.array(bits, pa.binary()),
            "extra": pa.array([b""] * len(bits), pa.binary()),
        }
    )


def read_answers(answers: pa.Table, keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """One boolean per key asked, from the answers to all pages of a block."""
    used, edges = bucket_edges(keys, n_buckets)
    out = np.zeros(len(keys), bool)
    for i, bits in zip(np.searchsorted(used, answers["bucket"].to_numpy()), answers["keys"].to_pylist(), strict=True):
        out[edges[i] : edges[i + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=edges[i + 1] - edges[i])
    return out


def seen_elsewhere(got: pa.Table) -> pa.Table:
    """For each key of each page: does another block have it too?"""
    parts = [np.frombuffer(k, np.uint64) for k in got["keys"].to_pylist()]
    keys = np.concatenate(parts)
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    hits = np.zeros(len(keys), bool)
    hits[order] = same[1:] | same[:-1]
    return answered(got, hits, [len(p) for p in parts])
