"""SimHash near-duplicates, found by Golay-code fuzzy hashing.

Two 64-bit fingerprints that differ in few bits are found by shared keys. A fingerprint
is cut in three segments. The binary Golay code has a codeword within three bits of any
23-bit word; a segment's keys are all codewords within four. Two segments that differ in at
most two bits share one: the codeword nearest to the word between them. With at most five
differing bits, two of the three segments differ in at most two each, so a pair of segments
always agrees in a pair of codewords. Fingerprints that meet under such a key are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm import blocks as bl
from evenkeel.llm.components import components
from evenkeel.llm.hashing import scramble
from evenkeel.llm.storage import stored

SEED = 42
# Generator polynomial of the (23, 12) Golay code.
GOLAY = 0b101011100011
SEGMENTS = ((0, 22), (22, 21), (43, 21))
BLOCK_PRINTS = 1 << 13
# A key with more fingerprints than this is split over several tasks.
KEY_PRINTS = 1 << 16
FEW = 32


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned number; 0 without words."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    whole = b" ".join(parts)
    ends = list(accumulate((len(p) + 1 for p in parts), initial=0))
    stops = ends[words:] or ends[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(whole[a : b - 1], SEED) for a, b in zip(ends, stops, strict=False)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, fingerprint) per row; the fingerprint's 64 bits as a signed long."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(found.view(np.int64))})

    return docs.select("doc_id", "text").mapInArrow(each, "doc_id long, fingerprint long")


def _syndromes() -> np.ndarray:
    """The remainder of every 23-bit unit vector's power of x by the generator."""
    out, value = [], 1
    for _ in range(23):
        out.append(value)
        value = value << 1 ^ (GOLAY if value >> 10 & 1 else 0)
    return np.array(out, np.uint32)


def _patterns() -> np.ndarray:
    """For each syndrome, the error patterns of at most four bits that have it (six at most)."""
    unit = _syndromes()
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            found[int(np.bitwise_xor.reduce(unit[list(bits)])) if bits else 0].append(sum(1 << b for b in bits))
    return np.array([x + x[:1] * (6 - len(x)) for x in found], np.uint32)


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Six codeword indices per 23-bit word: all within four bits, repeated where fewer."""
    syndrome = np.zeros(len(words), np.uint32)
    for bit, value in enumerate(_syndromes()):
        syndrome ^= (words >> np.uint32(bit) & np.uint32(1)) * value
    return (words[:, None] ^ _patterns()[syndrome]) >> np.uint32(11)


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (key, row) of the fingerprints, each once, in order of key."""
    near = [nearby_codewords((prints >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.uint32)) for at, size in SEGMENTS]
    rows = np.arange(len(prints), dtype=np.uint64)[:, None]
    out = []
    for pair, (a, b) in enumerate(combinations(range(3), 2)):
        keys = np.uint64(pair << 24) | (near[a].astype(np.uint64)[:, :, None] << np.uint64(12) | near[b][:, None, :]).reshape(len(prints), -1)
        out.append(np.unique(keys << np.uint64(32) | rows))
    both = np.concatenate(out)
    return both >> np.uint64(32), (both & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _bucket(keys: np.ndarray, n: int) -> np.ndarray:
    return (scramble(keys) % np.uint64(n)).astype(np.int64)


def _ask_heavy(n: int, limit: int):
    """Report keys that may be over the limit: those with an even share of it in this block."""

    def ask(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        keys, counts = np.unique(fuzzy_keys(block["fingerprint"].to_numpy().view(np.uint64))[0], return_counts=True)
        heavy = counts > limit // n
        keys, counts = keys[heavy], counts[heavy]
        bucket = _bucket(keys, n)
        parts = [(b, bucket == b) for b in np.unique(bucket)]
        return bl.page_table(
            [b for b, _ in parts], key[0].as_py(), [keys[m].tobytes() for _, m in parts], [counts[m].tobytes() for _, m in parts]
        )

    return ask


def _count_heavy(limit: int):
    """Into how many parts each reported key is split; one row per bucket with keys that are."""

    def count(got: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(got["keys"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(got["extra"].to_pylist()), np.int64)
        keys, which = np.unique(keys, return_inverse=True)
        parts = -(-np.bincount(which, counts).astype(np.int64) // limit)
        split = parts > 1
        rows = int(split.any())
        return bl.page_table(got["bucket"].to_numpy()[:rows], 0, [keys[split].tobytes()] * rows, [parts[split].tobytes()] * rows)

    return count


def _deal(n: int):
    """Send each fingerprint to the buckets of its keys; a split key has a bucket per pair of parts."""

    def deal(key: tuple[pa.Scalar, ...], block: pa.Table, heavy: pa.Table) -> pa.Table:
        if not len(block):
            return bl.page_table([], 0, [], [])
        prints, ids = block["fingerprint"].to_numpy().view(np.uint64), block["doc_id"].to_numpy()
        keys, rows = fuzzy_keys(prints)
        bucket = _bucket(keys, n)
        split = np.frombuffer(b"".join(heavy["keys"].to_pylist()), np.uint64)
        parts = np.frombuffer(b"".join(heavy["extra"].to_pylist()), np.int64)
        normal = ~np.isin(keys, split)
        cells = [(bucket[normal], keys[normal], rows[normal])]
        first, end = np.searchsorted(keys, split), np.searchsorted(keys, split, "right")
        for at in np.flatnonzero(first < end):
            k, s, own = split[at], int(parts[at]), rows[first[at] : end[at]]
            part = (scramble(prints[own]) % np.uint64(s)).astype(np.int64)
            for other in range(s):
                cell = np.minimum(part, other) * s + np.maximum(part, other)
                cells.append((-1 - (np.int64(k) << np.int64(32) | cell), np.full(len(own), k, np.uint64), own))
        bucket, keys, rows = (np.concatenate(x) for x in zip(*cells, strict=True))
        order = np.argsort(bucket, kind="stable")
        bucket, keys, rows = bucket[order], keys[order], rows[order]
        cut = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
        return bl.page_table(
            bucket[cut[:-1]],
            key[0].as_py(),
            [keys[a:b].astype(np.uint32).tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)],
            [prints[rows[a:b]].tobytes() + bl.by_planes(ids[rows[a:b]]) for a, b in zip(cut[:-1], cut[1:], strict=True)],
        )

    return deal


def _reached(prints: np.ndarray, most: int) -> np.ndarray:
    """For each fingerprint of one key, the first one that links lead to, without listing pairs."""
    root = np.arange(len(prints))
    left = np.arange(len(prints))
    while len(left):
        first, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for at in range(0, len(front), 64):
                near |= (np.bitwise_count(prints[front[at : at + 64], None] ^ prints[left]) <= most).any(0)
            front, left = left[near], left[~near]
            root[front] = first
    return root


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest one that it reaches by links (a, b)."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(a) and (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _verify(most: int):
    """Links between the fingerprints that share a key and differ in at most ``most`` bits."""

    def verify(got: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(got["keys"].to_pylist()), np.uint32)
        both = [(x[: len(x) // 2], x[len(x) // 2 :]) for x in got["extra"].to_pylist()]
        prints = np.frombuffer(b"".join(p for p, _ in both), np.uint64)
        ids = np.concatenate([bl.from_planes(i, np.int64) for _, i in both])
        order = np.argsort(keys, kind="stable")
        keys, prints, ids = keys[order], prints[order], ids[order]
        cut = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        sizes = np.diff(cut)
        links = []
        few = np.repeat((sizes > 1) & (sizes <= FEW), sizes)
        for step in range(1, FEW):
            at = np.flatnonzero(few[:-step] & (keys[step:] == keys[:-step])) if step < len(keys) else cut[:0]
            if not len(at):
                break
            at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= most]
            links.append((ids[at], ids[at + step]))
        for run in np.flatnonzero(sizes > FEW):
            own = slice(cut[run], cut[run + 1])
            links.append((ids[own], ids[own][_reached(prints[own], most)]))
        a, b = (np.concatenate(x) for x in zip(*links, strict=True)) if links else (ids[:0], ids[:0])
        a, b = _forest(a, b)
        return pa.table({"a": a, "b": b})

    return verify


def similar_components(docs: DataFrame, words: int = 4, most: int = 4, key_prints: int = KEY_PRINTS) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by few differing bits.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. A fingerprint is made of
    shingles of ``words`` words, lower-cased (A-Z) and split at ASCII white space; a shorter text
    is one shingle, and one without words has fingerprint 0. Fingerprints that differ in at most
    ``most`` (up to 5) bits are linked, and links are followed however far they lead.

    Returns ``doc_id``, ``fingerprint`` (the 64 bits as a signed long) and ``component_id``, the
    smallest doc_id reached, for each row. Null texts count as empty. Rows with equal doc_id are
    one document with several texts. A row without doc_id joins the documents with its own
    fingerprint, if any, and else has a null component_id. An empty table gives none.

    Equal fingerprints are merged before the search, and a group's links are cut down to a
    forest where they are found, so large groups of copies don't multiply.
    """
    if not 0 <= most <= 5:
        raise ValueError("three segments find at most 5 differing bits")
    prints = stored(fingerprints(docs, words), "fingerprints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "prints")
    n = max(1, -(-firsts.count() // BLOCK_PRINTS))
    own = firsts.where("first is not null").select(
        "fingerprint", F.col("first").alias("doc_id"), F.pmod(F.xxhash64("fingerprint"), F.lit(n)).alias("block")
    )
    heavy = own.groupBy("block").applyInArrow(_ask_heavy(n, key_prints), bl.PAGE)
    heavy = heavy.groupBy("bucket").applyInArrow(_count_heavy(key_prints), bl.PAGE)
    # Every block has to know all split keys, also those that it has few fingerprints of.
    heavy = heavy.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    dealt = own.groupBy("block").cogroup(heavy.groupBy("block")).applyInArrow(_deal(n), bl.PAGE)
    links = dealt.groupBy("bucket").applyInArrow(_verify(most), "a long, b long")
    # A document with several texts ties their fingerprints together.
    several = prints.join(firsts, "fingerprint").where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    again = prints.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null")
    links = links.union(several.join(again.select(F.col("doc_id").alias("a")), "a", "left_semi"))
    found = components(links)
    named = firsts.join(found, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(stored(named, "groups"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def run_similar_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash and the smallest doc_id among its near-duplicates."""
    found = similar_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
