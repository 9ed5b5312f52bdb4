"""Best-fit packing of tokenised documents into sequences, by bin completion.

Bin completion fills one sequence at a time around the largest piece left. It tries the
undominated ways to fill the room beside it, those that leave no room for another piece, the
tightest first. A branch ends when its wasted room proves that it can't beat the best packing
known, which is the best-fit one at first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.tokens import encoder, vocabulary_path

GROUP_PIECES = 20_000
# Fillings tried for each sequence of a group, on average, before the best packing so far is kept.
TRIES = 4


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Each length, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    rooms: list[tuple[int, int]] = []
    for length in np.sort(lengths)[::-1].tolist():
        at = bisect_left(rooms, (length, -1))
        room, i = rooms.pop(at) if at < len(rooms) else (capacity, len(bins))
        if i == len(bins):
            bins.append([])
        bins[i].append(length)
        if room > length:
            insort(rooms, (room - length, i))
    return bins


def _tight(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """The best fillings of at most three pieces."""
    there = np.flatnonzero(counts[: room + 1])
    if not len(there):
        return [()]
    found = [(room - int(there[-1]), (int(there[-1]),))]
    for first in (0, *there[:-9:-1].tolist()) if found[0][0] else ():
        left = room - first
        larger = there[there <= left]
        second = there[np.maximum(np.searchsorted(there, left - larger, "right") - 1, 0)]
        waste = left - larger - second
        used = 1 + (larger == second) + (larger == first) + (second == first)
        waste[(waste < 0) | (used > counts[larger]) | (second == first) & (counts[second] < 2)] = room + 1
        if len(larger) and waste.min() <= room:
            at = int(waste.argmin())
            found.append((int(waste[at]), tuple(x for x in (first, int(larger[at]), int(second[at])) if x)))
            if not waste[at]:
                break
    return [pieces for _, pieces in sorted(found)]


def _all(counts: np.ndarray, room: int, slack: int) -> Iterator[tuple[int, ...]]:
    """All fillings that waste at most ``slack`` and leave room for no piece, their pieces from large to small."""

    def fitting(most: int) -> Iterator[int]:
        return iter(np.flatnonzero(counts[: most + 1])[::-1].tolist())

    pieces, ways = [], [fitting(room)]
    if room <= slack and not counts[: room + 1].any():
        yield ()
    while ways:
        length = next(ways[-1], None)
        if length is None:
            ways.pop()
            if pieces:
                length = pieces.pop()
                counts[length] += 1
                room += length
            continue
        counts[length] -= 1
        pieces.append(length)
        room -= length
        if room <= slack and not counts[: room + 1].any():
            yield tuple(pieces)
        ways.append(fitting(min(room, length)))


def _fillings(counts: np.ndarray, room: int, slack: int) -> Iterator[tuple[int, ...]]:
    tight = [x for x in _tight(counts, room) if room - sum(x) <= slack]
    yield from tight
    for pieces in _all(counts.copy(), room, slack):
        if pieces not in tight:
            yield pieces


def _complete(counts: np.ndarray, capacity: int, slack: int, tries: int) -> list[list[int]] | None:
    """Bins for all pieces that waste at most ``slack`` in total, or none if that can't be or takes too long."""
    left, path = int(counts.sum()), []
    while left:
        largest = int(np.flatnonzero(counts)[-1])
        counts[largest] -= 1
        path.append([largest, None, _fillings(counts, capacity - largest, slack)])
        left -= 1
        while True:
            largest, old, ways = path[-1]
            if old is not None:
                np.add.at(counts, list(old), 1)
                left += len(old)
                slack += capacity - largest - sum(old)
            tries -= 1
            path[-1][1] = new = next(ways, None) if tries > 0 else None
            if new is not None:
                np.subtract.at(counts, list(new), 1)
                left -= len(new)
                slack -= capacity - largest - sum(new)
                break
            counts[largest] += 1
            left += 1
            path.pop()
            if not path or tries <= 0:
                return None
    return [[largest, *new] for largest, new, _ in path]


def pack(lengths: np.ndarray, capacity: int, tries: int = TRIES) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length (at most ``capacity``) and its offset there, in as few bins as found."""
    best = best_fit(lengths, capacity)
    total = int(lengths.sum())
    # No packing has fewer bins than these: one for each piece over half a bin, and room for all ids.
    fewest = max(-(-total // capacity), int((2 * lengths > capacity).sum()))
    while len(best) > fewest:
        counts = np.bincount(lengths, minlength=capacity + 1)
        better = _complete(counts, capacity, (len(best) - 1) * capacity - total, tries * len(best) + 1000)
        if better is None:
            break
        best = better
    flat = np.array([x for pieces in best for x in pieces], np.int64)
    sizes = np.array([len(pieces) for pieces in best], np.int64)
    ends = np.cumsum(flat)
    firsts = np.cumsum(sizes) - sizes
    offsets = ends - flat - np.repeat(ends[firsts] - flat[firsts], sizes)
    rows = np.empty(len(flat), np.int64)
    rows[np.argsort(flat, kind="stable")] = np.argsort(lengths, kind="stable")
    bins, places = np.empty((2, len(flat)), np.int64)
    bins[rows], places[rows] = np.repeat(np.arange(len(sizes)), sizes), offsets
    return bins, places


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Documents as token pieces of at most ``capacity`` ids, each document closed by ``end_id``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit numbers. Only documents longer than ``capacity`` are cut.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = [
                    (doc, i // capacity // 4, ids[i : i + 4 * capacity])
                    for doc, ids in zip(part["doc_id"].to_pylist(), (x + end for x in encoder(vocabulary).encode(part["text"].to_pylist())), strict=True)
                    for i in range(0, len(ids), 4 * capacity)
                ]
                doc_ids, pieces, ids = zip(*rows, strict=True)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "piece": pa.array(pieces, pa.int32()),
                        "start": pa.array([p * capacity for p in pieces], pa.int64()),
                        "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed_sequences(
    docs: DataFrame,
    vocabulary: str,
    end_id: int = 1,
    capacity: int = 4096,
    group_pieces: int = GROUP_PIECES,
    tries: int = TRIES,
) -> DataFrame:
    """All documents packed into as few sequences of at most ``capacity`` tokens as found.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. ``vocabulary`` is a
    ``tokenizers`` file. Documents are dealt at random to groups of about ``group_pieces``,
    packed on their own: each group leaves at most a few sequences unfilled. A group's search ends at a packing that
    is proven best, or after ``tries`` fillings per sequence on average; more of them may save a sequence.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, its place there. A null text counts as empty and has the end id
    alone. Repeated rows are packed each. An empty table gives none.
    """
    # A token mostly stands for three bytes or more.
    likely = docs.agg(F.sum(1 + F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / (3 * capacity)))).first()[0] or 0
    groups = max(1, round(likely / group_pieces))
    pieces = token_pieces(docs, vocabulary, end_id, capacity)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))

    def place(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = pack(group["length"].to_numpy(), capacity, tries)
        out = group.drop_columns("group").append_column("sequence_id", pa.array(bins + (key[0].as_py() << 32)))
        return out.append_column("offset", pa.array(offsets))

    return dealt.groupBy("group").applyInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def run_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packed_sequences(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary_path("word_bpe_49k.json"))
