"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for each position, the hash of all before it, modulo two primes.
Any span's hash follows from two entries, so spans are compared in constant time and the longest
common extension of two places is found by binary search. A fingerprint has the whole text's
length and hash, those of some of its beginnings, and a sketch of its spans: the smallest span hash
in each of 64 classes. Two sketches agree in about as many classes as the share of spans that the
texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.llm.hashing import scramble
from evenkeel.llm.storage import stored

PRIMES = np.array([[2**31 - 1], [2**31 - 19]], np.uint64)
FACTORS = (1_103_515_245, 1_664_525_011)
SPAN = 16
CLASSES = 64
# Lengths of the beginnings kept, each about 1.4 times the one before.
BEGINNINGS = [round(16 * 2 ** (k / 2)) for k in range(32)]
STEPS = len(BEGINNINGS)
RANGE_BYTES = 16 << 20
KEPT_POWERS = 1 << 20


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


class _Powers:
    """Powers of both factors, or of their inverses, extended as texts need them.

    Those of texts longer than ``KEPT_POWERS`` are dropped after use, so that a worker doesn't hold them.
    """

    def __init__(self, sign: int):
        self.sign, self.table = sign, np.ones((2, 1), np.uint64)

    def upto(self, n: int) -> np.ndarray:
        table = self.table
        while table.shape[1] < n:
            step = [[pow(f, self.sign * table.shape[1], int(p[0]))] for f, p in zip(FACTORS, PRIMES, strict=True)]
            table = np.concatenate([table, table * np.array(step, np.uint64) % PRIMES], 1)
        if table.shape[1] <= KEPT_POWERS:
            self.table = table
        return table[:, :n]


POWERS, INVERSES = _Powers(1), _Powers(-1)


class PrefixHashes:
    """The modular prefix array of one text, given as its code points."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        # Terms are below 2**31, so their sums can't overflow.
        self.sums = np.zeros((2, self.size + 1), np.uint64)
        np.cumsum((codes + np.uint64(1)) * POWERS.upto(self.size) % PRIMES, 1, out=self.sums[:, 1:])
        self.sums %= PRIMES

    def spans(self, length: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """The 62-bit hashes of the ``length`` code points from each start in first..last on."""
        last = self.size - length if last is None else last
        both = self.sums[:, first + length : last + length + 1] + PRIMES - self.sums[:, first : last + 1]
        # Divided by the start's power, so that the place doesn't matter.
        both = both % PRIMES * INVERSES.upto(last + 1)[:, first:] % PRIMES
        return both[0] << np.uint64(31) | both[1]

    def equal(self, start: int, other: PrefixHashes, place: int, length: int) -> bool:
        return self.spans(length, start, start)[0] == other.spans(length, place, place)[0]

    def common_extension(self, start: int, other: PrefixHashes, place: int) -> int:
        """How many code points from ``start`` equal those of ``other`` from ``place``."""
        low, high = 0, min(self.size - start, other.size - place)
        while low < high:
            middle = (low + high + 1) // 2
            if self.equal(start, other, place, middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(text: PrefixHashes) -> str:
    """The text's length and hash, then 16 bits for each beginning and for each class's smallest span, as hex digits.

    A text shorter than a span is one span. Classes without a span are 0.
    """
    length = min(SPAN, text.size)
    whole = int(text.spans(text.size)[0])
    sketch = np.full(CLASSES, 2**64 - 1, np.uint64)
    if text.size:
        hashes = scramble(text.spans(length))
        np.minimum.at(sketch, (hashes & np.uint64(CLASSES - 1)).astype(np.int64), hashes >> np.uint64(6))
    empty = sketch == np.uint64(2**64 - 1)
    marks = np.where(empty, 0, scramble(sketch) % np.uint64(2**16 - 1) + np.uint64(1)).astype(">u2")
    begun = np.zeros(STEPS, ">u2")
    for i, n in enumerate(b for b in BEGINNINGS if b <= text.size):
        begun[i] = int(text.spans(n, 0, 0)[0]) % (2**16 - 1) + 1
    return f"{text.size & 2**32 - 1:08x}{whole:016x}{begun.tobytes().hex()}{marks.tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, 0 to 1; 1 if equal.

    The share of classes, of those used by either, in which they agree, or the share of the longer
    text that their longest equal beginning makes up, where that is more.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f[24:]), ">u2") for f in (a, b))
    same = int(np.cumprod((x[:STEPS] == y[:STEPS]) & (x[:STEPS] > 0)).sum())
    begun = BEGINNINGS[same - 1] / max(int(a[:8], 16), int(b[:8], 16)) if same else 0.0
    x, y = x[STEPS:], y[STEPS:]
    used = (x > 0) | (y > 0)
    return float(max(begun, ((x == y) & used).sum() / max(1, used.sum())))


def _edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the following one's beginning."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
        ("shared_start", pa.int64()),
    ]
)
RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, shared_start long"
)


def _compared(doc_id: int | None, text: str, own: tuple, following: str, next_print: str) -> tuple:
    prefix, mark = own
    edited = _edited(text, following)
    changed = PrefixHashes(code_points(edited))
    other = fingerprint(changed)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return doc_id, len(text), digest, mark, other, likeness(mark, other), likeness(mark, next_print), prefix.common_extension(0, changed, 0)


def _marked(text: str) -> tuple[PrefixHashes, str]:
    prefix = PrefixHashes(code_points(text))
    return prefix, fingerprint(prefix)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document of a sorted range with the next; the range's ends are passed on as texts."""
    schema = pa.schema([*SCHEMA, ("first", pa.string()), ("last", pa.string())])
    before, first = None, None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            doc_id, text = doc_id.as_py(), text.as_py() or ""
            own = _marked(text)
            if before is None:
                first = (doc_id, text)
            else:
                rows.append((*_compared(*before, text, own[1]), None, None))
            before = doc_id, text, own
        yield pa.record_batch(_columns(rows, schema), schema=schema)
    if before is not None:
        rows = [(before[0], *[None] * (len(SCHEMA) - 1), first[1], before[1])]
        yield pa.record_batch(_columns(rows, schema), schema=schema)


def _columns(rows: list[tuple], schema: pa.Schema) -> list[pa.Array]:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return [pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)]


def compare_with_next(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Fingerprints of each text and of an edited form that borrows from the next document.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Documents follow each other
    by doc_id, after the last comes the first. The edited text has its last quarter of code points
    replaced by as many (or all) from the beginning of the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness of the fingerprint to the edited text's and to the
    next document's, 0 to 1) and ``shared_start``, the code points before the first edited one. A
    null text counts as empty; rows without doc_id come first; the order among equal doc_ids is
    open. A single document follows itself. An empty table gives none.
    """
    own = docs.select("doc_id", "text")
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = own.repartitionByRange(max(1, -(-size // range_bytes)), "doc_id").sortWithinPartitions("doc_id")
    pairs = ranges.mapInArrow(_pairs, RESULT + ", first string, last string").withColumn("range", F.spark_partition_id())
    found = stored(pairs, "fingerprints")
    # One row per range: its last document is compared with the first one of the next range, after the last range
    # with that of the first. One task puts the ranges' numbers in order; the texts are joined to them.
    ends = found.where("last is not null").select("doc_id", "first", "last", "range")
    order = Window.orderBy("range")
    following = F.coalesce(F.lead("range").over(order), F.first("range").over(order)).alias("next_range")
    ends = ends.join(ends.select("range", following), "range").join(ends.select(F.col("range").alias("next_range"), F.col("first").alias("next")), "next_range")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _compared(r["doc_id"], r["last"], _marked(r["last"]), r["next"], _marked(r["next"])[1]) for r in batch.to_pylist()
            ]
            yield pa.record_batch(_columns(rows, SCHEMA), schema=SCHEMA)

    closed = ends.select("doc_id", "last", "next").mapInArrow(close, RESULT)
    return found.where("last is null").drop("first", "last", "range").union(closed)


def run_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited form and with the next document."""
    return compare_with_next(spark.read.parquet(f"{tables_dir}/documents.parquet"))
