"""Suffix-array dedup: remove long byte strings that occur more than once in a corpus.

A suffix for every byte would be many times the corpus. This suffix array is sparse: it
holds the suffixes that start at anchors. Every window of the wanted length chooses the
smallest phrase in it as its anchor, so equal windows choose the same place, and one anchor
serves the neighbouring windows that share it, its stretch. A suffix is compared by two
tokens: its leading phrase, then the stretch around it.

Splitters sampled from the corpus range-partition the suffixes by these tokens. A bucket
sorts its suffixes by multikey quicksort and compares each with its neighbours; every block
also sends the suffix next to a bucket's border, so runs are compared across borders and
a phrase that very many documents share may be spread over several buckets.

* Both tokens equal: all windows of the stretch are repeated.
* Only the phrase equal: some may be. These few are compared window by window.
* Neither: none is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm import blocks as bl
from evenkeel.llm.hashing import BASE, BYTE_CODES, leftmost_minima, run_hashes, scramble

PHRASE = 32
STRETCH_BYTES = 1 << 19
SMALL = 1 << 14
# Sampled suffixes per bucket, from which the splitters are taken.
SAMPLED = 16
# Every task gets all splitters (16 bytes each). Beyond 2 TB of text buckets grow instead of their number.
MOST_BUCKETS = 1 << 18


def multikey_order(tokens: list[np.ndarray]) -> np.ndarray:
    """The order that sorts rows by their tokens, by multikey quicksort.

    Rows are split in three around a pivot of the current token; those equal to it go on
    with the next token. Small parts are sorted outright.
    """
    order = np.arange(len(tokens[0]))
    todo = [(0, len(order), 0)]
    while todo:
        first, last, depth = todo.pop()
        part = order[first:last]
        if last - first < 2 or depth == len(tokens):
            continue
        if last - first <= SMALL:
            order[first:last] = part[np.lexsort([t[part] for t in reversed(tokens[depth:])])]
            continue
        keys = tokens[depth][part]
        pivot = np.sort(keys[:: len(keys) // 63])[32]
        less, more = keys < pivot, keys > pivot
        same = ~(less | more)
        order[first:last] = np.concatenate([part[less], part[same], part[more]])
        a, b = first + int(less.sum()), last - int(more.sum())
        todo += [(first, a, depth), (a, b, depth + 1), (b, last, depth)]
    return order


class _Suffixes:
    """The anchored suffixes of one block, distinct and in order.

    ``low`` and ``high`` are the first and last window start of each one's stretch (of one
    place where it occurs), ``phrase`` and ``around`` its tokens, ``many`` tells whether the
    block has it more than once. ``which`` leads from all places, ``lows`` and ``highs``, there.
    """

    def __init__(self, data: np.ndarray, begins: np.ndarray, window: int):
        found = [self._of(data[begins[a] : begins[b]], begins[a : b + 1], window) for a, b in bl.stretches(begins, STRETCH_BYTES)]
        found = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 2
        self.lows, self.highs, phrase, around = found
        order = np.lexsort((around, phrase))
        heads = np.ones(len(order), bool)
        heads[1:] = (phrase[order][1:] != phrase[order][:-1]) | (around[order][1:] != around[order][:-1])
        at = np.flatnonzero(heads)
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(heads) - 1
        self.many = np.diff(at, append=len(order)) > 1
        self.phrase, self.around = phrase[order][at], around[order][at]
        self.low, self.high = self.lows[order][at], self.highs[order][at]

    @staticmethod
    def _of(data: np.ndarray, begins: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
        base = begins[0]
        short = min(PHRASE, (window + 1) // 2)
        whole = 1 << (window.bit_length() - 1)
        starts = np.ones(max(0, len(data) - window + 1), bool)
        for end in begins[1:] - base:
            starts[max(0, end - window + 1) : end] = False
        starts = np.flatnonzero(starts)
        if not len(starts):
            return starts, starts, BYTE_CODES[:0], BYTE_CODES[:0]
        codes = BYTE_CODES[data]
        phrases = scramble(run_hashes(codes, short))
        anchor = leftmost_minima(phrases, window - short + 1)[starts]
        cut = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        low, high, anchor = starts[cut], starts[np.append(cut[1:], len(starts)) - 1], anchor[cut]
        parts = run_hashes(codes, whole)
        around = scramble((high - low).astype(np.uint64) << np.uint64(32) | (anchor - low).astype(np.uint64))
        for j in range(4):  # four runs of `whole` bytes cover up to twice the window
            around = around * np.uint64(BASE) + parts[low + (high - low + window - whole) * j // 3]
        return low + base, high + base, phrases[anchor], scramble(around)

    def edges(self, splitters: np.ndarray) -> np.ndarray:
        """Where each bucket begins: a bucket holds its lower splitter."""
        inner, last = np.searchsorted(self.phrase, splitters[:, 0]), np.searchsorted(self.phrase, splitters[:, 0], "right")
        for i in np.flatnonzero(inner < last):  # the few whose phrase the block has
            inner[i] += np.searchsorted(self.around[inner[i] : last[i]], splitters[i, 1])
        return np.concatenate([[0], inner, [len(self.phrase)]]).astype(np.int64)


def _texts(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    table = bl.in_order(block)
    return table, *bl.flat(table["text"])


def _sample(window: int, rows: int):
    def sample(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        own = _Suffixes(*_texts(block)[1:], window)
        at = np.unique(np.linspace(0, len(own.phrase) - 1, min(rows, len(own.phrase))).astype(np.int64))
        return pa.table({"phrase": own.phrase[at].view(np.int64), "around": own.around[at].view(np.int64)})

    return sample


def _splitters(texts: DataFrame, n: int, window: int) -> np.ndarray:
    """Suffixes that cut the corpus of ``n`` blocks in even buckets, at most ``n`` and ``MOST_BUCKETS``.

    One block in 4096 (at least one) is sampled, for ``SAMPLED`` suffixes per bucket. A splitter is a suffix of the corpus, so no
    bucket but the first is empty and the neighbour of a border always lies in the next one.
    """
    blocks = 1 + n // 4096
    buckets = min(n, MOST_BUCKETS)
    found = texts.where(F.col("block") < blocks).groupBy("block")
    rows = found.applyInArrow(_sample(window, max(1000, SAMPLED * buckets // blocks)), "phrase long, around long").toArrow()
    tokens = [rows[c].to_numpy().view(np.uint64) for c in ("phrase", "around")]
    order = multikey_order(tokens)
    at = order[np.linspace(0, len(order) - 1, buckets + 1).astype(np.int64)[1:-1]] if len(order) else order
    return np.unique(np.stack([t[at] for t in tokens], 1), axis=0)


def _ask_suffixes(window: int, splitters: np.ndarray):
    def ask(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        own = _Suffixes(*_texts(block)[1:], window)
        edges = own.edges(splitters)
        last = len(edges) - 1
        buckets, keys, extra = [], [], []
        used = np.flatnonzero(np.diff(edges))
        near = np.unique(np.concatenate([used - 1, used, used + 1]))
        for b in near[(near >= 0) & (near < last)]:
            # One suffix beyond either border, if the next bucket holds it.
            below = int(b > 0 and edges[b - 1] < edges[b])
            above = int(b + 1 < last and edges[b + 1] < edges[b + 2])
            part = slice(edges[b] - below, edges[b + 1] + above)
            buckets.append(b)
            keys.append(own.phrase[part].tobytes() + own.around[part].tobytes())
            extra.append(bytes([below, above]) + np.packbits(own.many[part]).tobytes())
        return bl.page_table(buckets, key[0].as_py(), keys, extra)

    return ask


def _compare_neighbours(got: pa.Table) -> pa.Table:
    """For each suffix of each page: is its stretch repeated, and must its windows be compared?"""
    parts = [np.frombuffer(k, np.uint64).reshape(2, -1) for k in got["keys"].to_pylist()]
    phrase, around = np.concatenate(parts, axis=1)
    extra = got["extra"].to_pylist()
    many = np.concatenate([np.unpackbits(np.frombuffer(x[2:], np.uint8), count=p.shape[1]) for x, p in zip(extra, parts, strict=True)])
    order = multikey_order([phrase, around])
    leads, whole = np.zeros((2, len(order) + 1), bool)  # shared with the suffix before
    leads[1:-1] = phrase[order][1:] == phrase[order][:-1]
    whole[1:-1] = leads[1:-1] & (around[order][1:] == around[order][:-1])
    some = leads & ~whole
    repeated, unsure = np.zeros((2, len(order)), bool)
    repeated[order] = whole[1:] | whole[:-1]
    unsure[order] = some[1:] | some[:-1]
    repeated |= many.astype(bool)
    answers, at = [], 0
    for x, p in zip(extra, parts, strict=True):
        own = slice(at + x[0], at + p.shape[1] - x[1])
        answers.append(np.packbits(np.stack([repeated[own], unsure[own]])).tobytes())
        at += p.shape[1]
    return got.select(["bucket", "block"]).append_column("keys", pa.array(answers, pa.binary())).append_column("extra", pa.array([b""] * len(answers), pa.binary()))


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All whole numbers from each ``low`` to its ``high``."""
    sizes = high - low + 1
    return np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum()) if len(low) else low


def _window_hashes(data: np.ndarray, begins: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    out = [np.zeros(0, np.uint64)]
    for a, b in bl.stretches(begins, STRETCH_BYTES):
        own = starts[np.searchsorted(starts, begins[a]) : np.searchsorted(starts, begins[b])]
        if len(own):
            out.append(scramble(run_hashes(BYTE_CODES[data[begins[a] : begins[b]]], window)[own - begins[a]]))
    return np.concatenate(out)


def _ask_windows(window: int, n_buckets: int, splitters: np.ndarray):
    def ask(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        _, data, begins = _texts(block)
        own = _Suffixes(data, begins, window)
        edges = own.edges(splitters)
        repeated, unsure = np.zeros((2, len(own.phrase)), bool)
        for b, bits in zip(answers["bucket"].to_pylist(), answers["keys"].to_pylist(), strict=True):
            size = edges[b + 1] - edges[b]
            both = np.unpackbits(np.frombuffer(bits, np.uint8), count=2 * size).reshape(2, size)
            repeated[edges[b] : edges[b + 1]], unsure[edges[b] : edges[b + 1]] = both
        whole = repeated[own.which]
        order = np.argsort(own.low[unsure])
        low, high = own.low[unsure][order], own.high[unsure][order]
        note = [np.stack(x).astype(np.int64).tobytes() for x in ((own.lows[whole], own.highs[whole]), (low, high))]
        hashes = np.unique(_window_hashes(data, begins, _ranges(low, high), window), return_counts=True)
        return pa.concat_tables(
            [
                bl.page_table([bl.NOTE - key[0].as_py()], key[0].as_py(), note[:1], note[1:]),
                bl.pages(key[0].as_py(), hashes[0], n_buckets),
            ]
        )

    return ask


def _answer_windows(got: pa.Table) -> pa.Table:
    return got if got["bucket"][0].as_py() < 0 else bl.seen_elsewhere(got)


def _remove(window: int, n_buckets: int):
    def remove(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        table, data, begins = _texts(block)
        mine = answers["bucket"].to_numpy()
        note = answers.filter(pa.array(mine < 0))
        low, high = np.frombuffer(note["keys"][0].as_py(), np.int64).reshape(2, -1)
        starts = _ranges(*np.frombuffer(note["extra"][0].as_py(), np.int64).reshape(2, -1))
        hashes, which, counts = np.unique(_window_hashes(data, begins, starts, window), return_inverse=True, return_counts=True)
        again = (counts > 1) | bl.read_answers(answers.filter(pa.array(mine >= 0)), hashes, n_buckets)
        starts = starts[again[which]]
        steps = np.zeros(len(data) + 1, np.int32)
        np.add.at(steps, np.concatenate([low, starts]), 1)
        np.add.at(steps, np.concatenate([high, starts]) + window, -1)
        gone = np.cumsum(steps[:-1]) > 0
        before = np.concatenate([[0], np.cumsum(gone)])
        heads = gone.copy()
        heads[1:] &= ~gone[:-1]
        inner = begins[:-1][begins[:-1] < len(data)]
        heads[inner] = gone[inner]
        tails = gone.copy()
        tails[:-1] &= ~gone[1:]
        inner = begins[1:][begins[1:] > 0] - 1
        tails[inner] = gone[inner]
        heads, tails = np.flatnonzero(heads), np.flatnonzero(tails) + 1
        spans = np.searchsorted(heads, begins)
        shift = np.repeat(begins[:-1], np.diff(spans))
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_bytes": pa.array(np.diff(begins), pa.int64()),
                "n_removed": pa.array(np.diff(before[begins]), pa.int64()),
                "starts": pa.ListArray.from_arrays(pa.array(spans, pa.int32()), pa.array(heads - shift, pa.int64())),
                "stops": pa.ListArray.from_arrays(pa.array(spans, pa.int32()), pa.array(tails - shift, pa.int64())),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    return remove


def remove_repeated_bytes(docs: DataFrame, window: int = 200, block_bytes: int = bl.BLOCK_BYTES) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts anywhere else.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Strings lie within one
    document's UTF-8 bytes. A second start in the same document counts, overlaps included, and
    strings are judged on the input, so every copy goes.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    runs as ``starts`` and ``stops`` (bytes, end exclusive) and ``kept``, the bytes left. A null
    text counts as empty. Repeated rows are documents of their own. An empty table gives none.
    """
    texts, n = bl.text_blocks(docs, block_bytes)
    splitters = _splitters(texts, n, window)
    asked = texts.groupBy("block").applyInArrow(_ask_suffixes(window, splitters), bl.PAGE)
    compared = asked.groupBy("bucket").applyInArrow(_compare_neighbours, bl.PAGE)
    windows = texts.groupBy("block").cogroup(compared.groupBy("block")).applyInArrow(_ask_windows(window, n, splitters), bl.PAGE)
    answers = windows.groupBy("bucket").applyInArrow(_answer_windows, bl.PAGE)
    return (
        texts.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            _remove(window, n),
            "doc_id long, n_bytes long, n_removed long, starts array<long>, stops array<long>, kept binary",
        )
    )


def run_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what is left without repeated 200-byte strings, as a SHA-256 digest."""
    found = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
