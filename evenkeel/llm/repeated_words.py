"""Substring dedup: remove word runs that an earlier document already holds.

Windows grow level by level. At the first length only windows that occur more than once
stay candidates; only those are extended to twice that length and compared again, up to
the wanted length. Most of a corpus is unique and drops out at the first level, so the
long windows, of which there is one per word, are compared for a small part only.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm import blocks as bl
from evenkeel.llm.hashing import BASE, BYTE_CODES, leftmost_minima, run_hashes, scramble

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LETTER_CODES = np.where(SPACE, np.uint64(0), BYTE_CODES)
STRETCH_BYTES = 1 << 20
NO_ID = np.iinfo(np.int64).max


def window_lengths(window: int) -> list[int]:
    """Lengths by doubling up to ``window``, from half of it: a window's two halves overlap
    when it is odd."""
    return [(window + 1) // 2, window]


def _powers(n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(BASE)
    return np.multiply.accumulate(out)


def word_codes(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, and each text's first word (with the end as last entry)."""
    codes, firsts, seen = [], [], 0
    for first, last in bl.stretches(begins, STRETCH_BYTES):
        part = data[begins[first] : begins[last]]
        own = begins[first:last] - begins[first]
        inside = ~SPACE[part]
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        heads = own[own < len(part)]
        start[heads] = inside[heads]
        at = np.flatnonzero(start)
        firsts.append(np.searchsorted(at, own) + seen)
        seen += len(at)
        if len(at):
            place = np.arange(at[0], len(part)) - np.repeat(at, np.diff(at, append=len(part)))
            place[~inside[at[0] :]] = 0
            value = LETTER_CODES[part[at[0] :]] * _powers(int(place.max()) + 1)[place]
            codes.append(scramble(np.add.reduceat(value, at - at[0])))
    return np.concatenate([np.zeros(0, np.uint64), *codes]), np.concatenate([*firsts, [seen]]).astype(np.int64)


class _Words:
    """The words of one block in canonical order, and the full windows among them."""

    def __init__(self, block: pa.Table, window: int):
        self.table, self.window = bl.in_order(block), window
        self.data, self.begins = bl.flat(self.table["text"])
        self.codes, self.firsts = word_codes(self.data, self.begins)
        counts = np.diff(self.firsts)
        ends = np.repeat(self.firsts[1:], counts)
        self.starts = np.flatnonzero(np.arange(len(self.codes)) + window <= ends)
        ids = self.table["doc_id"].fill_null(NO_ID).to_numpy()
        self.ids = np.repeat(ids, counts)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The smallest short window in each full one: the distinct ones with the number of
        places they stand at, and the one of every start."""
        short = window_lengths(self.window)[0]
        hashes = scramble(run_hashes(self.codes, short)) if len(self.codes) >= short else self.codes[:0]
        chosen = leftmost_minima(hashes, self.window - short + 1)[self.starts] if len(self.starts) else self.starts
        return *np.unique(hashes[np.unique(chosen)], return_counts=True), hashes[chosen]

    def windows(self, starts: np.ndarray) -> np.ndarray:
        if not len(starts):
            return self.codes[:0]
        return scramble(run_hashes(self.codes, self.window) + np.uint64(self.window))[starts]


def _ask_short(window: int, n_buckets: int):
    def ask(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        return bl.pages(key[0].as_py(), _Words(block, window).anchors()[0], n_buckets)

    return ask


def _ask_long(window: int, n_buckets: int):
    def ask(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(block, window)
        keys, counts, own = words.anchors()
        repeated = (counts > 1) | bl.read_answers(answers, keys, n_buckets)
        alive = repeated[np.searchsorted(keys, own)] if len(own) else np.zeros(0, bool)
        starts = words.starts[alive]
        hashes, first = np.unique(words.windows(starts), return_index=True)
        note = bl.page_table([bl.NOTE - key[0].as_py()], key[0].as_py(), [np.packbits(alive).tobytes()], [b""])
        return pa.concat_tables([note, bl.pages(key[0].as_py(), hashes, n_buckets, words.ids[starts][first])])

    return ask


def _in_earlier_document(got: pa.Table) -> pa.Table:
    """For each key of each page: is there one with a smaller doc_id in another block?"""
    if got["bucket"][0].as_py() < 0:
        return got
    parts = [np.frombuffer(k, np.uint64) for k in got["keys"].to_pylist()]
    keys = np.concatenate(parts)
    ids = np.concatenate([bl.from_planes(x, np.int64) for x in got["extra"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    least = np.repeat(np.minimum.reduceat(ids[order], heads), np.diff(heads, append=len(keys)))
    hits = np.zeros(len(keys), bool)
    hits[order] = ids[order] > least
    return bl.answered(got, hits, [len(p) for p in parts])


def _remove(window: int, n_buckets: int):
    def remove(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(block, window)
        mine = answers["bucket"].to_numpy()
        note = answers.filter(pa.array(mine < 0))["keys"]
        alive = np.unpackbits(np.frombuffer(note[0].as_py(), np.uint8), count=len(words.starts)).astype(bool)
        starts = words.starts[alive]
        hashes, first, which = np.unique(words.windows(starts), return_index=True, return_inverse=True)
        earlier = bl.read_answers(answers.filter(pa.array(mine >= 0)), hashes, n_buckets)
        ids = words.ids[starts]
        gone = starts[earlier[which] | (ids > ids[first][which])] if len(starts) else starts
        steps = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(steps, gone, 1)
        np.add.at(steps, gone + window, -1)
        kept = np.cumsum(steps[:-1]) == 0
        left = []
        for i in range(len(words.firsts) - 1):
            own = bytes(words.data[words.begins[i] : words.begins[i + 1]]).split()
            mask = kept[words.firsts[i] : words.firsts[i + 1]]
            left.append(b" ".join(own if mask.all() else compress(own, mask)))
        n_words = np.diff(words.firsts)
        n_kept = np.diff(np.concatenate([[0], np.cumsum(kept)])[words.firsts])
        return pa.table(
            {
                "doc_id": words.table["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_words - n_kept, pa.int64()),
                "kept": pa.array(left, pa.binary()).cast(pa.string()),
            }
        )

    return remove


def remove_repeated_words(docs: DataFrame, window: int = 13, block_bytes: int = bl.BLOCK_BYTES) -> DataFrame:
    """Remove every word covered by a window that also starts in an earlier document.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. A window is ``window``
    consecutive words (split at ASCII white space, otherwise unchanged) of one document,
    earlier means a smaller doc_id, and windows are judged on the input, not on what is left.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words
    left, joined by one space. A null text counts as empty. Rows with equal doc_id don't remove
    each other's words; a row without doc_id comes after all others. An empty table gives none.
    """
    texts, n = bl.text_blocks(docs, block_bytes)
    asked = texts.groupBy("block").applyInArrow(_ask_short(window, n), bl.PAGE)
    short = asked.groupBy("bucket").applyInArrow(bl.seen_elsewhere, bl.PAGE)
    longer = texts.groupBy("block").cogroup(short.groupBy("block")).applyInArrow(_ask_long(window, n), bl.PAGE)
    long = longer.groupBy("bucket").applyInArrow(_in_earlier_document, bl.PAGE)
    return (
        texts.groupBy("block")
        .cogroup(long.groupBy("block"))
        .applyInArrow(_remove(window, n), "doc_id long, n_words long, n_removed long, kept string")
    )


def run_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what is left without 13-word runs of earlier documents, as a SHA-256 digest."""
    found = remove_repeated_words(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
