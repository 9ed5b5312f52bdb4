"""Sampled SentencePiece segmentations that decode to the text they came from.

A text's pieces form a lattice. Forward filtering sums the weight of all ways to each place,
backward sampling then draws one segmentation in proportion to its weight. Draws are seeded by the
row's key, so a retried task or another run gives the same pieces. No piece holds a space after
another character, so each word, with the spaces before it, is a lattice of its own. The lattices of
all distinct words of some texts are worked on at once, place by place.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.tokens import vocabulary_path

WORD = re.compile(r" +[^ ]*")
WORD_START = re.compile(r"(?<=[^ ]) ")
MARK = "▁"
# Characters worked on at once; longer texts are cut between words. Bounds the arrays in use.
GROUP_CHARS = 1 << 21
# Characters of different words whose lattices are held at once.
LATTICE_CHARS = 1 << 17
SHARPNESS = 2.0
CODE_BITS = 21
STRIDE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 32-bit numbers from 64-bit counters (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(32)).astype(np.int64)


class Lattices:
    """The ways through each of ``words``; ``ends`` has their last places.

    Places are numbered by their distance from the word's start, then by word, longest first. The ways that end in a
    place lie side by side, the longest last; ``before`` sums the shares of all ways before each, in
    whole numbers so that sums are exact.
    """

    def __init__(self, words: list[str], model: Segmenter):
        by_size = np.argsort([-len(word) for word in words], kind="stable")
        words = [words[i] for i in by_size.tolist()]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        counts = np.searchsorted(-sizes, -np.arange(sizes[0] + 2), "right")
        self.offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        self.depth = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        word = np.arange(len(self.depth), dtype=np.int32) - self.offsets[self.depth]
        following = np.where(word < counts[self.depth + 1], self.offsets[self.depth + 1] + word, np.int32(-1))
        self.ends = np.empty(len(words), np.int32)
        self.ends[by_size] = self.offsets[sizes] + np.arange(len(words))
        codes = np.zeros(len(self.depth), np.int32)
        nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        codes[self.offsets[nth + 1] + np.repeat(np.arange(len(words)), sizes)] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)

        starts, stops, ids = model.matches(codes, following)
        order = np.argsort(stops, kind="stable")
        self.starts, self.ids, stops = starts[order], ids[order], stops[order]
        first = np.searchsorted(stops, np.arange(len(self.depth) + 1))
        shares = self._filter(stops, first, counts, model.weights[np.minimum(self.ids, len(model.weights) - 1)])
        self.before = np.concatenate([[0], np.cumsum((shares * 2**31).astype(np.int64))])
        self.below, self.whole, self.longest = self.before[first[:-1]], np.diff(self.before[first]), first[1:] - 1

    def _filter(self, stops: np.ndarray, first: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The share of each way in the weight of all ways to where it ends.

        Weights are kept as fractions and powers of two, as those of long words leave a float's range.
        """
        shares = np.empty(len(stops))
        fractions, powers = np.ones(len(self.depth)), np.zeros(len(self.depth), np.int32)
        for depth in range(1, len(counts) - 1):
            here, last = self.offsets[depth], self.offsets[depth - 1]
            ways = slice(first[here], first[here + counts[depth]])
            start, word = self.starts[ways], stops[ways] - here
            found = np.ldexp(fractions[start] * weights[ways], powers[start] - powers[last + word])
            total = np.bincount(word, found, counts[depth])
            shares[ways] = found / total[word]
            places = slice(here, here + counts[depth])
            fractions[places], more = np.frexp(total)
            powers[places] = powers[last : last + counts[depth]] + more
        return shares

    def chosen(self, places: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """The way into each place within whose share the target falls. Mostly that is the longest."""
        way = self.longest[places]
        wrong = np.flatnonzero(self.before[way] > targets)
        while len(wrong):
            way[wrong] -= 1
            wrong = wrong[self.before[way[wrong]] > targets[wrong]]
        return way


class Segmenter:
    """Pieces of a SentencePiece model, weighted by their rank to the power of -``sharpness``."""

    def __init__(self, path: str, sharpness: float):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.bytes, self.pieces, self.texts = np.zeros(256, np.int64), {}, {}
        # The last weight is that of characters without a piece, which are spelt in bytes.
        self.weights = np.full(size + 1, (3.0 + size) ** -sharpness)
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.texts[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = piece.replace(MARK, " ")
                self.pieces[text] = i
                self.weights[i] = (3.0 - model.get_score(i)) ** -sharpness
                self.texts[i] = text.encode()
        self._build_trie()

    def _build_trie(self) -> None:
        steps, found = {}, {}
        for text, i in self.pieces.items():
            node = 0
            for char in text:
                node = steps.setdefault(node << CODE_BITS | ord(char), len(steps) + 1)
            found[node] = i
        # The last step matches nothing and keeps searches in range.
        self.steps = np.array([*sorted(steps), 2**62])
        self.leads_to = np.array([*map(steps.get, sorted(steps)), 0])
        self.piece_at = np.array([found.get(node, -1) for node in self.leads_to.tolist()], np.int32)

    def matches(self, codes: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where pieces start and stop, and their ids.

        ``codes`` has the character before each place, ``following`` the next place or -1. A character
        without a piece counts as one whose id is the vocabulary's size plus its code.
        """
        start = stop = np.arange(len(codes), dtype=np.int32)
        node, out = np.zeros(len(codes), np.int64), []
        while len(start):
            stop = following[stop]
            inside = stop >= 0
            start, stop, node = start[inside], stop[inside], node[inside]
            step = node << CODE_BITS | codes[stop]
            at = np.searchsorted(self.steps, step)
            known = self.steps[at] == step
            ids = np.where(known, self.piece_at[at], np.int32(-1))
            if not out:
                ids = np.where(ids < 0, len(self.weights) - 1 + codes[stop], ids)
            piece = ids >= 0
            out.append((start[piece], stop[piece], ids[piece]))
            start, stop, node = start[known], stop[known], self.leads_to[at[known]]
        return tuple(map(np.concatenate, zip(*out, strict=True)))

    def sample(self, texts: Iterable[str | None], seeds: Iterable[int]) -> list[bytes | None]:
        """The ids of one drawn segmentation of each text, little-endian unsigned 32-bit."""
        out = []
        for group in self._groups(texts, seeds, out):
            for (row, *_), ids in zip(group, self._draw(group), strict=True):
                out[row].append(ids)
        return [None if parts is None else b"".join(parts) for parts in out]

    def _groups(self, texts: Iterable[str | None], seeds: Iterable[int], out: list) -> Iterator[list[tuple[int, int, int, str]]]:
        """(row, seed, place in the text, part of the text) in groups of about ``GROUP_CHARS``."""
        group, size = [], 0
        for row, (text, seed) in enumerate(zip(texts, seeds, strict=True)):
            out.append(None if text is None else [])
            whole, at = " " + text if text else "", 0
            while at < len(whole):
                cut = WORD_START.search(whole, at + GROUP_CHARS)
                end = cut.start() if cut else len(whole)
                group.append((row, seed, at, whole[at:end]))
                size, at = size + end - at, end
                if size >= GROUP_CHARS:
                    yield group
                    group, size = [], 0
        if group:
            yield group

    def _draw(self, group: list[tuple[int, int, int, str]]) -> list[bytes]:
        numbers, words, counts = defaultdict(count().__next__), [], []
        for *_, part in group:
            words.append(np.fromiter(map(numbers.__getitem__, WORD.findall(part)), np.int32))
            counts.append(len(words[-1]))
        names, words = list(numbers), np.concatenate(words)
        sizes = np.fromiter(map(len, names), np.int64, len(names))
        stops = np.cumsum(sizes[words])
        borders = np.cumsum([0, *(len(part) for *_, part in group)])
        # A draw depends on the seed and the place in the text, not on what else is in the group.
        own = np.array([seed for _, seed, _, _ in group], np.uint64)
        own += STRIDE * (np.array([at for _, _, at, _ in group]) - borders[:-1]).astype(np.uint64)
        keys = np.repeat(own, counts)

        drawn = np.full(borders[-1], -1, np.int32)
        ends = np.cumsum(sizes)
        first = 0
        while first < len(names):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + LATTICE_CHARS)))
            own = np.flatnonzero((words >= first) & (words < last))
            self._walk(Lattices(names[first:last], self), words[own] - first, stops[own], keys[own], drawn)
            first = last

        begins = np.flatnonzero(drawn >= 0)
        ids, size = drawn[begins], len(self.weights) - 1
        edges = np.searchsorted(begins, borders)
        spelt = np.flatnonzero(ids >= size)
        if len(spelt):
            chars = [chr(code) for code in ids[spelt] - size]
            lengths = np.ones(len(ids), np.int64)
            lengths[spelt] = [len(char.encode()) for char in chars]
            edges = np.concatenate([[0], np.cumsum(lengths)])[edges]
            ids = np.repeat(ids, lengths)
            ids[ids >= size] = self.bytes[np.frombuffer("".join(chars).encode(), np.uint8)]
        ids = ids.astype("<u4")
        return [ids[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def _walk(self, ways: Lattices, words: np.ndarray, stop: np.ndarray, key: np.ndarray, drawn: np.ndarray) -> None:
        """Draw the pieces of all occurrences of the words of ``ways``, from last to first, into ``drawn``."""
        place = ways.ends[words]
        while len(place):
            target = ways.below[place] + (mixed(key + STRIDE * stop.astype(np.uint64)) * ways.whole[place] >> 32)
            way = ways.chosen(place, target)
            start = ways.starts[way]
            stop = stop - ways.depth[place] + ways.depth[start]
            drawn[stop] = ways.ids[way]
            more = ways.depth[start] > 0
            place, stop, key = start[more], stop[more], key[more]

    def decode(self, ids: bytes) -> str:
        whole = b"".join(map(self.texts.__getitem__, array("I", ids)))
        return whole[1:].decode()


@lru_cache(maxsize=2)
def segmenter(path: str, sharpness: float = SHARPNESS) -> Segmenter:
    """The segmenter of this Python worker, which keeps its pieces from task to task."""
    return Segmenter(path, sharpness)


def sample_segmentations(docs: DataFrame, model: str, seed: int = 0, sharpness: float = SHARPNESS) -> DataFrame:
    """Every row of ``docs`` with ``ids``, one drawn segmentation of ``text`` (little-endian unsigned 32-bit).

    The draw depends on ``seed``, the row's ``doc_id`` and its text alone. A null text has null ids, an
    empty one none. Rows without doc_id share one seed. A column named ``ids`` is replaced.
    """

    def each(keys: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(segmenter(model, sharpness).sample(texts.to_pylist(), keys.to_pylist()), pa.binary())

    key = F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit(2**63 - 1))
    # Spark repeats a deterministic function in every expression that uses its column; this one costs too much.
    return docs.withColumn("ids", F.arrow_udf(each, "binary").asNondeterministic()(key, "text"))


def decode_segmentations(rows: DataFrame, model: str) -> DataFrame:
    """Every row with ``decoded``, the text that its ``ids`` spell; null ids give null."""

    def each(ids: pa.Array) -> pa.Array:
        return pa.array([None if i is None else segmenter(model).decode(i) for i in ids.to_pylist()], pa.string())

    return rows.withColumn("decoded", F.arrow_udf(each, "string")("ids"))


def run_sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, a checksum of its sampled pieces and whether they decode to its text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = vocabulary_path("piece_bpe_32k.model")
    found = decode_segmentations(sample_segmentations(docs, model), model)
    return found.select(
        "doc_id",
        F.coalesce(F.length("ids") / 4, F.lit(0)).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"),
    )
