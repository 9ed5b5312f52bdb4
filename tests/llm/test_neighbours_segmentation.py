"""Neighbours against brute force; sampled pieces against the text and the exact distribution."""

from __future__ import annotations

import logging
import os
from array import array
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np

from evenkeel.llm.neighbours import nearest_neighbours
from evenkeel.llm.segmentation import Segmenter, decode_segmentations, sample_segmentations
from evenkeel.llm.tokens import vocabulary_path

MODEL = "piece_bpe_32k.model"


def exact(vectors, queries, k):
    out = {}
    ids, data = np.array(list(vectors)), np.array(list(vectors.values()), float)
    for q in queries:
        scores = (data * np.array(vectors[q], float)).sum(1)
        scores[ids == q] = -np.inf
        out[q] = [(int(ids[i]), float(scores[i])) for i in np.lexsort((ids, -scores))[:k] if scores[i] > -np.inf]
    return out


def test_recall_on_real_vectors(spark):
    table = spark.read.parquet(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1" / "embeddings.parquet"))
    vectors = dict(table.select("vec_id", "embedding").where("vec_id is not null").collect())
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), part_rows=500).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    want = exact(vectors, list(found), 20)
    assert len(found) == sum(v % 20 == 0 for v in vectors)
    assert np.mean([len({v for v, _ in want[q]} & set(found[q])) / 20 for q in found]) >= 0.9


def test_recall_with_most_partitions_unsearched(spark, caplog):
    data = np.random.default_rng(4).normal(size=(6000, 8))
    vectors = dict(enumerate((data / np.linalg.norm(data, axis=1, keepdims=True)).tolist()))
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = {}
    with caplog.at_level(logging.INFO, "evenkeel.llm.neighbours"):
        for r in nearest_neighbours(table, table.where("vec_id % 4 = 0"), part_rows=250).collect():
            found.setdefault(r.query_id, set()).add(r.vec_id)
    searched, parts = caplog.records[-1].args
    assert parts >= 20 and searched < parts / 2
    want = exact(vectors, list(found), 20)
    assert len(found) == 1500
    assert np.mean([len({v for v, _ in want[q]} & found[q]) / 20 for q in found]) >= 0.9


def test_copies_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    good = {i: rng.integers(-3, 4, 4).astype(float).tolist() for i in range(200)} | {i: [1.0, 2.0, 3.0, 1.0] for i in range(200, 400)}
    good = {i: v for i, v in good.items() if any(v)}
    odd = [(900, None), (901, [0.0] * 4), (902, [float("nan"), 1.0, 1.0, 1.0]), (903, [None, 1.0, 1.0, 1.0]), (904, [1.0]), (None, [1.0] * 4)]
    table = spark.createDataFrame([*good.items(), *odd, (5, good[5])], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == exact(good, [q for q in good if q % 20 == 0], 7)
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_sampled_pieces_decode_to_the_text(spark):
    texts = [None, "", " ", "  two  spaces ", "▁ mark", "é日本\n\t😀 x", "word " * 4000, "x" * 3000, "same text", "same text"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = decode_segmentations(sample_segmentations(docs, vocabulary_path(MODEL)), vocabulary_path(MODEL)).collect()
    assert [r.decoded for r in rows] == texts
    again = sample_segmentations(docs.repartition(3), vocabulary_path(MODEL)).collect()
    assert {r.doc_id: r.ids for r in again} == {r.doc_id: r.ids for r in rows}


def test_segmentations_are_drawn_by_weight():
    own = Segmenter(vocabulary_path(MODEL), 0.5)
    word, weights = " these", {}
    for cuts in product((0, 1), repeat=len(word) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
        pieces = [word[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        if all(p in own.pieces for p in pieces):
            ids = tuple(own.pieces[p] for p in pieces)
            weights[ids] = np.prod(own.weights[list(ids)])
    drawn = Counter(tuple(array("I", ids)) for ids in own.sample(["these"] * 20_000, range(20_000)))
    total = sum(weights.values())
    assert set(drawn) <= set(weights)
    assert all(abs(drawn[w] / 20_000 - p / total) < 0.02 for w, p in weights.items())
