"""Approximate nearest neighbours with learned partitions.

A sample of the vectors is joined to its nearest neighbours; this graph is cut in parts of equal
size with few links between them. A small classifier learns the parts. It then gives every vector
its partition and sends a query to its most probable ones, whose vectors are compared exactly.
How many these are follows from the exact neighbours of some queries that it didn't learn from.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.llm.storage import stored

log = logging.getLogger(__name__)

SAMPLE = 8_000
PART_ROWS = 4_000
MOST_PARTS = 256
LINKS = 10
HIDDEN = 64
# Rows of one partition, and queries sent to it, that one task compares.
CELL_ROWS = 50_000
# Queries whose exact neighbours tell how many partitions to search; with fewer than FEW, all are.
TRIALS = 500
FEW = 30
HASHES = 1_000_003


def neighbour_graph(vectors: np.ndarray, links: int = LINKS) -> np.ndarray:
    """The ``links`` nearest others of each vector, by direction."""
    out = []
    vectors = vectors.astype(np.float32)
    for at in range(0, len(vectors), 128):
        near = vectors[at : at + 128] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out.append(np.argpartition(-near, min(links, len(vectors) - 1) - 1, axis=1)[:, :links])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, n: int, passes: int = 6) -> np.ndarray:
    """Cut a neighbour graph in ``n`` parts: grown along links, then each node moves to the part
    that most of its neighbours are in, as long as that has room."""
    room = -(-len(graph) // n)
    part, order, seen = np.full(len(graph), -1), [], np.zeros(len(graph), bool)
    for seed in range(len(graph)):
        todo = [] if seen[seed] else [seed]
        seen[seed] = True
        while todo:
            node = todo.pop()
            order.append(node)
            fresh = [x for x in graph[node] if not seen[x]]
            seen[fresh] = True
            todo += fresh
    part[order] = np.arange(len(graph)) // room
    sizes = np.bincount(part, minlength=n)
    for _ in range(passes):
        for node in order:
            votes = np.bincount(part[graph[node]], minlength=n) * (sizes < room * 1.1)
            best = int(votes.argmax())
            if votes[best] > votes[part[node]] or (sizes[part[node]] > room * 1.1 and votes[best]):
                sizes[part[node]] -= 1
                sizes[best] += 1
                part[node] = best
    return part


class Router:
    """A network with one hidden layer that gives the parts' probabilities for a vector."""

    def __init__(self, vectors: np.ndarray, parts: np.ndarray, n: int, epochs: int = 15, seed: int = 1):
        rng = np.random.default_rng(seed)
        width = vectors.shape[1]
        self.weights = [
            rng.normal(0, width**-0.5 * 2, (width, HIDDEN)),
            np.zeros(HIDDEN),
            rng.normal(0, HIDDEN**-0.5, (HIDDEN, n)),
            np.zeros(n),
        ]
        speed = [np.zeros_like(w) for w in self.weights]
        for epoch in range(epochs if n > 1 else 0):
            order = rng.permutation(len(vectors))
            for at in range(0, len(order), 64):
                own = order[at : at + 64]
                hidden, scores = self._scores(vectors[own])
                error = np.exp(scores - scores.max(1, keepdims=True))
                error /= error.sum(1, keepdims=True)
                error[np.arange(len(own)), parts[own]] -= 1
                error /= len(own)
                back = error @ self.weights[2].T * (hidden > 0)
                for w, v, slope in zip(self.weights, speed, (vectors[own].T @ back, back.sum(0), hidden.T @ error, error.sum(0)), strict=True):
                    v *= 0.9
                    v -= 0.2 * 0.85**epoch * slope
                    w += v

    def _scores(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(vectors @ self.weights[0] + self.weights[1], 0)
        return hidden, hidden @ self.weights[2] + self.weights[3]

    def likeliest(self, vectors: np.ndarray, n: int) -> np.ndarray:
        return np.argsort(-self._scores(_directions(vectors))[1], axis=1, kind="stable")[:, :n]


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _learnt_from(rows: int, sample: int = SAMPLE) -> Column:
    """Whether a router of ``rows`` vectors learns from this one, by a hash of vec_id; a tenth is always left."""
    return F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(HASHES)) < min(0.9, sample / rows) * HASHES


def learned_router(vectors: DataFrame, rows: int, part_rows: int = PART_ROWS, sample: int = SAMPLE) -> Router:
    """Fit a router on at most about ``sample`` vectors, chosen by a hash of vec_id."""
    n = max(1, min(MOST_PARTS, round(rows / part_rows)))
    drawn = vectors.where(_learnt_from(rows, sample))
    found = _matrix((drawn if n > 1 else vectors.limit(1)).orderBy("vec_id").toArrow())
    found = _directions(found)
    n = min(n, max(1, len(found) // 20))
    parts = balanced_parts(neighbour_graph(found), n) if n > 1 else np.zeros(len(found), int)
    return Router(found, parts, n)


def _nearest(k: int):
    def nearest(key: tuple[pa.Scalar, ...], asked: pa.Table, rows: pa.Table) -> pa.Table:
        result = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asked) and len(rows):
            ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows)
            queries, wanted = asked["vec_id"].to_numpy(), _matrix(asked)
            for at in range(0, len(queries), 256):
                near = wanted[at : at + 256] @ vectors.T
                near[queries[at : at + 256, None] == ids] = -np.inf
                least = np.partition(near, max(0, near.shape[1] - k), axis=1)[:, max(0, near.shape[1] - k), None]
                # The product may differ in its last bits for equal vectors; sums row by row don't.
                q, r = np.nonzero((near >= least - 1e-9 * (np.abs(least) + 1)) & (near > -np.inf))
                scores = (wanted[at + q] * vectors[r]).sum(1)
                order = np.lexsort((ids[r], -scores, q))
                q, r, scores = q[order], r[order], scores[order]
                first = np.searchsorted(q, q)
                keep = np.arange(len(q)) - first < k
                result.append((queries[at + q[keep]], ids[r[keep]], scores[keep]))
        found = [np.concatenate(x) for x in zip(*result, strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    return nearest


def recall_by_probes(router: Router, rows: DataFrame, trials: pa.Table, k: int) -> np.ndarray:
    """Per query of ``trials`` and number of partitions searched, the share of its ``k`` nearest found.

    ``rows`` has each vector's ``part``; all are compared with the queries, in one pass.
    """
    nearest = _nearest(k)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = nearest((), trials, pa.Table.from_batches([batch]))
            ids = batch["vec_id"].to_numpy()
            order = np.argsort(ids)
            at = order[np.searchsorted(ids, found["vec_id"].to_numpy(), sorter=order)]
            yield from found.append_column("part", batch["part"].take(pa.array(at))).to_batches()

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInArrow(each, "query_id long, vec_id long, score double, part int")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "part").toArrow()
    n = len(router.weights[3])
    place = np.argsort(router.likeliest(_matrix(trials), n), axis=1)
    ids = trials["vec_id"].to_numpy()
    order = np.argsort(ids)
    query = order[np.searchsorted(ids, found["query_id"].to_numpy(), sorter=order)]
    hits = np.zeros((len(trials), n))
    np.add.at(hits, (query, place[query, found["part"].to_numpy()]), 1)
    hits = hits[hits.any(1)]
    return hits.cumsum(1) / hits.sum(1, keepdims=True)


def enough_probes(found: np.ndarray, recall: float) -> int:
    """The fewest partitions whose mean recall is at least ``recall``, less two standard errors."""
    if len(found) < FEW:
        return found.shape[1]
    sure = found.mean(0) - 2 * found.std(0) / len(found) ** 0.5
    sure[-1] = 1
    return int((sure >= recall).argmax()) + 1


def _matrix(rows: pa.Table) -> np.ndarray:
    flat = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(rows), -1).astype(np.float64)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of all vectors with finite components, not all zero, of the usual length."""
    own = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    usual = own.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return own.where(F.size("embedding") == (usual["size"] if usual else 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.9, part_rows: int = PART_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product to each query, among those its partitions hold.

    Both tables have ``vec_id`` (long) and ``embedding``; other columns are ignored. Vectors that
    are null, zero, of unusual length or hold null or non-finite components take no part. A row
    with the query's own vec_id is no neighbour. As many partitions are searched
    as it takes to find ``recall`` (at most 1) of the true neighbours, on average over the queries.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller vec_id.
    Rows repeated in full count once. Empty tables give none.

    Of equal vectors only the k + 1 smallest ids can be among the k nearest, so no more are
    compared, however many there are. Large partitions are split over tasks.
    """
    rows = stored(usable_vectors(vectors).distinct(), "vectors")
    total = rows.count()
    schema = "query_id long, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = learned_router(rows, total, part_rows)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")

    def routed(n: int):
        def parts(part: pd.Series) -> pd.Series:
            return pd.Series(router.likeliest(np.stack(part.to_numpy()), n).tolist())

        return F.pandas_udf(parts, "array<int>")("embedding")

    rows = stored(rows.withColumn("part", F.explode(routed(1))), "parts")
    asked = usable_vectors(queries).dropDuplicates(["vec_id"])
    probes = n = len(router.weights[3])
    if n > 1:
        trials = asked.where(~_learnt_from(total)).orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIALS).toArrow()
        probes = enough_probes(recall_by_probes(router, rows, trials, k), recall) if len(trials) >= FEW else n
    log.info("nearest neighbours: %d of %d partitions searched", probes, n)
    asked = stored(asked.withColumn("part", routed(probes)), "queries").withColumn("part", F.explode("part"))

    def slices(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("part").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias(name))

    # One row per partition: into how many slices its rows and its queries are cut.
    cut = F.broadcast(slices(rows, "row_slices").join(slices(asked, "query_slices"), "part"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        own_slice = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")
        return df.join(cut, "part").select(
            "vec_id", "embedding", "part", own_slice.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        )

    cell = ["part", "row_slices", "query_slices"]
    found = (
        dealt(asked, "query_slices", "row_slices")
        .groupBy(*cell)
        .cogroup(dealt(rows, "row_slices", "query_slices").groupBy(*cell))
        .applyInArrow(_nearest(k), schema)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, among all vectors."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
