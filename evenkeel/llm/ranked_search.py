"""Rank all documents for each of many short queries, by dense matrix products.

Only words of the queries matter, so a document shrinks to its counts of those. A tile of queries
has few words; their weights form one small dense matrix and the same words' impacts in a tile of
documents another, and their product holds every score. All numbers are integers. They are
multiplied as doubles, which is exact as long as no partial sum reaches 2**53; weights too large
for that go into several products.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.llm.storage import stored
from evenkeel.llm.topk import first_of, highest

# Bytes of query text in one pass over the documents, queries and documents in one matrix product.
PASS_BYTES = 4 << 20
QUERY_TILE = 32
DOC_TILE = 512
MOST_IMPACT = 1_000_000
EXACT = 1 << 53
# Letters A to Z as lower case; other ASCII signs than letters and digits as spaces.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A to Z in lower case."""
    return text.encode().translate(FOLDED).split()


def _counted(vocabulary: dict[bytes, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py() or "")
                own = Counter(map(vocabulary.get, words))
                own.pop(None, None)
                lengths.append(len(words))
                found.append(np.fromiter(own.keys(), np.int32, len(own)))
                counts.append(np.fromiter(own.values(), np.int32, len(own)))
            columns = {"doc_id": batch["doc_id"], "n_terms": pa.array(lengths, pa.int64())}
            columns |= {"term": pa.array(found, pa.list_(pa.int32())), "tf": pa.array(counts, pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict(columns)

    return count


class QueryTile:
    """A few queries over their own words, numbered from 0."""

    def __init__(self, queries: list[Counter], weights: np.ndarray):
        words = sorted(set().union(*queries))
        self.column = np.full(len(weights) + 1, -1)
        self.column[words] = np.arange(len(words))
        whole = np.array([[q[w] * int(weights[w]) for w in words] for q in queries], np.int64).reshape(len(queries), -1)
        # No partial sum of a part reaches 2**53.
        most, self.parts = max(1, (EXACT - 1) // (MOST_IMPACT * max(1, len(words)))), []
        while whole.any():
            self.parts.append(np.minimum(whole, most).astype(float))
            whole = whole - np.minimum(whole, most)
        self.shape = len(queries), len(words)

    def scores(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int) -> np.ndarray:
        """One row per query, one column per document, from the documents' (doc, term, impact)."""
        column = self.column[term]
        own = column >= 0
        dense = np.zeros((self.shape[1], n_docs))
        dense[column[own], doc[own]] = impact[own]
        total = np.zeros((self.shape[0], n_docs), np.int64)
        for part in self.parts:
            total += (part @ dense).astype(np.int64)
        return total


def _ranked(tiles: list[QueryTile], n_docs: int, n_terms: int, k: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3
        for whole in batches:
            for at in range(0, len(whole), DOC_TILE):
                batch = whole.slice(at, DOC_TILE)
                ids, length = batch["doc_id"].to_numpy(), batch["n_terms"].to_numpy()
                doc = np.repeat(np.arange(len(batch)), batch["term"].value_lengths().to_numpy())
                term, tf = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("term", "tf"))
                spread = 25 + 75 * length * n_docs // n_terms
                impact = 1_000_000_000 * tf // (1000 * tf + 8 * spread[doc])
                found = [best]
                for n, tile in enumerate(tiles):
                    scores = tile.scores(doc, term, impact, len(batch))
                    row, column = highest(scores, scores > 0, ids, k)
                    found.append([row + n * QUERY_TILE, ids[column], scores[row, column]])
                best = [np.concatenate(x) for x in zip(*found, strict=True)]
                kept = first_of(best[0], best[2], best[1], k)
                best = [x[kept] for x in best]
        yield pa.RecordBatch.from_pydict(dict(zip(("query", "doc_id", "score"), best, strict=True)))

    return rank


def _passes(queries: DataFrame) -> Iterator[list]:
    """The queries in groups of bounded size; a longer one has a group of its own."""
    group, size = [], 0
    for row in queries.toLocalIterator():
        if group and size + len(row.text) > PASS_BYTES:
            yield group
            group, size = [], 0
        group.append(row)
        size += len(row.text)
    if group:
        yield group


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for each query.

    ``docs`` has ``doc_id`` (long) and ``text``, ``queries`` has ``item_id`` and ``text``; other columns
    are ignored. Rare words weigh more, repeats in a document ever less, and words of long documents
    less. With N documents that have words, L words in all of them, and df documents holding a word,
    its weight is floor(1000 ln((2 N + 2) / (2 df + 1))). A document of n words that holds it tf times
    adds weight * (10**9 tf div (1000 tf + 8 m)), m being 25 + 75 n N div L, for each time the query
    has the word.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` where the score is above 0; ties go to
    the smaller doc_id. Null texts have no words. Documents without doc_id take no part; each repeated row is a
    document. Of queries with one item_id the smallest text counts. Empty tables give no rows.

    Every pass over the documents serves about 4 MB of query text, so tasks get queries of bounded size.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    queries = queries.groupBy("item_id").agg(F.min("text").alias("text")).where("text is not null")
    spark, item = docs.sparkSession, queries.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {item}, rank int, doc_id long, score long")
    for group in _passes(queries):
        words = [terms(row.text) for row in group]
        vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for own in words for w in own))}
        counted = docs.mapInArrow(_counted(vocabulary), "doc_id long, n_terms long, term array<int>, tf array<int>")
        counted = stored(counted, "counted")
        n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        if not n_docs:
            break
        df = np.zeros(len(vocabulary), np.int64)
        for term, n in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():
            df[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
        asked = [Counter(vocabulary[w] for w in own) for own in words]
        tiles = [QueryTile(asked[at : at + QUERY_TILE], weights) for at in range(0, len(asked), QUERY_TILE)]
        found = counted.where(F.size("term") > 0).mapInArrow(_ranked(tiles, n_docs, n_terms, k), "query long, doc_id long, score long")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(n, row.item_id) for n, row in enumerate(group)], f"query long, item_id {item}")
        result = result.union(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return result


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return ranked_search(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


RANKED_SEARCH_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL
), lengths AS (
    SELECT doc_id, count(*) AS n FROM terms GROUP BY ALL
), corpus AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term
), items AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // words))))::BIGINT AS score
    FROM items JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""
