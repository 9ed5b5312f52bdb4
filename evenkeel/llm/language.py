"""Language identification with a small byte convolutional network, trained in numpy.

A text is read in windows of fixed length. Each byte has a learned vector; filters of several
widths slide over them, the strongest answer of each filter in a window is kept (max pooling)
and a softmax turns these into one probability per language. A text's windows are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 4)
FILTERS = 12
VECTOR = 6
TRAIN_TEXTS = 4000
TRAIN_CHARS = 512
EPOCHS = 5
BATCH = 128
UNKNOWN = "und"


def byte_windows(text: bytes) -> np.ndarray:
    """The whole text in rows of WINDOW bytes; the rest of the last row is zero."""
    data = np.frombuffer(text, np.uint8)
    out = np.zeros(max(1, -(-len(data) // WINDOW)) * WINDOW, np.uint8)
    out[: len(data)] = data
    return out.reshape(-1, WINDOW)


class ByteNetwork:
    """The network's weights, its prediction and one step of training (Adam)."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = [draw(256, VECTOR, scale=0.5)]
        self.weights += [draw(w * VECTOR, FILTERS, scale=(w * VECTOR) ** -0.5) for w in WIDTHS]
        self.weights += [np.zeros(FILTERS * len(WIDTHS), np.float32)]
        self.weights += [draw(FILTERS * len(WIDTHS), len(languages), scale=0.1), np.zeros(len(languages), np.float32)]
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        self.steps = 0

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest answer of each filter in each window, and where it stands."""
        vectors = self.weights[0][windows].reshape(len(windows), -1)
        best, places = [], []
        for width, filters in zip(WIDTHS, self.weights[1 : 1 + len(WIDTHS)], strict=True):
            runs = np.lib.stride_tricks.sliding_window_view(vectors, width * VECTOR, axis=1)[:, ::VECTOR]
            answers = runs.reshape(-1, width * VECTOR) @ filters
            answers = answers.reshape(len(windows), -1, FILTERS)
            best.append(answers.max(1))
            places.append(answers)
        return np.concatenate(best, 1), places

    def _probabilities(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        strength = np.maximum(pooled + self.weights[-3], 0)
        scores = strength @ self.weights[-2] + self.weights[-1]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return strength, scores / scores.sum(1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities per window."""
        parts = [self._probabilities(self._pooled(windows[i : i + 64])[0])[1] for i in range(0, len(windows), 64)]
        return np.concatenate(parts)

    def train(self, windows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        pooled, answers = self._pooled(windows)
        strength, found = self._probabilities(pooled)
        error = found
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        slopes = [np.zeros_like(w) for w in self.weights]
        slopes[-2], slopes[-1] = strength.T @ error, error.sum(0)
        back = (error @ self.weights[-2].T) * (strength > 0)
        slopes[-3] = back.sum(0)
        rows = np.arange(len(windows))[:, None]
        for i, width in enumerate(WIDTHS):
            own = back[:, i * FILTERS : (i + 1) * FILTERS]
            at = answers[i].argmax(1)
            seen = windows[rows[:, :, None], at[:, :, None] + np.arange(width)]
            inputs = self.weights[0][seen].reshape(len(windows), FILTERS, -1)
            slopes[1 + i] = np.einsum("nf,nfd->df", own, inputs)
            shares = own[:, :, None] * self.weights[1 + i].T
            np.add.at(slopes[0], seen.reshape(-1), shares.reshape(-1, VECTOR))
        self.steps += 1
        for weight, slope, (mean, square) in zip(self.weights, slopes, self.moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            weight -= rate * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.999**self.steps)) + 1e-7)


def train_network(texts: list[str], labels: list[str], epochs: int = EPOCHS, seed: int = 1) -> ByteNetwork:
    """Fit a network to labelled texts; parts of different length teach it short texts too."""
    languages = sorted(set(labels))
    network, rng = ByteNetwork(languages, seed), np.random.default_rng(seed)
    number = {name: i for i, name in enumerate(languages)}
    data, marks = [], []
    for text, label in zip(texts, labels, strict=True):
        text = text.encode()
        windows = byte_windows(text)[: max(1, len(text) // WINDOW)]
        for size in (WINDOW, 64, 20):
            part = windows.copy()
            part[:, size:] = 0
            data.append(part[part.any(1)])
            marks += [number[label]] * len(data[-1])
    data, marks = np.concatenate(data), np.array(marks)
    for epoch in range(epochs):
        order = rng.permutation(len(data))
        for i in range(0, len(order), BATCH):
            network.train(data[order[i : i + BATCH]], marks[order[i : i + BATCH]], 0.01 * 0.7**epoch)
    return network


def training_texts(labelled: DataFrame, limit: int = TRAIN_TEXTS) -> tuple[list[str], list[str]]:
    """At most about ``limit`` different texts with their lang, the same number for each language at most.

    The sample is chosen by a hash of the text, so it doesn't depend on the order of rows; copies count once. Of each
    text TRAIN_CHARS characters are taken, from a place that its hash gives; predictions read whole texts.
    """
    places = F.greatest(F.length("text") - TRAIN_CHARS, F.lit(0)) + 1
    part = F.col("text").substr((F.pmod(F.xxhash64("text"), places) + 1).cast("int"), F.lit(TRAIN_CHARS))
    own = labelled.select("lang", part.alias("text")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["n"] for r in own.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return [], []
    each = max(1, limit // len(counts))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, (2 * each + 20) / n))])
    drawn = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1_000_003)) / 1_000_003
    first = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    rows = own.where(drawn < share[F.col("lang")]).distinct().withColumn("rank", F.row_number().over(first))
    rows = rows.where(F.col("rank") <= each).orderBy("lang", "text").collect()
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score``, from the whole ``text`` alone.

    ``score`` is the predicted language's mean probability over the text's windows, weighted by their
    bytes. A text that is null or has no letter is ``und`` with score 0, and so is every text if
    there was nothing to learn from (no ``network``). Each repeated row gets the same answer, and an empty
    table stays empty. Columns of the two names are replaced.
    """

    def each(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            found = []
            for text in part:
                if network is None or not text or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0))
                    continue
                data = text.encode()
                sizes = np.full(-(-len(data) // WINDOW), WINDOW)
                sizes[-1] = len(data) - WINDOW * (len(sizes) - 1)
                mean = sizes @ network.predict(byte_windows(data)) / len(data)
                found.append((network.languages[int(mean.argmax())], float(min(1.0, mean.max()))))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    # Spark repeats a deterministic function in every filter and expression that uses its column; this one costs too much.
    guess = F.pandas_udf(each, "lang_pred string, score double").asNondeterministic()
    found = docs.withColumn("__guess", guess("text"))
    return found.withColumns({"lang_pred": F.col("__guess.lang_pred"), "score": F.col("__guess.score")}).drop("__guess")


def held_out() -> Column:
    """Documents that are never learnt from: a quarter, by a checksum of doc_id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learnt from three quarters of the labelled documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    texts, labels = training_texts(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), train_network(texts, labels) if texts else None)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
