"""Approximate key statistics with mergeable sketches and bounded memory.

* distinct counts: a theta sketch per key, exact below its nominal entries and
  about 1 / sqrt(2^lg_k) relative error above;
* quantiles: ``percentile_approx`` (a mergeable Greenwald-Khanna summary) whose
  answers are values that occur in the data;
* heavy hitters: Spark's frequent-items pass (bounded counters) proposes
  candidates, and one filtered count makes their counts exact;
* sampled skew: a Bernoulli row sample, reproducible from its seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.operators.salting import is_listed


def approx_distinct_per_key(df: DataFrame, key: str, value: str, lg_nom_entries: int = 14) -> DataFrame:
    """Per key: exact row count and a theta-sketch estimate of distinct non-NULL values."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.round(F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_nom_entries))).cast("bigint").alias("approx_distinct"),
    )


def approx_quantiles_per_key(
    df: DataFrame, key: str, value: str, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per key with a non-NULL value: the exact value count and approximate quantiles.

    With ``accuracy`` A the rank error is at most count / A.
    """
    qs = list(quantiles)
    summary = df.filter(F.col(value).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("value_count"),
        F.percentile_approx(value, qs, accuracy).alias("__q"),
    )
    return summary.select(key, "value_count", *[F.col("__q")[i].alias(f"q{i}") for i in range(len(qs))])


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their exact counts and shares.

    Candidates come from Spark's frequent-items pass, which keeps about
    ``1 / support`` counters per task and misses no key above the support; the
    NULL key is always a candidate. A second pass counts only the candidates, so at
    most ``2 / share + 1`` counts reach the driver.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    spark = df.sparkSession
    row = df.select(key).stat.freqItems([key], support=share / 2).first()
    candidates = [c for c in row[0] if c is not None] + [None]
    counted = (
        df.select(key)
        .filter(is_listed(key, candidates))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("est_rows"))
    )
    total = df.count()
    if total == 0:
        return spark.createDataFrame([], f"{key} string, est_rows bigint, est_share double")
    return counted.withColumn("est_share", F.col("est_rows") / F.lit(float(total))).filter(
        F.col("est_share") >= F.lit(share)
    )


def sampled_top_key(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """One row from a Bernoulli sample: kept rows, the most frequent key and its share.

    Ties go to the smallest key, NULL last.
    """
    sample = df.select(key).sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    best = F.struct((-F.col("n")).alias("neg"), F.col(key).isNull().alias("null_key"), F.col(key).alias("k"), F.col("n").alias("n"))
    out = counts.agg(F.sum("n").alias("sample_rows"), F.min(best).alias("top"))
    return out.select(
        F.coalesce(F.col("sample_rows"), F.lit(0)).cast("bigint").alias("sample_rows"),
        F.col("top.k").alias("top_key"),
        (F.col("top.n") / F.col("sample_rows")).alias("top_share"),
    )
