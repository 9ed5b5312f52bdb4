"""Customers scored from 1 to 5 by recency, frequency and amount, each against all other customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.dates import iso_day
from evenkeel.functions.money import money
from evenkeel.operators.ordering import values_at_ranks
from evenkeel.plans.common import CURRENT_LINES_SQL, ISO_DAY_SQL, current_lines
from evenkeel.session import shared_work_dir
from evenkeel.sources.landing import read_order_rows

BANDS = 5


def customer_activity(order_rows: DataFrame) -> DataFrame:
    """Latest order day, distinct orders and total amount of each customer with a dated line.

    Lines are summed per order first, so that a customer with very many lines is spread over tasks.
    """
    lines = current_lines(order_rows).select("customer_id", "order_id", iso_day("order_date").alias("day"), money("amount").alias("amount"))
    orders = lines.dropna(subset=["customer_id", "day"]).groupBy("customer_id", "order_id").agg(F.max("day").alias("day"), F.sum("amount").alias("amount"))
    return orders.groupBy("customer_id").agg(
        F.max("day").alias("last_order_day"),
        F.count("*").alias("order_count"),
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("total_amount"),
    )


def band_score(rows: DataFrame, column: str, count: int) -> Column:
    """1 + floor(BANDS * b / count), where b of all ``count`` rows have a smaller value in ``column``.

    The score only changes at BANDS - 1 values. These are looked up, so no row needs its rank.
    """
    limits = values_at_ranks(rows, column, [-(-count * k // BANDS) for k in range(1, BANDS)])
    return sum(((F.col(column) > F.lit(v)).cast("int") for v in limits), F.lit(1))


def customer_value_scores(order_rows: DataFrame) -> DataFrame:
    """Every customer's activity with its three scores. Equal values get equal scores."""
    shared_work_dir(order_rows.sparkSession)
    customers = customer_activity(order_rows).checkpoint()
    count = customers.count()
    scores = {"recency_score": "last_order_day", "frequency_score": "order_count", "amount_score": "total_amount"}
    return customers.select("*", *[band_score(customers, column, count).alias(name) for name, column in scores.items()])


def run_customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_value_scores(read_order_rows(spark, tables_dir))


_SCORE_SQL = "CAST(1 + 5 * (rank() OVER (ORDER BY {0}) - 1) // COUNT(*) OVER () AS INTEGER)"
CUSTOMER_SCORES_SQL = f"""
WITH {CURRENT_LINES_SQL.strip()},
customers AS (
  SELECT customer_id, max({ISO_DAY_SQL.format(col="order_date")}) AS last_order_day, COUNT(DISTINCT order_id) AS order_count,
         coalesce(CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS total_amount
  FROM current_lines WHERE customer_id IS NOT NULL AND {ISO_DAY_SQL.format(col="order_date")} IS NOT NULL GROUP BY customer_id)
SELECT *, {_SCORE_SQL.format("last_order_day")} AS recency_score, {_SCORE_SQL.format("order_count")} AS frequency_score,
       {_SCORE_SQL.format("total_amount")} AS amount_score
FROM customers"""
