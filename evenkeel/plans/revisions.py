"""How the total of an order day moved with every delivery, to tell when its figures are final."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.functions.dates import iso_day
from evenkeel.functions.money import money
from evenkeel.plans.common import ISO_DAY_SQL
from evenkeel.sources.landing import read_order_rows

DELIVERY = ["batch_id", "ingested_at"]


def order_total_revisions(order_rows: DataFrame) -> DataFrame:
    """One row per order day and instant at which a delivery brought or replaced lines of that day.

    A delivery adds its sums when it arrives and takes them back when the next delivery of its batch does. So the
    state at any instant is a running total over few rows per day, and no line is read more than once.
    """
    day = iso_day("order_date").alias("order_day")
    amount = money("amount")
    sums = order_rows.groupBy(*DELIVERY, day).agg(
        F.count("*").alias("lines"), F.count(amount).alias("amounts"), F.coalesce(F.sum(amount), F.lit(0)).alias("total")
    )
    replaced = F.lead("ingested_at").over(Window.partitionBy("batch_id").orderBy("ingested_at"))
    deliveries = order_rows.select(*DELIVERY).distinct().withColumn("replaced_at", replaced)
    known = sums.filter("order_day IS NOT NULL").join(deliveries, DELIVERY)
    steps = known.select("*", F.explode(F.create_map(F.lit(1), "ingested_at", F.lit(-1), "replaced_at")).alias("sign", "known_at"))
    steps = steps.filter("known_at IS NOT NULL").groupBy("order_day", "known_at")
    steps = steps.agg(*[F.sum(F.col("sign") * F.col(c)).alias(c) for c in ("lines", "amounts", "total")])
    by_time = Window.partitionBy("order_day").orderBy("known_at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        "order_day",
        "known_at",
        F.sum("lines").over(so_far).alias("line_count"),
        F.when(F.sum("amounts").over(so_far) > 0, F.sum("total").over(so_far)).cast("double").alias("total_amount"),
        F.col("total").cast("double").alias("amount_change"),
        F.lead("known_at").over(by_time).isNull().alias("is_latest"),
    )


def run_order_total_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_total_revisions(read_order_rows(spark, tables_dir))


ORDER_REVISIONS_SQL = f"""
WITH deliveries AS (
  SELECT *, lead(ingested_at) OVER (PARTITION BY batch_id ORDER BY ingested_at) AS replaced_at
  FROM (SELECT DISTINCT batch_id, ingested_at FROM order_rows)),
sums AS (
  SELECT {ISO_DAY_SQL.format(col="order_date")} AS order_day, ingested_at, replaced_at, COUNT(*) AS n, SUM(CAST(amount AS DECIMAL(18,2))) AS total
  FROM order_rows JOIN deliveries USING (batch_id, ingested_at) GROUP BY ALL HAVING order_day IS NOT NULL),
instants AS (SELECT order_day, ingested_at AS known_at FROM sums UNION SELECT order_day, replaced_at FROM sums WHERE replaced_at IS NOT NULL),
known AS (
  SELECT i.order_day, known_at, coalesce(SUM(n), 0)::BIGINT AS line_count, SUM(total) AS total
  FROM instants i LEFT JOIN sums s ON i.order_day = s.order_day AND ingested_at <= known_at AND (replaced_at IS NULL OR replaced_at > known_at)
  GROUP BY ALL)
SELECT order_day, known_at, line_count, CAST(total AS DOUBLE) AS total_amount,
       CAST(coalesce(total, 0) - coalesce(lag(total) OVER w, 0) AS DOUBLE) AS amount_change, lead(known_at) OVER w IS NULL AS is_latest
FROM known WINDOW w AS (PARTITION BY order_day ORDER BY known_at)"""
