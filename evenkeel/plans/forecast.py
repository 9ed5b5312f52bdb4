"""Join forecasts: size and skew of a join from the key counts of its sides, before it runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators.adaptive import MITIGATE_AT
from evenkeel.operators.sizing import BROADCAST_ROW_LIMIT
from evenkeel.sources.landing import read_landing

# name: first table and key, second table and key.
USUAL_JOINS = {
    "lines_labels": ("order_rows", "partition_key", "key_lookup", "key"),
    "lines_customers": ("order_rows", "customer_id", "retail_customers", "customer_id"),
    "returns_lines": ("return_lines", "sales_order_id", "order_rows", "order_id"),
    "returns_headers": ("return_lines", "return_order_id", "return_orders", "return_order_id"),
}


def join_forecast(first: DataFrame, first_key: str, second: DataFrame, second_key: str) -> DataFrame:
    """One row: what the inner join of two tables would give, and the route it should take.

    A key that stands n times in one table and m times in the other gives n * m rows. So the counts per key tell the
    exact size, and no joined row is made. Each side sends one row per key, however hot the key is.
    """
    sides = [df.groupBy(F.col(key).alias("key")).agg(F.count("*").alias(n)) for df, key, n in ((first, first_key, "n"), (second, second_key, "m"))]
    # NULL keys match nothing here either, but stay to be counted.
    keys = sides[0].join(sides[1], "key", "full").withColumn("rows", F.col("n") * F.col("m"))
    found = keys.groupBy().agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("output_rows"),
        F.count("rows").alias("matched_keys"),
        F.min(F.when(F.col("rows").isNotNull(), F.struct((-F.col("rows")).alias("less"), F.col("key").cast("string").alias("key")))).alias("heaviest"),
        F.coalesce(F.sum("m"), F.lit(0)).alias("second_rows"),
    )
    heaviest = F.coalesce(-F.col("heaviest.less"), F.lit(0))
    found = found.withColumn("skew_ratio", heaviest * F.col("matched_keys") / F.nullif("output_rows", F.lit(0)))
    route = F.when(F.col("second_rows") < BROADCAST_ROW_LIMIT, "broadcast").when(F.col("skew_ratio") >= MITIGATE_AT, "salted").otherwise("shuffle")
    return found.select(
        "output_rows",
        "matched_keys",
        F.col("heaviest.key").alias("heaviest_key"),
        heaviest.alias("heaviest_rows"),
        "skew_ratio",
        route.alias("route"),
    )


def run_join_skew_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = []
    for name, (first, first_key, second, second_key) in USUAL_JOINS.items():
        sides = read_landing(spark, tables_dir, first), first_key, read_landing(spark, tables_dir, second), second_key
        found.append(join_forecast(*sides).select(F.lit(name).alias("join_name"), "*"))
    return reduce(DataFrame.unionByName, found)


JOIN_FORECAST_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS join_name, coalesce(SUM(n * m), 0)::BIGINT AS output_rows, COUNT(n * m) AS matched_keys,
       arg_min(key::VARCHAR, (-n * m, key::VARCHAR)) FILTER (WHERE n * m IS NOT NULL) AS heaviest_key,
       coalesce(MAX(n * m), 0) AS heaviest_rows,
       MAX(n * m) * COUNT(n * m)::DOUBLE / SUM(n * m) AS skew_ratio,
       CASE WHEN (SELECT COUNT(*) FROM {second}) < 1000000 THEN 'broadcast'
            WHEN MAX(n * m) * COUNT(n * m)::DOUBLE / SUM(n * m) >= 5 THEN 'salted' ELSE 'shuffle' END AS route
FROM (SELECT {first_key} AS key, COUNT(*) AS n FROM {first} GROUP BY 1)
FULL JOIN (SELECT {second_key} AS key, COUNT(*) AS m FROM {second} GROUP BY 1) USING (key)"""
    for name, (first, first_key, second, second_key) in USUAL_JOINS.items()
)
