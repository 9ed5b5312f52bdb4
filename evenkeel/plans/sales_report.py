"""Sales by month, country and product group, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.dates import iso_day
from evenkeel.functions.money import money
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.common import CURRENT_LINES_SQL, ISO_DAY_SQL, current_lines
from evenkeel.plans.facts import customer_countries
from evenkeel.plans.products import PRODUCT_DIMENSION_SQL, product_dimension
from evenkeel.sources.landing import read_landing, read_order_rows

SIDES = {"order_month": "all_months", "country": "all_countries", "product_group": "all_groups"}


def _with_subtotals(cell: Column) -> Column:
    """A combination and the seven subtotals that it counts in."""
    every = [summed for n in range(len(SIDES) + 1) for summed in combinations(SIDES, n)]
    return F.array(
        *[
            F.struct(
                *[F.when(F.lit(column not in summed), cell[column]).alias(column) for column in SIDES],
                *[F.lit(column in summed).alias(name) for column, name in SIDES.items()],
            )
            for summed in every
        ]
    )


def _distinct_ids(lines: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct ids per combination and subtotal.

    All combinations of an id are brought together once, and each total it belongs to then counts it once. So
    only counts are repeated for the eight kinds of total, not lines.
    """
    ids = lines.dropna(subset=[column]).groupBy(column).agg(F.collect_set(F.struct(*SIDES)).alias("cells"))
    cells = F.array_distinct(F.flatten(F.transform("cells", _with_subtotals)))
    return ids.select(F.inline(cells)).groupBy(*SIDES, *SIDES.values()).agg(F.count("*").alias(name))


def sales_with_subtotals(order_rows: DataFrame, customers: DataFrame, increments: DataFrame) -> DataFrame:
    """Lines, distinct orders, distinct customers and amount per combination and per subtotal.

    Subtotals have true in the column of ``SIDES`` that names what they sum over. A missing month, country or group
    is a value of its own.
    """
    month = F.trunc(iso_day("order_date"), "month").alias("order_month")
    lines = current_lines(order_rows).select("order_id", "customer_id", "product", month, money("amount").alias("amount"))
    groups = product_dimension(increments).filter("extract_date IS NOT NULL")
    lines = lookup_join(lines, customer_countries(customers), "customer_id")
    lines = lookup_join(lines, groups.select(F.col("product_id").alias("product"), "product_group"), "product")
    sums = lines.groupBy(*SIDES).agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    found = sums.cube(*SIDES).agg(
        *[(F.grouping(column) == 1).alias(name) for column, name in SIDES.items()],
        F.sum("lines").alias("line_count"),
        F.sum("amount").alias("total_amount"),
    )
    for column, name in (("order_id", "order_count"), ("customer_id", "customer_count")):
        found = found.unionByName(_distinct_ids(lines, column, name), allowMissingColumns=True)
    return found.groupBy(*SIDES, *SIDES.values()).agg(
        F.sum("line_count").alias("line_count"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("order_count", "customer_count")],
        F.sum("total_amount").cast("double").alias("total_amount"),
    )


def run_sales_report_with_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_with_subtotals(
        read_order_rows(spark, tables_dir),
        read_landing(spark, tables_dir, "retail_customers"),
        read_landing(spark, tables_dir, "product_increments"),
    )


SALES_CUBE_SQL = f"""
WITH {CURRENT_LINES_SQL.strip()},
products AS ({PRODUCT_DIMENSION_SQL.strip()}),
countries AS (
  SELECT customer_id, min(trim(country, E' \\t\\n\\r\\f')) AS country FROM retail_customers
  WHERE trim(country, E' \\t\\n\\r\\f') <> '' GROUP BY customer_id),
lines AS (
  SELECT date_trunc('month', {ISO_DAY_SQL.format(col="order_date")})::DATE AS order_month, country, product_group, order_id, l.customer_id, amount
  FROM current_lines l LEFT JOIN countries c ON l.customer_id = c.customer_id
  LEFT JOIN products p ON l.product = p.product_id AND p.extract_date IS NOT NULL)
SELECT order_month, country, product_group, GROUPING(order_month) = 1 AS all_months, GROUPING(country) = 1 AS all_countries,
       GROUPING(product_group) = 1 AS all_groups, COUNT(*) AS line_count, COUNT(DISTINCT order_id) AS order_count,
       COUNT(DISTINCT customer_id) AS customer_count, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM lines GROUP BY CUBE (order_month, country, product_group)"""
