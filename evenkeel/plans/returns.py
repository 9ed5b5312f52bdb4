"""Return jobs: typed loads, reason totals, referential checks, dispatch lag, return rates.

Return headers and lines carry day-first dates in two formats and loosely typed
reason codes; the loads normalise both. Lookups against the large order table
are done as semi-joins on distinct keys, so a return never multiplies by the
number of matching order lines.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.dates import day_first_date
from evenkeel.functions.keys import is_control_record
from evenkeel.functions.text import strip_text
from evenkeel.operators.joins import BROADCAST_ROW_LIMIT, has_at_most
from evenkeel.plans.common import CURRENT_LINES_SQL, current_lines
from evenkeel.plans.products import CONTROL_SQL
from evenkeel.session import new_run_dir, unique_table_name
from evenkeel.sources.landing import read_landing, read_order_rows
from evenkeel.sources.tables import append_table

log = logging.getLogger(__name__)

# DuckDB form of day_first_date().
DAY_FIRST_SQL = (
    "CASE WHEN regexp_full_match(trim({col}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime(trim({col}), '%d/%m/%Y') AS DATE) "
    "WHEN regexp_full_match(trim({col}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}') "
    "THEN CAST(try_strptime(left(trim({col}), 6) || '20' || right(trim({col}), 2), '%d/%m/%Y') AS DATE) END"
)
REASON_SQL = "upper(trim(return_reason_code))"


def typed_headers(headers: DataFrame) -> DataFrame:
    return headers.select(
        "return_order_id", "return_order_no", day_first_date("creation_date").alias("creation_date")
    )


def run_return_headers_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed return headers, written as a table; logs headers whose date did not parse."""
    typed = typed_headers(read_landing(spark, tables_dir, "return_orders"))
    out = new_run_dir(spark, "return_headers_load")
    table = append_table(typed, unique_table_name("return_headers"), f"{out}/headers")
    log.info("return headers without a readable date: %d", table.filter(F.col("creation_date").isNull()).count())
    return table


RETURN_HEADERS_SQL = f"""
SELECT return_order_id, return_order_no, {DAY_FIRST_SQL.format(col="creation_date")} AS creation_date
FROM return_orders"""


def typed_lines(lines: DataFrame) -> DataFrame:
    """Return lines with normalised dispatch dates and trimmed, upper-case reason codes."""
    return lines.select(
        "return_order_line_id",
        "quantity",
        "product_id",
        "return_order_id",
        "sales_order_line_id",
        "sales_order_id",
        F.upper(strip_text("return_reason_code")).alias("return_reason_code"),
        strip_text("reason_description").alias("reason_description"),
        day_first_date("dispatch_date").alias("dispatch_date"),
    )


def run_return_lines_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = typed_lines(read_landing(spark, tables_dir, "return_lines"))
    out = new_run_dir(spark, "return_lines_load")
    return append_table(typed, unique_table_name("return_lines"), f"{out}/lines")


RETURN_LINES_SQL = f"""
SELECT return_order_line_id, quantity, product_id, return_order_id, sales_order_line_id,
       sales_order_id, {REASON_SQL} AS return_reason_code, trim(reason_description) AS reason_description,
       {DAY_FIRST_SQL.format(col="dispatch_date")} AS dispatch_date
FROM return_lines"""


def known_products(increments: DataFrame) -> DataFrame:
    """Every product id stated by a data line, once."""
    return increments.filter(~is_control_record("product_id")).select("product_id").distinct()


def returns_by_reason(lines: DataFrame, headers: DataFrame, increments: DataFrame) -> DataFrame:
    """Lines, quantity, product matches and headers per cleaned reason code."""
    with_header = lines.join(headers.select("return_order_id"), "return_order_id", "left_semi")
    products = known_products(increments).withColumn("__known", F.lit(True))
    flagged = with_header.join(products, "product_id", "left")
    return flagged.groupBy(F.upper(strip_text("return_reason_code")).alias("return_reason_code")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count("__known").alias("matched_lines"),
        F.count(F.when(F.col("__known").isNull(), 1)).alias("unmatched_lines"),
        F.countDistinct("return_order_id").alias("header_count"),
    )


def run_returns_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns_by_reason(
        read_landing(spark, tables_dir, "return_lines"),
        read_landing(spark, tables_dir, "return_orders"),
        read_landing(spark, tables_dir, "product_increments"),
    )


RETURNS_BY_REASON_SQL = f"""
WITH p AS (SELECT DISTINCT product_id FROM product_increments WHERE NOT {CONTROL_SQL})
SELECT {REASON_SQL} AS return_reason_code, COUNT(*) AS line_count,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       COUNT(p.product_id) AS matched_lines,
       COUNT(*) - COUNT(p.product_id) AS unmatched_lines,
       COUNT(DISTINCT l.return_order_id) AS header_count
FROM return_lines l JOIN return_orders h ON l.return_order_id = h.return_order_id
LEFT JOIN p ON l.product_id = p.product_id
GROUP BY 1"""


def order_ids_present(order_rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``wanted[column]`` that occur as an order id.

    The large order table is streamed once against the wanted ids, which are
    broadcast only when a bounded count proves them small.
    """
    ids = wanted.select(F.col(column).alias("order_id")).filter(F.col("order_id").isNotNull()).distinct()
    probe = F.broadcast(ids) if has_at_most(ids, BROADCAST_ROW_LIMIT) else ids
    return order_rows.select("order_id").join(probe, "order_id", "left_semi").distinct()


def referential_flags(
    lines: DataFrame, headers: DataFrame, increments: DataFrame, order_rows: DataFrame
) -> DataFrame:
    """Return lines whose header, product or sales order cannot be found."""
    found_orders = order_ids_present(order_rows, lines, "sales_order_id").withColumn("__order", F.lit(True))
    header_ids = headers.select("return_order_id").distinct().withColumn("__header", F.lit(True))
    products = known_products(increments).withColumn("__product", F.lit(True))
    flagged = (
        lines.join(header_ids, "return_order_id", "left")
        .join(products, "product_id", "left")
        .join(found_orders, lines["sales_order_id"] == found_orders["order_id"], "left")
        .select(
            "return_order_line_id",
            F.col("__header").isNull().alias("missing_header"),
            F.col("__product").isNull().alias("unknown_product"),
            F.col("__order").isNull().alias("unknown_sales_order"),
        )
    )
    return flagged.filter(F.col("missing_header") | F.col("unknown_product") | F.col("unknown_sales_order"))


def run_return_referential_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referential_flags(
        read_landing(spark, tables_dir, "return_lines"),
        read_landing(spark, tables_dir, "return_orders"),
        read_landing(spark, tables_dir, "product_increments"),
        read_order_rows(spark, tables_dir),
    )


RETURN_REFERENCES_SQL = f"""
WITH f AS (
  SELECT l.return_order_line_id,
         NOT EXISTS (SELECT 1 FROM return_orders h WHERE h.return_order_id = l.return_order_id) AS missing_header,
         NOT EXISTS (SELECT 1 FROM product_increments p WHERE p.product_id = l.product_id AND NOT {CONTROL_SQL.replace("product_id", "p.product_id")})
           AS unknown_product,
         NOT EXISTS (SELECT 1 FROM order_rows o WHERE o.order_id = l.sales_order_id) AS unknown_sales_order
  FROM return_lines l)
SELECT * FROM f WHERE missing_header OR unknown_product OR unknown_sales_order"""


def dispatch_lag(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Days from a return's creation to its dispatch, per return line with a header."""
    h = headers.select("return_order_id", day_first_date("creation_date").alias("creation_date"))
    joined = lines.select(
        "return_order_line_id", "return_order_id", day_first_date("dispatch_date").alias("dispatch_date")
    ).join(h, "return_order_id")
    return joined.select(
        "return_order_line_id",
        "return_order_id",
        "creation_date",
        "dispatch_date",
        F.datediff("dispatch_date", "creation_date").cast("int").alias("lag_days"),
    )


def run_return_dispatch_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dispatch_lag(read_landing(spark, tables_dir, "return_lines"), read_landing(spark, tables_dir, "return_orders"))


DISPATCH_LAG_SQL = f"""
SELECT l.return_order_line_id, l.return_order_id,
       {DAY_FIRST_SQL.format(col="h.creation_date")} AS creation_date,
       {DAY_FIRST_SQL.format(col="l.dispatch_date")} AS dispatch_date,
       CAST({DAY_FIRST_SQL.format(col="l.dispatch_date")} - {DAY_FIRST_SQL.format(col="h.creation_date")} AS INTEGER)
         AS lag_days
FROM return_lines l JOIN return_orders h ON l.return_order_id = h.return_order_id"""


def return_rate_by_product(order_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product of current lines: lines sold, return lines against those sales,
    their quantity and the return rate."""
    current = current_lines(order_rows).filter(F.col("product").isNotNull())
    sold = current.groupBy("product").agg(F.count(F.lit(1)).alias("sold_lines"))
    # Only sales that some return line names matter: narrow the large side with the
    # (checked) return keys before taking distinct pairs.
    wanted = lines.select("sales_order_id", "product_id").dropna().distinct()
    probe = F.broadcast(wanted) if has_at_most(wanted, BROADCAST_ROW_LIMIT) else wanted
    sales = (
        current.select(F.col("order_id").alias("sales_order_id"), F.col("product").alias("product_id"))
        .join(probe, ["sales_order_id", "product_id"], "left_semi")
        .distinct()
    )
    returned = (
        lines.join(sales, ["sales_order_id", "product_id"], "left_semi")
        .groupBy(F.col("product_id").alias("product"))
        .agg(
            F.count(F.lit(1)).alias("returned_lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("returned_quantity"),
        )
    )
    out = sold.join(returned, "product", "left")
    return out.select(
        "product",
        "sold_lines",
        F.coalesce("returned_lines", F.lit(0)).cast("bigint").alias("returned_lines"),
        F.coalesce("returned_quantity", F.lit(0)).cast("bigint").alias("returned_quantity"),
        (F.coalesce("returned_lines", F.lit(0)) / F.col("sold_lines")).alias("return_rate"),
    )


def run_return_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return return_rate_by_product(read_order_rows(spark, tables_dir), read_landing(spark, tables_dir, "return_lines"))


RETURN_RATE_SQL = f"""
WITH {CURRENT_LINES_SQL.strip()},
sold AS (SELECT product, COUNT(*) AS sold_lines FROM current_lines WHERE product IS NOT NULL GROUP BY product),
r AS (
  SELECT l.product_id AS product, COUNT(*) AS returned_lines, coalesce(SUM(l.quantity), 0) AS q
  FROM return_lines l
  WHERE EXISTS (SELECT 1 FROM current_lines c WHERE c.order_id = l.sales_order_id AND c.product = l.product_id)
  GROUP BY l.product_id)
SELECT s.product, s.sold_lines, coalesce(r.returned_lines, 0) AS returned_lines,
       CAST(coalesce(r.q, 0) AS BIGINT) AS returned_quantity,
       coalesce(r.returned_lines, 0) / CAST(s.sold_lines AS DOUBLE) AS return_rate
FROM sold s LEFT JOIN r ON s.product = r.product"""


def returns_by_reason_and_week(lines: DataFrame) -> DataFrame:
    """Return lines and quantity per cleaned reason code and dispatch week (weeks start
    on Monday), with the reason's share of that week's lines. Undated lines form a
    NULL week."""
    typed = lines.select(
        F.upper(strip_text("return_reason_code")).alias("return_reason_code"),
        F.date_trunc("week", day_first_date("dispatch_date")).cast("date").alias("dispatch_week"),
        "quantity",
    )
    per_reason = typed.groupBy("dispatch_week", "return_reason_code").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("bigint").alias("total_quantity")
    )
    per_week = per_reason.groupBy(F.col("dispatch_week").alias("__week")).agg(
        F.sum("line_count").alias("week_lines")
    )
    joined = per_reason.join(per_week, F.col("dispatch_week").eqNullSafe(F.col("__week")))
    return joined.select(
        "dispatch_week",
        "return_reason_code",
        "line_count",
        "total_quantity",
        (F.col("line_count") / F.col("week_lines")).alias("week_share"),
    )


def run_return_reason_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns_by_reason_and_week(read_landing(spark, tables_dir, "return_lines"))


RETURN_REASON_BY_WEEK_SQL = f"""
WITH t AS (
  SELECT {REASON_SQL} AS return_reason_code,
         CAST(date_trunc('week', {DAY_FIRST_SQL.format(col="dispatch_date")}) AS DATE) AS dispatch_week,
         quantity
  FROM return_lines)
SELECT dispatch_week, return_reason_code, COUNT(*) AS line_count,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       COUNT(*) / CAST(SUM(COUNT(*)) OVER (PARTITION BY dispatch_week) AS DOUBLE) AS week_share
FROM t GROUP BY dispatch_week, return_reason_code"""
