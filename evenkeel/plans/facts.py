"""The order fact table: current lines, cleaned, with what was known of customer and product on the order day."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.dates import iso_day
from evenkeel.functions.text import clean_text
from evenkeel.operators.asof import as_of_join
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.windows import slice_count
from evenkeel.plans.common import CURRENT_LINES_SQL, ISO_DAY_SQL, current_lines
from evenkeel.plans.products import FILE_DATES_SQL, data_lines, file_controls
from evenkeel.session import new_run_dir
from evenkeel.sources.landing import read_landing, read_order_rows
from evenkeel.sources.versions import replace_table

log = logging.getLogger(__name__)

UNREADABLE_DATE = "order_date is no day written yyyy-MM-dd"


def customer_countries(customers: DataFrame) -> DataFrame:
    """The smallest country that the extract states for each customer."""
    country = clean_text("country")
    return customers.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min(country).alias("country"))


def product_statements(increments: DataFrame) -> DataFrame:
    """Every data line of the product files that have a date."""
    dates = file_controls(increments).select("extract_file", "extract_date").filter("extract_date IS NOT NULL")
    lines = data_lines(increments).select("extract_file", "line_no", "product_id", "product_group", "cost_price")
    return lines.join(dates, "extract_file")


def order_facts(lines: DataFrame, customers: DataFrame, increments: DataFrame, target_slice_rows: int = 1_000_000) -> DataFrame:
    """One row per clean line, with its customer's country and the product facts of its day.

    ``lines`` has ``order_date`` as a date. No lookup adds or drops a line.
    """
    found = lookup_join(lines, customer_countries(customers), "customer_id", target_slice_rows)
    return as_of_join(
        found,
        product_statements(increments),
        "product",
        "product_id",
        "order_date",
        "extract_date",
        ["product_group", "cost_price"],
        ["extract_file", "line_no"],
        slices=slice_count(lines.count(), target_slice_rows),
    )


def load_order_facts(
    order_rows: DataFrame, customers: DataFrame, increments: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Write the fact table and the quarantined lines below ``out_dir``; returns both and the account of all lines.

    Every landed line is ``loaded``, ``quarantined`` (its date can't be read), ``repeated`` (equal to another
    current line) or ``superseded`` by a later delivery of its batch. The tables are new versions, which readers
    use once they are complete; loading the same lines again gives the same tables.
    """
    spark = order_rows.sparkSession
    distinct = current_lines(order_rows).groupBy(*order_rows.columns).agg(F.count("*").alias("copies"))
    staged = f"{new_run_dir(spark, 'order_facts')}/lines"
    distinct.withColumn("order_day", iso_day("order_date")).write.parquet(staged)
    lines = spark.read.parquet(staged)
    unreadable = F.col("order_date").isNotNull() & F.col("order_day").isNull()

    raw = lines.filter(unreadable).select(*order_rows.columns, F.lit(UNREADABLE_DATE).alias("reason"))
    quarantined = replace_table(raw, f"{out_dir}/quarantined_lines")
    clean = lines.filter(~unreadable).select(
        "order_id", "partition_key", "customer_id", "product", "amount", F.col("order_day").alias("order_date"), "batch_id"
    )
    facts = replace_table(order_facts(clean, customers, increments).select(*clean.columns, "country", "product_group", "cost_price"), f"{out_dir}/order_facts")

    landed = order_rows.count()
    current, kept = lines.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.count("*")).first()
    account = {
        "loaded": facts.count(),
        "quarantined": quarantined.count(),
        "repeated": current - kept,
        "superseded": landed - current,
    }
    if sum(account.values()) != landed:
        raise RuntimeError(f"{landed} order lines landed, but the account has {account}")
    log.info("order fact load: %s of %s landed lines", account, landed)
    return facts, quarantined, account


def run_order_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, _, _ = load_order_facts(
        read_order_rows(spark, tables_dir),
        read_landing(spark, tables_dir, "retail_customers"),
        read_landing(spark, tables_dir, "product_increments"),
        new_run_dir(spark, "order_fact_load"),
    )
    return facts


ORDER_FACTS_SQL = f"""
WITH {CURRENT_LINES_SQL.strip()},
{FILE_DATES_SQL.strip()},
lines AS (SELECT DISTINCT * FROM current_lines),
countries AS (
  SELECT customer_id, min(trim(country, E' \\t\\n\\r\\f')) AS country FROM retail_customers
  WHERE trim(country, E' \\t\\n\\r\\f') <> '' GROUP BY customer_id),
statements AS (
  SELECT product_id, extract_date, product_group, cost_price FROM data_lines JOIN controls USING (extract_file) WHERE extract_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, extract_date ORDER BY extract_file DESC, line_no DESC) = 1),
dated AS (
  SELECT * REPLACE ({ISO_DAY_SQL.format(col="order_date")} AS order_date) FROM lines
  WHERE order_date IS NULL OR {ISO_DAY_SQL.format(col="order_date")} IS NOT NULL)
SELECT order_id, partition_key, d.customer_id, product, amount, order_date, batch_id, country, product_group, cost_price
FROM dated d LEFT JOIN countries c ON d.customer_id = c.customer_id
ASOF LEFT JOIN statements s ON d.product = s.product_id AND d.order_date >= s.extract_date"""
