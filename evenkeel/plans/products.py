"""Product extract jobs: control records, the product dimension, diffs and history.

Each extract file starts with a control record (``dd-MM-yyyy;N`` in the product id
column) giving the file's date and claimed data-line count. Files are applied in
order of that date, then file name; within a file the later line of a repeated
product is the later statement.

Everything is expressed with order-independent aggregates (``max`` of a struct
whose leading fields are the ordering) or with windows over one product's
statements, so applying files again or in another order gives the same result
and no task ever holds more than one product's history.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.functions.keys import control_claimed_count, control_extract_date, is_control_record
from evenkeel.session import new_run_dir
from evenkeel.sources.landing import PRODUCT_ATTRIBUTES, read_landing

log = logging.getLogger(__name__)

CODE_PATTERN = r"^[A-Z]{3}-[A-Z]{2}-[0-9]{8}\z"

# DuckDB form of is_control_record().
CONTROL_SQL = "regexp_full_match(product_id, '[0-9]{2}-[0-9]{2}-[0-9]{4};[0-9]+')"
# DuckDB CTEs: each file's control record (smallest line_no) and the data lines.
FILE_DATES_SQL = f"""
controls AS (
  SELECT extract_file,
         arg_min(try_strptime(split_part(product_id, ';', 1), '%d-%m-%Y')::DATE, line_no) AS extract_date,
         arg_min(CAST(split_part(product_id, ';', 2) AS BIGINT), line_no) AS claimed_count
  FROM product_increments WHERE {CONTROL_SQL} GROUP BY extract_file),
data_lines AS (SELECT * FROM product_increments WHERE NOT {CONTROL_SQL})"""
_ATTRS_SQL = ", ".join(PRODUCT_ATTRIBUTES)


def file_controls(increments: DataFrame) -> DataFrame:
    """Per file with a control record: its extract date and claimed count.

    When a file has several control records, the one with the smallest line wins.
    """
    controls = increments.filter(is_control_record("product_id")).select(
        "extract_file",
        F.struct(
            "line_no",
            control_extract_date("product_id").alias("extract_date"),
            control_claimed_count("product_id").alias("claimed_count"),
        ).alias("c"),
    )
    return controls.groupBy("extract_file").agg(F.min("c").alias("c")).select(
        "extract_file", "c.extract_date", "c.claimed_count"
    )


def data_lines(increments: DataFrame) -> DataFrame:
    return increments.filter(~is_control_record("product_id"))


def extract_control_reconcile(increments: DataFrame) -> DataFrame:
    """Per file: control date and claimed count against the data lines present."""
    actual = increments.groupBy("extract_file").agg(
        F.count(F.when(~is_control_record("product_id"), 1)).alias("actual_count")
    )
    out = actual.join(file_controls(increments), "extract_file", "left")
    return out.select(
        "extract_file",
        "extract_date",
        "claimed_count",
        "actual_count",
        F.coalesce(F.col("claimed_count") == F.col("actual_count"), F.lit(False)).alias("matches"),
    )


def run_extract_control_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = extract_control_reconcile(read_landing(spark, tables_dir, "product_increments"))
    bad = result.filter(~F.col("matches")).select("extract_file").limit(50).collect()
    if bad:
        log.warning("extract files whose control count disagrees: %s", [r[0] for r in bad])
    return result


EXTRACT_CONTROL_SQL = f"""
WITH {FILE_DATES_SQL.strip()},
actual AS (SELECT extract_file, COUNT(*) FILTER (WHERE NOT {CONTROL_SQL}) AS actual_count
           FROM product_increments GROUP BY extract_file)
SELECT a.extract_file, c.extract_date, c.claimed_count, a.actual_count,
       coalesce(c.claimed_count = a.actual_count, false) AS matches
FROM actual a LEFT JOIN controls c ON a.extract_file = c.extract_file"""


def product_dimension(increments: DataFrame) -> DataFrame:
    """Current product dimension: per product the winning tracked statement.

    Only data lines flagged ``Y`` are applied. The winner comes from the file with
    the latest extract date (files without a dated control record rank earliest),
    then the later file name, then the larger line number.
    """
    lines = data_lines(increments).filter(F.col("tracking_flag") == "Y")
    dated = lines.join(file_controls(increments).select("extract_file", "extract_date"), "extract_file", "left")
    ranked = F.struct(
        "extract_date", "extract_file", "line_no", *PRODUCT_ATTRIBUTES
    )
    winner = dated.groupBy("product_id").agg(F.max(ranked).alias("w"))
    return winner.select(
        "product_id",
        *[F.col(f"w.{a}").alias(a) for a in PRODUCT_ATTRIBUTES],
        F.col("w.extract_date").alias("extract_date"),
        F.col("w.extract_file").alias("extract_file"),
    ).withColumn("tracking_flag", F.col("tracking_flag") == "Y")


PRODUCT_DIMENSION_SQL = f"""
WITH {FILE_DATES_SQL.strip()},
ranked AS (
  SELECT d.*, c.extract_date,
         row_number() OVER (PARTITION BY product_id ORDER BY c.extract_date DESC NULLS LAST,
                            d.extract_file DESC, d.line_no DESC) AS rk
  FROM data_lines d LEFT JOIN controls c ON d.extract_file = c.extract_file
  WHERE d.tracking_flag = 'Y')
SELECT product_id, product_name, tracking_flag = 'Y' AS tracking_flag, size, colour, product_type,
       fulfillment_route, product_group, supplier_number, store_number, selling_price, cost_price,
       extract_date, extract_file
FROM ranked WHERE rk = 1"""


def write_snapshot(dimension: DataFrame, snapshot_dir: str) -> DataFrame:
    """Write a new dimension snapshot folder; earlier snapshots stay readable."""
    dimension.write.mode("errorifexists").parquet(snapshot_dir)
    return dimension.sparkSession.read.schema(dimension.schema).parquet(snapshot_dir)


def run_product_increment_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    increments = read_landing(spark, tables_dir, "product_increments")
    out = new_run_dir(spark, "product_dimension")
    return write_snapshot(product_dimension(increments), f"{out}/snapshot")


def file_statements(increments: DataFrame) -> DataFrame:
    """Per (dated file, product): the file's statement (its last line of that product)."""
    controls = file_controls(increments).filter(F.col("extract_date").isNotNull())
    lines = data_lines(increments).join(controls.select("extract_file", "extract_date"), "extract_file")
    last = lines.groupBy("extract_file", "extract_date", "product_id").agg(
        F.max(F.struct("line_no", *PRODUCT_ATTRIBUTES)).alias("s")
    )
    return last.select(
        "extract_file",
        "extract_date",
        "product_id",
        F.struct(*[F.col(f"s.{a}").alias(a) for a in PRODUCT_ATTRIBUTES]).alias("attrs"),
    )


def _with_previous(statements: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("extract_date", "extract_file")
    return statements.withColumn("prev", F.lag("attrs").over(w)).withColumn(
        "seen", F.lag(F.lit(True)).over(w)
    )


def product_increment_diff(increments: DataFrame) -> DataFrame:
    """Per dated file: data lines, and products new, changed or restated unchanged."""
    stmts = _with_previous(file_statements(increments))
    kinds = stmts.groupBy("extract_file").agg(
        F.count(F.when(F.col("seen").isNull(), 1)).alias("new_products"),
        F.count(F.when(F.col("seen").isNotNull() & ~F.col("attrs").eqNullSafe(F.col("prev")), 1)).alias("changed_products"),
        F.count(F.when(F.col("seen").isNotNull() & F.col("attrs").eqNullSafe(F.col("prev")), 1)).alias("unchanged_products"),
    )
    controls = file_controls(increments).filter(F.col("extract_date").isNotNull())
    lines = data_lines(increments).groupBy("extract_file").agg(F.count(F.lit(1)).alias("data_lines"))
    return (
        controls.select("extract_file", "extract_date")
        .join(lines, "extract_file", "left")
        .join(kinds, "extract_file", "left")
        .select(
            "extract_file",
            "extract_date",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "new_products", "changed_products", "unchanged_products")],
        )
    )


def run_product_increment_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_increment_diff(read_landing(spark, tables_dir, "product_increments"))


_STATEMENTS_SQL = f"""
dated AS (SELECT extract_file, extract_date FROM controls WHERE extract_date IS NOT NULL),
stmts AS (
  SELECT d.extract_file, t.extract_date, d.product_id,
         arg_max(({_ATTRS_SQL}), d.line_no) AS attrs
  FROM data_lines d JOIN dated t ON d.extract_file = t.extract_file
  GROUP BY d.extract_file, t.extract_date, d.product_id),
seq AS (
  SELECT *, lag(attrs) OVER w AS prev, lag(true) OVER w AS seen
  FROM stmts WINDOW w AS (PARTITION BY product_id ORDER BY extract_date, extract_file))"""

PRODUCT_FILE_DIFF_SQL = f"""
WITH {FILE_DATES_SQL.strip()},{_STATEMENTS_SQL}
SELECT t.extract_file, t.extract_date,
       coalesce((SELECT COUNT(*) FROM data_lines x WHERE x.extract_file = t.extract_file), 0) AS data_lines,
       coalesce(COUNT(*) FILTER (WHERE s.product_id IS NOT NULL AND s.seen IS NULL), 0) AS new_products,
       coalesce(COUNT(*) FILTER (WHERE s.seen AND s.attrs IS DISTINCT FROM s.prev), 0) AS changed_products,
       coalesce(COUNT(*) FILTER (WHERE s.seen AND s.attrs IS NOT DISTINCT FROM s.prev), 0) AS unchanged_products
FROM dated t LEFT JOIN seq s ON s.extract_file = t.extract_file
GROUP BY t.extract_file, t.extract_date"""


def product_change_history(increments: DataFrame) -> DataFrame:
    """One row per distinct product version with its validity range.

    A version starts at a product's first statement and wherever its attributes
    differ from the previous statement; it is valid until the next version starts.
    """
    stmts = _with_previous(file_statements(increments))
    starts = stmts.filter(F.col("seen").isNull() | ~F.col("attrs").eqNullSafe(F.col("prev")))
    w = Window.partitionBy("product_id").orderBy("extract_date", "extract_file")
    versions = starts.withColumn("valid_to", F.lead("extract_date").over(w))
    return versions.select(
        "product_id",
        F.col("extract_date").alias("valid_from"),
        "valid_to",
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
        *[F.col(f"attrs.{a}").alias(a) for a in PRODUCT_ATTRIBUTES],
    )


def run_product_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_change_history(read_landing(spark, tables_dir, "product_increments"))


PRODUCT_HISTORY_SQL = f"""
WITH {FILE_DATES_SQL.strip()},{_STATEMENTS_SQL},
starts AS (SELECT * FROM seq WHERE seen IS NULL OR attrs IS DISTINCT FROM prev)
SELECT product_id, extract_date AS valid_from,
       lead(extract_date) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current,
       {", ".join(f"attrs[{i + 1}] AS {a}" for i, a in enumerate(PRODUCT_ATTRIBUTES))}
FROM starts WINDOW w AS (PARTITION BY product_id ORDER BY extract_date, extract_file)"""


def product_code_parts(increments: DataFrame) -> DataFrame:
    """Distinct product codes split at the first two dashes, flagged when malformed."""
    codes = data_lines(increments).select("product_id").distinct()
    parts = F.split(F.col("product_id"), "-", 3)
    well_formed = F.col("product_id").rlike(CODE_PATTERN)
    return codes.select(
        "product_id",
        F.get(parts, 0).alias("category"),
        F.get(parts, 1).alias("sub_category"),
        F.get(parts, 2).alias("serial_text"),
        F.when(well_formed, F.get(parts, 2).try_cast("bigint")).alias("serial"),
        well_formed.alias("well_formed"),
    )


def run_product_code_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_code_parts(read_landing(spark, tables_dir, "product_increments"))


PRODUCT_CODE_PARTS_SQL = f"""
WITH {FILE_DATES_SQL.strip()},
codes AS (SELECT DISTINCT product_id, string_split(product_id, '-') AS p FROM data_lines)
SELECT product_id, p[1] AS category,
       CASE WHEN len(p) >= 2 THEN p[2] END AS sub_category,
       CASE WHEN len(p) >= 3 THEN array_to_string(p[3:], '-') END AS serial_text,
       CASE WHEN regexp_full_match(product_id, '[A-Z]{{3}}-[A-Z]{{2}}-[0-9]{{8}}')
            THEN CAST(p[3] AS BIGINT) END AS serial,
       regexp_full_match(product_id, '[A-Z]{{3}}-[A-Z]{{2}}-[0-9]{{8}}') AS well_formed
FROM codes"""


def product_price_changes(increments: DataFrame) -> DataFrame:
    """Each change of a product's selling or cost price between consecutive dated statements.

    Statements are a file's last line of the product, ordered by file date and name;
    a row appears where either price differs (NULLs compare equal) from the product's
    previous statement.
    """
    stmts = file_statements(increments).select(
        "product_id",
        "extract_file",
        "extract_date",
        F.col("attrs.selling_price").alias("selling_price"),
        F.col("attrs.cost_price").alias("cost_price"),
    )
    w = Window.partitionBy("product_id").orderBy("extract_date", "extract_file")
    seq = stmts.select(
        "*",
        F.lag("selling_price").over(w).alias("old_selling_price"),
        F.lag("cost_price").over(w).alias("old_cost_price"),
        F.lag(F.lit(True)).over(w).alias("seen"),
    )
    changed = seq.filter(
        F.col("seen").isNotNull()
        & (
            ~F.col("selling_price").eqNullSafe(F.col("old_selling_price"))
            | ~F.col("cost_price").eqNullSafe(F.col("old_cost_price"))
        )
    )
    return changed.select(
        "product_id",
        F.col("extract_date").alias("changed_on"),
        "extract_file",
        "old_selling_price",
        F.col("selling_price").alias("new_selling_price"),
        "old_cost_price",
        F.col("cost_price").alias("new_cost_price"),
        (F.col("selling_price") - F.col("old_selling_price")).alias("selling_change"),
    )


def run_product_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_price_changes(read_landing(spark, tables_dir, "product_increments"))


PRODUCT_PRICE_CHANGES_SQL = f"""
WITH {FILE_DATES_SQL.strip()},{_STATEMENTS_SQL},
p AS (
  SELECT product_id, extract_date, extract_file, attrs[10] AS selling_price, attrs[11] AS cost_price,
         lag(attrs[10]) OVER w AS old_selling_price, lag(attrs[11]) OVER w AS old_cost_price,
         lag(true) OVER w AS seen2
  FROM stmts WINDOW w AS (PARTITION BY product_id ORDER BY extract_date, extract_file))
SELECT product_id, extract_date AS changed_on, extract_file, old_selling_price,
       selling_price AS new_selling_price, old_cost_price, cost_price AS new_cost_price,
       selling_price - old_selling_price AS selling_change
FROM p
WHERE seen2 AND (selling_price IS DISTINCT FROM old_selling_price OR cost_price IS DISTINCT FROM old_cost_price)"""
