"""Column profiles of the landing tables: missing, blank, padded and inconsistently spelt values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from evenkeel.functions.salt import row_salt
from evenkeel.operators.sizing import parts_for
from evenkeel.sources.landing import SCHEMAS, read_landing

WHITE_SPACE = " \t\n\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def column_values(df: DataFrame, first: int) -> DataFrame:
    """(column_no, value as text): one row per value of ``df``, whose columns are numbered from ``first``."""
    cells = []
    for n, field in enumerate(df.schema.fields, first):
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, DoubleType):
            value = value + F.lit(0.0)  # the two zeros are one value
        cells.append(F.struct(F.lit(n).alias("column_no"), value.cast("string").alias("value")))
    return df.select(F.inline(F.array(*cells)))


def in_parts(df: DataFrame, rows_per_part: int) -> DataFrame:
    """The rows of ``df`` in partitions of about ``rows_per_part``, however large its files are."""
    parts = parts_for(df.count(), 1, rows_per_part)
    return df.repartitionById(parts, row_salt(parts, df.columns))


def column_profiles(tables: dict[str, DataFrame], rows_per_part: int = 1_000_000) -> DataFrame:
    """One row per column of each table, from a single read of the tables.

    Counts are exact. Equal values are counted together before they move; a task holds all distinct values that it
    counts, so rows are shared out in parts of bounded size first. Then the distinct values of all columns are grouped
    by how they read without case and outer white space, and at last by column.
    """
    columns, counted = [], []
    for name, df in tables.items():
        counted.append(column_values(in_parts(df, rows_per_part), len(columns)))
        columns += [(name, f.name, isinstance(f.dataType, StringType)) for f in df.schema.fields]
    distinct = reduce(DataFrame.unionByName, counted).groupBy("column_no", "value").agg(F.count("*").alias("rows"))
    bare = F.btrim("value", F.lit(WHITE_SPACE))
    spelt = distinct.groupBy("column_no", F.translate(bare, CAPITALS, CAPITALS.lower()).alias("plain")).agg(
        F.sum("rows").alias("rows"),
        F.count("value").alias("values"),
        F.sum(F.when(bare != F.col("value"), F.col("rows")).otherwise(0)).alias("padded"),
    )
    blank = F.col("plain") == ""
    found = spelt.groupBy("column_no").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("plain").isNull(), F.col("rows")).otherwise(0)).alias("null_count"),
        F.sum("values").alias("distinct_count"),
        F.sum(F.when(blank, F.col("rows")).otherwise(0)).alias("blank_count"),
        F.sum(F.when(blank, 0).otherwise(F.col("padded"))).alias("padded_count"),
        F.sum(F.when(F.col("plain").isNotNull(), F.col("values") - 1).otherwise(0)).alias("spelling_variants"),
    )
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "column_no int, name struct<table_name string, column_name string, is_text boolean>")
    found = found.join(F.broadcast(names), "column_no").select("name.*", *found.columns)
    text = [F.when(F.col("is_text"), F.col(c)).alias(c) for c in ("blank_count", "padded_count", "spelling_variants")]
    return found.select("table_name", "column_name", "row_count", "null_count", "distinct_count", *text)


def run_landing_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profiles({name: read_landing(spark, tables_dir, name) for name in SCHEMAS})


def _profile_sql(table: str, column: str, is_text: bool) -> str:
    bare = f"trim({column}, E' \\t\\n\\r')"
    text = (
        f"""COUNT(*) FILTER (WHERE {bare} = ''),
       COUNT(*) FILTER (WHERE {bare} <> '' AND {bare} <> {column}),
       COUNT(DISTINCT {column}) - COUNT(DISTINCT translate({bare}, '{CAPITALS}', '{CAPITALS.lower()}'))"""
        if is_text
        else "NULL::BIGINT, NULL::BIGINT, NULL::BIGINT"
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({column}) AS null_count,
       COUNT(DISTINCT {column}) AS distinct_count, {text}
FROM {table}"""


_PROFILES = [_profile_sql(table, f.name, isinstance(f.dataType, StringType)) for table, schema in SCHEMAS.items() for f in schema.fields]
COLUMN_PROFILES_SQL = f"""
SELECT * FROM ({" UNION ALL ".join(_PROFILES)})
AS profiles(table_name, column_name, row_count, null_count, distinct_count, blank_count, padded_count, spelling_variants)"""
