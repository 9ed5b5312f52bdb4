"""The retail landing tables and their explicit, all-nullable schemas.

Landing data is read with a declared schema, never inferred: a file whose
column types drift fails the read instead of silently changing a job's output.
Every table is one Parquet dataset ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _nullable(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_ROWS = _nullable(
    ("order_id", LongType()),
    ("partition_key", StringType()),
    ("customer_id", StringType()),
    ("product", StringType()),
    ("amount", DoubleType()),
    ("order_date", StringType()),
    ("batch_id", LongType()),
    ("ingested_at", TimestampType()),
)

RETAIL_CUSTOMERS = _nullable(
    *[
        (name, StringType())
        for name in (
            "customer_id",
            "title",
            "first_name",
            "last_name",
            "email",
            "address1",
            "tracking_flag",
            "city",
            "postcode",
            "country",
            "onboard_date",
            "contact_number",
        )
    ]
)

PRODUCT_INCREMENTS = _nullable(
    ("extract_file", StringType()),
    ("line_no", IntegerType()),
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("tracking_flag", StringType()),
    ("size", IntegerType()),
    ("colour", StringType()),
    ("product_type", StringType()),
    ("fulfillment_route", StringType()),
    ("product_group", StringType()),
    ("supplier_number", LongType()),
    ("store_number", LongType()),
    ("selling_price", DecimalType(18, 2)),
    ("cost_price", DecimalType(18, 2)),
)

# Product attributes in extract order, from the name to the cost price.
PRODUCT_ATTRIBUTES = [f.name for f in PRODUCT_INCREMENTS.fields[3:]]

RETURN_ORDERS = _nullable(
    ("return_order_id", LongType()),
    ("return_order_no", LongType()),
    ("creation_date", StringType()),
)

RETURN_LINES = _nullable(
    ("return_order_line_id", StringType()),
    ("quantity", IntegerType()),
    ("product_id", StringType()),
    ("return_order_id", LongType()),
    ("sales_order_line_id", LongType()),
    ("sales_order_id", LongType()),
    ("return_reason_code", StringType()),
    ("reason_description", StringType()),
    ("dispatch_date", StringType()),
)

KEY_LOOKUP = _nullable(
    ("key", StringType()),
    ("value", StringType()),
    ("active", BooleanType()),
)

KEY_LABEL_CHANGES = _nullable(
    ("change_id", LongType()),
    ("key", StringType()),
    ("value", StringType()),
    ("active", BooleanType()),
    ("effective_from", DateType()),
    ("recorded_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "order_rows": ORDER_ROWS,
    "retail_customers": RETAIL_CUSTOMERS,
    "product_increments": PRODUCT_INCREMENTS,
    "return_orders": RETURN_ORDERS,
    "return_lines": RETURN_LINES,
    "key_lookup": KEY_LOOKUP,
    "key_label_changes": KEY_LABEL_CHANGES,
}

# Tables that deliveries fill. Label changes are entered one by one.
LANDING_TABLES = [name for name in SCHEMAS if name != "key_label_changes"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing(spark, tables_dir, "order_rows")


def landing_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Landed files of ``source`` as a stream, read with their declared schema.

    ``source`` is a folder that files land in, or a single file. ``file_glob`` keeps only matching
    file names (for a folder shared with other tables).
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a single file only through a pattern; this one matches nothing but the source.
    source = source.rstrip("/")
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")
