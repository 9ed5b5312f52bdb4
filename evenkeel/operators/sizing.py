"""Row-size estimates and the size proof that gates every broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)

# Fixed in-memory widths (bytes) used to estimate row sizes; strings use their length.
FIXED_WIDTHS = {
    LongType: 8,
    DoubleType: 8,
    TimestampType: 8,
    IntegerType: 4,
    FloatType: 4,
    DateType: 4,
    ShortType: 2,
    BooleanType: 1,
    DecimalType: 16,
}

BROADCAST_ROW_LIMIT = 1_000_000
# For rows of a few short values, where the byte limit is the one that matters.
NARROW_ROW_LIMIT = 4_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def row_bytes(df: DataFrame) -> Column:
    """Estimated bytes of a row: fixed widths, string lengths, plus 8 per column of overhead."""
    parts: list[Column] = [F.lit(8 * len(df.columns))]
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            parts.append(F.lit(FIXED_WIDTHS.get(type(field.dataType), 16)))
    return sum(parts[1:], parts[0]).cast("bigint")


def parts_for(rows: int, minimum: int, rows_per_part: int = 1_000_000) -> int:
    """Partitions, buckets or salts that hold about ``rows_per_part`` rows each, at least ``minimum``."""
    return max(minimum, -(-rows // rows_per_part))


def fits_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    Counted by a distributed aggregate: no rows are gathered.
    """
    row = df.select(row_bytes(df).alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("b").alias("bytes")
    ).first()
    return row["n"] <= max_rows and (row["bytes"] or 0) <= max_bytes
