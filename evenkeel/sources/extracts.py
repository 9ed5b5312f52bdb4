"""Reading raw extract files (CSV with a header, quoted fields, CRLF line ends).

Extracts are read as the landing tables' declared string columns, never with
inferred types: typing and cleaning belong to the load jobs, which must see the
raw text (padded values, empty strings, day-first dates) to treat it correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_extract_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV extract files at ``path`` with ``schema`` (columns in file order).

    Quoted fields may hold commas and doubled quotes; leading and trailing spaces
    are kept; an empty field reads as NULL, a quoted empty string as ``""``.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_extract_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV extract: header, quoted where needed, CRLF line ends."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("lineSep", "\r\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
