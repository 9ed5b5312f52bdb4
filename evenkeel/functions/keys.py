"""Product extract control records.

The first line of each product extract file carries, in its product id column,
the extract date and the number of data lines the file claims: ``dd-MM-yyyy;N``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTROL_RECORD_PATTERN = r"^([0-9]{2})-([0-9]{2})-([0-9]{4});([0-9]+)\z"


def is_control_record(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(CONTROL_RECORD_PATTERN), F.lit(False))


def control_extract_date(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    day = F.regexp_extract(c, CONTROL_RECORD_PATTERN, 1)
    month = F.regexp_extract(c, CONTROL_RECORD_PATTERN, 2)
    year = F.regexp_extract(c, CONTROL_RECORD_PATTERN, 3)
    return F.when(
        is_control_record(c), F.concat_ws("-", year, month, day).try_cast("date")
    )


def control_claimed_count(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        is_control_record(c), F.regexp_extract(c, CONTROL_RECORD_PATTERN, 4).try_cast("bigint")
    )
