"""Strict date parsing for landed text columns.

Each parser gates the text with a full-match regular expression first, then
builds ``yyyy-MM-dd`` text and casts it with ``try_cast``, which rejects
impossible days (``2024-02-30``) and is much cheaper than a formatted parse.
Anything that does not parse becomes NULL instead of raising, so one bad line
never fails a batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenkeel.functions.text import clean_text

# Order dates: exactly four-digit year, two-digit month and day.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Return dates: day first, two-digit day and month, four- or two-digit year (20yy).
DAY_FIRST_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}|[0-9]{2})\z"
# Customer onboarding dates: day/month/year, one- or two-digit day and month.
DAY_MONTH_YEAR_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def _ymd(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return text.try_cast("date")


def iso_day(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else (or an impossible day) is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DAY_PATTERN), c.try_cast("date"))


def day_first_date(col: Column | str) -> Column:
    """``dd/MM/yyyy`` or ``dd/MM/yy`` (year 2000 + yy), surrounding white space ignored."""
    c = clean_text(col)
    day = F.regexp_extract(c, DAY_FIRST_PATTERN, 1)
    month = F.regexp_extract(c, DAY_FIRST_PATTERN, 2)
    year = F.regexp_extract(c, DAY_FIRST_PATTERN, 3)
    year4 = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    return F.when(c.rlike(DAY_FIRST_PATTERN), _ymd(year4, month, day))


def day_month_year_date(col: Column | str) -> Column:
    """``d/M/yyyy`` with one- or two-digit day and month, white space ignored."""
    c = clean_text(col)
    day = F.regexp_extract(c, DAY_MONTH_YEAR_PATTERN, 1)
    month = F.regexp_extract(c, DAY_MONTH_YEAR_PATTERN, 2)
    year = F.regexp_extract(c, DAY_MONTH_YEAR_PATTERN, 3)
    return F.when(c.rlike(DAY_MONTH_YEAR_PATTERN), _ymd(year, month, day))
