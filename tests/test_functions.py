"""Column functions against brute-force Python equivalents on awkward inputs."""

from __future__ import annotations

import datetime as dt
import re


from evenkeel.functions.dates import day_first_date, day_month_year_date, iso_day
from evenkeel.functions.keys import control_claimed_count, control_extract_date, is_control_record

# Malformed and edge-case date strings, made up for the test.
ISO_INPUTS = [
    "2024-02-29", "2023-02-29", "2024-02-30", "2024-13-01", "2024-00-10", "2024-1-05", " 2024-01-05",
    "2024-01-05 ", "2024/01/05", "15/03/2024", "N/A", "", None, "2024-01-05T00:00", "20240105",
    "2024-12-31", "0001-01-01", "9999-12-31", "2024-04-31", "２０２４-01-05",
]
DAY_FIRST_INPUTS = [
    "05/03/2024", "05/03/24", " 05/03/24 ", "5/3/2024", "31/02/2024", "29/02/23", "29/02/24", "01/13/2024",
    "05-03-2024", "05/03/2024x", "", None, "00/01/2024", "31/12/99",
]
DMY_INPUTS = ["5/1/2024", "05/01/2024", "31/4/2023", "1/12/2020", " 7/7/2007 ", "7/7/07", "7-7-2007", None, ""]


def _iso(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
    except ValueError:
        return None


def _day_first(s):
    t = s.strip(" \t\n\r\f") if s is not None else None
    m = re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{4}|[0-9]{2})", t or "")
    if not m:
        return None
    year = int(m.group(3)) + (2000 if len(m.group(3)) == 2 else 0)
    try:
        return dt.date(year, int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def _dmy(s):
    t = s.strip(" \t\n\r\f") if s is not None else None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def _check(spark, fn, brute, inputs):
    df = spark.createDataFrame([(s,) for s in inputs], "s string")
    got = [r[0] for r in df.select(fn("s")).collect()]
    assert got == [brute(s) for s in inputs]


def test_iso_day(spark):
    _check(spark, iso_day, _iso, ISO_INPUTS)


def test_day_first_date(spark):
    _check(spark, day_first_date, _day_first, DAY_FIRST_INPUTS)


def test_day_month_year_date(spark):
    _check(spark, day_month_year_date, _dmy, DMY_INPUTS)


def test_control_records(spark):
    inputs = ["01-01-2024;170", "31-02-2024;5", "1-01-2024;3", "01-01-2024;", "01-01-2024;x", "ABC-DE-00000001", None]
    df = spark.createDataFrame([(s,) for s in inputs], "s string")
    rows = df.select(is_control_record("s"), control_extract_date("s"), control_claimed_count("s")).collect()
    assert [tuple(r) for r in rows] == [
        (True, dt.date(2024, 1, 1), 170),
        (True, None, 5),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
    ]


def test_a_final_line_break_is_no_match(spark):
    from evenkeel.functions.dates import iso_day
    from evenkeel.functions.keys import is_control_record

    rows = [("2024-01-01\n", "01-01-2024;5\n"), ("2024-01-01", "01-01-2024;5")]
    df = spark.createDataFrame(rows, "d string, k string")
    found = df.select(iso_day("d").isNotNull(), is_control_record("k")).collect()
    assert [tuple(r) for r in found] == [(False, False), (True, True)]
