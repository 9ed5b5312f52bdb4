"""Column expressions shared by the jobs. All are built-in Spark expressions (no UDFs)."""

from evenkeel.functions.dates import day_first_date, day_month_year_date, iso_day
from evenkeel.functions.keys import (
    CONTROL_RECORD_PATTERN,
    control_claimed_count,
    control_extract_date,
    is_control_record,
)
from evenkeel.functions.money import MONEY, money, money_total
from evenkeel.functions.salt import row_salt

__all__ = [
    "CONTROL_RECORD_PATTERN",
    "MONEY",
    "control_claimed_count",
    "control_extract_date",
    "day_first_date",
    "day_month_year_date",
    "is_control_record",
    "iso_day",
    "money",
    "money_total",
    "row_salt",
]
