"""Landing-table readers and external-table writers."""

from evenkeel.sources.landing import (
    LANDING_TABLES,
    ORDER_ROWS,
    SCHEMAS,
    read_landing,
    read_order_rows,
    table_path,
)

__all__ = [
    "LANDING_TABLES",
    "ORDER_ROWS",
    "SCHEMAS",
    "read_landing",
    "read_order_rows",
    "table_path",
]
