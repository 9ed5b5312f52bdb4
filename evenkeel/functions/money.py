"""Money arithmetic.

Amounts land as doubles holding cents. Summing doubles depends on the order in
which partial sums meet, so a salted plan could differ from the plain one in the
last bits. Casting to ``DECIMAL(18,2)`` first makes every total exact and
independent of partitioning, salting and task retries; totals are cast back to
double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def money(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def money_total(col: Column | str) -> Column:
    """Exact sum of the non-NULL amounts as a double; NULL when there are none."""
    return F.sum(money(col)).cast("double")
