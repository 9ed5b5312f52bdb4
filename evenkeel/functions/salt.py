"""Deterministic salts.

A salt spreads the rows of one hot key over several groups or tasks. It is a
hash of the row's own values, never ``rand()``: a retried task, a rerun or a
replayed batch gives every row the same salt, and identical rows share a salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_salt(n: int | Column, source: Sequence[Column | str]) -> Column:
    """An int in ``[0, n)`` from an xxhash64 of the source columns."""
    cols = [F.col(c) if isinstance(c, str) else c for c in source]
    bound = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(F.xxhash64(*cols), bound.cast("bigint")).cast("int")
