"""As-of join: to every row, the latest change of its key at or before the row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.operators.sizing import NARROW_ROW_LIMIT, fits_broadcast
from evenkeel.operators.windows import WindowSpec, sliced_window, stored_rows

# A row is compared with every change of its key, so keys with more changes than this are sorted instead.
MAX_COMPARED = 1000


def _periods(known: DataFrame) -> DataFrame:
    """The latest change of each key and time, with the time from which the next one holds."""
    latest = known.groupBy("asof_key", F.col("asof_time").alias("asof_from")).agg(F.max("asof_change").alias("asof_found"))
    until = F.lead("asof_from").over(Window.partitionBy("asof_key").orderBy("asof_from"))
    return latest.select("asof_key", "asof_from", until.alias("asof_until"), F.col("asof_found.asof_values").alias("asof_values"))


def as_of_join(
    rows: DataFrame,
    changes: DataFrame,
    row_key: str,
    change_key: str,
    row_time: str,
    change_time: str,
    values: Sequence[str],
    latest_by: Sequence[str] = (),
    matched: str | None = None,
    slices: int = 32,
    broadcast_rows: int = NARROW_ROW_LIMIT,
) -> DataFrame:
    """``rows`` with the ``values`` of the change that held at ``row_time``, NULL where none did.

    Of a key's changes with one ``change_time`` that with the largest ``latest_by`` counts (NULL is the
    smallest). Changes without key or time are ignored, and rows without key or time match none. Every row
    comes back exactly once. Columns of ``rows`` with the names of ``values`` are replaced. ``matched``
    names a column that tells whether a change was found.

    Up to ``broadcast_rows`` changes are broadcast with the periods in which they hold, and no row moves.

    Of more changes, or of many for one key, rows and changes are sorted together by key and time, and each row
    takes the latest change passed so far. Nothing is joined, so neither many changes nor many rows of a key
    multiply. The sorted rows are cut into even ranges: a hot key spans several, and each goes on from where the
    earlier ones end.
    """
    known = changes.filter(F.col(change_key).isNotNull() & F.col(change_time).isNotNull())
    known = known.select(
        F.col(change_key).alias("asof_key"),
        F.col(change_time).alias("asof_time"),
        F.struct(F.col(change_time), *latest_by, F.struct(*values).alias("asof_values")).alias("asof_change"),
    )
    periods = _periods(known)
    if fits_broadcast(periods, broadcast_rows) and periods.groupBy("asof_key").count().filter(F.col("count") > MAX_COMPARED).isEmpty():
        time = F.col(f"`{row_time}`")
        holds = (F.col(f"`{row_key}`") == F.col("asof_key")) & (time >= F.col("asof_from")) & (F.col("asof_until").isNull() | (time < F.col("asof_until")))
        found = rows.join(F.broadcast(periods), holds, "left")
        kept = [F.col(f"`{c}`") for c in rows.columns if c not in values]
        flag = [F.col("asof_key").isNotNull().alias(matched)] if matched else []
        return found.select(*kept, *[F.col(f"asof_values.`{c}`") for c in values], *flag)

    own = rows.select(F.col(row_key).alias("asof_key"), F.col(row_time).alias("asof_time"), F.struct(*rows.columns).alias("asof_row"))
    # The latest change is the largest so far. A row and the changes of its own time are peers, so it sees them.
    latest = [WindowSpec("max", "asof_found", "asof_change")]
    found = sliced_window(stored_rows(own.unionByName(known, allowMissingColumns=True)), ["asof_key"], "asof_time", latest, slices)
    kept = [F.col(f"asof_row.`{c}`") for c in rows.columns if c not in values]
    taken = [F.col(f"asof_found.asof_values.`{c}`") for c in values]
    flag = [F.col("asof_found").isNotNull().alias(matched)] if matched else []
    return found.filter(F.col("asof_row").isNotNull()).select(*kept, *taken, *flag)
