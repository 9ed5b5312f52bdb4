"""Pieces shared by the retail jobs: current lines, the order roll-up, the run stamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.dates import iso_day
from evenkeel.functions.money import money
from evenkeel.operators.aggregate import Agg, plain_aggregate, two_phase_aggregate
from evenkeel.operators.profile import detect_hot_keys
from evenkeel.operators.salting import salt_hot_keys

# Processing stamp used by the jobs' default entry points, so reruns are comparable.
# Production callers pass the real run time.
RUN_STAMP = datetime(2024, 7, 1, 0, 0, 0, tzinfo=timezone.utc)
RUN_STAMP_SQL = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"

ROLLUP_KEYS = ["partition_key", "customer_id", "product"]

# DuckDB form of iso_day(): a real yyyy-MM-dd day, else NULL.
ISO_DAY_SQL = (
    "CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
)

# DuckDB form of current_lines(): the latest delivery of every batch.
CURRENT_LINES_SQL = """
current_lines AS (
    SELECT o.* FROM order_rows o
    JOIN (SELECT batch_id, max(ingested_at) AS latest FROM order_rows GROUP BY batch_id) b
      ON o.batch_id = b.batch_id AND o.ingested_at = b.latest
)"""


def current_lines(order_rows: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Lines of the latest delivery of each batch; earlier deliveries are superseded.

    ``wanted`` holds those of ``order_rows`` to choose from, if not all are of interest.

    The latest delivery per batch is a small aggregate (one row per batch). The
    left-semi join lets adaptive execution broadcast it when it is small and fall
    back to a shuffle join when it is not.
    """
    latest = order_rows.groupBy("batch_id").agg(F.max("ingested_at").alias("ingested_at"))
    return (order_rows if wanted is None else wanted).join(latest, ["batch_id", "ingested_at"], "left_semi")


def _rollup_aggs() -> list[Agg]:
    return [
        Agg("sum", "__amount", "total_amount"),
        Agg("rows", None, "order_count"),
        Agg("min", "__day", "order_date"),
    ]


def _rollup_input(order_rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return order_rows.select(
        *ROLLUP_KEYS,
        *extra,
        money("amount").alias("__amount"),
        iso_day("order_date").alias("__day"),
    )


def _rollup_output(summed: DataFrame, stamp: datetime | None) -> DataFrame:
    total = F.col("total_amount").cast("double")
    ts = F.lit(stamp).cast("timestamp") if stamp else F.current_timestamp()
    return summed.select(
        *ROLLUP_KEYS,
        total.alias("total_amount"),
        F.col("order_count").cast("bigint").alias("order_count"),
        "order_date",
        ts.alias("processed_timestamp"),
        (total / F.col("order_count")).alias("avg_amount"),
    )


def order_rollup(
    order_rows: DataFrame, stamp: datetime | None = RUN_STAMP, placed_by: Sequence[str] = ()
) -> DataFrame:
    """Per (partition_key, customer_id, product): exact amount total, row count,
    earliest valid order day, the processing stamp and the average per row.

    ``placed_by`` names columns that follow from the keys and by which the lines were already placed.
    """
    summed = plain_aggregate(_rollup_input(order_rows, placed_by), [*ROLLUP_KEYS, *placed_by], _rollup_aggs())
    return _rollup_output(summed, stamp)


def salted_order_rollup(
    order_rows: DataFrame,
    stamp: datetime | None = RUN_STAMP,
    hot_keys: Sequence | None = None,
    salts: int = 10,
    min_share: float = 0.01,
) -> DataFrame:
    """The order roll-up with hot partition keys spread over ``salts`` salts.

    Hot keys are passed in or detected (keys with at least ``min_share`` of the
    rows). Partials are merged exactly, so the result equals :func:`order_rollup`.
    """
    hot = list(hot_keys) if hot_keys is not None else detect_hot_keys(
        order_rows, "partition_key", min_share
    )
    # Row-varying columns the roll-up reads anyway, plus the order id.
    source = ["order_id", "partition_key", "customer_id", "product", "amount", "order_date"]
    salted = salt_hot_keys(
        _rollup_input(order_rows, extra=[c for c in source if c not in ROLLUP_KEYS]),
        "partition_key",
        hot,
        salts,
        source=source,
    )
    summed = two_phase_aggregate(salted, ROLLUP_KEYS, _rollup_aggs(), "salt")
    return _rollup_output(summed, stamp)


def rollup_sql(source: str = "order_rows") -> str:
    """DuckDB SQL of the order roll-up over ``source``."""
    day = ISO_DAY_SQL.format(col="order_date")
    return f"""
SELECT partition_key, customer_id, product,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       COUNT(*) AS order_count,
       MIN({day}) AS order_date,
       {RUN_STAMP_SQL} AS processed_timestamp,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(*) AS avg_amount
FROM {source}
GROUP BY partition_key, customer_id, product"""
