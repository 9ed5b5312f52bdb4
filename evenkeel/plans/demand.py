"""Order lines per product and day, forecast for the coming days."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.dates import iso_day
from evenkeel.plans.common import current_lines
from evenkeel.session import shared_work_dir
from evenkeel.sources.landing import read_order_rows

FORECAST = "product string, order_day date, expected_lines double, actual_lines bigint"


def forecast_totals(totals: dict[dt.date, int], cutoff: dt.date, horizon: int) -> dict[dt.date, float]:
    """Lines of all products on each of the ``horizon`` days after ``cutoff``, from the totals of recent days.

    A level per weekday and one common trend, by least squares. The small penalty keeps both near the
    mean while there are only a few days to learn from.
    """

    def features(day: dt.date) -> np.ndarray:
        return np.array([(day - cutoff).days / 28, *(day.weekday() == w for w in range(7))], float)

    mean = float(np.mean(list(totals.values())))
    known = np.array([features(d) for d in totals])
    change = np.array(list(totals.values())) - mean
    fit = np.linalg.solve(known.T @ known + 0.5 * np.eye(8), known.T @ change)
    days = [cutoff + dt.timedelta(n) for n in range(1, horizon + 1)]
    return {d: max(0.0, mean + float(features(d) @ fit)) for d in days}


def demand_forecast(
    order_rows: DataFrame, horizon: int = 14, cutoff: dt.date | None = None, half_life: float = 28.0, trend_days: int = 56
) -> DataFrame:
    """Expected and actual lines of every product known by ``cutoff``, for each of the ``horizon`` days after it.

    The lines of all products together follow weekdays and a trend, learnt from the last ``trend_days`` days. A
    product gets its share of them; a day counts half as much for it as one ``half_life`` days later. By default
    the forecast starts ``horizon`` days before the latest order day, so that it can be compared with what came.
    """
    spark = order_rows.sparkSession
    shared_work_dir(spark)
    lines = current_lines(order_rows).select("product", iso_day("order_date").alias("order_day")).dropna()
    daily = lines.groupBy("product", "order_day").agg(F.count("*").alias("lines")).checkpoint()
    latest = daily.agg(F.max("order_day")).first()[0]
    if latest is None:
        return spark.createDataFrame([], FORECAST)
    cutoff = cutoff or latest - dt.timedelta(horizon)
    known = daily.filter(F.col("order_day") <= F.lit(cutoff))
    last = known.agg(F.max("order_day")).first()[0]
    if last is None:
        return spark.createDataFrame([], FORECAST)

    recent = known.filter(F.col("order_day") > F.lit(last - dt.timedelta(trend_days)))
    totals = dict(recent.groupBy("order_day").agg(F.sum("lines")).collect())
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(last), "order_day") / half_life)
    shares = known.groupBy("product").agg(F.sum(F.col("lines") * weight).alias("weight"))
    whole = shares.agg(F.sum("weight")).first()[0]
    days = F.explode(F.create_map(*[F.lit(x) for item in forecast_totals(totals, cutoff, horizon).items() for x in item]))
    expected = shares.select("product", "weight", days.alias("order_day", "total"))
    actual = F.when(F.col("order_day") <= F.lit(latest), F.coalesce("lines", F.lit(0)))
    return expected.join(daily, ["product", "order_day"], "left").select(
        "product", "order_day", (F.col("weight") / whole * F.col("total")).alias("expected_lines"), actual.alias("actual_lines")
    )


def run_product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_forecast(read_order_rows(spark, tables_dir))
