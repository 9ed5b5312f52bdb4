"""The demand forecast against last week's figures, and matches of returns that don't depend on how files land."""

from __future__ import annotations

import datetime as dt

from evenkeel.plans import demand
from evenkeel.plans.common import current_lines
from evenkeel.sources.landing import ORDER_ROWS, read_landing, read_order_rows
from evenkeel.streaming.return_matching import matched_columns, returned_lines
from tests.oracle import rows_of_spark

WEEK = dt.timedelta(7)


def test_forecast_beats_repeating_the_last_week(spark, mid_dir):
    found = demand.run_product_demand_forecast(spark, mid_dir)
    rows = found.collect()
    first = min(r.order_day for r in rows)
    assert {(r.order_day - first).days for r in rows} == set(range(14)) and len({r.product for r in rows}) * 14 == len(rows)
    assert all(r.expected_lines >= 0 for r in rows)
    lines = demand.current_lines(read_order_rows(spark, mid_dir)).groupBy("product", "order_date").count()
    counts = {(r.product, r.order_date): r["count"] for r in lines.collect()}
    ours = naive = 0
    for r in rows:
        assert r.actual_lines == counts.get((r.product, str(r.order_day)), 0)
        before = r.order_day - WEEK
        before = before if before < first else before - WEEK
        ours += (r.expected_lines - r.actual_lines) ** 2
        naive += (counts.get((r.product, str(before)), 0) - r.actual_lines) ** 2
    assert ours < 0.8 * naive


def test_later_lines_do_not_change_the_forecast(spark, odd_dir):
    rows = read_order_rows(spark, odd_dir)
    cutoff = dt.date(2024, 5, 1)
    full = demand.demand_forecast(rows, 3, cutoff)
    cut = demand.demand_forecast(rows.filter("order_date <= '2024-05-01'"), 3, cutoff)
    assert full.filter("actual_lines IS NULL").isEmpty() and cut.filter("actual_lines IS NOT NULL").isEmpty()
    assert rows_of_spark(full.drop("actual_lines")) == rows_of_spark(cut.drop("actual_lines"))


def test_forecast_without_history(spark):
    day = [(1, "k", "c", "p", 1.0, "2024-01-01", 1, dt.datetime(2024, 1, 2))]
    rows = spark.createDataFrame(day, ORDER_ROWS)
    assert demand.demand_forecast(rows).collect() == [] == demand.demand_forecast(rows.limit(0)).collect()
    found = demand.demand_forecast(rows, 2, dt.date(2024, 1, 1)).collect()
    assert [(r.product, r.actual_lines) for r in found] == [("p", None)] * 2
    assert all(0.5 < r.expected_lines < 1.5 for r in found)


def test_only_lines_of_returned_orders_move(spark, odd_dir):
    """Orders that nobody returned are left out where they are read."""
    orders, returns = read_order_rows(spark, odd_dir), read_landing(spark, odd_dir, "return_lines")
    lines = matched_columns(orders)
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
    kept = returned_lines(returns, lines)
    asked = {r[0] for r in returns.select("sales_order_id").collect()}
    current = current_lines(orders).select("order_id").collect()
    assert sorted(r.order_id for r in kept.collect()) == sorted(r.order_id for r in current if r.order_id in asked)
    assert 0 < kept.count() < len(current)
