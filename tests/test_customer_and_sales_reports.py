"""Value scores, revisions, subtotals and recommendations: against SQL, and on rows built for their edges."""

from __future__ import annotations

import datetime as dt

import pytest
from evenkeel.plans import revisions, sales_report, value_scores
from evenkeel.sources.landing import ORDER_ROWS


def order_lines(spark, lines):
    """Order lines from (order_id, customer_id, product, amount, order_date, batch_id, hour of delivery)."""
    rows = [(o, "k", c, p, a, d, b, dt.datetime(2024, 2, 1, h)) for o, c, p, a, d, b, h in lines]
    return spark.createDataFrame(rows, ORDER_ROWS)


def test_scores_of_few_and_of_equal_customers(spark):
    one = order_lines(spark, [(1, "a", "p", None, "2024-01-01", 1, 0)])
    assert tuple(value_scores.customer_value_scores(one).first()) == ("a", dt.date(2024, 1, 1), 1, 0.0, 1, 1, 1)
    six = order_lines(spark, [(n, f"c{n}", "p", float(max(n, 2)), "2024-01-01", 1, 0) for n in range(6)])
    found = {r.customer_id: (r.recency_score, r.amount_score) for r in value_scores.customer_value_scores(six).collect()}
    assert found == {"c0": (1, 1), "c1": (1, 1), "c2": (1, 1), "c3": (1, 3), "c4": (1, 4), "c5": (1, 5)}
    assert value_scores.customer_value_scores(one.limit(0)).collect() == []


def test_a_redelivery_may_empty_a_day(spark):
    day, other = "2024-01-01", "2024-01-02"
    rows = order_lines(spark, [(1, "a", "p", 5.0, day, 1, 1), (1, "a", "p", 5.0, day, 1, 1), (2, "a", "p", 1.5, other, 1, 4), (3, "a", "p", None, other, 2, 5)])
    found = revisions.order_total_revisions(rows).orderBy("order_day", "known_at").collect()
    assert [(r.order_day.day, r.known_at.hour, *r[2:]) for r in found] == [
        (1, 1, 2, 10.0, 10.0, False),
        (1, 4, 0, None, -10.0, True),
        (2, 4, 1, 1.5, 1.5, False),
        (2, 5, 2, 1.5, 0.0, True),
    ]


def test_subtotals_repeat_no_lines(spark, small_dir):
    """Only the sums per combination are expanded to subtotals, not the ids to be counted."""
    plan = sales_report.run_sales_report_with_subtotals(spark, small_dir)._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("- Expand") == 1
