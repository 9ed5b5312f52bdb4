"""Loads that write tables: what they keep, what they set aside, what stays readable."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from evenkeel.functions.dates import iso_day
from evenkeel.plans.intake import validate_orders
from evenkeel.plans.products import product_dimension, write_snapshot
from evenkeel.sources.landing import read_landing, read_order_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_intake_splits_every_row(spark, odd_dir):
    rows = read_order_rows(spark, odd_dir)
    target, quarantine = validate_orders(rows, _scratch())
    assert target.count() + quarantine.count() == rows.count()
    assert quarantine.select("reason").distinct().collect() == [("bad_order_date",)] or quarantine.isEmpty()
    bad = rows.filter(F.col("order_date").isNotNull() & iso_day("order_date").isNull())
    assert bad.exceptAll(quarantine.drop("reason")).isEmpty()
    assert quarantine.drop("reason").exceptAll(bad).isEmpty()
    assert target.filter(F.col("processed_timestamp").isNull()).isEmpty()


def test_new_snapshot_leaves_the_previous_one(spark, odd_dir):
    increments = read_landing(spark, odd_dir, "product_increments")
    base = _scratch()
    first = write_snapshot(product_dimension(increments), f"{base}/s1")
    before = first.count()
    second = write_snapshot(product_dimension(increments.filter(F.col("line_no") > 1)), f"{base}/s2")
    assert spark.read.parquet(f"{base}/s1").count() == before
    assert second.count() <= before
    reordered = write_snapshot(product_dimension(increments.orderBy(F.desc("extract_file"))), f"{base}/s3")
    assert reordered.exceptAll(first).isEmpty() and first.exceptAll(reordered).isEmpty()
