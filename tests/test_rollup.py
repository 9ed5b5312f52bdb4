from __future__ import annotations

from evenkeel.plans.common import order_rollup, salted_order_rollup
from evenkeel.sources.landing import read_order_rows


def test_salt_count_and_hot_keys_never_change_values(spark, odd_dir):
    rows = read_order_rows(spark, odd_dir)
    plain = order_rollup(rows)
    for hot, salts in [([None, "pk_00001"], 3), (["pk_00001", "pk_00272", "nope"], 17), ([], 1)]:
        salted = salted_order_rollup(rows, hot_keys=hot, salts=salts)
        assert salted.exceptAll(plain).isEmpty()
        assert plain.exceptAll(salted).isEmpty()
