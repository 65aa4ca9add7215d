"""Properties that must hold whatever the data: symmetry, shares summing to one,
independence from partitioning and input order, and no look-ahead."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketrank.operators import baskets as ba
from basketrank.operators import experiments as ab
from basketrank.operators import splits as sp
from basketrank.operators import users as us
from basketrank.sources.tables import Tables
from tests.compare import assert_same_rows, rows_of_spark


def test_pmi_is_symmetric(spark, root):
    t = Tables(spark, root)
    p = ba.pmi(t.order_lines, t.food_orders)
    q = p.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "n_ab", "pmi")
    assert_same_rows(rows_of_spark(p), rows_of_spark(q))


def test_cuisine_shares_sum_to_one(spark, root):
    t = Tables(spark, root)
    s = us.user_cuisine_prefs(t.food_orders, t.restaurants).groupBy("user_id").agg(F.sum("share").alias("s"))
    assert s.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_assignment_ignores_partitioning_and_order(spark, root):
    d = Tables(spark, root).diners
    a = ab.assign_arms(d)
    b = ab.assign_arms(d.repartition(7, "city").orderBy(F.rand(3)))
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))
    counts = a.groupBy("stratum").pivot("arm").count().fillna(0)
    assert counts.filter(F.abs(F.col("control") - F.col("treatment")) > 1).count() == 0


def test_group_sample_keeps_whole_groups_and_ignores_partitioning(spark, root):
    rail = Tables(spark, root).rail_impressions
    caps = {"train": 5000, "validation": 2000, "test": 2000}
    a = sp.group_sample(rail, caps)
    b = sp.group_sample(rail.repartition(5), caps)
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))
    per_split = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert all(per_split[k] <= v for k, v in caps.items() if k in per_split)
    all_rows = sp.temporal_split(rail).groupBy("order_id").count()
    kept = a.groupBy("order_id").count()
    assert kept.join(all_rows, ["order_id", "count"], "left_anti").count() == 0


def test_rail_history_never_looks_ahead(spark, root):
    rail = Tables(spark, root).rail_impressions
    cut = dt.date(2025, 4, 1)
    full = us.user_rail_history(rail).filter(F.col("order_date") <= F.lit(cut))
    past = us.user_rail_history(rail.filter(F.col("order_date") <= F.lit(cut)))
    assert_same_rows(rows_of_spark(full), rows_of_spark(past))


@pytest.mark.parametrize("parts", [1, 3])
def test_positive_pmi_ignores_partitioning(spark, root, parts):
    lines = Tables(spark, root).order_lines
    assert_same_rows(rows_of_spark(ba.positive_pmi(lines)), rows_of_spark(ba.positive_pmi(lines.repartition(parts))))
