"""Hand-worked cases for the semantics most easily got wrong: each builds a few
rows whose answer is known by hand and checks the operator against it."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from basketrank.functions.stats import normal_two_sided, t_two_sided
from basketrank.operators import baskets as ba
from basketrank.operators import experiments as ab
from basketrank.operators import metrics as ev
from basketrank.operators import monitoring as mo
from basketrank.operators import scoring as sc
from basketrank.operators import slates as sl

D = dt.date(2025, 3, 1)


def lines_of(spark, baskets: list[str]):
    """Order lines and orders for baskets written as item letters, one order each."""
    lines, orders = [], []
    for i, b in enumerate(baskets):
        oid = f"O{i}"
        orders.append((oid, "U1", "R1", D))
        for p, item in enumerate(b):
            lines.append((oid, item, None, "main", 10.0, 1, p > 0, p + 1))
    ls = spark.createDataFrame(lines, "order_id string, item_id string, item_name string, category string, "
                                      "price double, quantity int, is_addon boolean, position_in_cart int")
    os_ = spark.createDataFrame(orders, "order_id string, user_id string, restaurant_id string, order_date date")
    return ls, os_


def test_pmi_example(spark):
    ls, os_ = lines_of(spark, ["AB", "AB", "AB", "AC", "C", "C"])
    rows = {(r.item_a, r.item_b): r.pmi for r in ba.pmi(ls, os_).collect()}
    assert rows.keys() == {("A", "B"), ("B", "A")}
    assert rows[("A", "B")] == pytest.approx(0.584963, abs=1e-6)
    assert rows[("A", "B")] == rows[("B", "A")]


def test_positive_pmi_counts_pairs_in_small_baskets_only(spark):
    # The nine-item basket adds to item counts and N but never to pair counts.
    ls, _ = lines_of(spark, ["AB", "AB", "AB", "ABCDEFGHI", "C", "D"])
    rows = {(r.item_a, r.item_b): (r.n_ab, r.pmi) for r in ba.positive_pmi(ls).collect()}
    assert rows[("A", "B")][0] == 3
    assert rows[("A", "B")][1] == pytest.approx(round(math.log(3 * 6 / (4 * 4)), 4))


def scored(spark, labels, scores, order="O1"):
    rows = [(order, f"I{i}", f"X{i}", lab, float(s)) for i, (lab, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "order_id string, item_id string, interaction_id string, label int, "
                                       "score double")


def test_ndcg_examples(spark):
    r = {x.k: x.ndcg for x in ev.ndcg(scored(spark, [0, 1, 0, 1, 0], [5, 4, 3, 2, 1])).collect()}
    assert r[5] == pytest.approx(0.6509, abs=1e-4)
    tied = {x.k: x.ndcg for x in ev.ndcg(scored(spark, [0, 0, 1, 0, 0], [1, 1, 1, 1, 1])).collect()}
    assert tied[5] == pytest.approx(0.5897, abs=1e-4)


def test_topk_example(spark):
    r = {x.k: x for x in ev.topk_metrics(scored(spark, [0, 1, 0, 1, 0], [5, 4, 3, 2, 1])).collect()}
    assert r[5].precision == pytest.approx(0.4)
    assert r[5].mrr == pytest.approx(0.5)
    assert r[5].recall == pytest.approx(1.0)


def test_group_auc_ties_count_half(spark):
    r = ev.group_auc(scored(spark, [0, 0, 1, 0, 0], [1, 1, 1, 1, 1])).first()
    assert (r.n_groups, r.auc) == (1, 0.5)
    r2 = ev.group_auc(scored(spark, [1, 0, 0], [3, 2, 1])).first()
    assert r2.auc == 1.0


def test_psi_example(spark):
    e = spark.createDataFrame([(float(v),) for v in [0] * 50 + [1] * 50], "x double")
    a = spark.createDataFrame([(float(v),) for v in [0] * 25 + [1] * 75], "x double")
    r = mo.psi(e, a, ["x"]).first()
    assert r.psi == pytest.approx(0.274653, abs=1e-6)
    assert r.status == "significant"


def test_psi_constant_column_is_zero(spark):
    e = spark.createDataFrame([(3.0,)] * 10, "x double")
    assert mo.psi(e, e, ["x"]).first().psi == 0.0


def test_ips_weights_example(spark):
    rows = [("a", 1, True), ("b", 1, False), ("c", 2, True), ("d", 2, False), ("e", 2, False), ("f", 2, False)]
    rail = spark.createDataFrame([(i, p, y, D) for i, p, y in rows],
                                 "interaction_id string, position int, add_to_cart boolean, order_date date")
    w = {r.interaction_id: r.weight for r in sc.ips_weights(rail).collect()}
    assert w["a"] == pytest.approx(2.0)
    assert w["c"] == pytest.approx(3.9)
    assert w["b"] == 1.0


def test_sample_size_examples(spark):
    orders = spark.createDataFrame(
        [(f"O{i}", v, 2, D) for i, v in enumerate([0.0, 180.0 * math.sqrt(2.0)])],
        "order_id string, total_amount double, item_count int, order_date date")
    rail = spark.createDataFrame([(True, i < 7) for i in range(100)], "impression boolean, add_to_cart boolean")
    r = {x.metric: x for x in ab.sample_sizes(orders, rail).collect()}
    assert r["aov"].n_per_arm == 2261
    assert r["acceptance"].n_per_arm == 2888


def test_heuristic_score_example(spark):
    cands = spark.createDataFrame([("O1", "A", "side", True)],
                                  "order_id string, item_id string, category string, is_bestseller boolean")
    req = spark.createDataFrame([("O1", ["X"])], "order_id string, cart array<string>")
    ppmi = spark.createDataFrame([("A", "X", 3, 3.0)], "item_a string, item_b string, n_ab bigint, pmi double")
    pop = spark.createDataFrame([("A", 0.4)], "item_id string, popularity double")
    comp = spark.createDataFrame([("O1", ["side"])], "order_id string, missing array<string>")
    r = sl.heuristic_slate(cands, req, ppmi, pop, comp).first()
    assert r.score == pytest.approx(0.96)


def test_p_values_against_known_values():
    # Two-sided Student t: t = 2.228 at 10 degrees of freedom is the 5% critical value.
    assert t_two_sided(2.228138852, 10) == pytest.approx(0.05, abs=1e-6)
    assert t_two_sided(0.0, 5) == pytest.approx(1.0)
    assert normal_two_sided(1.959963985) == pytest.approx(0.05, abs=1e-8)


def test_ab_lift_t_statistic(spark):
    rows = [(f"S{i}", "U", "control" if i < 4 else "treatment", "full", float(v), 1, 2, False, 10.0, False, False)
            for i, v in enumerate([1, 2, 3, 4, 3, 4, 5, 6])]
    o = spark.createDataFrame(rows, "outcome_id string, user_id string, arm string, stage string, aov double, "
                                    "accepted int, items int, abandoned boolean, completion_time double, "
                                    "dismissed boolean, crashed boolean")
    r = {x.metric: x for x in ab.ab_lift(o).collect()}["aov"]
    # Means 2.5 and 4.5, both sample variances 5/3: t = 2 / sqrt(5/3 * 0.5) = 2.1909.
    assert r.t_stat == pytest.approx(2.0 / math.sqrt(5.0 / 3.0 * 0.5))
    assert r.lift == pytest.approx(0.8)
    assert r.p_value == pytest.approx(t_two_sided(r.t_stat, 6))


def test_canary_stage_needs_all_earlier_stages(spark):
    def rows(stage, crash_t):
        out = []
        for i in range(100):
            out.append((f"{stage}c{i}", "U", "control", stage, 1.0, 1, 1, False, 1.0, False, False))
            out.append((f"{stage}t{i}", "U", "treatment", stage, 1.0, 1, 1, False, 1.0, False, i < crash_t))
        return out
    data = rows("canary_5", 0) + rows("canary_20", 5) + rows("canary_50", 0)
    o = spark.createDataFrame(data, "outcome_id string, user_id string, arm string, stage string, aov double, "
                                    "accepted int, items int, abandoned boolean, completion_time double, "
                                    "dismissed boolean, crashed boolean")
    r = {x.stage: x.passed for x in ab.canary_gate(o).collect()}
    assert r == {"canary_5": True, "canary_20": False, "canary_50": False}
