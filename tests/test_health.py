"""Daily health: one day worked out apart from the job, and the rules for status and trend."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from basketrank.operators import health
from basketrank.plans import evaluation

DAY = dt.date(2025, 5, 20)


def by_hand(root):
    """The measures of ``DAY`` in plain pandas."""
    def read(name):
        df = pd.read_parquet(f"{root}/{name}.parquet")
        return df.drop_duplicates() if name not in ("checkouts",) else df
    rail = read("rail_impressions")
    rail = rail[pd.to_datetime(rail.order_date).dt.date == DAY]
    ndcg, hits, top = [], [], set()
    for _, g in rail.sort_values(["position", "item_id", "interaction_id"]).groupby("order_id"):
        if len(g) < 2:
            continue
        top |= set(g.item_id[:5])
        hits.append(g.add_to_cart[:5].any())
        if len(g) >= 5:
            gain = g.groupby("position").add_to_cart.transform("mean").to_numpy(float)[:5]
            best = np.sort(g.add_to_cart.to_numpy(float))[::-1][:5]
            weight = 1 / np.log2(np.arange(2, 7))
            ndcg.append(gain @ weight / (best @ weight) if best.any() else 0)
    orders = read("food_orders")
    orders["day"] = pd.to_datetime(orders.order_date).dt.date
    today, before = orders[orders.day == DAY], orders[orders.day <= dt.date(2025, 4, 30)]
    psi = []
    for c in ("total_amount", "item_count", "order_hour"):
        e, a = (x[c][x[c] != -1].dropna().to_numpy(float) for x in (before, today))
        edges = np.linspace(min(e.min(), a.min()), max(e.max(), a.max()), 11)
        pe, pa = (np.histogram(x, edges)[0] / len(x) + 1e-8 for x in (e, a))
        psi.append(((pa - pe) * np.log(pa / pe)).sum())
    spans = pd.read_parquet(f"{root}/request_spans.parquet")
    first = spans.groupby("request_id").ts.min().dt.date
    ms = spans[spans.latency_ms >= 0].groupby(["system", "request_id"]).latency_ms.sum()
    fine = spans.groupby(["system", "request_id"]).status.agg(lambda s: (s == "ok").all())
    ms = ms[fine.reindex(ms.index)]
    ms = ms[first.reindex(ms.index.get_level_values("request_id")).to_numpy() == DAY]
    scores = read("request_scores")
    scores = scores[(scores.system == "champion") & scores.score.between(0, 1)]
    day = first.reindex(scores.request_id).to_numpy()
    p, q = (np.bincount(np.minimum(np.floor(np.round(scores.score[m] * 50, 9)), 49).astype(int), minlength=50) + 1e-8
            for m in (day == DAY, day <= dt.date(2025, 4, 30)))
    p, q = p / p.sum(), q / q.sum()
    return {"ndcg5": round(np.mean(ndcg), 4), "hit_rate5": round(np.mean(hits), 4), "max_psi": max(psi), "kl": (p * np.log(p / q)).sum(),
            "aov": today.total_amount.mean(), "accept_rate": rail.add_to_cart.mean(), "p95": np.percentile(ms, 95),
            "p99": np.percentile(ms, 99), "coverage": len(top) / len(read("menu_items"))}


def test_one_day_by_hand(spark, root):
    rows = evaluation.health_status(spark, root).collect()
    assert len(rows) == 61 * 9
    got = {r["metric"]: r["value"] for r in rows if r["date"] == DAY}
    assert got == pytest.approx(by_hand(root), abs=1.1e-4, rel=1e-6)


def test_status_and_trend(spark):
    names = [m for _, m, _, _ in health.LIMITS]
    good = dict(ndcg5=0.35, hit_rate5=0.36, max_psi=0.09, kl=0.0, aov=400.0, accept_rate=0.15, p95=199.0, p99=299.0, coverage=0.5)
    days = [good, good | {"ndcg5": 0.1, "max_psi": 0.1, "kl": 0.3, "p95": None, "coverage": None, "aov": 100.0}]
    values = spark.createDataFrame([(dt.date(2025, 5, i + 1), *[d[m] for m in names]) for i, d in enumerate(days)],
                                   "date date, " + ", ".join(f"{m} double" for m in names))
    rows = {(r["date"].day, r["metric"]): r for r in health.health_status(values).collect()}
    assert {r["status"] for (day, _), r in rows.items() if day == 1} == {"OK"}
    assert {m: rows[2, m]["status"] for m in names} == {
        "ndcg5": "ALERT", "hit_rate5": "ALERT", "max_psi": "WARNING", "kl": "ALERT", "aov": "ALERT", "accept_rate": "ALERT",
        "p95": "OK", "p99": "OK", "coverage": "NO_DATA"}
    assert rows[2, "aov"]["trend"] == 250 and rows[2, "p95"]["trend"] == 199


def test_score_drift_of_one_day(spark):
    """Made-up scores: all in one bin on the day, evenly in that bin and another before it."""
    spans = spark.createDataFrame([("a", "2025-04-01 10:00:00"), ("b", "2025-04-02 10:00:00"), ("c", "2025-05-20 10:00:00")],
                                  "request_id string, ts string").selectExpr("request_id", "cast(ts as timestamp) as ts")
    scores = spark.createDataFrame([("a", "i", "champion", 0.11), ("b", "i", "champion", 0.51), ("c", "i", "champion", 0.11)],
                                   "request_id string, item_id string, system string, score double")
    (row,) = health.daily_score_kl(scores, spans).collect()
    assert row["date"] == DAY and row["kl"] == pytest.approx(np.log(2), abs=1e-5)
