"""Gates on model versions and scoring with a saved ranker, worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from basketrank.operators import release, saved_ranker
from basketrank.session import work_path

SCORES = "request_id string, system string, model_version string, item_id string, score double, accepted boolean"
SPANS = "request_id string, ts timestamp, system string, stage string, latency_ms double, status string"


def made_up_requests(spark, challenger_ms=50.0):
    """One request of five items: the champion ranks the accepted one last, the challenger first."""
    rows = [("q1", system, version, f"i{i}", (i if system == "champion" else -i) / 10 + 0.5, i == 0)
            for system, version in (("champion", "m1"), ("challenger", "m2")) for i in range(5)]
    at = dt.datetime(2025, 6, 1)
    spans = [("q1", at, "champion", "retrieval", 50.0, "ok"), ("q1", at, "challenger", "retrieval", challenger_ms, "ok")]
    return spark.createDataFrame(rows + rows[:1], SCORES), spark.createDataFrame(spans, SPANS)


@pytest.mark.parametrize("challenger_ms,promote", [(50.0, True), (60.0, False)])
def test_promotion_needs_quality_and_speed(spark, challenger_ms, promote):
    scores, spans = made_up_requests(spark, challenger_ms)
    menu = spark.range(10)
    rows = {r.metric: r for r in release.promotion_gate(scores, spans, menu).collect()}
    assert (rows["ndcg5"].champion, rows["ndcg5"].challenger) == (0.3869, 1.0)  # 1 / log2(6)
    assert (rows["mrr"].champion, rows["mrr"].challenger) == (0.2, 1.0)
    assert rows["coverage"].champion == 0.5
    assert {r.promote for r in rows.values()} == {promote}


def test_a_shadow_without_scores_is_not_measured(spark):
    scores, spans = made_up_requests(spark)
    rows = {r.metric: r for r in release.shadow_gate(spans, scores.filter("system = 'champion'")).collect()}
    assert (rows["score_kl"].value, rows["score_kl"].result) == (None, "not measured")
    assert rows["latency_p95"].result == "pass" and not rows["latency_p95"].passed


def test_saved_ranker_scores_without_training(spark):
    path = work_path(spark, "test_ranker")
    saved_ranker.save_ranker(spark, path, ["position", "price", "absent"], [5.0, 150.0, 0.0], [3.0, 90.0, 1.0],
                             [-0.6, -0.2, 9.0], -2.0)
    rows = spark.createDataFrame([(5, 150.0), (2, None), (5, float("nan"))], "position int, price double")
    got = [r.score for r in saved_ranker.score_rows(rows, path).collect()]
    # The intercept alone; one deviation above in rank and the price as 0; an unusable price left out.
    assert got == pytest.approx([0.119203, 0.256037, 0.119203], abs=1e-5)
