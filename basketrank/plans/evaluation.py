"""Offline evaluation, monitoring and reporting jobs over the test month."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import as_int, distinct_rows, in_period, lit_date
from basketrank.functions.ordering import exact_percentiles
from basketrank.operators import baskets as ba
from basketrank.operators import evaluation as evl
from basketrank.operators import health
from basketrank.operators import monitoring as mo
from basketrank.operators import quality as dq
from basketrank.operators import release
from basketrank.operators.reports import merge_reports as merge, write_report
from basketrank.operators import scoring as sc
from basketrank.operators import users as us
from basketrank.plans.ranking import test_candidates
from basketrank.session import stored, work_path
from basketrank.sources.tables import Tables

BASELINE = "random"


def scored_baselines(t: Tables) -> DataFrame:
    """Test candidates scored by the random, popularity, co-occurrence and PMI baselines, stacked.

    Candidates, pair counts and scores are each computed once, however often they are read.
    """
    c = stored(test_candidates(t).drop("score"), "test_candidates")
    baskets = ba.dated_baskets(t.order_lines, t.food_orders)
    pairs = stored(ba.pair_counts(baskets), "train_pairs")
    return stored(evl.stack_systems({
        "random": sc.score_random(c),
        "popularity": sc.score_popularity(c, t.order_lines, t.food_orders),
        "cooccurrence": sc.score_cooccurrence(c, pairs.withColumnRenamed("n_ab", "n_orders")),
        "pmi": sc.score_pmi(c, ba.pmi_of_counts(pairs, baskets)),
    }), "scored_baselines")


def baseline_metrics(t: Tables) -> DataFrame:
    return evl.system_metrics(scored_baselines(t), t.menu_items)


def baseline_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """AUC, NDCG, precision, hit rate, recall, MRR and coverage of each baseline on the test month."""
    m = baseline_metrics(Tables(spark, root))
    return m.select("system", "n_groups", "auc", "ndcg_5", "ndcg_10", "precision_5", "precision_10",
                    "hit_rate_5", "hit_rate_10", "recall_5", "recall_10", "mrr", "n_top_items", "coverage")


def compare_systems(spark: SparkSession, root: str) -> DataFrame:
    """Every metric of every baseline with its difference from the random baseline."""
    return evl.compare_systems(baseline_metrics(Tables(spark, root)), BASELINE)


def segment_dimensions(t: Tables, scored: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Attach the six segment labels to scored test rows."""
    rows = distinct_rows(t.rail_impressions, ["user_id", "restaurant_id", "cart_size", "mealtime", "city"]).drop(
        "order_id")
    hist = us.user_order_stats(t.food_orders).select("user_id", "n_orders")
    rest = t.restaurants.select("restaurant_id", "price_tier", "cuisine_type")
    base = scored.select("order_id", "item_id", "interaction_id", "label", "score")
    j = (base.join(rows, "interaction_id").join(hist, "user_id", "left").join(rest, "restaurant_id", "left")
         .withColumns({"_history": evl.history_bucket(F.col("n_orders")),
                       "_cart": evl.cart_size_bucket(F.col("cart_size"))}))
    dims = {"order_history": "_history", "cart_size": "_cart", "meal_period": "mealtime", "city": "city",
            "price_tier": "price_tier", "cuisine": "cuisine_type"}
    return j, dims


def pmi_scored(t: Tables) -> DataFrame:
    c = test_candidates(t).drop("score")
    return sc.score_pmi(c, ba.pmi(t.order_lines, t.food_orders))


def segments(t: Tables, scored: DataFrame | None = None) -> DataFrame:
    """Metrics per segment of the rows in ``scored``, else of the PMI scorer's."""
    j, dims = segment_dimensions(t, pmi_scored(t) if scored is None else scored)
    return evl.segment_metrics(stored(j, "segment_rows"), dims)


def segment_metrics(spark: SparkSession, root: str) -> DataFrame:
    """All metrics of the PMI scorer by order history, cart size, meal, city, tier and cuisine."""
    return segments(Tables(spark, root))


def worst_segments(spark: SparkSession, root: str) -> DataFrame:
    """The ten segments where the PMI scorer has the lowest NDCG@5."""
    return evl.worst_segments(segments(Tables(spark, root)))


def pareto_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Quality (NDCG@5) against the measured p95 latency of each model version."""
    t = Tables(spark, root)
    return release.pareto_frontier(t.request_scores, t.request_spans)


def promotion_gate(spark: SparkSession, root: str) -> DataFrame:
    """Should a challenger version replace the champion version that scored the same requests?"""
    t = Tables(spark, root)
    return release.promotion_gate(t.request_scores, t.request_spans, t.menu_items)


def offline_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """One long report: metrics per system, differences from the baseline, metrics
    per segment, the worst segments and the quality-latency frontier."""
    t = Tables(spark, root)
    scored = scored_baselines(t)
    m = stored(evl.system_metrics(scored, t.menu_items), "system_metrics")
    seg = stored(segments(t, scored.filter(F.col("system") == "pmi")), "segment_metrics")
    parts = [
        evl.to_long(m, ["system"], evl.METRICS + ["coverage"]).select(
            F.lit("overall").alias("section"), "system", F.lit("all").alias("dimension"),
            F.lit("all").alias("segment"), "metric", "value"),
        evl.compare_systems(m, BASELINE).select(
            F.lit("vs_baseline").alias("section"), "system", F.lit("all").alias("dimension"),
            F.lit("all").alias("segment"), "metric", F.col("diff").alias("value")),
        evl.to_long(seg, ["dimension", "segment"], evl.METRICS).select(
            F.lit("segment").alias("section"), F.lit("pmi").alias("system"), "dimension", "segment",
            "metric", "value"),
        evl.worst_segments(seg).select(
            F.lit("worst_segment").alias("section"), F.lit("pmi").alias("system"), "dimension", "segment",
            F.lit("ndcg_5").alias("metric"), F.col("ndcg_5").alias("value")),
        release.pareto_frontier(t.request_scores, t.request_spans).select(
            F.lit("frontier").alias("section"), F.col("model_version").alias("system"), F.lit("all").alias("dimension"),
            F.lit("all").alias("segment"), F.lit("on_frontier").alias("metric"),
            F.col("on_frontier").cast("double").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


THRESHOLDS = {"ndcg_5": 0.35, "hit_rate_5": 0.36, "aov": 400.0, "accept_rate": 0.15,
              "p95": 200.0, "p99": 300.0, "coverage": 0.5, "psi": 0.2, "kl": 0.3}


def daily_monitoring(spark: SparkSession, root: str, start: _dt.date = _dt.date(2025, 5, 1),
                     end: _dt.date = C.DATA_END) -> DataFrame:
    """Daily health after training: feature drift (PSI), score drift (KL of the
    day's PMI scores against the validation month), ranking quality, latency,
    order value, add rate and catalogue coverage, each with a seven-day trend,
    and an action of none, warn or retrain."""
    t = Tables(spark, root)
    drift = mo.drift_summary(t.food_orders, start=start, end=end).select("order_date", "max_psi", "n_drift")
    rail = distinct_rows(t.rail_impressions).filter(in_period("order_date", start, end))
    cands = sc.labelled(rail)
    scored = sc.score_pmi(cands, ba.pmi(t.order_lines, t.food_orders)).withColumn(
        "system", F.col("order_date").cast("string"))
    q = evl.system_metrics(scored.select("system", "order_id", "item_id", "interaction_id", "label", "score"),
                           t.menu_items).select(
        F.col("system").cast("date").alias("order_date"), "ndcg_5", "hit_rate_5", "coverage")
    val = scored.filter(in_period("order_date", *C.VALIDATION)).select("score")
    kl = mo._kl_from_bins(mo.binned_counts(val, scored.select("order_date", "score"), ["score"], 50,
                                           key="order_date"), ["order_date"], 50).select("order_date", "kl")
    biz = (distinct_rows(t.food_orders, ["order_date", "total_amount"]).filter(in_period("order_date", start, end))
           .groupBy("order_date").agg(F.avg("total_amount").alias("aov")))
    acc = rail.filter(F.col("impression")).groupBy("order_date").agg(
        F.avg(as_int("add_to_cart")).alias("accept_rate"))
    r = mo.request_latency(t.request_spans).filter(F.col("all_ok") & F.col("sequential_ms").isNotNull())
    lat = exact_percentiles(r.withColumn("order_date", F.to_date("start_ts")), ["order_date"], "sequential_ms",
                            {"p95": 0.95, "p99": 0.99})
    days = drift.join(q, "order_date", "full").join(kl, "order_date", "full").join(biz, "order_date", "full") \
        .join(acc, "order_date", "full").join(lat, "order_date", "full")
    # One row per day remains, so the trend windows run over a small table.
    w = Window.orderBy("order_date").rowsBetween(-6, 0)
    metrics = ["max_psi", "kl", "ndcg_5", "hit_rate_5", "aov", "accept_rate", "p95", "p99", "coverage"]
    days = days.withColumns({f"{m}_7d": F.avg(m).over(w) for m in metrics})
    th = THRESHOLDS
    breaches = [F.col("ndcg_5") < th["ndcg_5"], F.col("hit_rate_5") < th["hit_rate_5"],
                F.col("aov") < th["aov"], F.col("accept_rate") < th["accept_rate"],
                F.col("p95") >= th["p95"], F.col("p99") >= th["p99"], F.col("coverage") < th["coverage"],
                F.col("max_psi") >= 0.1, F.col("kl") >= 0.1]
    n_breach = sum(F.coalesce(b, F.lit(False)).cast("int") for b in breaches)
    action = (F.when((F.col("max_psi") >= th["psi"]) | (F.col("kl") >= th["kl"]), "retrain")
              .when(n_breach > 0, "warn").otherwise("none"))
    return days.select("order_date", *metrics, *[f"{m}_7d" for m in metrics],
                       n_breach.alias("n_breaches"), action.alias("action")).filter(
        F.col("order_date").between(lit_date(start), lit_date(end)))


def health_status(spark: SparkSession, root: str, start: _dt.date = _dt.date(2025, 5, 1), end: _dt.date = C.DATA_END) -> DataFrame:
    """Status of the recommender on each day: quality, feature and score drift, business, latency and coverage."""
    t = Tables(spark, root)
    values = health.daily_values(t.rail_impressions, t.food_orders, t.request_spans, t.request_scores, t.menu_items, start, end)
    return health.health_status(values)


def merge_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write each stage's results as JSON, then merge the reports present into
    one document (one row per stage, its rows as a JSON array)."""
    t = Tables(spark, root)
    base = work_path(spark, "reports")
    stages = {
        "baselines": baseline_metrics(t),
        "engagement": dq.engagement_funnel(t.rail_impressions),
        "propensity": sc.position_propensity(t.rail_impressions),
    }
    paths = [write_report(df, base, name) for name, df in stages.items()]
    return merge(spark, paths + [base + "/missing_stage"])
