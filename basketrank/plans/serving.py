"""Serving jobs over tables of live requests: diversity, boosts, reasons, tiers and the full cascade,
plus the end-to-end two-stage training run."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketrank.functions.common import distinct_rows
from basketrank.operators import baskets as ba
from basketrank.operators import coldstart as cs
from basketrank.operators import diversity as dv
from basketrank.operators import features as fe
from basketrank.operators import items as it
from basketrank.operators import matrix as mx
from basketrank.operators import models as ml
from basketrank.operators import retrieval as rt
from basketrank.operators import slates as sl
from basketrank.operators import user_retrieval as ur
from basketrank.operators.evaluation import system_metrics, to_long
from basketrank.plans.features import stats_of
from basketrank.plans.models import SHORTLIST, first_stage, shortlisted, stored_matrix
from basketrank.plans.slates import capped_requests, heuristic_slate_full
from basketrank.session import work_path
from basketrank.sources.tables import Tables


def _logged_slates(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Each checkout's logged slate with its scores, the items' categories and text
    vectors, and the request's fatigue state."""
    req = sl.requests_from_checkouts(t.checkouts)
    shown = req.select("order_id", F.explode("recs_shown").alias("r")).select(
        "order_id", F.col("r")["item_id"].alias("item_id"), F.col("r")["score"].alias("score"))
    menu = t.menu_items.select("item_id", "category")
    vec = it.tfidf_embeddings(t.menu_items).select("item_id", "vec")
    scored = shown.join(menu, "item_id", "left").join(vec, "item_id", "left").withColumn(
        "category", F.coalesce("category", F.lit("unknown")))
    return scored, sl.fatigue_state(req)


def mmr_rerank(spark: SparkSession, root: str) -> DataFrame:
    """Each checkout's logged recommendations re-ranked for diversity with the
    serving rules (similarity trade-off, soft category cap, fatigue, novelty)."""
    scored, state = _logged_slates(Tables(spark, root))
    return dv.mmr_rerank(scored, state)


def replay_slates(spark: SparkSession, root: str) -> DataFrame:
    """Logged rail fires re-ranked in time order per user and day, each slate's
    showings, rejections and items carried into the next request."""
    t = Tables(spark, root)
    r = distinct_rows(t.rail_impressions).filter(F.col("impression"))
    menu = t.menu_items.select("item_id", "category")
    vec = it.tfidf_embeddings(t.menu_items).select("item_id", "vec")
    req = F.concat_ws("#", "order_id", F.col("fire_sequence").cast("string"))
    seq = F.dense_rank().over(Window.partitionBy("user_id", "order_date")
                              .orderBy("order_hour", "order_id", "fire_sequence"))
    logged = (r.join(menu, "item_id", "left").join(vec, "item_id", "left")
              .select("user_id", "order_date", req.alias("request_id"), seq.cast("int").alias("seq"), "item_id",
                      (1.0 / F.col("position")).alias("score"),
                      F.coalesce("category", F.lit("unknown")).alias("category"), "vec",
                      F.col("add_to_cart").alias("added")))
    return dv.replay_slates(logged)


def _request_shortlist(t: Tables) -> DataFrame:
    """Candidates of each checkout scored by their posterior accept rate, top 30,
    with the missing meal categories and best positive PMI with the cart."""
    req = sl.requests_from_checkouts(t.checkouts)
    cands = sl.candidates(req, t.menu_items, t.diners)
    post = cs.item_posteriors(t.rail_impressions).select(
        "item_id", (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("_post"))
    s = cands.join(post, "item_id", "left").withColumn("score", F.coalesce("_post", F.lit(0.5)))
    w = Window.partitionBy("order_id").orderBy(F.col("score").desc(), "item_id")
    short = s.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= SHORTLIST)
    tpl = ba.meal_templates(t.order_lines, t.food_orders, t.restaurants)
    comp = fe.meal_completeness(t.checkouts, t.restaurants, tpl).select("order_id", "missing")
    pm = sl.cart_pmi(short, req, ba.positive_pmi(t.order_lines)).select("order_id", "item_id", "pmi_best")
    return short.join(comp, "order_id", "left").join(pm, ["order_id", "item_id"], "left")


def boost_missing_components(spark: SparkSession, root: str) -> DataFrame:
    """Shortlisted candidates of each request with the boost for completing the meal."""
    b = dv.boost_missing_components(_request_shortlist(Tables(spark, root)))
    return b.select("order_id", "item_id", F.col("score").alias("base"), F.col("boosted").alias("score"))


def model_reasons(spark: SparkSession, root: str) -> DataFrame:
    """A reason for every heuristic-slate item from its strongest feature, weighted by the first stage's importances."""
    t = Tables(spark, root)
    slate = heuristic_slate_full(t).select("order_id", "rank", "item_id").checkpoint()
    rows = mx.request_rows(t.checkouts, t.menu_items, t.diners)
    feats = mx.assemble(rows.join(slate, ["order_id", "item_id"], "left_semi"), stats_of(t)).checkpoint()
    model, _, cols = first_stage(spark, t)
    r = dv.model_reasons(feats, importances(model, cols))
    return slate.join(r.select("order_id", "item_id", "reason_feature", "reason_scope", "reason"),
                      ["order_id", "item_id"]).select("order_id", "rank", "item_id", "reason_scope",
                                                      "reason_feature", "reason")


def importances(model, cols: list[str]) -> dict[str, float]:
    return dict(zip(cols, map(float, model.featureImportances.toArray())))


RANKERS = {"l1": GBTClassificationModel, "l2": PipelineModel}
# Slate tiers, best first, with the saved models that each needs.
TIERS = {"full": {"l1", "l2"}, "first_stage": {"l1"}, "pmi": set(), "popularity": set()}
# States of the model store, with the models that it lacks.
STORES = {"all": set(), "first": {"l2"}, "none": {"l1", "l2"}}


def save_rankers(spark: SparkSession, t: Tables) -> str:
    """Train both ranking stages and save them; returns their folder."""
    model, m, cols = first_stage(spark, t)
    l2 = ml.fit_reranker(shortlisted(model, m, cols).filter(F.col("split") == "train"), cols)
    path = work_path(spark, "rankers")
    ml.save_models(path, {"l1": model, "l2": l2}, cols)
    return path


def scored_candidates(t: Tables, req: DataFrame, cands: DataFrame, models: dict, cols: list[str]) -> DataFrame:
    """Each request's top 30 candidates by first-stage score, with their features and what re-ranking needs."""
    rows = mx.request_rows(t.checkouts, t.menu_items, t.diners).join(
        cands.select("order_id", "item_id"), ["order_id", "item_id"], "left_semi")
    scored = ml.predict(models["l1"], mx.assemble(rows, stats_of(t)), cols, "l1_score")
    w = Window.partitionBy("order_id").orderBy(F.col("l1_score").desc(), "item_id")
    short = scored.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= SHORTLIST).drop("_r").checkpoint()
    tpl = ba.meal_templates(t.order_lines, t.food_orders, t.restaurants)
    missing = fe.request_completeness(req, t.restaurants, tpl).select("order_id", "missing")
    partners = sl.cart_pmi(short, req, ba.positive_pmi(t.order_lines)).select("order_id", "item_id", "pmi_best")
    return (short.join(t.menu_items.select("item_id", "category"), "item_id", "left").join(missing, "order_id", "left")
            .join(partners, ["order_id", "item_id"], "left")
            .join(it.tfidf_embeddings(t.menu_items).select("item_id", "vec"), "item_id", "left").checkpoint())


def tier_slates(t: Tables, models: dict) -> tuple[DataFrame, dict[str, DataFrame], DataFrame | None]:
    """The live requests, a slate per request from each tier that ``models`` can serve, and reasons.

    Model tiers boost items that complete the meal and re-rank for diversity. Without
    a first stage there are neither model tiers nor reasons.
    """
    req, cands = capped_requests(t)
    cands = cands.checkpoint()
    slates, reasons = {}, None
    if models["l1"] is not None:
        cols = [r["feature"] for r in models["features"].orderBy("idx").collect()]
        short = scored_candidates(t, req, cands, models, cols)
        reasons = dv.model_reasons(short, importances(models["l1"], cols)).select("order_id", "item_id", "reason")
        by_tier = {"first_stage": short.withColumn("score", F.col("l1_score"))}
        if models["l2"] is not None:
            by_tier["full"] = dv.select_ranking_score(ml.rerank(models["l2"], short, cols))
        for tier, scored in by_tier.items():
            boosted = dv.boost_missing_components(scored).select(
                "order_id", "item_id", F.col("boosted").alias("score"), "category", "vec")
            slates[tier] = dv.mmr_rerank(boosted, sl.fatigue_state(req)).select(
                "order_id", "rank", "item_id", F.col("mmr_score").alias("score")).checkpoint()
    slates["pmi"] = sl.pmi_slate(cands, req, ba.positive_pmi(t.order_lines)).checkpoint()
    slates["popularity"] = sl.popularity_slate(cands, it.item_popularity(t.order_lines)).checkpoint()
    return req, slates, reasons


def usable_tiers(slates: dict[str, DataFrame], lacking: set[str]) -> list[tuple[str, DataFrame]]:
    """The tiers, best first, that need none of the models ``lacking``."""
    return [(tier, slates[tier]) for tier, needs in TIERS.items() if tier in slates and not needs & lacking]


def fallback_chain(spark: SparkSession, root: str) -> DataFrame:
    """The slate of every live request and the tier that gave it, for each state of the model store:
    with both ranking stages, with the first only, and with none."""
    t = Tables(spark, root)
    req, slates, _ = tier_slates(t, ml.load_models(save_rankers(spark, t), RANKERS))
    chains = [dv.fallback_chain(req, usable_tiers(slates, lacking)).withColumn("store", F.lit(store))
              for store, lacking in STORES.items()]
    ranked = F.collect_list(F.when(F.col("item_id").isNotNull(), F.struct("rank", "item_id")))
    return reduce(DataFrame.unionByName, chains).groupBy("store", "order_id", "tier").agg(
        F.array_sort(ranked)["item_id"].alias("slate"))


def serving_cascade(spark: SparkSession, root: str) -> DataFrame:
    """The slate of every live request from the best tier that has one: both ranking stages, the first
    stage, PMI, then popularity. Each item has a reason."""
    t = Tables(spark, root)
    req, slates, reasons = tier_slates(t, ml.load_models(save_rankers(spark, t), RANKERS))
    chain = dv.fallback_chain(req, usable_tiers(slates, set()))
    chain = (chain.withColumn("reason", F.lit(None).cast("string")) if reasons is None
             else chain.join(reasons, ["order_id", "item_id"], "left"))
    return chain.select(
        "order_id", "rank", "item_id", "score", "tier",
        F.coalesce("reason", F.when(F.col("item_id").isNotNull(), F.lit("Popular add-on"))).alias("reason"))


def sequence_signal(t: Tables, rail: DataFrame) -> DataFrame:
    """(row_id, sig_sequence): how often the shown item followed the cart's last one in orders of earlier months."""
    last = rail.select(F.col("interaction_id").alias("row_id"), "order_date", F.col("item_id").alias("b"),
                       F.element_at(F.split("cart_state", r"\|"), -1).alias("a"))
    parts = []
    for month in ur.months_of(rail):
        before = rt.transitions(t.order_lines, t.food_orders, month - dt.timedelta(days=1))
        parts.append(last.filter(F.trunc("order_date", "month") == F.lit(month)).join(before, ["a", "b"])
                     .select("row_id", F.col("p").alias("sig_sequence")))
    return reduce(DataFrame.unionByName, parts)


def ranker_training(spark: SparkSession, root: str) -> DataFrame:
    """Train the two-stage ranker end to end and report validation metrics per
    stage: the first stage with propensity weights plus retrieval and sequence
    signals of earlier months, the 30-row shortlist, the second stage, and diversity re-ranking.
    Models are saved to the shared work folder."""
    t = Tables(spark, root)
    m, cols = stored_matrix(spark, t)
    rail = distinct_rows(t.rail_impressions, ["order_date", "user_id", "item_id", "cart_size", "cart_state", "add_to_cart"])
    ret = ur.monthly_scores(rail, distinct_rows(t.order_lines, ["item_id"])).select(
        F.col("interaction_id").alias("row_id"), F.col("score").alias("sig_retrieval"))
    m2 = (m.join(ret, "row_id", "left").join(sequence_signal(t, rail), "row_id", "left")
          .fillna(0.0, ["sig_retrieval", "sig_sequence"]))
    cols2 = cols + ["sig_retrieval", "sig_sequence"]
    path = work_path(spark, "ranker_training")
    m2.write.partitionBy("split").parquet(path + "/matrix")
    m2 = spark.read.parquet(path + "/matrix")
    train, val = m2.filter(F.col("split") == "train"), m2.filter(F.col("split") == "validation")
    l1 = ml.fit_pointwise(train, val, cols2)
    short = shortlisted(l1, m2.filter(F.col("split").isin("train", "validation")), cols2)
    l2 = ml.fit_reranker(short.filter(F.col("split") == "train"), cols2)
    vs = ml.rerank(l2, short.filter(F.col("split") == "validation"), cols2)
    vs = dv.select_ranking_score(vs)
    l1_val = ml.predict(l1, val, cols2)
    menu = t.menu_items.select("item_id", "category")
    vec = it.tfidf_embeddings(t.menu_items).select("item_id", "vec")
    mm = dv.mmr_rerank(vs.select("order_id", "item_id", "score").join(menu, "item_id", "left")
                       .withColumn("category", F.coalesce("category", F.lit("unknown")))
                       .join(vec, "item_id", "left"), variant="offline")
    mm_scored = mm.join(vs.select("order_id", "item_id", "row_id", "label"), ["order_id", "item_id"]).withColumn(
        "score", -F.col("rank").cast("double"))
    systems = {"first_stage": l1_val, "second_stage": vs, "diversified": mm_scored}
    parts = [s.select(F.lit(name).alias("system"), "order_id", "item_id", F.col("row_id").alias("interaction_id"),
                      "label", "score") for name, s in systems.items()]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    met = system_metrics(stacked)
    ml.save_models(path + "/models", {"l1": l1, "l2": l2}, cols2, item_vectors=vec)
    return to_long(met, ["system"], ["auc", "ndcg_5", "ndcg_10", "hit_rate_5", "precision_5", "mrr"]).withColumnRenamed(
        "system", "stage")
