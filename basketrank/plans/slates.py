"""Slate, cold-start and retrieval jobs over live checkout requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.operators import baskets as ba
from basketrank.operators import coldstart as cs
from basketrank.operators import features as fe
from basketrank.operators import items as it
from basketrank.operators import slates as sl
from basketrank.session import checkpoint_root
from basketrank.sources.tables import Tables


def _requests(t: Tables) -> DataFrame:
    return sl.requests_from_checkouts(t.checkouts)


def candidates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sl.candidates(_requests(t), t.menu_items, t.diners).select("order_id", "item_id")


def fatigue_state(spark: SparkSession, root: str) -> DataFrame:
    return sl.fatigue_state(_requests(Tables(spark, root)))


def capped_requests(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The live requests, and their candidates without items shown too often that day."""
    # Candidates, fatigue state, completeness and PMI all read the requests:
    # materialise them once in the shared checkpoint folder.
    checkpoint_root(t.spark)
    req = _requests(t).checkpoint()
    cands = sl.capped_candidates(sl.candidates(req, t.menu_items, t.diners), sl.fatigue_state(req))
    return req, cands


def heuristic_slate_full(t: Tables) -> DataFrame:
    req, cands = capped_requests(t)
    tpl = ba.meal_templates(t.order_lines, t.food_orders, t.restaurants)
    comp = fe.request_completeness(req, t.restaurants, tpl)
    return sl.heuristic_slate(cands, req, ba.positive_pmi(t.order_lines), it.item_popularity(t.order_lines), comp)


def heuristic_slate(spark: SparkSession, root: str) -> DataFrame:
    return heuristic_slate_full(Tables(spark, root)).select("order_id", "rank", "item_id", "category", "score")


def display_scores(spark: SparkSession, root: str) -> DataFrame:
    return sl.display_scores(heuristic_slate_full(Tables(spark, root)))


def rule_reasons(spark: SparkSession, root: str) -> DataFrame:
    return sl.rule_reasons(heuristic_slate_full(Tables(spark, root))).select(
        "order_id", "rank", "reason_type", "partner")


def addon_slates(spark: SparkSession, root: str) -> DataFrame:
    """For each cart: up to ten ranked add-ons with a score and a reason."""
    s = sl.with_rule_reasons(heuristic_slate_full(Tables(spark, root)))
    return s.select("order_id", "rank", "item_id", "score", "reason_type", "reason")


def pmi_slate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    req, cands = capped_requests(t)
    return sl.pmi_slate(cands, req, ba.positive_pmi(t.order_lines))


def popularity_slate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    _, cands = capped_requests(t)
    return sl.popularity_slate(cands, it.item_popularity(t.order_lines))


def refire_decisions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sl.refire_decisions(t.rail_impressions, t.menu_items, t.food_orders)


def slate_value(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sl.slate_value(_requests(t), cs.item_posteriors(t.rail_impressions), t.menu_items)


def item_posteriors(spark: SparkSession, root: str) -> DataFrame:
    return cs.item_posteriors(Tables(spark, root).rail_impressions)


def most_shown_baseline(spark: SparkSession, root: str) -> DataFrame:
    return cs.most_shown_baseline(cs.item_posteriors(Tables(spark, root).rail_impressions))


def thompson_slates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    req = _requests(t)
    m = t.menu_items.select("restaurant_id", "item_id")
    cands = (req.select("order_id", "restaurant_id", "cart").join(m, "restaurant_id")
             .filter(~F.array_contains("cart", F.col("item_id"))))
    sizes = t.menu_items.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("menu_size"))
    return cs.thompson_slates(cands, cs.item_posteriors(t.rail_impressions), sizes)


def exploration_curve(spark: SparkSession, root: str) -> DataFrame:
    return cs.exploration_curve(_requests(Tables(spark, root)))


def cuisine_transfer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cs.cuisine_transfer(t.rail_impressions, t.restaurants, t.menu_items)


def new_item_embeddings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cs.new_item_embeddings(t.menu_items, it.tfidf_embeddings(t.menu_items),
                                  cs.item_posteriors(t.rail_impressions), t.restaurants)
