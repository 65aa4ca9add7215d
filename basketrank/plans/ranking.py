"""Baseline scoring, ranking metric and propensity jobs over the test month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.functions.common import test_rows
from basketrank.operators import baskets as ba
from basketrank.operators import metrics as ev
from basketrank.operators import scoring as sc
from basketrank.operators.items import dated_lines
from basketrank.sources.tables import Tables


def test_candidates(t: Tables) -> DataFrame:
    """Distinct test-month impressions with label and the default score -position."""
    return sc.labelled(test_rows(t.rail_impressions)).withColumn("score", -F.col("position").cast("double"))


def group_auc(spark: SparkSession, root: str) -> DataFrame:
    return ev.group_auc(test_candidates(Tables(spark, root)))


def ndcg(spark: SparkSession, root: str) -> DataFrame:
    return ev.ndcg(test_candidates(Tables(spark, root)))


def topk_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.topk_metrics(test_candidates(Tables(spark, root)))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ev.catalog_coverage(test_candidates(t), t.menu_items)


def score_popularity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sc.score_popularity(test_candidates(t).drop("score"), t.order_lines, t.food_orders).select(
        "interaction_id", "score")


def train_cooccurrence(t: Tables) -> DataFrame:
    return ba.cooccurrence(dated_lines(t.order_lines, t.food_orders))


def score_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sc.score_cooccurrence(test_candidates(t).drop("score"), train_cooccurrence(t)).select(
        "interaction_id", "score")


def score_pmi(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sc.score_pmi(test_candidates(t).drop("score"), ba.pmi(t.order_lines, t.food_orders)).select(
        "interaction_id", "score")


def shortlist(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    s = sc.score_pmi(test_candidates(t).drop("score"), ba.pmi(t.order_lines, t.food_orders))
    return sc.shortlist(s).select("interaction_id", "order_id", "rank", "score")


def position_propensity(spark: SparkSession, root: str) -> DataFrame:
    return sc.position_propensity(Tables(spark, root).rail_impressions)


def ips_weights(spark: SparkSession, root: str) -> DataFrame:
    return sc.ips_weights(Tables(spark, root).rail_impressions)


def logq_correction(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sc.logq_correction(test_candidates(t).drop("score"), t.rail_impressions, t.order_lines, t.food_orders)


def score_random(spark: SparkSession, root: str) -> DataFrame:
    """Test candidates with a uniform score from a keyed hash of (seed, interaction id)."""
    return sc.score_random(test_candidates(Tables(spark, root)).drop("score")).select("interaction_id", "score")
