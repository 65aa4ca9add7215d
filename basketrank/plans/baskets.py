"""Basket mining, sequence and cart feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketrank.operators import baskets as ba
from basketrank.operators import features as fe
from basketrank.operators import items as it
from basketrank.operators import similarity
from basketrank.sources.tables import Tables


def cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return ba.cooccurrence(Tables(spark, root).order_lines)


def pmi(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ba.pmi(t.order_lines, t.food_orders)


def positive_pmi(spark: SparkSession, root: str) -> DataFrame:
    return ba.positive_pmi(Tables(spark, root).order_lines)


def meal_templates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ba.meal_templates(t.order_lines, t.food_orders, t.restaurants)


def item_sequences(spark: SparkSession, root: str) -> DataFrame:
    return ba.item_sequences(Tables(spark, root).order_lines).select("order_id", "seq", "length")


def next_item_examples(spark: SparkSession, root: str) -> DataFrame:
    return ba.next_item_examples(ba.item_sequences(Tables(spark, root).order_lines))


def context_features(spark: SparkSession, root: str) -> DataFrame:
    return fe.context_features(Tables(spark, root).food_orders)


def fire_features(spark: SparkSession, root: str) -> DataFrame:
    return fe.fire_features(Tables(spark, root).rail_impressions)


def cart_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fe.cart_features(t.checkouts, t.food_orders)


def cart_features_from_size(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fe.cart_features_from_size(t.rail_impressions, t.menu_items, t.restaurants)


def meal_completeness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    tpl = ba.meal_templates(t.order_lines, t.food_orders, t.restaurants)
    return fe.meal_completeness(t.checkouts, t.restaurants, tpl)


def cart_embedding(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fe.cart_embedding(t.checkouts, it.tfidf_embeddings(t.menu_items))


def exact_cart_statistics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fe.exact_cart_statistics(t.checkouts, t.menu_items, ba.positive_pmi(t.order_lines))


def pmi_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fe.pmi_features(t.rail_impressions, ba.pmi(t.order_lines, t.food_orders))


def price_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fe.price_features(t.rail_impressions, t.menu_items, t.food_orders)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    return fe.standardize(Tables(spark, root).food_orders)


def cart_similarity(spark: SparkSession, root: str) -> DataFrame:
    """How like the shown item is to the items in the cart, for every rail impression."""
    t = Tables(spark, root)
    return similarity.cart_similarity(t.rail_impressions, t.order_lines, t.menu_items, it.tfidf_embeddings(t.menu_items))
