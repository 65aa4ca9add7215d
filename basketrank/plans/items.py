"""Restaurant, item and zone feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketrank.operators import items as it
from basketrank.sources.tables import Tables


def restaurant_attributes(spark: SparkSession, root: str) -> DataFrame:
    return it.restaurant_attributes(Tables(spark, root).restaurants)


def restaurant_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return it.restaurant_stats(t.restaurants, t.menu_items, t.food_orders)


def item_attributes(spark: SparkSession, root: str) -> DataFrame:
    return it.item_attributes(Tables(spark, root).menu_items)


def item_demand(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return it.item_demand(t.menu_items, t.order_lines, t.food_orders)


def item_popularity(spark: SparkSession, root: str) -> DataFrame:
    return it.item_popularity(Tables(spark, root).order_lines)


def zone_aov(spark: SparkSession, root: str) -> DataFrame:
    return it.zone_aov(Tables(spark, root).food_orders)


def tfidf_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return it.tfidf_embeddings(Tables(spark, root).menu_items)
