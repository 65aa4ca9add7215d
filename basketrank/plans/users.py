"""User and cold-start jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketrank.operators import users as us
from basketrank.sources.tables import Tables


def user_order_stats(spark: SparkSession, root: str) -> DataFrame:
    return us.user_order_stats(Tables(spark, root).food_orders)


def rfm_segment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return us.rfm_segment(t.diners, t.food_orders)


def user_mealtime_mix(spark: SparkSession, root: str) -> DataFrame:
    return us.user_mealtime_mix(Tables(spark, root).food_orders)


def user_cuisine_prefs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return us.user_cuisine_prefs(t.food_orders, t.restaurants)


def user_category_prefs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return us.user_category_prefs(t.order_lines, t.food_orders)


def user_price_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    return us.user_price_sensitivity(Tables(spark, root).food_orders)


def user_rail_history(spark: SparkSession, root: str) -> DataFrame:
    return us.user_rail_history(Tables(spark, root).rail_impressions)


def user_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return us.user_features(t.diners, t.food_orders, t.order_lines, t.rail_impressions, t.restaurants)


def city_defaults(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return us.city_defaults(t.food_orders, t.diners)


def resolve_user_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return us.resolve_user_features(t.checkouts, t.food_orders, t.diners)


def blend_sparse_users(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return us.blend_sparse_users(t.diners, t.food_orders)
