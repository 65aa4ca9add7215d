"""Catalogue and data-quality jobs over a folder of base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketrank.operators import catalog as cat
from basketrank.operators import quality as dq
from basketrank.sources.tables import Tables


def search_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return cat.search_restaurants(Tables(spark, root).restaurants)


def menu_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cat.menu_by_category(t.restaurants, t.menu_items)


def lookup_users(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cat.lookup_users(t.checkouts, t.diners)


def catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cat.catalog_stats(t.diners, t.restaurants, t.menu_items, t.food_orders, t.rail_impressions)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = ["diners", "restaurants", "menu_items", "food_orders", "order_lines", "rail_impressions"]
    return dq.table_profile({n: getattr(t, n) for n in names})


def value_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dq.value_distribution({
        "diners": (t.diners, ["city", "user_type"]),
        "restaurants": (t.restaurants, ["cuisine_type"]),
        "menu_items": (t.menu_items, ["category"]),
        "food_orders": (t.food_orders, ["mealtime"]),
    })


def order_kpis(spark: SparkSession, root: str) -> DataFrame:
    return dq.order_kpis(Tables(spark, root).food_orders)


def engagement_funnel(spark: SparkSession, root: str) -> DataFrame:
    return dq.engagement_funnel(Tables(spark, root).rail_impressions)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dq.check_constraints(t.diners, t.restaurants, t.menu_items, t.food_orders,
                                t.rail_impressions)


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dq.orphan_keys([(rel, getattr(t, ft), fk, getattr(t, dt), dk)
                           for rel, ft, fk, dt, dk in dq.ORPHAN_RELATIONS])


def cold_start_share(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dq.cold_start_share(t.diners, t.food_orders)
