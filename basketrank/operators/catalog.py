"""Catalogue queries: restaurant search, menus, user lookup and entity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import one_row
from basketrank.functions.ordering import global_row_number


def search_restaurants(restaurants: DataFrame, city: str | None = "Mumbai",
                       cuisine: str | None = None, text: str | None = "house") -> DataFrame:
    """Optional exact city and cuisine filters and a case-insensitive substring
    match on name or cuisine; rank 1 is the best rated, ties by id."""
    df = restaurants
    if city is not None:
        df = df.filter(F.col("city") == F.lit(city))
    if cuisine is not None:
        df = df.filter(F.col("cuisine_type") == F.lit(cuisine))
    if text is not None:
        t = F.lit(text.lower())
        df = df.filter((F.instr(F.lower("restaurant_name"), t) > 0)
                       | (F.instr(F.lower("cuisine_type"), t) > 0))
    df = df.select("restaurant_id", "restaurant_name", "cuisine_type", "avg_rating")
    ranked = global_row_number(df, [F.col("avg_rating").desc(), F.col("restaurant_id").asc()], "rank")
    return ranked.select("restaurant_id", "restaurant_name", "cuisine_type", "avg_rating",
                         F.col("rank").cast("int").alias("rank"))


SEARCH_RESTAURANTS_SQL = """
select restaurant_id, restaurant_name, cuisine_type, avg_rating,
       cast(row_number() over (order by avg_rating desc, restaurant_id) as int) as rank
from restaurants
where city = 'Mumbai'
  and (strpos(lower(restaurant_name), 'house') > 0 or strpos(lower(cuisine_type), 'house') > 0)
"""


def menu_by_category(restaurants: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Nested menu per restaurant: categories in display order (``unknown`` shown
    as side), bestsellers first then by item id, and the item count."""
    order_map = F.create_map(*[x for i, c in enumerate(C.MENU_ORDER) for x in (F.lit(c), F.lit(i))])
    items = (menu_items.select(
        "restaurant_id", "item_id", "is_bestseller",
        F.when(F.col("category") == "unknown", F.lit("side")).otherwise(F.col("category")).alias("cat")))
    per_cat = (items.groupBy("restaurant_id", "cat")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.array_sort(F.collect_list(F.struct(
                        (~F.coalesce(F.col("is_bestseller"), F.lit(False))).alias("nb"),
                        F.col("item_id").alias("id")))).alias("its")))
    per_cat = per_cat.withColumn("ord", F.coalesce(order_map[F.col("cat")], F.lit(len(C.MENU_ORDER))))
    per_rest = (per_cat.groupBy("restaurant_id")
                .agg(F.sum("n").alias("item_count"),
                     F.array_sort(F.collect_list(F.struct(
                         "ord", F.col("cat").alias("category"),
                         F.transform("its", lambda s: s["id"]).alias("item_ids")))).alias("cats")))
    out = restaurants.select("restaurant_id").join(per_rest, "restaurant_id", "left")
    struct_t = "array<struct<category:string,item_ids:array<string>>>"
    return out.select(
        "restaurant_id",
        F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce(F.transform("cats", lambda s: F.struct(s["category"].alias("category"),
                                                          s["item_ids"].alias("item_ids"))),
                   F.array().cast(struct_t)).alias("categories"))


def lookup_users(keys: DataFrame, diners: DataFrame) -> DataFrame:
    """Profile per requested user id; unknown ids are flagged, not raised."""
    k = keys.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    d = diners.select("user_id", "city", "user_type", "is_veg_preference", "avg_budget",
                      F.lit(True).alias("_found"))
    j = k.join(d, "user_id", "left")
    return j.select("user_id", F.coalesce("_found", F.lit(False)).alias("found"),
                    "city", "user_type", "is_veg_preference",
                    F.round("avg_budget", 0).alias("avg_budget"))


LOOKUP_USERS_SQL = """
select k.user_id, d.user_id is not null as found, d.city, d.user_type, d.is_veg_preference,
       round(d.avg_budget, 0) as avg_budget
from (select distinct user_id from checkouts where user_id is not null) k
left join diners d on d.user_id = k.user_id
"""


def catalog_stats(diners: DataFrame, restaurants: DataFrame, menu_items: DataFrame,
                  orders: DataFrame, rail: DataFrame) -> DataFrame:
    """Distinct entity counts and the sorted distinct cities and cuisines."""
    def n(df, col, alias):
        return df.agg(F.count_distinct(col).alias(alias))
    lists = restaurants.agg(F.sort_array(F.collect_set("city")).alias("cities"),
                            F.sort_array(F.collect_set("cuisine_type")).alias("cuisines"))
    return one_row(n(diners, "user_id", "n_users"),
                   n(restaurants, "restaurant_id", "n_restaurants"),
                   n(menu_items, "item_id", "n_items"),
                   n(orders, "order_id", "n_orders"),
                   n(rail, "interaction_id", "n_interactions"),
                   lists)


CATALOG_STATS_SQL = """
select (select count(distinct user_id) from diners) as n_users,
       (select count(distinct restaurant_id) from restaurants) as n_restaurants,
       (select count(distinct item_id) from menu_items) as n_items,
       (select count(distinct order_id) from food_orders) as n_orders,
       (select count(distinct interaction_id) from rail_impressions) as n_interactions,
       (select list(distinct city order by city) from restaurants where city is not null) as cities,
       (select list(distinct cuisine_type order by cuisine_type) from restaurants
         where cuisine_type is not null) as cuisines
"""
