"""Table profiling, value distributions, KPIs and constraint checks."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import as_int, attach_scalars, distinct_rows, lit_date


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns, share of null cells and share of sentinel cells per table.

    Sentinels are a missing hour (-1) and the ``unknown`` category. Each table
    is scanned once with a single aggregate.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in cols])
        sent = F.lit(0).cast("bigint")
        if "order_hour" in cols:
            sent = sent + F.count_if(F.col("order_hour") == -1)
        if "category" in cols:
            sent = sent + F.count_if(F.col("category") == "unknown")
        agg = df.agg(F.count(F.lit(1)).alias("n_rows"), nulls.alias("_nulls"), sent.alias("_sent"))
        parts.append(agg.select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(cols)).alias("n_cols"),
            F.when(F.col("n_rows") == 0, 0.0)
             .otherwise(F.col("_nulls") / (F.col("n_rows") * len(cols))).alias("null_share"),
            F.when(F.col("n_rows") == 0, 0.0)
             .otherwise(F.col("_sent") / F.col("n_rows")).alias("sentinel_share")))
    return reduce(DataFrame.unionByName, parts)


def value_distribution(columns: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Count and share of each stored value (null included) of categorical columns.

    ``columns`` maps a table name to (table, column names). Each table is
    unpivoted once so one aggregate covers all its columns.
    """
    parts = []
    for name, (df, cols) in columns.items():
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols])).alias("kv")).select("kv.*")
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        total = df.agg(F.count(F.lit(1)).alias("_rows"))
        parts.append(attach_scalars(counts, total).select(
            F.lit(name).alias("table_name"), "column_name", "value", "n",
            (F.col("n") / F.col("_rows")).alias("share")))
    return reduce(DataFrame.unionByName, parts)


def _by_dimensions(df: DataFrame, dims: dict[str, str], aggs: list) -> DataFrame:
    """Aggregate overall and by each dimension in one pass with grouping sets."""
    cols = list(dims.values())
    g = df.groupingSets([[]] + [[c] for c in cols], *cols).agg(
        *aggs, *[F.grouping(c).alias(f"_g_{c}") for c in cols])
    dim = F.lit("all")
    seg = F.lit("all")
    for label, c in dims.items():
        dim = F.when(F.col(f"_g_{c}") == 0, F.lit(label)).otherwise(dim)
        seg = F.when(F.col(f"_g_{c}") == 0, F.col(c).cast("string")).otherwise(seg)
    return g.withColumn("dimension", dim).withColumn("segment", seg)


def order_kpis(orders: DataFrame) -> DataFrame:
    """Average order value and basket size overall, by city and by weekend flag."""
    o = distinct_rows(orders, ["city", "is_weekend", "total_amount", "item_count"])
    g = _by_dimensions(o, {"city": "city", "weekend": "is_weekend"},
                       [F.count(F.lit(1)).alias("n_orders"), F.avg("total_amount").alias("aov"),
                        F.avg("item_count").alias("basket")])
    return g.select("dimension", "segment", "n_orders", "aov", "basket")


ORDER_KPIS_SQL = """
with o as (select distinct * from food_orders)
select 'all' as dimension, 'all' as segment, count(*) as n_orders, avg(total_amount) as aov,
       avg(item_count) as basket from o
union all
select 'city', city, count(*), avg(total_amount), avg(item_count) from o group by city
union all
select 'weekend', case when is_weekend then 'true' else 'false' end, count(*), avg(total_amount),
       avg(item_count) from o group by is_weekend
"""


def engagement_funnel(rail: DataFrame) -> DataFrame:
    """Impressions, click rate and accept rate overall, by position and by fire."""
    r = distinct_rows(rail, ["impression", "position", "fire_sequence", "click", "add_to_cart"]).filter(
        F.col("impression"))
    g = _by_dimensions(r, {"position": "position", "fire_sequence": "fire_sequence"},
                       [F.count(F.lit(1)).alias("impressions"),
                        F.avg(as_int("click")).alias("click_rate"),
                        F.avg(as_int("add_to_cart")).alias("accept_rate")])
    return g.select("dimension", "segment", "impressions", "click_rate", "accept_rate")


ENGAGEMENT_FUNNEL_SQL = """
with r as (select distinct * from rail_impressions where impression)
select 'all' as dimension, 'all' as segment, count(*) as impressions,
       avg(click::int) as click_rate, avg(add_to_cart::int) as accept_rate from r
union all
select 'position', position::varchar, count(*), avg(click::int), avg(add_to_cart::int)
from r group by position
union all
select 'fire_sequence', fire_sequence::varchar, count(*), avg(click::int), avg(add_to_cart::int)
from r group by fire_sequence
"""


def _in(col: str, values: list[str]):
    return F.col(col).isin(values)


def check_constraints(diners: DataFrame, restaurants: DataFrame, menu_items: DataFrame,
                      orders: DataFrame, rail: DataFrame) -> DataFrame:
    """Violations per rule, repeats included; each table is scanned once."""
    def outside(c, lo, hi):
        return (F.col(c) < lo) | (F.col(c) > hi)
    start, end = lit_date(C.DATA_START), lit_date(C.DATA_END)
    rules = [
        (diners, [("city_domain", ~_in("city", C.CITIES) | F.col("city").isNull()),
                  ("user_type_domain", ~_in("user_type", C.USER_TYPES) | F.col("user_type").isNull())]),
        (restaurants, [("rating_range", outside("avg_rating", 2.0, 5.0))]),
        (menu_items, [("price_positive", F.col("price").isNull() | (F.col("price") <= 0)),
                      ("category_domain", ~_in("category", C.CATEGORIES) | F.col("category").isNull())]),
        (orders, [("date_range", (F.col("order_date") < start) | (F.col("order_date") > end)),
                  ("hour_range", (F.col("order_hour") != -1) & outside("order_hour", 0, 23))]),
        (rail, [("position_range", outside("position", 1, 10)),
                ("fire_range", outside("fire_sequence", 1, 5)),
                ("label_binary", F.col("add_to_cart").isNull())]),
    ]
    parts = []
    for df, rs in rules:
        agg = df.agg(F.count(F.lit(1)).alias("checked"),
                     *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rs])
        for name, _ in rs:
            parts.append(agg.select(F.lit(name).alias("rule"), "checked",
                                    F.col(name).alias("violations"),
                                    (F.col(name) == 0).alias("passed")))
    return reduce(DataFrame.unionByName, parts)


CONSTRAINT_VIOLATIONS_SQL = """
select rule, checked, violations, violations = 0 as passed from (
select 'city_domain' as rule, count(*) as checked,
  count(*) filter (where city is null or city not in ('Mumbai','Delhi','Bangalore','Hyderabad','Pune')) as violations
from diners
union all select 'user_type_domain', count(*),
  count(*) filter (where user_type is null or user_type not in ('new','occasional','regular','power')) from diners
union all select 'rating_range', count(*), count(*) filter (where avg_rating < 2.0 or avg_rating > 5.0) from restaurants
union all select 'price_positive', count(*), count(*) filter (where price is null or price <= 0) from menu_items
union all select 'category_domain', count(*),
  count(*) filter (where category is null or category not in ('main','side','drink','dessert','bread','unknown')) from menu_items
union all select 'date_range', count(*),
  count(*) filter (where order_date < date '2025-01-01' or order_date > date '2025-06-30') from food_orders
union all select 'hour_range', count(*),
  count(*) filter (where order_hour <> -1 and (order_hour < 0 or order_hour > 23)) from food_orders
union all select 'position_range', count(*), count(*) filter (where position < 1 or position > 10) from rail_impressions
union all select 'fire_range', count(*), count(*) filter (where fire_sequence < 1 or fire_sequence > 5) from rail_impressions
union all select 'label_binary', count(*), count(*) filter (where add_to_cart is null) from rail_impressions
)
"""


def orphan_keys(checks: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Fact keys with no dimension row, with the number of referencing rows.

    ``checks`` holds (relation, fact, fact key, dimension, dimension key).
    """
    parts = []
    for rel, fact, fk, dim, dk in checks:
        keys = fact.select(F.col(fk).alias("key_value")).filter(F.col("key_value").isNotNull())
        d = dim.select(F.col(dk).alias("key_value")).distinct()
        parts.append(keys.join(d, "key_value", "left_anti").groupBy("key_value")
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(rel).alias("relation"), "key_value", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


ORPHAN_RELATIONS = [
    ("food_orders.user_id", "food_orders", "user_id", "diners", "user_id"),
    ("food_orders.restaurant_id", "food_orders", "restaurant_id", "restaurants", "restaurant_id"),
    ("order_lines.item_id", "order_lines", "item_id", "menu_items", "item_id"),
    ("rail_impressions.item_id", "rail_impressions", "item_id", "menu_items", "item_id"),
    ("order_lines.order_id", "order_lines", "order_id", "food_orders", "order_id"),
]

ORPHAN_KEYS_SQL = "\nunion all\n".join(
    f"select '{rel}' as relation, f.{fk} as key_value, count(*) as n_rows from {ft} f "
    f"where f.{fk} is not null and f.{fk} not in (select {dk} from {dt} where {dk} is not null) "
    f"group by f.{fk}"
    for rel, ft, fk, dt, dk in ORPHAN_RELATIONS)


def cold_start_share(diners: DataFrame, orders: DataFrame, as_of: _dt.date = C.TRAIN_END,
                     min_orders: int = 3) -> DataFrame:
    """Share of diners with fewer than ``min_orders`` orders up to ``as_of``."""
    n = (orders.filter(F.col("order_date") <= lit_date(as_of))
         .groupBy("user_id").agg(F.count_distinct("order_id").alias("n")))
    u = diners.select("user_id").join(n, "user_id", "left")
    return u.agg(F.count(F.lit(1)).alias("n_users"),
                 F.count_if(F.coalesce(F.col("n"), F.lit(0)) < min_orders).alias("n_cold")
                 ).withColumn("share", F.col("n_cold") / F.col("n_users"))


COLD_START_SHARE_SQL = """
with n as (select user_id, count(distinct order_id) as n from food_orders
           where order_date <= date '2025-04-30' group by user_id)
select count(*) as n_users, count(*) filter (where coalesce(n.n, 0) < 3) as n_cold,
       count(*) filter (where coalesce(n.n, 0) < 3) / count(*) as share
from diners d left join n on n.user_id = d.user_id
"""
