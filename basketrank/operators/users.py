"""User aggregates, city defaults and cold-start profiles.

All aggregates that read the same orders are fused into one ``groupBy`` so
the order table is scanned and shuffled once per job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import (as_int, attach_scalars, distinct_rows, latest_checkouts,
                                         lit_date, train_orders)


def user_order_stats(orders: DataFrame, as_of: _dt.date | None = C.TRAIN_END) -> DataFrame:
    """Per user: order count, last order, mean value and items, weekend share,
    recency, 30- and 90-day frequency and the cold-start flag, up to ``as_of``
    (all dates when ``as_of`` is None; recency then counts to the last date)."""
    o = distinct_rows(orders, ["user_id", "order_date", "total_amount", "item_count", "is_weekend"])
    if as_of is not None:
        o = o.filter(F.col("order_date") <= lit_date(as_of))
        ref = lit_date(as_of)
    else:
        ref = None
    g = o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.max("order_date").alias("last_order"),
        F.avg("total_amount").alias("aov"),
        F.avg("item_count").alias("mean_items"),
        F.avg(as_int("is_weekend")).alias("weekend_share"),
        *([F.count_if(F.col("order_date") >= F.date_sub(ref, 30)).alias("freq_30"),
           F.count_if(F.col("order_date") >= F.date_sub(ref, 90)).alias("freq_90")]
          if ref is not None else []))
    if ref is None:
        return g.withColumn("cold_start", F.col("n_orders") < 3)
    return g.select("user_id", "n_orders", "last_order", "aov", "mean_items", "weekend_share",
                    F.datediff(ref, "last_order").alias("recency_days"), "freq_30", "freq_90",
                    (F.col("n_orders") < 3).alias("cold_start"))


USER_ORDER_STATS_SQL = """
select user_id, count(*) as n_orders, max(order_date) as last_order, avg(total_amount) as aov,
  avg(item_count) as mean_items, avg(is_weekend::int) as weekend_share,
  cast(date '2025-04-30' - max(order_date) as int) as recency_days,
  count(*) filter (where order_date >= date '2025-04-30' - 30) as freq_30,
  count(*) filter (where order_date >= date '2025-04-30' - 90) as freq_90,
  count(*) < 3 as cold_start
from (select distinct * from food_orders) o where order_date <= date '2025-04-30'
group by user_id
"""


def rfm_code(n_orders, recency):
    """RFM segment: 0 champion, 1 loyal, 2 regular, 3 at risk, 4 new (first match)."""
    return (F.when((n_orders >= 50) & (recency < 14), 0)
            .when((n_orders >= 20) & (recency < 30), 1)
            .when((n_orders >= 3) & (recency < 60), 2)
            .when(n_orders >= 3, 3)
            .otherwise(4))


def rfm_segment(diners: DataFrame, orders: DataFrame, as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """Segment code for every diner from order count and recency; no orders gives 4."""
    s = user_order_stats(orders, as_of).select("user_id", "n_orders", "recency_days")
    j = diners.select("user_id").join(s, "user_id", "left")
    n = F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint")
    return j.select("user_id", n.alias("n_orders"), F.col("recency_days").cast("int"),
                    rfm_code(n, F.col("recency_days")).cast("int").alias("segment"))


RFM_SEGMENT_SQL = """
with s as (select user_id, count(*) as n, cast(date '2025-04-30' - max(order_date) as int) as r
           from (select distinct * from food_orders) o where order_date <= date '2025-04-30'
           group by user_id)
select d.user_id, coalesce(s.n, 0) as n_orders, s.r as recency_days,
  case when coalesce(s.n,0) >= 50 and s.r < 14 then 0 when coalesce(s.n,0) >= 20 and s.r < 30 then 1
       when coalesce(s.n,0) >= 3 and s.r < 60 then 2 when coalesce(s.n,0) >= 3 then 3 else 4 end as segment
from diners d left join s on s.user_id = d.user_id
"""


def user_mealtime_mix(orders: DataFrame, as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """Share of a user's orders in each meal period, and coverage = periods used / 5."""
    o = train_orders(orders, as_of)
    n = F.count(F.lit(1))
    g = o.groupBy("user_id").agg(
        *[(F.count_if(F.col("mealtime") == p) / n).alias(f"share_{p}") for p in C.MEAL_PERIODS],
        (F.count_distinct(F.when(F.col("mealtime").isin(C.MEAL_PERIODS), F.col("mealtime")))
         / len(C.MEAL_PERIODS)).alias("coverage"))
    return g


USER_MEALTIME_MIX_SQL = """
select user_id,
  """ + ",\n  ".join(f"count(*) filter (where mealtime = '{p}') / count(*) as share_{p}"
                     for p in C.MEAL_PERIODS) + """,
  count(distinct case when mealtime in ('breakfast','lunch','snack','dinner','late_night')
        then mealtime end) / 5 as coverage
from (select distinct * from food_orders) o where order_date <= date '2025-04-30'
group by user_id
"""


def user_cuisine_prefs(orders: DataFrame, restaurants: DataFrame,
                       as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """Share of a user's orders (at known restaurants) from each cuisine."""
    o = train_orders(orders, as_of).select("user_id", "restaurant_id")
    r = restaurants.select("restaurant_id", "cuisine_type")
    j = o.join(r, "restaurant_id")
    per = j.groupBy("user_id", "cuisine_type").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("user_id")
    return per.select("user_id", "cuisine_type", (F.col("n") / F.sum("n").over(w)).alias("share"))


USER_CUISINE_PREFS_SQL = """
with j as (select o.user_id, r.cuisine_type from (select distinct * from food_orders) o
           join restaurants r on r.restaurant_id = o.restaurant_id
           where o.order_date <= date '2025-04-30')
select user_id, cuisine_type, count(*) / sum(count(*)) over (partition by user_id) as share
from j group by user_id, cuisine_type
"""


def user_category_prefs(lines: DataFrame, orders: DataFrame,
                        as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """Share of a user's lines in each category and the share that are add-ons."""
    o = train_orders(orders, as_of).select("order_id", "user_id").distinct()
    j = distinct_rows(lines, ["category", "is_addon"]).join(o, "order_id")
    n = F.count(F.lit(1))
    return j.groupBy("user_id").agg(
        *[(F.count_if(F.col("category") == c) / n).alias(f"share_{c}") for c in C.CATEGORIES],
        (F.count_if(F.col("is_addon")) / n).alias("addon_share"))


USER_CATEGORY_PREFS_SQL = """
with o as (select distinct order_id, user_id from food_orders where order_date <= date '2025-04-30'),
j as (select o.user_id, l.* from (select distinct * from order_lines) l join o on o.order_id = l.order_id)
select user_id, """ + ", ".join(f"count(*) filter (where category = '{c}') / count(*) as share_{c}"
                               for c in C.CATEGORIES) + """,
  count(*) filter (where is_addon) / count(*) as addon_share
from j group by user_id
"""


def user_price_sensitivity(orders: DataFrame, as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """User's mean order value over the global mean value per item."""
    o = train_orders(orders, as_of)
    glob = o.agg(F.avg("total_amount").alias("_g"), F.avg("item_count").alias("_i"))
    per = o.groupBy("user_id").agg(F.avg("total_amount").alias("_u"))
    return attach_scalars(per, glob).select(
        "user_id", (F.col("_u") / (F.col("_g") / F.greatest(F.col("_i"), F.lit(1.0)))).alias("sensitivity"))


USER_PRICE_SENSITIVITY_SQL = """
with o as (select distinct * from food_orders where order_date <= date '2025-04-30'),
g as (select avg(total_amount) as g, avg(item_count) as i from o)
select user_id, avg(total_amount) / (any_value(g.g) / greatest(any_value(g.i), 1)) as sensitivity
from o, g group by user_id
"""


def user_rail_history(rail: DataFrame) -> DataFrame:
    """Point-in-time click and accept rates per (user, date) from earlier dates only.

    Rows are first summed per (user, date), so the running window per user
    spans at most one row per calendar day however active the user is.
    """
    daily = (distinct_rows(rail, ["user_id", "order_date", "click", "add_to_cart"]).groupBy("user_id", "order_date")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(as_int("click")).alias("_c"),
                  F.sum(as_int("add_to_cart")).alias("_a")))
    w = Window.partitionBy("user_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    n = F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint")
    return daily.select(
        "user_id", "order_date", n.alias("n_prior"),
        F.when(n > 0, F.sum("_c").over(w) / n).alias("click_rate"),
        F.when(n > 0, F.sum("_a").over(w) / n).alias("accept_rate"))


USER_RAIL_HISTORY_SQL = """
with d as (select user_id, order_date, count(*) as n, sum(click::int) as c, sum(add_to_cart::int) as a
           from (select distinct * from rail_impressions) r group by user_id, order_date),
w as (select user_id, order_date,
        coalesce(sum(n) over (partition by user_id order by order_date rows between unbounded preceding and 1 preceding), 0) as n_prior,
        sum(c) over (partition by user_id order by order_date rows between unbounded preceding and 1 preceding) as c,
        sum(a) over (partition by user_id order by order_date rows between unbounded preceding and 1 preceding) as a
      from d)
select user_id, order_date, n_prior::bigint as n_prior,
  case when n_prior > 0 then c / n_prior end as click_rate,
  case when n_prior > 0 then a / n_prior end as accept_rate
from w
"""


def city_defaults(orders: DataFrame, diners: DataFrame, min_orders: int = 100,
                  as_of: _dt.date | None = None) -> DataFrame:
    """Default profile per order city: value, basket, weekend share, veg share of
    ordering diners and price sensitivity = 350 / max(mean budget, 1)."""
    o = distinct_rows(orders, ["city", "user_id", "order_date", "total_amount", "item_count", "is_weekend"])
    if as_of is not None:
        o = o.filter(F.col("order_date") <= lit_date(as_of))
    agg = o.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("total_amount").alias("aov"),
        F.avg("item_count").alias("basket"), F.avg(as_int("is_weekend")).alias("weekend_share"))
    if min_orders:
        agg = agg.filter(F.col("n_orders") >= min_orders)
    users = (o.select("city", "user_id").distinct()
             .join(diners.select("user_id", "is_veg_preference", "avg_budget"), "user_id"))
    uagg = users.groupBy("city").agg(
        F.avg(as_int("is_veg_preference")).alias("veg_share"),
        F.avg("avg_budget").alias("_budget"))
    return agg.join(uagg, "city", "left").select(
        "city", "n_orders", "aov", "basket", "weekend_share", "veg_share",
        (F.lit(C.DEFAULT_AOV) / F.greatest(F.coalesce(F.col("_budget"), F.lit(1.0)), F.lit(1.0)))
        .alias("price_sensitivity"))


CITY_DEFAULTS_SQL = """
with o as (select distinct * from food_orders),
a as (select city, count(*) as n_orders, avg(total_amount) as aov, avg(item_count) as basket,
        avg(is_weekend::int) as weekend_share from o group by city having count(*) >= 100),
u as (select x.city, avg(d.is_veg_preference::int) as veg_share, avg(d.avg_budget) as b
      from (select distinct city, user_id from o) x join diners d on d.user_id = x.user_id group by x.city)
select a.*, u.veg_share, 350 / greatest(coalesce(u.b, 1), 1) as price_sensitivity
from a left join u on u.city = a.city
"""


def resolve_user_features(checkouts: DataFrame, orders: DataFrame, diners: DataFrame) -> DataFrame:
    """Per live request: the user's own profile, else the request city's default,
    else the global defaults; values come whole from one source."""
    req = latest_checkouts(checkouts).select("order_id", "user_id", "city")
    own = user_order_stats(orders, None).select(
        "user_id", F.struct(F.col("aov"), F.col("mean_items").alias("basket"),
                            F.col("weekend_share")).alias("_own"))
    city = city_defaults(orders, diners).select(
        F.col("city").alias("_city"), F.struct("aov", "basket", "weekend_share").alias("_cityp"))
    j = req.join(own, "user_id", "left").join(city, req["city"] == city["_city"], "left")
    glob = F.struct(F.lit(C.DEFAULT_AOV).alias("aov"), F.lit(C.DEFAULT_BASKET).alias("basket"),
                    F.lit(C.DEFAULT_WEEKEND_SHARE).alias("weekend_share"))
    src = (F.when(F.col("_own").isNotNull(), "user")
           .when(F.col("_cityp").isNotNull(), "city").otherwise("global"))
    p = F.coalesce("_own", "_cityp", glob)
    return j.select("order_id", src.alias("source"), p["aov"].alias("aov"),
                    p["basket"].alias("basket"), p["weekend_share"].alias("weekend_share"))


def blend_sparse_users(diners: DataFrame, orders: DataFrame,
                       as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """a × personal + (1 - a) × city for value and basket, a = min(orders / 3, 1).

    The diner's city is trimmed and matched case-insensitively; an unknown
    city falls back to the global mean.
    """
    own = user_order_stats(orders, as_of).select("user_id", "n_orders", "aov", "mean_items")
    o = train_orders(orders, as_of)
    city = (o.groupBy(F.lower("city").alias("_ck"))
            .agg(F.avg("total_amount").alias("_caov"), F.avg("item_count").alias("_cbasket")))
    glob = o.agg(F.avg("total_amount").alias("_gaov"), F.avg("item_count").alias("_gbasket"))
    d = diners.select("user_id", F.lower(F.trim("city")).alias("_ck"))
    j = attach_scalars(d.join(own, "user_id", "left").join(city, "_ck", "left"), glob)
    a = F.least(F.coalesce(F.col("n_orders"), F.lit(0)) / 3.0, F.lit(1.0))
    caov = F.coalesce("_caov", "_gaov")
    cbas = F.coalesce("_cbasket", "_gbasket")

    def blend(p, c):
        return F.when(a > 0, a * F.col(p) + (1 - a) * c).otherwise(c)
    return j.select("user_id", a.alias("weight"), blend("aov", caov).alias("aov"),
                    blend("mean_items", cbas).alias("basket"))


def user_features(diners: DataFrame, orders: DataFrame, lines: DataFrame, rail: DataFrame,
                  restaurants: DataFrame, as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """Every diner with all user aggregates up to ``as_of`` and defaults for gaps.

    Users without orders keep the defined cold-start profile: default veg ratio
    and tenure even though the diner table knows them.
    """
    stats = user_order_stats(orders, as_of)
    meal = user_mealtime_mix(orders, as_of)
    cuis = (user_cuisine_prefs(orders, restaurants, as_of).groupBy("user_id")
            .pivot("cuisine_type", C.CUISINES).agg(F.first("share")))
    for c in C.CUISINES:
        cuis = cuis.withColumnRenamed(c, "cuisine_" + c.lower().replace(" ", "_"))
    cat = user_category_prefs(lines, orders, as_of)
    price = user_price_sensitivity(orders, as_of)
    hist = (train_orders_rail(rail, as_of).groupBy("user_id")
            .agg(F.avg(as_int("click")).alias("rail_click_rate"),
                 F.avg(as_int("add_to_cart")).alias("rail_accept_rate")))
    d = diners.select("user_id", "is_veg_preference", "signup_date")
    j = (d.join(stats, "user_id", "left").join(meal, "user_id", "left").join(cuis, "user_id", "left")
         .join(cat, "user_id", "left").join(price, "user_id", "left").join(hist, "user_id", "left"))
    has = F.col("n_orders").isNotNull()
    fills = {
        "n_orders": 0, "freq_30": 0, "freq_90": 0, "recency_days": C.DEFAULT_RECENCY,
        "aov": C.DEFAULT_AOV, "mean_items": C.DEFAULT_BASKET,
        "weekend_share": C.DEFAULT_WEEKEND_SHARE, "addon_share": C.DEFAULT_ADDON_RATE,
        "sensitivity": 1.0, "rail_click_rate": C.DEFAULT_CLICK_RATE,
        "rail_accept_rate": C.DEFAULT_ACCEPT_RATE, "coverage": 0.0,
    }
    fills.update({f"share_{p}": 1.0 / len(C.MEAL_PERIODS) for p in C.MEAL_PERIODS})
    fills.update({"cuisine_" + c.lower().replace(" ", "_"): 1.0 / len(C.CUISINES) for c in C.CUISINES})
    fills.update({f"share_{c}": 1.0 / len(C.CATEGORIES) for c in C.CATEGORIES})
    j = j.withColumns({
        "segment": rfm_code(F.coalesce("n_orders", F.lit(0)), F.col("recency_days")),
        "cold_start_flag": as_int(~has | (F.col("n_orders") < 3)),
        "veg_ratio": F.when(has, as_int("is_veg_preference").cast("double"))
                      .otherwise(C.DEFAULT_VEG_RATIO),
        "tenure_days": F.when(has & F.col("signup_date").isNotNull(),
                              F.datediff(lit_date(as_of), "signup_date"))
                        .otherwise(C.DEFAULT_TENURE_DAYS),
    })
    return j.drop("is_veg_preference", "signup_date", "last_order", "cold_start").fillna(fills)


def train_orders_rail(rail: DataFrame, as_of: _dt.date) -> DataFrame:
    return distinct_rows(rail, ["user_id", "order_date", "click", "add_to_cart"]).filter(
        F.col("order_date") <= lit_date(as_of))
