"""Context, fire, cart, price, PMI and semantic features.

Cart features are computed once per request with higher-order array
functions, so no cart is exploded unless items must be looked up.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import (attach_scalars, cart_item_ids, cart_items, distinct_rows,
                                         latest_checkouts, lit_date, meal_period_from_hour,
                                         train_orders, users_mean_spend)


def context_features(orders: DataFrame) -> DataFrame:
    """Cyclic hour and weekday encodings (Monday = 0), meal period and holiday flag."""
    o = distinct_rows(orders, ["order_hour", "order_date", "mealtime"])
    h = F.col("order_hour")
    known = h.isNotNull() & (h >= 0)
    ang = 2 * math.pi * h / 24
    dow = 2 * math.pi * F.weekday("order_date") / 7
    return o.select(
        "order_id",
        F.when(known, F.sin(ang)).otherwise(0.0).alias("hour_sin"),
        F.when(known, F.cos(ang)).otherwise(0.0).alias("hour_cos"),
        F.sin(dow).alias("dow_sin"), F.cos(dow).alias("dow_cos"),
        F.coalesce(F.col("mealtime"), meal_period_from_hour(h)).alias("meal_period"),
        F.lit(0).alias("holiday"))


CONTEXT_FEATURES_SQL = """
select order_id,
  case when order_hour >= 0 then sin(2 * pi() * order_hour / 24) else 0 end as hour_sin,
  case when order_hour >= 0 then cos(2 * pi() * order_hour / 24) else 0 end as hour_cos,
  sin(2 * pi() * ((dayofweek(order_date) + 6) % 7) / 7) as dow_sin,
  cos(2 * pi() * ((dayofweek(order_date) + 6) % 7) / 7) as dow_cos,
  mealtime as meal_period, 0 as holiday
from (select distinct * from food_orders) o
"""


def fatigue_factor(fire):
    return 1.0 / (1.0 + 0.3 * (fire - 1))


def fire_features(rail: DataFrame) -> DataFrame:
    """First-fire and late-fire (3+) flags and fatigue = 1 / (1 + 0.3 (fire - 1))."""
    f = rail.select("order_id", "fire_sequence").distinct()
    fs = F.col("fire_sequence")
    return f.select("order_id", "fire_sequence",
                    F.when(fs == 1, 1).otherwise(0).alias("first_fire"),
                    F.when(fs >= 3, 1).otherwise(0).alias("late_fire"),
                    fatigue_factor(fs).alias("fatigue"))


FIRE_FEATURES_SQL = """
select distinct order_id, fire_sequence, case when fire_sequence = 1 then 1 else 0 end as first_fire,
  case when fire_sequence >= 3 then 1 else 0 end as late_fire, 1 / (1 + 0.3 * (fire_sequence - 1)) as fatigue
from rail_impressions
"""


def _is_category(c: str):
    return lambda x: x["category"] == c


def cart_features(checkouts: DataFrame, orders: DataFrame) -> DataFrame:
    """Size, total, mean price, category flags, last category and budget headroom
    of each live cart against the user's usual spend (350 without orders)."""
    req = latest_checkouts(checkouts)
    usual = users_mean_spend(orders)
    j = req.join(usual, "user_id", "left")
    items = F.col("items")
    total = F.aggregate(items, F.lit(0.0),
                        lambda acc, x: acc + F.coalesce(x["price"] * F.coalesce(x["quantity"], F.lit(1)), F.lit(0.0)))
    prices = F.filter(F.transform(items, lambda x: x["price"]), lambda p: p.isNotNull())
    mean_price = F.when(F.size(prices) > 0,
                        F.aggregate(prices, F.lit(0.0), lambda a, p: a + p) / F.size(prices)
                        ).otherwise(C.DEFAULT_MEAN_PRICE)
    u = F.coalesce(F.col("usual"), F.lit(C.DEFAULT_AOV))
    out = j.select(
        "order_id", F.greatest(F.size(items), F.lit(1)).cast("int").alias("n_items"),
        total.alias("total"), mean_price.alias("mean_price"),
        *[F.exists(items, _is_category(c)).cast("int").alias(f"has_{c}") for c in C.GENERIC_MEAL],
        F.element_at(items, -1)["category"].alias("last_category"), u.alias("_u"))
    return out.select(
        "order_id", "n_items", "total", "mean_price", *[f"has_{c}" for c in C.GENERIC_MEAL],
        "last_category", F.greatest(F.col("_u") - F.col("total"), F.lit(0.0)).alias("headroom"),
        (F.abs(F.col("total") - F.col("_u")) <= 0.3 * F.col("_u")).alias("in_budget"))


def cart_features_from_size(rail: DataFrame, menu_items: DataFrame, restaurants: DataFrame) -> DataFrame:
    """The cart estimated from its size alone, as at training time when only the
    size is logged: total = size × restaurant mean price, fixed price spread,
    and categories added as the cart grows."""
    f = (rail.groupBy("order_id", "fire_sequence")
         .agg(F.max("cart_size").alias("s"), F.first("restaurant_id").alias("restaurant_id")))
    mp = menu_items.groupBy("restaurant_id").agg(F.avg("price").alias("p"))
    j = f.join(mp, "restaurant_id", "left").join(restaurants.select("restaurant_id", "cuisine_type"),
                                                 "restaurant_id", "left")
    s, p = F.col("s"), F.col("p")
    return j.select(
        "order_id", "fire_sequence", (s * p).alias("total"), (1.5 * p).alias("price_max"),
        (0.6 * p).alias("price_min"), (0.3 * p).alias("price_std"), F.lit(1).alias("has_main"),
        F.when(s >= 2, 1).otherwise(0).alias("has_side"), F.when(s >= 3, 1).otherwise(0).alias("has_drink"),
        F.when(s >= 4, 1).otherwise(0).alias("has_dessert"),
        F.when((s >= 3) & (F.col("cuisine_type") == "North Indian"), 1).otherwise(0).alias("has_bread"),
        F.lit("main").alias("last_category"))


def request_templates(requests: DataFrame, restaurants: DataFrame, templates: DataFrame) -> DataFrame:
    """Attach the required categories of each request's restaurant cuisine.

    The template table has one row per cuisine and is broadcast.
    """
    r = restaurants.select("restaurant_id", "cuisine_type")
    t = F.broadcast(templates.select("cuisine_type", "required"))
    j = requests.join(r, "restaurant_id", "left").join(t, "cuisine_type", "left")
    return j.withColumn("required", F.coalesce(
        "required", F.array(*[F.lit(c) for c in C.DEFAULT_TEMPLATE])))


def completeness_columns(cats, required):
    """completeness, missing (template order), n_missing and generic score."""
    present = F.filter(required, lambda c: F.array_contains(cats, c))
    missing = F.filter(required, lambda c: ~F.array_contains(cats, c))
    generic = F.aggregate(F.array(*[F.array_contains(cats, c).cast("double") for c in C.GENERIC_MEAL]),
                          F.lit(0.0), lambda a, x: a + x) / len(C.GENERIC_MEAL)
    return {
        "completeness": F.size(present) / F.size(required),
        "missing": missing, "n_missing": F.size(missing).cast("int"), "generic": generic,
    }


def meal_completeness(checkouts: DataFrame, restaurants: DataFrame, templates: DataFrame) -> DataFrame:
    """Share of the cuisine's required categories in each live cart, the missing
    ones and the generic main/side/drink/dessert score."""
    return request_completeness(latest_checkouts(checkouts), restaurants, templates)


def request_completeness(req: DataFrame, restaurants: DataFrame, templates: DataFrame) -> DataFrame:
    """Meal completeness of requests that are already one row per order."""
    j = request_templates(req.select("order_id", "restaurant_id", "items"), restaurants, templates)
    cats = F.filter(F.transform("items", lambda x: x["category"]),
                    lambda c: c.isNotNull() & (c != "unknown"))
    cols = completeness_columns(cats, F.col("required"))
    return j.select("order_id", *[v.alias(k) for k, v in cols.items()])


def cart_embedding(checkouts: DataFrame, vectors: DataFrame, dim: int = 50) -> DataFrame:
    """Mean of the cart entries' item vectors; unknown items count as zeros."""
    req = latest_checkouts(checkouts).select("order_id", "items")
    e = req.select("order_id", F.posexplode_outer("items").alias("i", "it")).select(
        "order_id", "i", F.col("it")["item_id"].alias("item_id"))
    j = e.join(vectors.select("item_id", "vec"), "item_id", "left")
    zeros = F.array_repeat(F.lit(0.0), dim)
    agg = j.groupBy("order_id").agg(
        F.count("i").alias("_n"),
        F.collect_list(F.when(F.col("i").isNotNull(), F.coalesce("vec", zeros))).alias("_vs"))
    summed = F.aggregate("_vs", zeros, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))
    return agg.select("order_id", F.when(F.col("_n") > 0, F.transform(summed, lambda x: x / F.col("_n")))
                      .otherwise(zeros).alias("vec"))


def exact_cart_statistics(checkouts: DataFrame, menu_items: DataFrame, ppmi: DataFrame) -> DataFrame:
    """True price spread, veg share and pairwise PMI statistics of each live cart."""
    req = latest_checkouts(checkouts).select("order_id", "items")
    ent = req.select("order_id", F.explode_outer("items").alias("it")).select(
        "order_id", F.col("it")["item_id"].alias("item_id"), F.col("it")["price"].alias("price"))
    veg = menu_items.select("item_id", F.col("is_veg").cast("double").alias("veg"))
    pstat = ent.join(veg, "item_id", "left").groupBy("order_id").agg(
        F.max("price").alias("price_max"), F.min("price").alias("price_min"),
        F.stddev_pop("price").alias("price_std"), F.avg("veg").alias("veg_share"))
    ids = req.select("order_id", F.explode(cart_item_ids("items")).alias("item_id"))
    a = ids.select("order_id", F.col("item_id").alias("item_a"))
    b = ids.select("order_id", F.col("item_id").alias("item_b"))
    pairs = a.join(b, "order_id").filter(F.col("item_a") < F.col("item_b"))
    pv = pairs.join(ppmi.select("item_a", "item_b", "pmi"), ["item_a", "item_b"], "left").groupBy("order_id").agg(
        F.avg(F.coalesce("pmi", F.lit(0.0))).alias("pmi_mean"),
        F.min(F.coalesce("pmi", F.lit(0.0))).alias("pmi_min"),
        F.stddev_pop(F.coalesce("pmi", F.lit(0.0))).alias("pmi_std"))
    return (req.select("order_id").join(pstat, "order_id", "left").join(pv, "order_id", "left")
            .select("order_id", "price_max", "price_min", "price_std", "veg_share",
                    "pmi_mean", "pmi_min", "pmi_std"))


def pmi_features(rail: DataFrame, pmi_pairs: DataFrame) -> DataFrame:
    """PMI of the shown item with the first cart item, and its derived columns."""
    r = distinct_rows(rail, ["item_id", "cart_state"]).select("interaction_id", "item_id",
                                   F.element_at(cart_items("cart_state"), 1).alias("item_a"))
    p = pmi_pairs.select("item_a", F.col("item_b").alias("item_id"), "pmi")
    m = F.coalesce(F.col("pmi"), F.lit(0.0))
    j = r.join(p, ["item_a", "item_id"], "left")
    return j.select("interaction_id", m.alias("pmi_max"), F.when(m > 2, 1).otherwise(0).alias("strong"),
                    (0.7 * m).alias("pmi_mean"), (0.3 * m).alias("pmi_min"), (0.2 * F.abs(m)).alias("pmi_spread"))


def spend_before(keys: DataFrame, orders: DataFrame) -> DataFrame:
    """As-of join: each (user_id, order_date) key with the user's mean order value
    over orders dated strictly before it (null if none).

    Keys and per-day order sums are unioned and swept by one running window per
    user, ordered by date with keys before orders of the same date.
    """
    daily = (distinct_rows(orders, ["user_id", "order_date", "total_amount"]).groupBy("user_id", "order_date")
             .agg(F.sum("total_amount").alias("_s"), F.count("total_amount").alias("_c")))
    k = keys.select("user_id", "order_date").distinct().select(
        "user_id", "order_date", F.lit(0).alias("_kind"), F.lit(0.0).alias("_s"), F.lit(0).cast("bigint").alias("_c"))
    u = k.unionByName(daily.select("user_id", "order_date", F.lit(1).alias("_kind"), "_s", "_c"))
    w = Window.partitionBy("user_id").orderBy("order_date", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    s = u.withColumns({"_ps": F.sum("_s").over(w), "_pc": F.sum("_c").over(w)})
    return s.filter(F.col("_kind") == 0).select(
        "user_id", "order_date", F.when(F.col("_pc") > 0, F.col("_ps") / F.col("_pc")).alias("usual"))


def price_features(rail: DataFrame, menu_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Shown item's price against the cart's mean price and the user's remaining
    budget; usual spend uses only orders dated before the impression."""
    r = distinct_rows(rail, ["user_id", "order_date", "item_id", "cart_state"])
    price = menu_items.select("item_id", "price")
    cart = (r.select("interaction_id", F.explode(cart_items("cart_state")).alias("item_id"))
            .join(price, "item_id").groupBy("interaction_id")
            .agg(F.avg("price").alias("_cm"), F.sum("price").alias("_ct")))
    usual = spend_before(r, orders)
    j = (r.join(price, "item_id", "left").join(cart, "interaction_id", "left")
         .join(usual, ["user_id", "order_date"], "left"))
    p = F.coalesce("price", F.lit(0.0))
    cm = F.coalesce("_cm", F.lit(C.DEFAULT_MEAN_PRICE))
    ct = F.coalesce("_ct", F.lit(0.0))
    u = F.coalesce("usual", F.lit(C.DEFAULT_AOV))
    head = F.greatest(u - ct, F.lit(0.0))
    return j.select("interaction_id", (p / F.greatest(cm, F.lit(1.0))).alias("price_ratio"),
                    (p / F.greatest(head, F.lit(1.0))).alias("headroom_ratio"),
                    (ct + p <= 1.3 * u).alias("fits_budget"))


def standardize(orders: DataFrame, cols=("total_amount", "item_count"),
                as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """(x - mean) / (population std + 1e-8) with statistics of the train period;
    non-finite results become 0."""
    o = distinct_rows(orders, list(cols))
    stats = train_orders(orders, as_of).agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    j = attach_scalars(o.select("order_id", *cols), stats)

    def z(c):
        v = (F.col(c) - F.col(f"_m_{c}")) / (F.col(f"_s_{c}") + 1e-8)
        return F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")), v).otherwise(0.0)
    return j.select("order_id", *[z(c).alias(f"z_{c}") for c in cols])


STANDARDIZE_SQL = """
with o as (select distinct * from food_orders),
s as (select avg(total_amount) as mt, stddev_pop(total_amount) as st, avg(item_count) as mi,
        stddev_pop(item_count) as si from o where order_date <= date '2025-04-30')
select order_id, coalesce((total_amount - mt) / (st + 1e-8), 0) as z_total_amount,
  coalesce((item_count - mi) / (si + 1e-8), 0) as z_item_count from o, s
"""
