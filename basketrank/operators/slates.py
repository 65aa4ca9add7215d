"""Slate construction for tables of live requests.

Each request's candidates are its restaurant's menu (at most a few dozen
items), so per-request windows stay small. The join of requests to menus is
on the restaurant key; a very busy restaurant is split by adaptive skew-join
handling rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import (cart_item_ids, cart_items, distinct_rows, latest_checkouts,
                                         round_half_up, users_mean_spend)


def requests_from_checkouts(checkouts: DataFrame) -> DataFrame:
    """Latest retry per order as a request with its distinct cart item ids."""
    return latest_checkouts(checkouts).withColumn("cart", cart_item_ids("items"))


def candidates(requests: DataFrame, menu_items: DataFrame, diners: DataFrame) -> DataFrame:
    """The restaurant's menu minus the cart, veg only for veg diners.

    Unknown users are unrestricted. Returns (order_id, item_id) plus the
    menu columns needed downstream.
    """
    r = requests.select("order_id", "user_id", "restaurant_id", "cart")
    veg = diners.select("user_id", F.col("is_veg_preference").alias("_veg"))
    m = menu_items.select("restaurant_id", "item_id", "category", "is_veg", "is_bestseller", "price")
    j = r.join(veg, "user_id", "left").join(m, "restaurant_id")
    j = j.filter(~F.array_contains("cart", F.col("item_id")))
    return j.filter(~F.coalesce(F.col("_veg"), F.lit(False)) | F.coalesce(F.col("is_veg"), F.lit(False))).drop("_veg")


CANDIDATES_SQL = """
with c as (select *, row_number() over (partition by order_id order by ts desc) as rn from checkouts),
r as (select order_id, user_id, restaurant_id,
        list_distinct(list_filter([x.item_id for x in items], lambda x: x is not null)) as cart from c where rn = 1)
select r.order_id, m.item_id from r join menu_items m on m.restaurant_id = r.restaurant_id
left join diners d on d.user_id = r.user_id
where not list_contains(r.cart, m.item_id) and (not coalesce(d.is_veg_preference, false) or coalesce(m.is_veg, false))
"""


def fatigue_state(requests: DataFrame) -> DataFrame:
    """State before each request, per user and UTC calendar day.

    fire_count = earlier requests that day; shown = times each item appeared in
    earlier slates; penalty = 0.05 per earlier showing not accepted; prev_slate
    = the previous slate by position. Earlier slates are gathered with one
    running window per (user, day).
    """
    r = requests.select(
        "order_id", "user_id", "ts", F.to_date("ts").alias("_day"),
        F.transform(F.array_sort(F.transform("recs_shown", lambda s: F.struct(s["position"].alias("p"),
                                                                             s["item_id"].alias("i")))),
                    lambda s: s["i"]).alias("_shown"),
        F.coalesce("recs_accepted", F.array().cast("array<string>")).alias("_acc"))
    r = r.withColumn("_rej", F.filter("_shown", lambda i: ~F.array_contains(F.col("_acc"), i)))
    w = Window.partitionBy("user_id", "_day").orderBy("ts", "order_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    s = r.select(
        "order_id", "user_id",
        (F.row_number().over(w) - 1).cast("int").alias("fire_count"),
        F.flatten(F.collect_list("_shown").over(before)).alias("_es"),
        F.flatten(F.collect_list("_rej").over(before)).alias("_er"),
        F.coalesce(F.lag("_shown").over(w), F.array().cast("array<string>")).alias("prev_slate"))
    return s.select("order_id", "user_id", "fire_count",
                    count_map(F.col("_es")).alias("shown"),
                    F.transform_values(count_map(F.col("_er")), lambda k, v: v * 0.05).alias("penalty"),
                    "prev_slate")


def count_map(arr):
    """map<value, int> of occurrence counts of an array's elements."""
    return F.map_from_entries(F.transform(
        F.array_distinct(arr), lambda x: F.struct(x, F.size(F.filter(arr, lambda y: y == x)).cast("int"))))


def capped_candidates(cands: DataFrame, state: DataFrame, cap: int = 3) -> DataFrame:
    """Drop candidates already shown ``cap`` or more times to the user that day."""
    s = state.select("order_id", "shown")
    j = cands.join(s, "order_id", "left")
    return j.filter(F.coalesce(F.col("shown")[F.col("item_id")], F.lit(0)) < cap).drop("shown")


def cart_pmi(cands: DataFrame, requests: DataFrame, ppmi: DataFrame) -> DataFrame:
    """(order_id, item_id, pmi_sum, pmi_best, partner): positive PMI of each
    candidate with the request's cart, summed and at its best cart partner.

    The PMI table holds each unordered pair once (item_a < item_b); a pair is
    looked up by its smaller and larger id, so the table is read once."""
    cart = requests.select("order_id", F.explode("cart").alias("cart_item"))
    pairs = ppmi.select("item_a", "item_b", "pmi")
    j = (cands.select("order_id", "item_id").join(cart, "order_id")
         .withColumns({"item_a": F.least("cart_item", "item_id"), "item_b": F.greatest("cart_item", "item_id")})
         .join(pairs, ["item_a", "item_b"]))
    return j.groupBy("order_id", "item_id").agg(
        F.sum("pmi").alias("pmi_sum"), F.max("pmi").alias("pmi_best"),
        F.min_by("cart_item", F.struct((-F.col("pmi")).alias("p"), F.col("cart_item").alias("c"))).alias("partner"))


def heuristic_slate(cands: DataFrame, requests: DataFrame, ppmi: DataFrame, popularity: DataFrame,
                    completeness: DataFrame, k: int = 10, per_category: int = 2) -> DataFrame:
    """min(0.3 PMI sum, 0.6) + 0.25 missing category + 0.15 popularity + 0.05
    bestseller (under 0.01: 0.1 popularity + 0.05); at most two per category,
    then the first ``k``."""
    pm = cart_pmi(cands, requests, ppmi)
    pop = popularity.select("item_id", F.col("popularity").alias("_pop"))
    miss = completeness.select("order_id", "missing")
    j = cands.join(pm, ["order_id", "item_id"], "left").join(pop, "item_id", "left").join(miss, "order_id", "left")
    p = F.coalesce("pmi_sum", F.lit(0.0))
    popc = F.coalesce("_pop", F.lit(0.0))
    gap = F.coalesce(F.array_contains("missing", F.col("category")), F.lit(False)).cast("double")
    best = F.coalesce(F.col("is_bestseller"), F.lit(False)).cast("double")
    raw = F.least(0.3 * p, F.lit(0.6)) + 0.25 * gap + 0.15 * popc + 0.05 * best
    j = j.withColumn("score", F.when(raw < 0.01, 0.1 * popc + 0.05).otherwise(raw))
    wc = Window.partitionBy("order_id", "category").orderBy(F.col("score").desc(), "item_id")
    j = j.withColumn("_cr", F.row_number().over(wc)).filter(F.col("_cr") <= per_category)
    w = Window.partitionBy("order_id").orderBy(F.col("score").desc(), "item_id")
    j = j.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return j.select("order_id", "rank", "item_id", "category", "score", "is_bestseller", "missing",
                    "partner", "pmi_best")


def display_scores(slates: DataFrame) -> DataFrame:
    """Scores rescaled for display: by maximum, min-max, linear decay from 1 to
    0.5 down the slate (2 decimals) and reciprocal rank."""
    w = Window.partitionBy("order_id")
    mx, mn, n = F.max("score").over(w), F.min("score").over(w), F.count(F.lit(1)).over(w)
    rank = F.col("rank")
    return slates.select(
        "order_id", "rank",
        round_half_up(F.when(mx == 0, 1.0).otherwise(F.col("score") / mx), 2).alias("by_max"),
        round_half_up(F.when(mx == mn, 1.0).otherwise((F.col("score") - mn) / (mx - mn)), 2).alias("min_max"),
        round_half_up(1 - 0.5 * (rank - 1) / F.greatest(n - 1, F.lit(1)), 2).alias("linear"),
        (1.0 / rank).alias("reciprocal"))


def rule_reasons(slates: DataFrame) -> DataFrame:
    """First applicable reason: pairs with a cart item, completes the meal,
    bestseller, else generic. The wording names the partner or category."""
    return with_rule_reasons(slates).select("order_id", "rank", "reason_type", "partner", "reason")


def with_rule_reasons(slates: DataFrame) -> DataFrame:
    """The slate rows with their reason type, partner and wording added."""
    pairs = F.col("pmi_best").isNotNull() & (F.col("pmi_best") > 0)
    comp = F.coalesce(F.array_contains("missing", F.col("category")), F.lit(False))
    typ = (F.when(pairs, "pairs").when(comp, "completes")
           .when(F.coalesce("is_bestseller", F.lit(False)), "bestseller").otherwise("generic"))
    text = (F.when(typ == "pairs", F.format_string("Goes well with %s", F.col("partner")))
            .when(typ == "completes", F.format_string("Completes your meal with a %s", F.col("category")))
            .when(typ == "bestseller", F.lit("Bestseller at this restaurant"))
            .otherwise(F.lit("Popular add-on")))
    return slates.withColumns({"reason_type": typ, "partner": F.when(typ == "pairs", F.col("partner")),
                               "reason": text})


def pmi_slate(cands: DataFrame, requests: DataFrame, ppmi: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` candidates by summed positive PMI with the cart; items without a pair are left out."""
    pm = cart_pmi(cands, requests, ppmi)
    w = Window.partitionBy("order_id").orderBy(F.col("pmi_sum").desc(), "item_id")
    return (pm.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("order_id", "rank", "item_id", F.col("pmi_sum").alias("score")))


def popularity_slate(cands: DataFrame, popularity: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` candidates by sales popularity (0 if unsold)."""
    j = cands.join(popularity.select("item_id", "popularity"), "item_id", "left").withColumn(
        "score", F.coalesce("popularity", F.lit(0.0)))
    w = Window.partitionBy("order_id").orderBy(F.col("score").desc(), "item_id")
    return (j.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("order_id", "rank", "item_id", "score"))


def refire_decisions(rail: DataFrame, menu_items: DataFrame, orders: DataFrame,
                     max_fires: int = 5, budget_factor: float = 1.5) -> DataFrame:
    """Whether the rail may fire again: stop at the fire limit, after two fires
    running without a click, or when the cart exceeds 1.5 × usual spend."""
    r = distinct_rows(rail, ["order_id", "fire_sequence", "click", "user_id", "cart_state"])
    fires = r.groupBy("order_id", "fire_sequence").agg(
        F.bool_or("click").alias("clicked"), F.first("user_id").alias("user_id"),
        F.min("cart_state").alias("cart_state"))
    price = menu_items.select("item_id", "price")
    cv = (fires.select("order_id", "fire_sequence", F.explode(cart_items("cart_state")).alias("item_id"))
          .join(price, "item_id").groupBy("order_id", "fire_sequence").agg(F.sum("price").alias("_cv")))
    j = (fires.join(cv, ["order_id", "fire_sequence"], "left")
         .join(users_mean_spend(orders), "user_id", "left"))
    w = Window.partitionBy("order_id").orderBy("fire_sequence")
    prev_clicked = F.lag("clicked").over(w)
    j = j.withColumn("_prev", prev_clicked)
    cart_value = F.coalesce("_cv", F.lit(0.0))
    usual = F.coalesce("usual", F.lit(C.DEFAULT_AOV))
    reason = (F.when(F.col("fire_sequence") >= max_fires, "max_fires")
              .when(~F.col("clicked") & (F.col("_prev") == F.lit(False)), "no_clicks")
              .when(cart_value > budget_factor * usual, "over_budget"))
    return j.select("order_id", "fire_sequence", "clicked", reason.isNull().alias("refire"), reason.alias("reason"))


def slate_value(requests: DataFrame, posteriors: DataFrame, menu_items: DataFrame,
                gamma: float = 0.9) -> DataFrame:
    """Discounted expected value of each logged slate and its diversity checks."""
    s = requests.select("order_id", F.explode("recs_shown").alias("r")).select(
        "order_id", F.col("r")["item_id"].alias("item_id"), F.col("r")["position"].alias("position"))
    j = (s.join(posteriors.select("item_id", "accept_rate"), "item_id", "left")
         .join(menu_items.select("item_id", "price", "category"), "item_id", "left"))
    v = F.pow(F.lit(gamma), F.col("position") - 1) * F.coalesce("accept_rate", F.lit(0.0)) * F.coalesce("price", F.lit(0.0))
    per_cat = j.filter(F.col("category").isNotNull()).groupBy("order_id", "category").agg(F.count(F.lit(1)).alias("_n"))
    cap = per_cat.groupBy("order_id").agg(F.max("_n").alias("_maxc"))
    agg = j.groupBy("order_id").agg(
        F.sum(v).alias("value"),
        F.count_distinct(F.when((F.col("position") <= 5) & (F.col("category") != "unknown"), F.col("category"))).alias("_top5"))
    return agg.join(cap, "order_id", "left").select(
        "order_id", "value", (F.col("_top5") >= 2).alias("diverse_top5"),
        (F.coalesce("_maxc", F.lit(0)) <= 2).alias("cap_ok"))
