"""The model feature matrix, built the same way for logged rail rows and live requests.

Both sides are first brought to one row shape (user, restaurant, candidate
item, cart, context, fire, position), then the same joins and expressions
add every feature group, so a live request gets exactly the columns the
ranker was trained on. Orders and impressions count for a row only if they are
dated before it, so no row sees its own label or anything later.

Work that depends only on the cart (its prices, categories and text vector)
is done once per distinct cart and joined back, and the candidate's pair
statistics are looked up per (cart item, candidate) with an equi-join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import as_int, cart_items, distinct_rows
from basketrank.operators import baskets as ba
from basketrank.operators import items as it
from basketrank.operators import users as us
from basketrank.operators.history import ALL_DAYS, daily_pairs, pmi_before, totals_before
from basketrank.operators.retrieval import dot
from basketrank.operators.slates import candidates, requests_from_checkouts
from basketrank.operators.splits import split_of
from basketrank.session import checkpoint_root, stored

ID_COLUMNS = ["row_id", "order_id", "user_id", "restaurant_id", "item_id", "order_date"]
FEATURE_PREFIXES = ["position", "user_", "rest_", "item_", "ctx_", "fire_", "cart_", "pmi_", "sem_",
                    "price_", "aff_", "cross_"]
# Feature groups computed from each table of statistics; the other tables are small or serve them all.
READ_BY = {"pairs": {"pmi_", "sem_", "cross_"}, "restaurants": {"rest_", "cross_"}, "demand": {"item_", "cross_"},
           "users": {"user_", "price_", "aff_", "cross_"}}


def _slug(v: str) -> str:
    return v.lower().replace(" ", "_")


@dataclass
class FeatureStats:
    """What the matrix is built from: facts summed per entity and day, and fixed attributes."""
    user_days: DataFrame
    rail_days: DataFrame
    restaurant_days: DataFrame
    item_days: DataFrame
    days: DataFrame
    pairs: tuple[DataFrame, DataFrame, DataFrame]
    diners: DataFrame
    restaurants: DataFrame
    items: DataFrame
    vectors: DataFrame


def fit_stats(diners: DataFrame, restaurants: DataFrame, menu_items: DataFrame, orders: DataFrame,
              lines: DataFrame, rail: DataFrame) -> FeatureStats:
    """Daily sums of the whole history; ``assemble`` takes from them what lies before each row."""
    count = F.count(F.lit(1))
    bought = distinct_rows(orders, ["user_id", "restaurant_id", "order_date", "total_amount", "item_count",
                                    "is_weekend", "mealtime"])
    sold = stored(it.dated_lines(lines, orders, None).select(  # read three times
        "user_id", "item_id", "order_date", "category", "is_addon", "quantity"), "dated_lines")
    spent = [count.alias("n"), F.sum("total_amount").alias("amount"), F.sum("item_count").alias("n_items")]
    user_days = (bought.join(restaurants.select("restaurant_id", "cuisine_type"), "restaurant_id", "left")
                 .groupBy("user_id", "order_date").agg(
        *spent, F.sum(as_int("is_weekend")).alias("weekends"), F.max("order_date").alias("last"),
        F.count("cuisine_type").alias("n_cuisine"),
        *[F.count_if(F.col("mealtime") == p).alias(f"in_{p}") for p in C.MEAL_PERIODS],
        *[F.count_if(F.col("cuisine_type") == c).alias(f"from_{_slug(c)}") for c in C.CUISINES]))
    user_days = user_days.unionByName(sold.groupBy("user_id", "order_date").agg(
        count.alias("n_lines"), F.count_if("is_addon").alias("addons"),
        *[F.count_if(F.col("category") == c).alias(f"of_{c}") for c in C.CATEGORIES]), allowMissingColumns=True)
    rail_days = (distinct_rows(rail, ["user_id", "order_date", "click", "add_to_cart"]).groupBy("user_id", "order_date")
                 .agg(count.alias("shown"), F.sum(as_int("click")).alias("clicks"),
                      F.sum(as_int("add_to_cart")).alias("accepts")))
    item_days = sold.groupBy("item_id", "order_date").agg(
        count.alias("n"), F.count_if("is_addon").alias("addons"), F.sum("quantity").alias("quantity"))
    so_far = Window.partitionBy("item_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    best_seller = (item_days.select("order_date", F.sum("quantity").over(so_far).alias("q")).groupBy("order_date")
                   .agg(F.max("q").alias("top_quantity")))
    days = bought.groupBy("order_date").agg(*spent).unionByName(best_seller, allowMissingColumns=True)
    known = (it.restaurant_attributes(restaurants).join(it.menu_stats(menu_items), "restaurant_id", "left"))
    known = restaurants.select("restaurant_id", "cuisine_type").join(known.select(
        "restaurant_id", *[F.col(c).cast("double").alias("rest_" + c) for c in known.columns if c != "restaurant_id"]),
        "restaurant_id")
    fixed = it.item_attributes(menu_items)
    items = menu_items.select("item_id", "restaurant_id", "category", "price", as_int("is_veg").alias("is_veg"),
                              F.col("price").cast("double").alias("item_price"),
                              as_int("is_veg").cast("double").alias("item_is_veg"),
                              as_int("is_bestseller").cast("double").alias("item_bestseller")).join(
        fixed.select("item_id", *[F.col(c).cast("double").alias("item_" + c) for c in fixed.columns if c != "item_id"]),
        "item_id")
    # Each table is read by several joins of the matrix; materialise it once in
    # the shared checkpoint folder so its lineage is computed a single time.
    checkpoint_root(diners.sparkSession)
    return FeatureStats(
        *[df.checkpoint() for df in (user_days, rail_days, bought.groupBy("restaurant_id", "order_date").agg(*spent),
                                     item_days, days)],
        tuple(df.checkpoint() for df in daily_pairs(lines, orders)),
        diners.select("user_id", as_int("is_veg_preference").cast("double").alias("_veg_user"), "signup_date"),
        known, items.checkpoint(), it.tfidf_embeddings(menu_items).checkpoint())


def rail_rows(rail: DataFrame) -> DataFrame:
    """Logged rail impressions (exact repeats once) in the common row shape, with label and split."""
    r = distinct_rows(rail)
    return r.select(
        F.col("interaction_id").alias("row_id"), "order_id", "user_id", "restaurant_id", "item_id",
        F.filter(cart_items("cart_state"), lambda x: x != "").alias("cart"), "cart_size", "order_date",
        F.when(F.col("order_hour") >= 0, F.col("order_hour")).alias("hour"), "mealtime", "city",
        "is_weekend", "fire_sequence", "position", as_int("add_to_cart").alias("label"),
        split_of().alias("split"))


def request_rows(checkouts: DataFrame, menu_items: DataFrame, diners: DataFrame, position: int = 1) -> DataFrame:
    """Live requests' candidates (menu minus cart, veg rule applied) in the common
    row shape; every candidate is scored at the same fixed position."""
    req = requests_from_checkouts(checkouts)
    cands = candidates(req, menu_items, diners).select("order_id", "item_id")
    r = req.select("order_id", "user_id", "restaurant_id", "cart", F.size("cart").alias("cart_size"),
                   F.to_date("ts").alias("order_date"), F.hour("ts").alias("hour"),
                   F.col("meal_period").alias("mealtime"), "city",
                   F.dayofweek("ts").isin(1, 7).alias("is_weekend"), "fire_sequence")
    return cands.join(r, "order_id").select(
        F.concat_ws(":", "order_id", "item_id").alias("row_id"), "order_id", "user_id", "restaurant_id",
        "item_id", "cart", "cart_size", "order_date", "hour", "mealtime", "city", "is_weekend",
        "fire_sequence", F.lit(position).alias("position"))


def _sums_before(rows: DataFrame, days: DataFrame, by: list[str], **more) -> DataFrame:
    """Totals before each row's date of every count in ``days``, and those in ``more``."""
    columns = [c for c in days.columns if c not in (*by, "order_date", "last", "top_quantity")]
    return totals_before(rows, days, by, {c: (F.sum, c, ALL_DAYS) for c in columns} | more)


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))


def _user_table(rows: DataFrame, stats: FeatureStats) -> DataFrame:
    """(user_id, order_date) with the user's orders and rail behaviour of earlier days; null without any."""
    u = _sums_before(rows, stats.user_days, ["user_id"], freq_30=(F.sum, "n", 30), freq_90=(F.sum, "n", 90),
                     last=(F.max, "last", ALL_DAYS))
    everyone = _sums_before(rows, stats.days, []).select("order_date", (
        F.col("amount") / F.greatest(F.col("n_items"), F.col("n"))).alias("_item_value"))
    shown = _sums_before(rows, stats.rail_days, ["user_id"])
    u = (u.join(everyone, "order_date", "left").join(shown, ["user_id", "order_date"], "left")
         .join(stats.diners, "user_id", "left").withColumn("_recency", F.datediff("order_date", "last")))
    has = F.col("n") > 0
    return u.select(
        "user_id", "order_date", *[c.cast("double").alias("user_" + name) for name, c in {
            "n_orders": F.col("n"), "freq_30": F.col("freq_30"), "freq_90": F.col("freq_90"),
            "recency_days": F.col("_recency"), "aov": _share("amount", "n"), "mean_items": _share("n_items", "n"),
            "weekend_share": _share("weekends", "n"), "addon_share": _share("addons", "n_lines"),
            "sensitivity": _share("amount", "n") / F.col("_item_value"),
            "coverage": F.when(has, sum((as_int(F.col(f"in_{p}") > 0) for p in C.MEAL_PERIODS), F.lit(0))
                               / len(C.MEAL_PERIODS)),
            "segment": F.when(has, us.rfm_code(F.col("n"), F.col("_recency"))),
            "cold_start_flag": F.when(has, as_int(F.col("n") < 3)), "veg_ratio": F.when(has, F.col("_veg_user")),
            "tenure_days": F.when(has, F.datediff("order_date", "signup_date")),
            "rail_click": _share("clicks", "shown"), "rail_accept": _share("accepts", "shown"),
            **{f"share_{p}": _share(f"in_{p}", "n") for p in C.MEAL_PERIODS},
            **{f"cuisine_{_slug(c)}": _share(f"from_{_slug(c)}", "n_cuisine") for c in C.CUISINES},
            **{f"share_{c}": _share(f"of_{c}", "n_lines") for c in C.CATEGORIES}}.items()])


def _restaurant_table(rows: DataFrame, stats: FeatureStats) -> DataFrame:
    """(restaurant_id, order_date) with the mean value of earlier orders and the last month's volume."""
    r = _sums_before(rows, stats.restaurant_days, ["restaurant_id"], month=(F.sum, "n", 30))
    return r.select("restaurant_id", "order_date", F.coalesce(_share("amount", "n"), F.lit(C.DEFAULT_AOV)).alias("rest_aov"),
                    F.coalesce(F.col("month").cast("double"), F.lit(0.0)).alias("rest_monthly_orders"))


def _demand_table(rows: DataFrame, stats: FeatureStats) -> DataFrame:
    """(item_id, order_date) with earlier demand, for the whole menu of every restaurant and day in ``rows``."""
    menus = rows.select("restaurant_id", "order_date").distinct().join(
        stats.items.select("restaurant_id", "item_id"), "restaurant_id")
    d = _sums_before(menus, stats.item_days, ["item_id"], n7=(F.sum, "n", 7), n30=(F.sum, "n", 30))
    top = totals_before(rows, stats.days, [], {"_top": (F.max, "top_quantity", ALL_DAYS)})
    d = menus.join(d.fillna(0, ["n7", "n30", "quantity"]), ["item_id", "order_date"]).join(top, "order_date")
    w = Window.partitionBy("restaurant_id", "order_date", F.col("n30") > 0).orderBy(F.col("n30").desc(), "item_id")
    return d.select(
        "item_id", "order_date", *[c.cast("double").alias("item_" + name) for name, c in {
            "n7": F.col("n7"), "n30": F.col("n30"), "velocity": 4.3 * F.col("n7") / F.greatest(F.col("n30"), F.lit(1)),
            "addon_share": F.coalesce(_share("addons", "n"), F.lit(C.DEFAULT_ADDON_RATE)),
            "rank": F.when(F.col("n30") > 0, F.row_number().over(w)).otherwise(999),
            "popularity": F.coalesce(_share("quantity", "_top"), F.lit(0.0))}.items()])


def _cart_table(rows: DataFrame, stats: FeatureStats, dim: int = 50) -> DataFrame:
    """Per distinct cart: known prices and categories, veg share and the mean text vector."""
    carts = rows.select("cart").distinct().withColumn("_ck", F.array_join("cart", "|"))
    e = carts.select("_ck", F.explode_outer("cart").alias("item_id"))
    it_ = stats.items.select("item_id", "price", "category", "is_veg")
    v = stats.vectors.select("item_id", "vec")
    j = e.join(it_, "item_id", "left").join(v, "item_id", "left")
    zeros = F.array_repeat(F.lit(0.0), dim)
    g = j.groupBy("_ck").agg(
        F.sum("price").alias("_total"), F.avg("price").alias("_mean"), F.max("price").alias("_pmax"),
        F.min("price").alias("_pmin"), F.stddev_pop("price").alias("_pstd"), F.avg("is_veg").alias("_veg"),
        F.collect_set(F.when(F.col("category").isin(C.KNOWN_CATEGORIES), F.col("category"))).alias("_cats"),
        F.count("item_id").alias("_n"),
        F.collect_list(F.when(F.col("item_id").isNotNull(), F.coalesce("vec", zeros))).alias("_vs"))
    summed = F.aggregate("_vs", zeros, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b))
    g = g.withColumn("_cvec", F.when(F.col("_n") > 0, F.transform(summed, lambda x: x / F.col("_n")))
                     .otherwise(zeros))
    return g.select("_ck", "_total", "_mean", "_pmax", "_pmin", "_pstd", "_veg", "_cats", "_cvec")


def _pair_table(rows: DataFrame, stats: FeatureStats) -> DataFrame:
    """Per row: best, mean and lowest signed PMI of the candidate with the cart items (missing pairs 0)."""
    pairs = rows.select("row_id", "order_date", F.col("item_id").alias("item_b"),
                        F.explode(F.array_distinct("cart")).alias("item_a"))
    j = pairs.join(pmi_before(pairs, stats.pairs), ["item_a", "item_b", "order_date"], "left")
    v = F.coalesce("pmi", F.lit(0.0))
    return j.groupBy("row_id").agg(F.max(v).alias("pmi_max"), F.avg(v).alias("pmi_mean"), F.min(v).alias("pmi_min"))


def assemble(rows: DataFrame, stats: FeatureStats, groups: list[str] = FEATURE_PREFIXES) -> DataFrame:
    """The feature groups for rows in the common shape; missing values become defaults or 0.

    Only statistics that the ``groups`` are computed from are looked up.
    Each join but those with small tables shuffles the rows, so narrow features are
    joined first and the wide ones of users, restaurants and items last.
    """
    rows = stored(rows.withColumn("_ck", F.array_join("cart", "|")), "matrix_rows")  # read by every table below
    # Templates are the fixed ones of each cuisine: learned ones would know later orders.
    templates = ba.default_templates(rows.sparkSession).select("cuisine_type", F.col("default").alias("_req"))
    zeros = F.array_repeat(F.lit(0.0), 50)
    ivec = F.coalesce(F.col("_ivec"), zeros)
    cvec = F.coalesce(F.col("_cvec"), zeros)

    def table(name: str, build) -> DataFrame:
        """Without a group that reads it, a table stays empty, and joining it costs nothing."""
        found = build(rows, stats)
        return found if READ_BY[name] & set(groups) else found.filter(F.lit(False))

    j = rows.drop("cart")
    if READ_BY["pairs"] & set(groups):
        j = j.join(_pair_table(rows, stats), "row_id", "left")
    else:
        j = j.withColumns({c: F.lit(0.0) for c in ("pmi_max", "pmi_mean", "pmi_min")})
    j = (j.join(table("restaurants", _restaurant_table), ["restaurant_id", "order_date"], "left")
         .join(table("demand", _demand_table), ["item_id", "order_date"], "left")
         .join(_cart_table(rows, stats), "_ck", "left")
         .join(stats.vectors.select("item_id", F.col("vec").alias("_ivec")), "item_id", "left")
         .withColumns({"_inorm": F.sqrt(dot(ivec, ivec)), "_cnorm": F.sqrt(dot(cvec, cvec)), "_dot": dot(ivec, cvec)})
         .drop("_ivec", "_cvec", "_ck")
         .join(stats.items.drop("price", "is_veg", "restaurant_id"), "item_id", "left")
         .join(table("users", _user_table), ["user_id", "order_date"], "left")
         .join(stats.restaurants, "restaurant_id", "left")
         .join(templates, "cuisine_type", "left"))
    user_defaults = {
        "user_n_orders": 0.0, "user_freq_30": 0.0, "user_freq_90": 0.0, "user_recency_days": float(C.DEFAULT_RECENCY),
        "user_aov": C.DEFAULT_AOV, "user_mean_items": C.DEFAULT_BASKET, "user_weekend_share": C.DEFAULT_WEEKEND_SHARE,
        "user_addon_share": C.DEFAULT_ADDON_RATE, "user_sensitivity": 1.0, "user_coverage": 0.0,
        "user_segment": 4.0, "user_cold_start_flag": 1.0, "user_veg_ratio": C.DEFAULT_VEG_RATIO,
        "user_tenure_days": float(C.DEFAULT_TENURE_DAYS),
        "user_rail_click": C.DEFAULT_CLICK_RATE, "user_rail_accept": C.DEFAULT_ACCEPT_RATE}
    user_defaults.update({f"user_share_{p}": 1.0 / len(C.MEAL_PERIODS) for p in C.MEAL_PERIODS})
    user_defaults.update({f"user_cuisine_{_slug(c)}": 1.0 / len(C.CUISINES) for c in C.CUISINES})
    user_defaults.update({f"user_share_{c}": 1.0 / len(C.CATEGORIES) for c in C.CATEGORIES})
    j = j.fillna({k: v for k, v in user_defaults.items() if k in j.columns})
    h = F.col("hour")
    ang = 2 * math.pi * h / 24
    dow = 2 * math.pi * F.weekday("order_date") / 7
    fire = F.col("fire_sequence")
    req = F.coalesce(F.col("_req"), F.array(*[F.lit(c) for c in C.DEFAULT_TEMPLATE]))
    cats = F.coalesce(F.col("_cats"), F.array().cast("array<string>"))
    present = F.size(F.array_intersect(req, cats))
    inorm, cnorm = F.col("_inorm"), F.col("_cnorm")
    cos = F.when((inorm > 0) & (cnorm > 0), F.col("_dot") / (inorm * cnorm)).otherwise(0.0)
    s = F.greatest(cos, F.lit(0.0))
    layer1 = {
        "ctx_hour_sin": F.when(h.isNotNull(), F.sin(ang)).otherwise(0.0),
        "ctx_hour_cos": F.when(h.isNotNull(), F.cos(ang)).otherwise(0.0),
        "ctx_dow_sin": F.sin(dow), "ctx_dow_cos": F.cos(dow),
        **{f"ctx_meal_{p}": as_int(F.col("mealtime") == p).cast("double") for p in C.MEAL_PERIODS},
        **{f"ctx_city_{_slug(c)}": as_int(F.col("city") == c).cast("double") for c in C.CITIES},
        "ctx_weekend": as_int("is_weekend").cast("double"), "ctx_holiday": F.lit(0.0),
        "fire_first": as_int(fire == 1).cast("double"), "fire_late": as_int(fire >= 3).cast("double"),
        "fire_fatigue": 1.0 / (1.0 + 0.3 * (fire - 1)),
        "cart_size": F.greatest(F.col("cart_size"), F.lit(1)).cast("double"),
        "cart_total": F.coalesce("_total", F.lit(0.0)),
        "cart_mean_price": F.coalesce("_mean", F.lit(C.DEFAULT_MEAN_PRICE)),
        "cart_price_max": F.coalesce("_pmax", F.lit(0.0)), "cart_price_min": F.coalesce("_pmin", F.lit(0.0)),
        "cart_price_std": F.coalesce("_pstd", F.lit(0.0)), "cart_veg_share": F.coalesce("_veg", F.lit(0.0)),
        **{f"cart_has_{c}": as_int(F.array_contains(cats, c)).cast("double") for c in C.KNOWN_CATEGORIES},
        "cart_completeness": present / F.size(req),
        "cart_missing": (F.size(req) - present).cast("double"),
        "cart_generic": F.size(F.array_intersect(F.array(*[F.lit(c) for c in C.GENERIC_MEAL]), cats))
        / float(len(C.GENERIC_MEAL)),
        "pmi_max": F.coalesce("pmi_max", F.lit(0.0)), "pmi_mean": F.coalesce("pmi_mean", F.lit(0.0)),
        "pmi_min": F.coalesce("pmi_min", F.lit(0.0)),
        "sem_sim": s, "sem_sim_08": 0.8 * s, "sem_sim_05": 0.5 * s,
        "sem_item_norm": inorm, "sem_cart_norm": cnorm,
        "sem_norm_ratio": inorm / F.greatest(cnorm, F.lit(1e-8)),
        "aff_fills_gap": as_int(F.col("category").isin(C.KNOWN_CATEGORIES) & ~F.array_contains(cats, F.col("category"))
                                ).cast("double"),
        "aff_user_cat_share": F.coalesce(F.try_element_at(F.create_map(*[
            x for c in C.CATEGORIES for x in (F.lit(c), F.col(f"user_share_{c}"))]), F.col("category")), F.lit(0.0)),
        "aff_veg_match": as_int(F.col("item_is_veg") == as_int(F.col("user_veg_ratio") > 0.5)).cast("double"),
        "position": F.col("position").cast("double"),
    }
    j = j.withColumns(layer1)
    headroom = F.greatest(F.col("user_aov") - F.col("cart_total"), F.lit(0.0))
    layer2 = {
        "pmi_strong": as_int(F.col("pmi_max") > 2).cast("double"),
        "pmi_spread": F.col("pmi_max") - F.col("pmi_min"),
        "sem_complementarity": 0.5 * F.col("aff_fills_gap") + 0.5 * F.col("sem_sim"),
        "sem_name_overlap": 0.3 * F.col("sem_sim"),
        "sem_gap_sim": F.col("sem_sim") * F.col("aff_fills_gap"),
        "price_ratio": F.col("item_price") / F.greatest(F.col("cart_mean_price"), F.lit(1.0)),
        "price_headroom": headroom,
        "price_headroom_ratio": F.col("item_price") / F.greatest(headroom, F.lit(1.0)),
        "price_fits_budget": as_int(F.col("cart_total") + F.col("item_price") <= 1.3 * F.col("user_aov")).cast("double"),
    }
    j = j.withColumns(layer2)
    j = j.withColumn("sem_comp_pmi", F.col("sem_complementarity") * F.col("pmi_max"))
    j = j.withColumns(cross_features())
    feats = [c for c in feature_columns(j.columns) if c.startswith(tuple(groups))]
    extra = [c for c in ("label", "split") if c in j.columns]
    out = j.select(*ID_COLUMNS, *extra, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feats])
    return out


def cross_features() -> dict[str, Column]:
    """The 23 pairwise products of PMI, demand, price, bestseller, gap and add-on factors."""
    c = F.col
    return {
        "cross_pmi_completeness": c("pmi_max") * c("cart_completeness"),
        "cross_pmi_bestseller": c("pmi_max") * c("item_bestseller"),
        "cross_pmi_meal_coverage": c("pmi_max") * c("user_coverage"),
        "cross_pmi_fatigue": c("pmi_max") * c("fire_fatigue"),
        "cross_n30_dinner": c("item_n30") * c("ctx_meal_dinner"),
        "cross_n30_cold_start": c("item_n30") * c("user_cold_start_flag"),
        "cross_n30_recency": c("item_n30") / F.greatest(c("user_recency_days"), F.lit(1.0)),
        "cross_n30_volume": c("item_n30") * c("rest_monthly_orders") / 100.0,
        "cross_n30_fatigue": c("item_n30") * c("fire_fatigue"),
        "cross_price_headroom": c("price_ratio") * c("price_headroom") / 500.0,
        "cross_price_veg_match": c("price_ratio") * c("aff_veg_match"),
        "cross_price_freq30": c("price_ratio") * c("user_freq_30"),
        "cross_best_chain": c("item_bestseller") * c("rest_chain"),
        "cross_best_rating": c("item_bestseller") * c("rest_rating"),
        "cross_best_late_fire": c("item_bestseller") * c("fire_late"),
        "cross_gap_cat_share": c("aff_fills_gap") * c("aff_user_cat_share"),
        "cross_gap_generic": c("aff_fills_gap") * c("cart_generic"),
        "cross_addon_rfm": c("item_addon_share") * c("user_segment"),
        "cross_addon_user_addon": c("item_addon_share") * c("user_addon_share"),
        "cross_weekend_addon": c("ctx_weekend") * c("user_addon_share"),
        "cross_size_completeness": c("cart_size") * c("cart_completeness"),
        "cross_click_position": c("user_rail_click") / F.greatest(c("position"), F.lit(1.0)),
        "cross_sensitivity_price": c("user_sensitivity") * c("item_price") / 300.0,
    }


def feature_columns(columns: list[str]) -> list[str]:
    """Model inputs in a fixed order: by group prefix, then by name."""
    out = []
    for p in FEATURE_PREFIXES:
        out += sorted(c for c in columns if c not in ID_COLUMNS
                      and (c == p if p == "position" else c.startswith(p)))
    return out


def feature_group(name: str) -> str:
    for p in FEATURE_PREFIXES:
        if name == p or (p != "position" and name.startswith(p)):
            return p.rstrip("_")
    return "other"
