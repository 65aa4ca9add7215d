"""Likeness of a shown item to the items that were in the cart when it was shown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.functions.common import distinct_rows
from basketrank.operators.items import TOKEN_PATTERN
from basketrank.operators.retrieval import dot


def cart_similarity(rail: DataFrame, lines: DataFrame, menu_items: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per rail impression: text similarity, shared name words and shared category with the cart.

    The cart holds the order's lines up to the logged cart size. ``vectors`` has a
    unit-length ``vec`` per item_id; an item without one is similar to nothing.
    Vectors are joined to distinct item pairs only, never to impressions.
    """
    rows = distinct_rows(rail, ["order_id", "item_id", "cart_size"]).select(
        "interaction_id", "order_id", "item_id", "cart_size")
    sold = distinct_rows(lines, ["item_id"]).select("order_id", "position_in_cart", F.col("item_id").alias("other"))
    carts = (rows.select("order_id", "cart_size").distinct().join(sold, "order_id")
             .filter(F.col("position_in_cart") <= F.col("cart_size")).select("order_id", "cart_size", "other").distinct())
    menu = menu_items.select(
        "item_id", F.when(F.col("category") != "unknown", F.col("category")).alias("category"),
        F.array_distinct(F.regexp_extract_all(F.lower("item_name"), F.lit(TOKEN_PATTERN), 0)).alias("words"))
    known = menu.join(vectors.select("item_id", "vec"), "item_id", "left").drop("words")
    in_cart = rows.join(carts, ["order_id", "cart_size"]).select("interaction_id", "item_id", "other")
    pairs = (in_cart.select("item_id", "other").distinct().join(known, "item_id")
             .join(known.select(F.col("item_id").alias("other"), F.col("vec").alias("_vec"),
                                F.col("category").alias("_category")), "other")
             .select("item_id", "other", dot("vec", "_vec").alias("sim"),
                     (F.col("category") == F.col("_category")).alias("same")))
    sim = F.coalesce("sim", F.lit(0.0))
    likeness = in_cart.join(pairs, ["item_id", "other"], "left").groupBy("interaction_id").agg(
        F.max(sim).alias("sim_max"), F.avg(sim).alias("sim_avg"), F.min(sim).alias("sim_min"),
        F.bool_or("same").alias("same_category"))
    cart_words = (carts.join(menu.select(F.col("item_id").alias("other"), "words"), "other")
                  .groupBy("order_id", "cart_size")
                  .agg(F.array_distinct(F.flatten(F.collect_set("words"))).alias("_cart_words")))
    none = F.array().cast("array<string>")
    shown, cart = F.coalesce("words", none), F.coalesce("_cart_words", none)
    either = F.size(F.array_union(shown, cart))
    most = F.coalesce("sim_max", F.lit(0.0))
    return (rows.join(menu.select("item_id", "words"), "item_id", "left")
            .join(cart_words, ["order_id", "cart_size"], "left").join(likeness, "interaction_id", "left")
            .select("interaction_id", most.alias("sim_max"),
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("sim_avg", "sim_min")],
                    (1 - most).alias("complementarity"),
                    F.when(either > 0, F.size(F.array_intersect(shown, cart)) / either).otherwise(0.0).alias("name_overlap"),
                    F.coalesce("same_category", F.lit(False)).alias("same_category")))
