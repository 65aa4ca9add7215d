"""Restaurant, item and zone features, and text vectors of menu items."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import (attach_scalars, distinct_rows, flag, lit_date,
                                         train_orders)


def _slug(v: str) -> str:
    return v.lower().replace(" ", "_")


def restaurant_attributes(restaurants: DataFrame) -> DataFrame:
    """Rating, chain flag and one-hot cuisine and price tier."""
    return restaurants.select(
        "restaurant_id", F.col("avg_rating").alias("rating"),
        flag(F.col("is_chain")).alias("chain"),
        *[flag(F.col("cuisine_type") == c).alias(f"cuisine_{_slug(c)}") for c in C.CUISINES],
        *[flag(F.col("price_tier") == t).alias(f"tier_{t}") for t in C.PRICE_TIERS])


RESTAURANT_ATTRIBUTES_SQL = """
select restaurant_id, avg_rating as rating, case when is_chain then 1 else 0 end as chain,
""" + ",\n".join(f"  case when cuisine_type = '{c}' then 1 else 0 end as cuisine_{_slug(c)}" for c in C.CUISINES) + ",\n" + \
",\n".join(f"  case when price_tier = '{t}' then 1 else 0 end as tier_{t}" for t in C.PRICE_TIERS) + """
from restaurants
"""


def menu_stats(menu_items: DataFrame) -> DataFrame:
    """Menu size, mean price and side, drink and dessert counts per restaurant."""
    return menu_items.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("menu_size"), F.avg("price").alias("mean_price"),
        *[F.count_if(F.col("category") == c).alias(f"n_{c}") for c in ("side", "drink", "dessert")])


def restaurant_stats(restaurants: DataFrame, menu_items: DataFrame, orders: DataFrame,
                     as_of: _dt.date = C.TRAIN_END, months: float = 4.0) -> DataFrame:
    """Menu size, mean price, side/drink/dessert counts, train-period order value
    (350 if none) and monthly order volume (100 if none)."""
    menu = menu_stats(menu_items)
    o = train_orders(orders, as_of).groupBy("restaurant_id").agg(
        F.avg("total_amount").alias("_aov"), F.count(F.lit(1)).alias("_n"))
    j = restaurants.select("restaurant_id").join(menu, "restaurant_id", "left").join(o, "restaurant_id", "left")
    return j.select(
        "restaurant_id", F.coalesce("menu_size", F.lit(0)).cast("bigint").alias("menu_size"),
        "mean_price",
        *[F.coalesce(f"n_{c}", F.lit(0)).cast("bigint").alias(f"n_{c}") for c in ("side", "drink", "dessert")],
        F.coalesce("_aov", F.lit(C.DEFAULT_AOV)).alias("aov"),
        F.coalesce(F.col("_n") / months, F.lit(100.0)).alias("monthly_orders"))


RESTAURANT_STATS_SQL = """
with m as (select restaurant_id, count(*) as menu_size, avg(price) as mean_price,
             count(*) filter (where category = 'side') as n_side,
             count(*) filter (where category = 'drink') as n_drink,
             count(*) filter (where category = 'dessert') as n_dessert
           from menu_items group by restaurant_id),
o as (select restaurant_id, avg(total_amount) as aov, count(*) as n
      from (select distinct * from food_orders) x where order_date <= date '2025-04-30'
      group by restaurant_id)
select r.restaurant_id, coalesce(m.menu_size, 0) as menu_size, m.mean_price,
  coalesce(m.n_side, 0) as n_side, coalesce(m.n_drink, 0) as n_drink, coalesce(m.n_dessert, 0) as n_dessert,
  coalesce(o.aov, 350) as aov, coalesce(o.n / 4.0, 100) as monthly_orders
from restaurants r left join m on m.restaurant_id = r.restaurant_id
left join o on o.restaurant_id = r.restaurant_id
"""


def item_attributes(menu_items: DataFrame) -> DataFrame:
    """Category one-hot, price over the restaurant's mean price and a price bucket."""
    w = Window.partitionBy("restaurant_id")
    return menu_items.select(
        "item_id",
        *[flag(F.col("category") == c).alias(f"cat_{c}") for c in C.CATEGORIES],
        (F.col("price") / F.greatest(F.avg("price").over(w), F.lit(1.0))).alias("price_ratio"),
        F.when(F.col("price") < 100, 0).when(F.col("price") < 250, 1).otherwise(2).alias("price_bucket"))


ITEM_ATTRIBUTES_SQL = """
select item_id, """ + ", ".join(f"case when category = '{c}' then 1 else 0 end as cat_{c}" for c in C.CATEGORIES) + """,
  price / greatest(avg(price) over (partition by restaurant_id), 1) as price_ratio,
  case when price < 100 then 0 when price < 250 then 1 else 2 end as price_bucket
from menu_items
"""


def dated_lines(lines: DataFrame, orders: DataFrame, as_of: _dt.date | None = C.TRAIN_END,
                start: _dt.date | None = None) -> DataFrame:
    """Distinct lines joined to the date, user and restaurant of their distinct order."""
    o = distinct_rows(orders, ["order_date", "user_id", "restaurant_id"])
    if as_of is not None:
        o = o.filter(F.col("order_date") <= lit_date(as_of))
    if start is not None:
        o = o.filter(F.col("order_date") >= lit_date(start))
    return distinct_rows(lines).join(o, "order_id")


def item_demand(menu_items: DataFrame, lines: DataFrame, orders: DataFrame,
                as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """7- and 30-day line counts, velocity, add-on share and popularity rank in the restaurant."""
    ref = lit_date(as_of)
    dl = dated_lines(lines, orders, as_of)
    agg = dl.groupBy("item_id").agg(
        F.count_if(F.col("order_date") >= F.date_sub(ref, 7)).alias("n7"),
        F.count_if(F.col("order_date") >= F.date_sub(ref, 30)).alias("n30"),
        F.avg(F.col("is_addon").cast("double")).alias("_addon"))
    j = menu_items.select("item_id", "restaurant_id").join(agg, "item_id", "left")
    j = j.withColumns({"n7": F.coalesce("n7", F.lit(0)).cast("bigint"),
                       "n30": F.coalesce("n30", F.lit(0)).cast("bigint")})
    w = Window.partitionBy("restaurant_id", F.col("n30") > 0).orderBy(F.col("n30").desc(), "item_id")
    return j.select(
        "item_id", "n7", "n30",
        (4.3 * F.col("n7") / F.greatest(F.col("n30"), F.lit(1))).alias("velocity"),
        F.coalesce("_addon", F.lit(C.DEFAULT_ADDON_RATE)).alias("addon_share"),
        F.when(F.col("n30") > 0, F.row_number().over(w)).otherwise(999).cast("int").alias("rank"))


ITEM_DEMAND_SQL = """
with o as (select distinct order_id, order_date from food_orders where order_date <= date '2025-04-30'),
l as (select l.*, o.order_date from (select distinct * from order_lines) l join o on o.order_id = l.order_id),
a as (select item_id, count(*) filter (where order_date >= date '2025-04-30' - 7) as n7,
        count(*) filter (where order_date >= date '2025-04-30' - 30) as n30, avg(is_addon::int) as ad
      from l group by item_id),
j as (select m.item_id, m.restaurant_id, coalesce(a.n7, 0) as n7, coalesce(a.n30, 0) as n30, a.ad
      from menu_items m left join a on a.item_id = m.item_id)
select item_id, n7, n30, 4.3 * n7 / greatest(n30, 1) as velocity, coalesce(ad, 0.1) as addon_share,
  case when n30 > 0 then row_number() over (partition by restaurant_id, n30 > 0 order by n30 desc, item_id)
       else 999 end::int as rank
from j
"""


def item_popularity(lines: DataFrame) -> DataFrame:
    """Quantity sold per item over the best seller's quantity."""
    q = distinct_rows(lines, ["item_id", "quantity"]).groupBy("item_id").agg(F.sum("quantity").cast("bigint").alias("qty"))
    top = q.agg(F.max("qty").alias("_top"))
    return attach_scalars(q, top).select("item_id", "qty", (F.col("qty") / F.col("_top")).alias("popularity"))


ITEM_POPULARITY_SQL = """
with q as (select item_id, sum(quantity)::bigint as qty from (select distinct * from order_lines) l group by item_id)
select item_id, qty, qty / max(qty) over () as popularity from q
"""


def zone_aov(orders: DataFrame, as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """Train-period order value per city with the constant add-on rate."""
    return (train_orders(orders, as_of).groupBy("city")
            .agg(F.avg("total_amount").alias("aov"))
            .withColumn("addon_rate", F.lit(C.ZONE_ADDON_RATE)))


ZONE_AOV_SQL = """
select city, avg(total_amount) as aov, 0.15::double as addon_rate
from (select distinct * from food_orders) o where order_date <= date '2025-04-30' group by city
"""

# Tokens: lower-cased runs of two or more Unicode word characters.
TOKEN_PATTERN = r"(?U)\b\w\w+\b"


def tfidf_embeddings(menu_items: DataFrame, dim: int = 50) -> DataFrame:
    """Unit-length TF-IDF vector over the ``dim`` most frequent unigrams and bigrams.

    The document of an item is its name, category and cuisine. Weight =
    count × (ln((1 + N) / (1 + df)) + 1), then L2-normalised. The vocabulary
    (``dim`` terms, alphabetical) is the only broadcast side.
    """
    docs = menu_items.select(
        "item_id",
        F.regexp_extract_all(F.lower(F.concat_ws(" ", "item_name", "category", "sub_category")),
                             F.lit(TOKEN_PATTERN), 0).alias("tok"))
    bigrams = F.transform(F.sequence(F.lit(0), F.size("tok") - 2),
                          lambda i: F.concat(F.col("tok")[i], F.lit(" "), F.col("tok")[i + 1]))
    terms = docs.select("item_id", F.explode(F.concat(
        "tok", F.when(F.size("tok") >= 2, bigrams).otherwise(F.array().cast("array<string>")))).alias("term"))
    tf = terms.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    stats = tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    vocab = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(dim)
    n_docs = menu_items.agg(F.count(F.lit(1)).alias("_n"))
    vocab = attach_scalars(vocab, n_docs).withColumn(
        "idf", F.log((1 + F.col("_n")) / (1 + F.col("df"))) + 1)
    vocab = vocab.withColumn("idx", F.row_number().over(Window.orderBy("term")) - 1)
    w = tf.join(F.broadcast(vocab.select("term", "idx", "idf")), "term").select(
        "item_id", "idx", (F.col("tf") * F.col("idf")).alias("w"))
    vec = w.groupBy("item_id").agg(F.map_from_entries(F.collect_list(F.struct("idx", "w"))).alias("m"),
                                   F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    out = menu_items.select("item_id").join(vec, "item_id", "left")
    return out.select("item_id", F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda i: F.coalesce(F.col("m")[i] / F.col("norm"), F.lit(0.0))).alias("vec"))
