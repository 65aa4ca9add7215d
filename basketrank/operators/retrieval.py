"""Candidate retrieval and sequence signals.

Exact top-k retrieval never pairs a cart with the whole catalogue: carts only
meet the menu of their own restaurant (an equi-join), so the work per cart is
bounded by the menu size. Learned vectors come from MLlib (ALS for retrieval,
Word2Vec for order-aware context) and are joined back as arrays.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import (cart_item_ids, cart_items, distinct_rows, latest_checkouts,
                                         lit_date)
from basketrank.functions.ordering import global_row_number
from basketrank.operators.baskets import item_sequences


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def unit(v: Column) -> Column:
    n = F.sqrt(dot(v, v))
    return F.when(n > 0, F.transform(v, lambda x: x / n)).otherwise(v)


def topk_retrieve(queries: DataFrame, item_vectors: DataFrame, menu_items: DataFrame, k: int = 200) -> DataFrame:
    """Top ``k`` items of each query's restaurant by inner product (exact search).

    ``queries`` holds (order_id, restaurant_id, vec); items are the restaurant's
    menu with their vectors, cart items included; ties go to the smaller id.
    """
    items = menu_items.select("restaurant_id", "item_id").join(
        item_vectors.select("item_id", F.col("vec").alias("_iv")), "item_id")
    j = queries.select("order_id", "restaurant_id", F.col("vec").alias("_qv")).join(items, "restaurant_id")
    j = j.withColumn("score", dot(F.col("_qv"), F.col("_iv")))
    w = Window.partitionBy("order_id").orderBy(F.col("score").desc(), "item_id")
    return (j.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("order_id", "rank", "item_id", "score"))


def retrieval_recall(retrieved: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Per request: distinct accepted recommendations, how many were retrieved, and the recall."""
    req = latest_checkouts(checkouts).select("order_id", F.array_distinct(
        F.filter("recs_accepted", lambda x: x.isNotNull())).alias("_pos"))
    pos = req.select("order_id", F.explode("_pos").alias("item_id"))
    hits = pos.join(retrieved.select("order_id", "item_id"), ["order_id", "item_id"], "left_semi")
    nh = hits.groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("n_hit"))
    j = req.join(nh, "order_id", "left")
    n_pos = F.size("_pos").cast("int")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("int")
    return j.select("order_id", n_pos.alias("n_pos"), n_hit.alias("n_hit"),
                    (n_hit / F.greatest(n_pos, F.lit(1))).alias("recall"))


def transitions(lines: DataFrame, orders: DataFrame, as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """p(b | a) from consecutive items of order sequences dated up to ``as_of``."""
    o = distinct_rows(orders, ["order_date"]).filter(F.col("order_date") <= lit_date(as_of)).select("order_id")
    seq = item_sequences(lines.join(o, "order_id", "left_semi"))
    steps = seq.select(F.explode(F.arrays_zip(
        F.slice("item_seq", 1, F.size("item_seq") - 1).alias("a"),
        F.slice("item_seq", 2, F.size("item_seq") - 1).alias("b"))).alias("t")).select("t.a", "t.b")
    c = steps.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    tot = c.groupBy("a").agg(F.sum("n").alias("_na"))
    return c.join(tot, "a").select("a", "b", (F.col("n") / F.col("_na")).alias("p"))


def next_item_scores(checkouts: DataFrame, menu_items: DataFrame, trans: DataFrame, decay: float = 0.5) -> DataFrame:
    """Score = Σ over cart positions j of decay^(last − j) × p(candidate | item_j),
    for the restaurant's menu items not in the cart; positive scores only."""
    req = latest_checkouts(checkouts).select("order_id", "restaurant_id", "items")
    pos = req.select("order_id", F.size("items").alias("_n"),
                     F.posexplode("items").alias("j", "it")).select(
        "order_id", F.col("it")["item_id"].alias("a"),
        F.pow(F.lit(decay), F.col("_n") - 1 - F.col("j")).alias("_w"))
    s = (pos.join(trans, "a").groupBy("order_id", F.col("b").alias("item_id"))
         .agg(F.sum(F.col("_w") * F.col("p")).alias("score")))
    cand = req.select("order_id", "restaurant_id", cart_item_ids("items").alias("_cart")).join(
        menu_items.select("restaurant_id", "item_id"), "restaurant_id").filter(
        ~F.array_contains("_cart", F.col("item_id"))).select("order_id", "item_id")
    return s.join(cand, ["order_id", "item_id"], "left_semi").filter(F.col("score") > 0).select(
        "order_id", "item_id", "score")


NEXT_ITEM_SCORES_SQL = """
with o as (select distinct order_id from food_orders where order_date <= date '2025-04-30'),
l as (select distinct * from order_lines where item_id is not null and order_id in (select order_id from o)),
f as (select order_id, item_id, min(position_in_cart) as pos from l group by 1, 2),
s as (select order_id, item_id, row_number() over (partition by order_id order by pos, item_id) as r,
        count(*) over (partition by order_id) as n from f),
t as (select a.item_id as a, b.item_id as b, count(*) as c from s a join s b
        on a.order_id = b.order_id and b.r = a.r + 1 where a.n >= 2 group by 1, 2),
p as (select a, b, c / sum(c) over (partition by a) as p from t),
k as (select * from (select *, row_number() over (partition by order_id order by ts desc) as rk from checkouts) where rk = 1),
e as (select k.order_id, k.restaurant_id, u.it.item_id as a, u.j, len(k.items) as n
      from k, unnest(k.items) with ordinality as u(it, j)),
sc as (select e.order_id, p.b as item_id, sum(pow(0.5, e.n - e.j) * p.p) as score from e join p on p.a = e.a group by 1, 2)
select sc.order_id, sc.item_id, sc.score from sc
join k on k.order_id = sc.order_id
join menu_items m on m.restaurant_id = k.restaurant_id and m.item_id = sc.item_id
where not list_contains([x.item_id for x in k.items], sc.item_id) and sc.score > 0
"""


def sequence_model(lines: DataFrame, orders: DataFrame, as_of: _dt.date = C.TRAIN_END, dim: int = 16,
                   seed: int = 42, partitions: int | None = None):
    """Word2Vec item vectors learned from train-period order sequences (in cart order)."""
    o = distinct_rows(orders, ["order_date"]).filter(F.col("order_date") <= lit_date(as_of)).select("order_id")
    seq = item_sequences(lines.join(o, "order_id", "left_semi")).select("item_seq")
    parts = partitions or lines.sparkSession.sparkContext.defaultParallelism
    w2v = Word2Vec(vectorSize=dim, minCount=1, windowSize=5, seed=seed, maxIter=1,
                   numPartitions=parts, inputCol="item_seq", outputCol="_v")
    return w2v.fit(seq)


def sequence_context(checkouts: DataFrame, model, dim: int = 16, max_len: int = 20,
                     decay: float = 0.8) -> DataFrame:
    """Order-aware vector of the last ``max_len`` cart items: their learned
    vectors pooled with weights decaying from the most recent item, then unit
    length; a zero vector without a model or known items."""
    req = latest_checkouts(checkouts).select("order_id", "items")
    zeros = F.array_repeat(F.lit(0.0), dim)
    if model is None:
        return req.select("order_id", zeros.alias("vec"))
    vecs = model.getVectors().select(F.col("word").alias("item_id"), vector_to_array("vector").alias("_v"))
    ids = F.transform("items", lambda x: x["item_id"])
    tail = F.slice(ids, F.greatest(F.size(ids) - max_len + 1, F.lit(1)), max_len)
    e = req.select("order_id", F.size(tail).alias("_n"), F.posexplode(tail).alias("j", "item_id"))
    j = e.join(vecs, "item_id").withColumn("_w", F.pow(F.lit(decay), F.col("_n") - 1 - F.col("j")))
    agg = j.groupBy("order_id").agg(F.collect_list(F.transform("_v", lambda x: x * F.col("_w"))).alias("_vs"))
    summed = F.aggregate("_vs", zeros, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))
    out = req.select("order_id").join(agg.select("order_id", unit(summed).alias("vec")), "order_id", "left")
    return out.select("order_id", F.coalesce("vec", zeros).alias("vec"))


def retrieval_pairs(rail: DataFrame, as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """(cart item, accepted item, count) from train-period rail adds."""
    r = distinct_rows(rail, ["order_date", "add_to_cart", "cart_state", "item_id"]).filter((F.col("order_date") <= lit_date(as_of)) & F.col("add_to_cart"))
    return (r.select(F.explode(F.array_distinct(cart_items("cart_state"))).alias("query_item"), "item_id")
            .filter(F.col("query_item") != "")
            .groupBy("query_item", "item_id").agg(F.count(F.lit(1)).alias("n")))


def fit_retrieval(rail: DataFrame, menu_items: DataFrame, as_of: _dt.date = C.TRAIN_END, dim: int = 64,
                  seed: int = 42, max_iter: int = 10, reg: float = 0.05) -> tuple[DataFrame, DataFrame]:
    """Query-item and candidate-item vectors from implicit ALS on accepted add-ons.

    Returns (query_vectors, item_vectors) with unit-length ``vec`` arrays keyed
    by item id; a cart's query vector is the mean of its items' query vectors.
    """
    pairs = retrieval_pairs(rail, as_of)
    ids = (menu_items.select("item_id").union(pairs.select(F.col("query_item").alias("item_id")))
           .distinct())
    codes = global_row_number(ids, [F.col("item_id")], "code").select(
        "item_id", (F.col("code") - 1).cast("int").alias("code"))
    data = (pairs.join(codes.select(F.col("item_id").alias("query_item"), F.col("code").alias("q")), "query_item")
            .join(codes.select("item_id", F.col("code").alias("i")), "item_id")
            .select("q", "i", F.col("n").cast("float").alias("n")))
    als = ALS(rank=dim, maxIter=max_iter, regParam=reg, implicitPrefs=True, userCol="q", itemCol="i",
              ratingCol="n", seed=seed, coldStartStrategy="drop", nonnegative=False)
    model = als.fit(data)
    qv = model.userFactors.join(codes.withColumnRenamed("code", "id"), "id").select(
        "item_id", unit(F.col("features").cast("array<double>")).alias("vec"))
    iv = model.itemFactors.join(codes.withColumnRenamed("code", "id"), "id").select(
        "item_id", unit(F.col("features").cast("array<double>")).alias("vec"))
    return qv, iv
