"""Diversity re-ranking rules on small hand-built requests, and slate properties on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from basketrank.plans import serving, slates
from tests.conftest import data_root


def item(i, score, cat, vec=None):
    return {"item_id": i, "score": score, "category": cat, "vec": vec}


def test_slates_never_hold_cart_items(spark, root):
    s = slates.heuristic_slate(spark, root)
    t = spark.read.parquet(f"{root}/checkouts.parquet")
    carts = t.select("order_id", F.explode("items.item_id").alias("item_id"))
    assert s.join(carts, ["order_id", "item_id"]).count() == 0
    per_cat = s.groupBy("order_id", "category").count()
    assert per_cat.filter(F.col("count") > 2).count() == 0
    assert s.groupBy("order_id").count().filter(F.col("count") > 10).count() == 0


def test_mmr_rerank_ranks_are_dense(spark, root):
    r = serving.mmr_rerank(spark, root)
    g = r.groupBy("order_id").agg(F.max("rank").alias("mx"), F.count(F.lit(1)).alias("n"))
    assert g.filter(F.col("mx") != F.col("n")).count() == 0


def test_fallback_chain_takes_the_next_tier_when_models_are_missing(spark):
    root = data_root("sf0.001")
    chain = serving.fallback_chain(spark, root).checkpoint()
    found = {(r["store"], r["order_id"]): (r["tier"], r["slate"]) for r in chain.collect()}
    orders = {o for _, o in found}
    assert len(found) == 3 * len(orders) == chain.count()
    allowed = {}
    for r in slates.candidates(spark, root).collect():
        allowed.setdefault(r["order_id"], set()).add(r["item_id"])

    def ranked(table):
        rows = table.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct("rank", "item_id"))).alias("s"))
        return {r["order_id"]: [x["item_id"] for x in r["s"]] for r in rows.collect()}
    pmi, popular = ranked(slates.pmi_slate(spark, root)), ranked(slates.popularity_slate(spark, root))
    assert pmi and popular
    for order in orders:
        plain = ("pmi", pmi[order]) if order in pmi else ("popularity", popular[order]) if order in popular else None
        assert found["none", order] == (plain or ("no_candidates", []))
        for store, tier in (("all", "full"), ("first", "first_stage")):
            used, slate = found[store, order]
            assert used == (tier if order in popular else "no_candidates")
            assert len(slate) == len(set(slate)) <= 10 and set(slate) <= allowed.get(order, set())
