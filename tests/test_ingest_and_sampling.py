"""Checkout ingest is idempotent, and Thompson slates follow their laws whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketrank.operators import checkout as ck
from basketrank.operators import coldstart as cs
from basketrank.plans import slates
from basketrank.session import work_path
from basketrank.sources.tables import Tables
from tests.compare import assert_same_rows, rows_of_spark


def test_checkout_ingest_twice_adds_nothing(spark, root):
    t = Tables(spark, root)
    base = work_path(spark, "test_checkout_ingest")
    paths = (base + "/orders", base + "/lines", base + "/feedback")
    first = ck.ingest_checkouts(spark, t.checkouts, *paths).count()
    counts = [spark.read.parquet(p).count() for p in paths]
    again = ck.ingest_checkouts(spark, t.checkouts, *paths).count()
    assert first == t.checkouts.select("order_id").distinct().count()
    assert again == 0
    assert [spark.read.parquet(p).count() for p in paths] == counts
    lines = spark.read.parquet(paths[1])
    per_order = lines.groupBy("order_id").agg(F.max("position_in_cart").alias("mx"), F.count(F.lit(1)).alias("n"))
    assert per_order.filter(F.col("mx") != F.col("n")).count() == 0


def test_checkout_ingest_completes_a_broken_run(spark, root):
    t = Tables(spark, root)
    whole, broken = ([f"{work_path(spark, 'test_checkout_ingest')}/{n}" for n in ("orders", "lines", "feedback")]
                     for _ in range(2))
    ck.ingest_checkouts(spark, t.checkouts, *whole)
    spark.read.parquet(whole[1]).write.parquet(broken[1])  # the first run stopped after its lines
    ck.ingest_checkouts(spark, t.checkouts, *broken)
    assert [spark.read.parquet(p).count() for p in broken] == [spark.read.parquet(p).count() for p in whole]


def test_thompson_slates_laws(spark, root):
    s = slates.thompson_slates(spark, root)
    g = s.groupBy("order_id").agg(F.max("rank").alias("mx"), F.count(F.lit(1)).alias("n"))
    assert g.filter((F.col("mx") != F.col("n")) | (F.col("n") > 8)).count() == 0
    assert s.filter((F.col("draw") < 0) | (F.col("draw") > 1)).count() == 0
    t = Tables(spark, root)
    menu = t.menu_items.select("item_id", "restaurant_id")
    req = t.checkouts.select("order_id", "restaurant_id").distinct()
    assert s.join(req, "order_id").join(menu, ["restaurant_id", "item_id"], "left_anti").count() == 0


def test_thompson_draws_ignore_partitioning(spark, root):
    t = Tables(spark, root)
    post = cs.item_posteriors(t.rail_impressions)
    cands = (t.checkouts.select("order_id", "restaurant_id").distinct()
             .join(t.menu_items.select("restaurant_id", "item_id"), "restaurant_id"))
    sizes = t.menu_items.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("menu_size"))
    a = cs.thompson_slates(cands, post, sizes)
    b = cs.thompson_slates(cands.repartition(5, "item_id"), post.repartition(3), sizes)
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))
