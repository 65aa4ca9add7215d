"""Live checkouts into order, line and rail-feedback rows.

The caller supplies the checkout's order id, so ingesting the same checkouts
twice adds nothing: each table skips the order ids it already holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrank.functions.common import latest_checkouts
from basketrank.sources.tables import read_if_written


def _qty(x):
    """A line's quantity; a missing quantity means one."""
    return F.coalesce(x["quantity"], F.lit(1))


def checkout_orders(req: DataFrame) -> DataFrame:
    """One order row per checkout (latest retry), with line, add-on and feedback counts."""
    qty = _qty
    accepted = F.coalesce(F.col("recs_accepted"), F.array().cast("array<string>"))
    line_total = F.aggregate("items", F.lit(0.0), lambda acc, x: acc + x["price"] * qty(x))
    n_items = F.aggregate("items", F.lit(0).cast("bigint"), lambda acc, x: acc + qty(x).cast("bigint"))
    addons = F.size(F.filter("items", lambda x: (x["source"] == "rail") | F.array_contains(accepted, x["item_id"])))
    return req.select(
        "order_id", "user_id", "restaurant_id", F.to_date("ts").alias("order_date"),
        F.hour("ts").alias("order_hour"), F.minute("ts").alias("order_minute"),
        F.dayofweek("ts").isin(1, 7).alias("is_weekend"),
        F.coalesce(F.col("total"), line_total).alias("total_amount"), n_items.alias("item_count"),
        F.size("items").cast("int").alias("n_lines"), addons.cast("int").alias("n_addons"),
        F.size("recs_shown").cast("int").alias("n_feedback"))


def checkout_lines(req: DataFrame) -> DataFrame:
    """Numbered order lines; a line is an add-on if it came from the rail or was accepted."""
    accepted = F.coalesce(F.col("recs_accepted"), F.array().cast("array<string>"))
    e = req.select("order_id", accepted.alias("_acc"), F.posexplode("items").alias("pos", "it"))
    return e.select(
        "order_id", F.col("it")["item_id"].alias("item_id"), F.col("it")["name"].alias("item_name"),
        F.col("it")["category"].alias("category"), F.col("it")["price"].alias("price"),
        F.coalesce(F.col("it")["quantity"], F.lit(1)).alias("quantity"),
        ((F.col("it")["source"] == "rail") | F.array_contains("_acc", F.col("it")["item_id"])).alias("is_addon"),
        (F.col("pos") + 1).cast("int").alias("position_in_cart"))


def checkout_feedback(req: DataFrame) -> DataFrame:
    """One labelled rail row per shown recommendation; click and add both mean accepted."""
    accepted = F.coalesce(F.col("recs_accepted"), F.array().cast("array<string>"))
    non_rail = F.filter("items", lambda x: F.coalesce(x["source"], F.lit("")) != "rail")
    e = req.select("order_id", "user_id", "restaurant_id", "ts", "meal_period", "city", "fire_sequence",
                   accepted.alias("_acc"), F.size(non_rail).alias("cart_size"),
                   F.array_join(F.slice(F.transform(non_rail, lambda x: x["item_id"]), 1, 5), "|").alias("cart_state"),
                   F.explode("recs_shown").alias("r"))
    acc = F.array_contains("_acc", F.col("r")["item_id"])
    return e.select(
        F.concat_ws("-", "order_id", F.col("r")["position"].cast("string"), F.col("r")["item_id"]).alias("interaction_id"),
        "order_id", "user_id", "restaurant_id", F.col("r")["item_id"].alias("item_id"),
        F.col("r")["position"].alias("position"), F.lit(True).alias("impression"), acc.alias("click"),
        acc.alias("add_to_cart"), "cart_state", F.col("cart_size").cast("int").alias("cart_size"),
        F.col("meal_period").alias("mealtime"), "city", F.dayofweek("ts").isin(1, 7).alias("is_weekend"),
        "fire_sequence", F.to_date("ts").alias("order_date"), F.hour("ts").alias("order_hour"))


def ingest_checkouts(spark: SparkSession, checkouts: DataFrame, orders_path: str, lines_path: str,
                     feedback_path: str) -> DataFrame:
    """Append new checkouts to the three tables, skipping order ids already
    present, and return the order rows of this call.

    Orders are written last and each table skips the ids it holds, so a call
    that broke off half-way is completed by the next one.
    """
    def missing(rows: DataFrame, path: str) -> DataFrame:
        done = read_if_written(spark, path)
        return rows if done is None else rows.join(done.select("order_id"), "order_id", "left_anti")

    req = missing(latest_checkouts(checkouts), orders_path)
    missing(checkout_lines(req), lines_path).write.mode("append").parquet(lines_path)
    missing(checkout_feedback(req), feedback_path).write.mode("append").partitionBy("order_date").parquet(feedback_path)
    orders = checkout_orders(req)
    orders.write.mode("append").partitionBy("order_date").parquet(orders_path)
    return orders


CHECKOUT_INGEST_SQL = """
with k as (select * from (select *, row_number() over (partition by order_id order by ts desc) as rk from checkouts)
           where rk = 1)
select order_id, user_id, restaurant_id, ts::date as order_date, hour(ts)::int as order_hour,
  minute(ts)::int as order_minute, dayofweek(ts) in (0, 6) as is_weekend,
  coalesce(total, list_sum([x.price * coalesce(x.quantity, 1) for x in items])) as total_amount,
  coalesce(list_sum([coalesce(x.quantity, 1) for x in items]), 0)::bigint as item_count,
  len(items)::int as n_lines,
  len([x for x in items if x.source = 'rail' or list_contains(coalesce(recs_accepted, []), x.item_id)])::int as n_addons,
  len(recs_shown)::int as n_feedback
from k
"""
