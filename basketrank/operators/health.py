"""Daily health of the recommender: nine measures in six dimensions, their trend and a status."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import as_int, distinct_rows, in_period, lit_date
from basketrank.functions.ordering import exact_percentiles
from basketrank.operators.evaluation import system_metrics, to_long
from basketrank.operators.monitoring import EPS, drift_summary, request_latency

# (dimension, metric, value that is OK, value that is still only a warning); a negative limit is an upper one
LIMITS = [
    ("quality", "ndcg5", 0.35, None), ("quality", "hit_rate5", 0.36, None), ("features", "max_psi", -0.1, -0.2),
    ("scores", "kl", -0.1, -0.3), ("business", "aov", 400.0, None), ("business", "accept_rate", 0.15, None),
    ("latency", "p95", -200.0, None), ("latency", "p99", -300.0, None), ("coverage", "coverage", 0.5, None),
]
STATUS = ["NO_DATA", "OK", "WARNING", "ALERT"]


def daily_score_kl(scores: DataFrame, spans: DataFrame, until: _dt.date = C.TRAIN_END, bins: int = 50) -> DataFrame:
    """(date, kl): the champion's score distribution of each later day against that up to ``until``."""
    days = spans.groupBy("request_id").agg(F.to_date(F.min("ts")).alias("date"))
    bin_ = F.least(F.floor(F.round(F.col("score") * bins, 9)), F.lit(bins - 1))
    counts = (scores.filter("system = 'champion'").dropDuplicates().filter(F.col("score").between(0, 1)).join(days, "request_id")
              .groupBy(F.when(F.col("date") > lit_date(until), F.col("date")).alias("date"), bin_.alias("bin")).agg(F.count("*").alias("n")))
    before = counts.filter("date is null").select("bin", F.col("n").alias("q"))
    later = counts.filter("date is not null")
    grid = later.select("date").distinct().select("date", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bins - 1).cast("long"))).alias("bin"))
    every = grid.join(later.withColumnRenamed("n", "p"), ["date", "bin"], "left").join(before, "bin", "left").fillna(0, ["p", "q"])
    day = Window.partitionBy("date")
    share = {c: (F.col(c) + EPS) / (F.sum(c).over(day) + bins * EPS) for c in "pq"}
    parts = every.select("date", F.sum("q").over(day).alias("_q"), (share["p"] * F.log(share["p"] / share["q"])).alias("part"))
    return parts.groupBy("date").agg(F.when(F.max("_q") > 0, F.sum("part")).alias("kl"))


def daily_values(rail: DataFrame, orders: DataFrame, spans: DataFrame, scores: DataFrame, menu_items: DataFrame,
                 start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per date with a column for each measure; null where a date has no data."""
    shown = distinct_rows(rail, ["order_date", "item_id", "position", "add_to_cart"]).filter(in_period("order_date", start, end)).select(
        F.col("order_date").alias("date"), "order_id", "item_id", "interaction_id", as_int("add_to_cart").alias("label"),
        (-F.col("position")).cast("double").alias("score"))
    quality = system_metrics(shown, menu_items, keys=("date",)).select(
        "date", F.col("ndcg_5").alias("ndcg5"), F.col("hit_rate_5").alias("hit_rate5"), "coverage")
    drift = drift_summary(orders, start=start, end=end).select(F.col("order_date").alias("date"), "max_psi")
    value = distinct_rows(orders, ["order_date", "total_amount"]).groupBy(F.col("order_date").alias("date")).agg(F.avg("total_amount").alias("aov"))
    taken = shown.groupBy("date").agg(F.avg("label").alias("accept_rate"))
    served = request_latency(spans).filter(F.col("all_ok") & F.col("sequential_ms").isNotNull()).withColumn("date", F.to_date("start_ts"))
    latency = exact_percentiles(served, ["date"], "sequential_ms", {"p95": 0.95, "p99": 0.99})
    days = rail.sparkSession.range(1).select(F.explode(F.sequence(lit_date(start), lit_date(end))).alias("date"))
    for part in (quality, drift, daily_score_kl(scores, spans), value, taken, latency):
        days = days.join(part, "date", "left")
    return days


def health_status(values: DataFrame) -> DataFrame:
    """One row per date and measure: its value, the mean of the last seven days and the dimension's status.

    ``values`` has a row for every date. A dimension is as bad as its worst measure; without any value it has NO_DATA.
    """
    long = to_long(values, ["date"], [metric for _, metric, _, _ in LIMITS])
    limits = values.sparkSession.createDataFrame(LIMITS, "dimension string, metric string, ok double, warn double")
    rows = long.join(F.broadcast(limits), "metric")

    def meets(limit: str):
        return F.when(F.col(limit) < 0, F.col("value") < -F.col(limit)).otherwise(F.col("value") >= F.col(limit))

    level = F.when(F.col("value").isNull(), 0).when(meets("ok"), 1).when(F.coalesce(meets("warn"), F.lit(False)), 2).otherwise(3)
    week = Window.partitionBy("metric").orderBy("date").rowsBetween(-6, 0)
    worst = F.max(level).over(Window.partitionBy("date", "dimension"))
    return rows.select("date", "dimension", "metric", "value", F.avg("value").over(week).alias("trend"),
                       F.array(*map(F.lit, STATUS))[worst].alias("status"))
