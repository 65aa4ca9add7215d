"""Deciding on model versions from the scores they gave and the time they took.

``scores`` holds one row per request, candidate item and system: the version
that ran there, its score and whether the diner accepted the item. Both systems
score every request, but only one serves it; latency counts for that one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.functions.common import attach_scalars
from basketrank.functions.ordering import exact_percentiles
from basketrank.operators.evaluation import system_metrics, to_long
from basketrank.operators.monitoring import EPS, request_latency

QUALITY = {"ndcg_5": "ndcg5", "hit_rate_5": "hit_rate5", "precision_5": "precision5", "mrr": "mrr",
           "coverage": "coverage"}


def rankings(scores: DataFrame) -> DataFrame:
    """Scores as rows for the ranking metrics: repeats once, a missing score as 0."""
    return scores.dropDuplicates().select(
        "request_id", "system", "model_version", "item_id", F.coalesce("score", F.lit(0.0)).alias("score"),
        F.col("accepted").cast("int").alias("label"), F.lit("").alias("interaction_id"))


def versions_used(scores: DataFrame) -> DataFrame:
    return scores.select("request_id", "system", "model_version").distinct()


def served_latency(spans: DataFrame) -> DataFrame:
    """(system, request_id, sequential_ms) of requests without errors."""
    return request_latency(spans).filter(F.col("all_ok") & F.col("sequential_ms").isNotNull()).select(
        "system", "request_id", "sequential_ms")


def pareto_frontier(scores: DataFrame, spans: DataFrame, budget_ms: float = 200.0) -> DataFrame:
    """NDCG@5 and p95 latency per model version, with those that no other version beats."""
    quality = system_metrics(rankings(scores).withColumn("order_id", F.concat_ws(":", "request_id", "system")),
                             keys=("model_version",)).select("model_version", F.col("ndcg_5").alias("ndcg5"))
    latency = exact_percentiles(served_latency(spans).join(versions_used(scores), ["request_id", "system"]),
                                ["model_version"], "sequential_ms", {"p95_ms": 0.95})
    v = (scores.select("model_version").distinct().join(quality, "model_version", "left")
         .join(latency, "model_version", "left"))
    o = v.select(F.col("ndcg5").alias("_q"), F.col("p95_ms").alias("_l"))
    # A version is one row here, so comparing each with each is small.
    beaten = v.join(o, (F.col("_q") >= F.col("ndcg5")) & (F.col("_l") <= F.col("p95_ms"))
                    & ((F.col("_q") > F.col("ndcg5")) | (F.col("_l") < F.col("p95_ms"))), "left_semi")
    measured = F.col("ndcg5").isNotNull() & F.col("p95_ms").isNotNull()
    return (v.join(beaten.select("model_version", F.lit(True).alias("_beaten")), "model_version", "left")
            .select("model_version", "ndcg5", "p95_ms", (F.col("p95_ms") <= budget_ms).alias("within_budget"),
                    F.when(measured, F.col("_beaten").isNull()).alias("on_frontier")))


PARETO_FRONTIER_SQL = """
with s as (select request_id, system, item_id, model_version, coalesce(score, 0) as score, accepted::int as y
           from (select distinct * from request_scores) x),
r as (select *, count(*) over g as size, avg(y) over (partition by model_version, request_id, system, score) as gain,
        row_number() over (partition by model_version, request_id, system order by score desc, item_id) as r,
        row_number() over (partition by model_version, request_id, system order by y desc) as ir
      from s window g as (partition by model_version, request_id, system)),
g as (select model_version, request_id, system, sum(y) as pos,
        sum(gain / log2(r + 1)) filter (where r <= 5) as dcg, sum(y / log2(ir + 1)) filter (where ir <= 5) as idcg
      from r where size >= 5 group by all),
q as (select model_version, round(avg(case when pos > 0 then dcg / idcg else 0 end), 4) as ndcg5 from g group by all),
l as (select system, request_id, sum(latency_ms) filter (where latency_ms >= 0) as ms from request_spans
      group by all having bool_and(status = 'ok')),
p as (select model_version, quantile_cont(ms, 0.95) as p95_ms from l
      join (select distinct request_id, system, model_version from request_scores) v using (request_id, system)
      group by all),
v as (select * from (select distinct model_version from request_scores) m left join q using (model_version)
      left join p using (model_version))
select model_version, ndcg5, p95_ms, p95_ms <= 200 as within_budget,
  case when ndcg5 is not null and p95_ms is not null then not exists (select 1 from v o where o.ndcg5 >= v.ndcg5
    and o.p95_ms <= v.p95_ms and (o.ndcg5 > v.ndcg5 or o.p95_ms < v.p95_ms)) end as on_frontier
from v
"""


def promotion_gate(scores: DataFrame, spans: DataFrame, menu_items: DataFrame, max_drop: float = 0.05,
                   latency_ratio: float = 1.2) -> DataFrame:
    """Each champion and challenger version that scored the same requests, metric by metric.

    The challenger is promoted if its NDCG@5 is no lower, no other metric falls
    by more than ``max_drop`` and its p95 latency stays under ``latency_ratio``
    times the champion's. A metric without data decides against it.
    """
    pair = ["champion_version", "challenger_version"]
    shared = versions_used(scores).groupBy("request_id").agg(*[
        F.max(F.when(F.col("system") == s, F.col("model_version"))).alias(f"{s}_version")
        for s in ("champion", "challenger")]).dropna()
    quality = system_metrics(rankings(scores).join(shared, "request_id").withColumnRenamed("request_id", "order_id"),
                             menu_items, keys=(*pair, "system"))
    latency = exact_percentiles(served_latency(spans).join(shared, "request_id"), [*pair, "system"],
                                "sequential_ms", {"value": 0.95})
    values = to_long(quality.withColumnsRenamed(QUALITY), [*pair, "system"], list(QUALITY.values())).unionByName(
        latency.select(*pair, "system", F.lit("latency_p95").alias("metric"), "value"))
    metrics = F.explode(F.array(*[F.lit(m) for m in (*QUALITY.values(), "latency_p95")]))
    rows = (shared.select(*pair).distinct().withColumn("metric", metrics)
            .join(values, [*pair, "metric"], "left").groupBy(*pair, "metric").agg(*[
                F.max(F.when(F.col("system") == s, F.col("value"))).alias(s) for s in ("champion", "challenger")]))
    ok = (F.when(F.col("metric") == "ndcg5", F.col("challenger") >= F.col("champion"))
          .when(F.col("metric") == "latency_p95", F.col("challenger") < latency_ratio * F.col("champion"))
          .otherwise(F.col("challenger") >= (1 - max_drop) * F.col("champion")))
    rows = rows.withColumn("ok", ok)
    verdict = rows.groupBy(*pair).agg(F.bool_and(F.coalesce("ok", F.lit(False))).alias("promote"))
    return rows.join(verdict, pair).select(*pair, "metric", "champion", "challenger", "ok", "promote")


def shadow_gate(spans: DataFrame, scores: DataFrame, p95_limit: float = 250.0, error_limit: float = 0.005,
                kl_limit: float = 0.3, bins: int = 50) -> DataFrame:
    """Latency, errors and score distribution of the shadow system, each against its limit.

    The scores of the shadow (the challenger) are compared with the champion's;
    whatever has no data is reported as not measured and fails the gate.
    """
    shadow = request_latency(spans).filter(F.col("system") == "challenger")
    errors = shadow.agg(F.avg((~F.col("all_ok")).cast("double")).alias("error_rate"))
    latency = exact_percentiles(shadow.withColumn("_all", F.lit(1)), ["_all"], "sequential_ms", {"latency_p95": 0.95})
    # Rounding keeps a score that lies on the edge of two bins in the upper one.
    bin_ = F.least(F.floor(F.round(F.col("score") * bins, 9)), F.lit(bins - 1))
    counts = (scores.dropDuplicates().filter(F.col("score").between(0, 1)).groupBy(bin_.alias("bin"))
              .agg(F.count_if(F.col("system") == "challenger").alias("p"),
                   F.count_if(F.col("system") == "champion").alias("q")))
    every_bin = spans.sparkSession.range(bins).select(F.col("id").alias("bin")).join(counts, "bin", "left").fillna(0)
    totals = every_bin.agg(F.sum("p").alias("_p"), F.sum("q").alias("_q"))
    p, q = [(F.col(c) + EPS) / (F.col(f"_{c}") + bins * EPS) for c in "pq"]
    kl = attach_scalars(every_bin, totals).agg(
        F.when((F.max("_p") > 0) & (F.max("_q") > 0), F.sum(p * F.log(p / q))).alias("score_kl"))
    limits = {"latency_p95": p95_limit, "error_rate": error_limit, "score_kl": kl_limit}
    one = errors.withColumn("_all", F.lit(1)).join(latency, "_all", "left")
    rows = to_long(attach_scalars(one, kl), [], list(limits)).withColumn(
        "threshold", F.create_map(*[F.lit(x) for kv in limits.items() for x in kv])[F.col("metric")])
    rows = rows.withColumn("result", F.when(F.col("value").isNull(), "not measured")
                           .when(F.col("value") < F.col("threshold"), "pass").otherwise("fail"))
    return attach_scalars(rows, rows.agg(F.bool_and(F.col("result") == "pass").alias("passed"))).select(
        "metric", "value", "threshold", "result", "passed")


SHADOW_GATE_SQL = """
with r as (select request_id, sum(latency_ms) filter (where status = 'ok' and latency_ms >= 0) as ms,
             bool_or(status <> 'ok') as bad from request_spans where system = 'challenger' group by all),
s as (select system, least(floor(round(score * 50, 9)), 49) as bin from (select distinct * from request_scores) x
      where score between 0 and 1),
c as (select b.bin, count(*) filter (where system = 'challenger') + 1e-8 as p,
        count(*) filter (where system = 'champion') + 1e-8 as q
      from range(50) b(bin) left join s on s.bin = b.bin group by all),
h as (select p / sum(p) over () as p, q / sum(q) over () as q from c),
m as (select 'latency_p95' as metric, quantile_cont(ms, 0.95) as value, 250.0 as threshold from r
      union all select 'error_rate', avg(bad::int), 0.005 from r
      union all select 'score_kl', sum(p * ln(p / q)), 0.3 from h)
select *, case when value < threshold then 'pass' else 'fail' end as result, bool_and(value < threshold) over () as passed
from m
"""
