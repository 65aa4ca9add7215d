"""Drift, latency and health monitoring.

Histograms are built from value counts: each side is first reduced to
(column, value, count), so binning works on compact tables whose size is
bounded by the number of distinct values, not by the number of rows.
Percentiles are exact and distributed (a range-partitioned sort), so no
group of spans has to fit in one task.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import as_int, attach_scalars, distinct_rows, in_period, lit_date
from basketrank.functions.ordering import exact_percentiles

ORDER_DRIFT_COLUMNS = ["total_amount", "item_count", "order_hour"]
EPS = 1e-8
PERCENTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}


def order_drift_values(orders: DataFrame) -> DataFrame:
    """Distinct orders with the monitored columns as doubles; a missing hour (-1) is null."""
    o = distinct_rows(orders, ["order_date", "total_amount", "item_count", "order_hour"])
    return o.select("order_date", F.col("total_amount").cast("double").alias("total_amount"),
                    F.col("item_count").cast("double").alias("item_count"),
                    F.when(F.col("order_hour") != -1, F.col("order_hour")).cast("double").alias("order_hour"))


def _value_counts(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """(keys, column_name, value, c): non-null values of each column, counted."""
    long = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_kv")).select(*keys, "_kv.*").filter(F.col("value").isNotNull())
    return long.groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias("c"))


def binned_counts(expected: DataFrame, actual: DataFrame, cols: list[str], bins: int,
                  key: str | None = None, bounds: tuple[float, float] | None = None) -> DataFrame:
    """Per (key, column_name, bin) over the full grid of ``bins`` bins: expected
    and actual counts (ce, ca), their totals (ne, na) and the bin range.

    Bins are equal-width over the combined min-max range of the expected rows
    and the actual rows of that key (or over ``bounds``), left-closed, with the
    maximum in the last bin. ``key`` partitions only the actual side, so one
    expected table is compared with many actual slices (such as days).
    """
    akeys = [key] if key else []
    grid = actual.select(*akeys).distinct() if key else actual.sparkSession.range(1).select()
    grid = grid.select(*akeys, F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    e = _value_counts(expected, cols, [])
    a = _value_counts(actual, cols, akeys)
    if bounds is None:
        erng = e.groupBy("column_name").agg(F.min("value").alias("_elo"), F.max("value").alias("_ehi"))
        arng = a.groupBy(*akeys, "column_name").agg(F.min("value").alias("_alo"), F.max("value").alias("_ahi"))
        rng = (grid.join(arng, [*akeys, "column_name"], "left").join(erng, "column_name", "left")
               .select(*akeys, "column_name", F.least("_elo", "_alo").alias("lo"),
                       F.greatest("_ehi", "_ahi").alias("hi")))
    else:
        rng = grid.select(*akeys, "column_name", F.lit(float(bounds[0])).alias("lo"),
                          F.lit(float(bounds[1])).alias("hi"))

    def bin_of(v):
        b = F.floor((v - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins)
        return F.when(F.col("hi") > F.col("lo"), F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))).otherwise(0)
    eb = (e.join(rng, "column_name").groupBy(*akeys, "column_name", bin_of(F.col("value")).alias("bin"))
          .agg(F.sum("c").alias("ce")))
    ab = (a.join(rng, [*akeys, "column_name"]).groupBy(*akeys, "column_name", bin_of(F.col("value")).alias("bin"))
          .agg(F.sum("c").alias("ca")))
    full = rng.select(*akeys, "column_name", "lo", "hi",
                      F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    j = (full.join(eb, [*akeys, "column_name", "bin"], "left").join(ab, [*akeys, "column_name", "bin"], "left")
         .fillna(0, ["ce", "ca"]))
    w = Window.partitionBy(*akeys, "column_name")
    return j.withColumns({"ne": F.sum("ce").over(w), "na": F.sum("ca").over(w)})


def _psi_from_bins(b: DataFrame, keys: list[str]) -> DataFrame:
    e = F.col("ce") / F.col("ne") + EPS
    a = F.col("ca") / F.col("na") + EPS
    g = b.groupBy(*keys, "column_name").agg(
        F.sum(F.when((F.col("ne") > 0) & (F.col("na") > 0), (a - e) * F.log(a / e))).alias("_psi"),
        F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    ok = F.col("hi") > F.col("lo")
    return g.select(*keys, "column_name", F.when(ok, F.coalesce("_psi", F.lit(0.0))).otherwise(0.0).alias("psi"))


def psi_status(psi):
    return F.when(psi < 0.1, "stable").when(psi < 0.2, "moderate").otherwise("significant")


def psi(expected: DataFrame, actual: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Population stability index per column: Σ (a − e) ln(a / e) over shares
    (each plus 1e-8) of equal-width bins; 0 for a constant or empty column."""
    p = _psi_from_bins(binned_counts(expected, actual, cols, bins), [])
    return p.select("column_name", "psi", psi_status(F.col("psi")).alias("status"))


def order_psi(orders: DataFrame, train_end: _dt.date = C.TRAIN_END, test: tuple = C.TEST,
              bins: int = 10) -> DataFrame:
    """PSI of order value, item count and hour between the train and test periods."""
    v = order_drift_values(orders)
    return psi(v.filter(F.col("order_date") <= lit_date(train_end)),
               v.filter(in_period("order_date", *test)), ORDER_DRIFT_COLUMNS, bins)


_ORDER_VALUES_SQL = """
with o as (select distinct * from food_orders),
v as (select order_date, total_amount::double as total_amount, item_count::double as item_count,
        case when order_hour <> -1 then order_hour end::double as order_hour from o),
e0 as (select * from v where order_date <= date '2025-04-30'),
a0 as (select * from v where order_date between date '2025-06-02' and date '2025-06-30'),
el as (select c.column_name, c.value from e0, lateral (values ('total_amount', total_amount),
        ('item_count', item_count), ('order_hour', order_hour)) c(column_name, value) where c.value is not null),
al as (select c.column_name, c.value from a0, lateral (values ('total_amount', total_amount),
        ('item_count', item_count), ('order_hour', order_hour)) c(column_name, value) where c.value is not null),
cols as (select * from (values ('total_amount'), ('item_count'), ('order_hour')) t(column_name)),
rng as (select cols.column_name, least((select min(value) from el where el.column_name = cols.column_name),
          (select min(value) from al where al.column_name = cols.column_name)) as lo,
        greatest((select max(value) from el where el.column_name = cols.column_name),
          (select max(value) from al where al.column_name = cols.column_name)) as hi from cols)
"""


def _binned_sql(bins: int) -> str:
    return f""",
bins as (select rng.*, b.bin from rng, range(0, {bins}) b(bin)),
eb as (select el.column_name, case when hi > lo then least(greatest(floor((value - lo) / (hi - lo) * {bins}), 0), {bins - 1}) else 0 end as bin,
         count(*) as c from el join rng using (column_name) group by all),
ab as (select al.column_name, case when hi > lo then least(greatest(floor((value - lo) / (hi - lo) * {bins}), 0), {bins - 1}) else 0 end as bin,
         count(*) as c from al join rng using (column_name) group by all),
j as (select bins.column_name, bins.bin, bins.lo, bins.hi, coalesce(eb.c, 0) as ce, coalesce(ab.c, 0) as ca,
        sum(coalesce(eb.c, 0)) over (partition by bins.column_name) as ne,
        sum(coalesce(ab.c, 0)) over (partition by bins.column_name) as na
      from bins left join eb on eb.column_name = bins.column_name and eb.bin = bins.bin
      left join ab on ab.column_name = bins.column_name and ab.bin = bins.bin)
"""


PSI_SQL = _ORDER_VALUES_SQL + _binned_sql(10) + """,
p as (select column_name, case when any_value(hi) > any_value(lo) then coalesce(sum(case when ne > 0 and na > 0 then
        (ca / na + 1e-8 - (ce / ne + 1e-8)) * ln((ca / na + 1e-8) / (ce / ne + 1e-8)) end), 0) else 0 end as psi
      from j group by column_name)
select column_name, psi, case when psi < 0.1 then 'stable' when psi < 0.2 then 'moderate' else 'significant' end as status
from p
"""


def _kl_from_bins(b: DataFrame, keys: list[str], bins: int) -> DataFrame:
    p = (F.col("ca") + EPS) / (F.col("na") + bins * EPS)
    q = (F.col("ce") + EPS) / (F.col("ne") + bins * EPS)
    g = b.groupBy(*keys, "column_name").agg(
        F.sum(p * F.log(p / q)).alias("_kl"), F.first("lo").alias("lo"), F.first("hi").alias("hi"),
        F.first("ne").alias("ne"), F.first("na").alias("na"))
    ok = (F.col("hi") > F.col("lo")) & (F.col("ne") > 0) & (F.col("na") > 0)
    return g.select(*keys, "column_name", F.when(ok, F.col("_kl")).otherwise(0.0).alias("kl"))


def kl_level(kl):
    return F.when(kl < 0.1, "ok").when(kl < 0.3, "warning").otherwise("alert")


def kl_divergence(expected: DataFrame, actual: DataFrame, cols: list[str], bins: int = 50,
                  bounds: tuple[float, float] | None = None) -> DataFrame:
    """KL divergence of the actual distribution from the expected one per column,
    with 1e-8 added to every bin count before normalising."""
    k = _kl_from_bins(binned_counts(expected, actual, cols, bins, bounds=bounds), [], bins)
    return k.select("column_name", "kl", kl_level(F.col("kl")).alias("level"))


def kl_of_samples(expected: DataFrame, actual: DataFrame, col: str, bins: int = 50,
                  lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """One-row KL divergence of one column's samples over fixed bounds."""
    return kl_divergence(expected, actual, [col], bins, (lo, hi)).select("kl")


def order_kl(orders: DataFrame, train_end: _dt.date = C.TRAIN_END, test: tuple = C.TEST,
             bins: int = 50) -> DataFrame:
    v = order_drift_values(orders)
    return kl_divergence(v.filter(F.col("order_date") <= lit_date(train_end)),
                         v.filter(in_period("order_date", *test)), ORDER_DRIFT_COLUMNS, bins)


KL_DIVERGENCE_SQL = _ORDER_VALUES_SQL + _binned_sql(50) + """,
k as (select column_name, case when any_value(hi) > any_value(lo) and any_value(ne) > 0 and any_value(na) > 0 then
        sum(((ca + 1e-8) / (na + 50 * 1e-8)) * ln(((ca + 1e-8) / (na + 50 * 1e-8)) / ((ce + 1e-8) / (ne + 50 * 1e-8))))
        else 0 end as kl from j group by column_name)
select column_name, kl, case when kl < 0.1 then 'ok' when kl < 0.3 then 'warning' else 'alert' end as level from k
"""


def drift_summary(orders: DataFrame, train_end: _dt.date = C.TRAIN_END,
                  start: _dt.date = _dt.date(2025, 5, 1), end: _dt.date = C.DATA_END,
                  bins: int = 10, warn: float = 0.1, retrain: float = 0.2) -> DataFrame:
    """Per day after training: PSI of each monitored column against the train
    period, the worst column, how many drift and the action to take."""
    v = order_drift_values(orders)
    exp = v.filter(F.col("order_date") <= lit_date(train_end))
    act = v.filter(in_period("order_date", start, end))
    p = _psi_from_bins(binned_counts(exp, act, ORDER_DRIFT_COLUMNS, bins, key="order_date"), ["order_date"])
    g = p.groupBy("order_date").agg(
        F.max("psi").alias("max_psi"), F.count_if(F.col("psi") >= warn).cast("int").alias("n_drift"),
        F.sort_array(F.collect_list(F.struct(-F.col("psi"), F.col("column_name")))).alias("_s"))
    return g.select("order_date", F.col("_s")[0]["column_name"].alias("worst"), "max_psi", "n_drift",
                    F.when(F.col("max_psi") >= retrain, "retrain").when(F.col("max_psi") >= warn, "warn")
                    .otherwise("none").alias("action"))


def request_latency(spans: DataFrame, parallel: tuple[str, ...] = ("sequence", "retrieval")) -> DataFrame:
    """Per (system, request): start, span and error counts, and latency with the
    stages in sequence and with the ``parallel`` ones overlapped.

    Latencies use only spans that are ok and have a valid time; they are null if
    there is none.
    """
    usable = F.when((F.col("status") == "ok") & (F.col("latency_ms") >= 0), F.col("latency_ms"))
    g = spans.groupBy("system", "request_id").agg(
        F.min("ts").alias("start_ts"), F.count(F.lit(1)).alias("n_spans"),
        F.count_if(F.col("status") != "ok").alias("n_errors"), F.sum(usable).alias("sequential_ms"),
        *[F.coalesce(F.sum(F.when(F.col("stage") == s, usable)), F.lit(0.0)).alias(f"_{s}") for s in parallel])
    stages = [F.col(f"_{s}") for s in parallel]
    return g.select("system", "request_id", "start_ts", "n_spans", "n_errors", "sequential_ms",
                    (F.col("sequential_ms") - (reduce(add, stages) - F.greatest(*stages))).alias("parallel_ms"),
                    (F.col("n_errors") == 0).alias("all_ok"))


REQUEST_LATENCY_SQL = """
with s as (select *, case when status = 'ok' and latency_ms >= 0 then latency_ms end as ms from request_spans)
select system, request_id, min(ts) as start_ts, count(*) as n_spans, count(*) filter (where status <> 'ok') as n_errors,
  sum(ms) as sequential_ms,
  sum(ms) - least(coalesce(sum(ms) filter (where stage = 'sequence'), 0),
                  coalesce(sum(ms) filter (where stage = 'retrieval'), 0)) as parallel_ms,
  count(*) filter (where status <> 'ok') = 0 as all_ok
from s group by all
"""


def latency_profile(spans: DataFrame, parallel: tuple[str, ...] = ("sequence", "retrieval")) -> DataFrame:
    """Latency percentiles per serving stage, and per request summed
    sequentially or with the ``parallel`` stages overlapped."""
    s = spans.filter((F.col("status") == "ok") & (F.col("latency_ms") >= 0)).select(
        "system", F.col("stage").alias("scope"), F.col("latency_ms").alias("v"))
    r = request_latency(spans, parallel).filter(F.col("all_ok") & F.col("sequential_ms").isNotNull())
    tot = (r.select("system", F.lit("sequential_total").alias("scope"), F.col("sequential_ms").alias("v"))
           .unionByName(r.select("system", F.lit("parallel_total").alias("scope"),
                                 F.col("parallel_ms").alias("v"))))
    allv = s.unionByName(tot)
    basic = allv.groupBy("system", "scope").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
                                                F.max("v").alias("max"))
    pct = exact_percentiles(allv, ["system", "scope"], "v", PERCENTILES)
    return basic.join(pct, ["system", "scope"]).select("system", "scope", "n", "mean", "max", *PERCENTILES)


LATENCY_PROFILE_SQL = """
with s as (select system, stage as scope, latency_ms as v from request_spans where status = 'ok' and latency_ms >= 0),
r as (select system, request_id, sum(case when status = 'ok' and latency_ms >= 0 then latency_ms end) as lat,
        sum(case when status = 'ok' and latency_ms >= 0 and stage = 'sequence' then latency_ms end) as sq,
        sum(case when status = 'ok' and latency_ms >= 0 and stage = 'retrieval' then latency_ms end) as rt,
        count(*) filter (where status <> 'ok') as bad
      from request_spans group by system, request_id),
t as (select system, 'sequential_total' as scope, lat as v from r where bad = 0 and lat is not null
      union all
      select system, 'parallel_total', lat - coalesce(sq, 0) - coalesce(rt, 0) + coalesce(greatest(sq, rt), 0)
      from r where bad = 0 and lat is not null),
a as (select * from s union all select * from t)
select system, scope, count(*) as n, avg(v) as mean, max(v) as max,
  quantile_cont(v, 0.5) as p50, quantile_cont(v, 0.75) as p75, quantile_cont(v, 0.9) as p90,
  quantile_cont(v, 0.95) as p95, quantile_cont(v, 0.99) as p99
from a group by system, scope
"""


def threshold_alerts(spans: DataFrame, p95_limit: float = 250.0, p95_minutes: int = 5,
                     error_limit: float = 0.01, error_minutes: int = 3) -> DataFrame:
    """Sustained breaches: runs of consecutive minutes with request p95 latency
    over ``p95_limit`` (at least ``p95_minutes`` long) or error rate over
    ``error_limit`` (at least ``error_minutes``)."""
    r = request_latency(spans).withColumn("minute", F.date_trunc("minute", "start_ts"))
    m = r.groupBy("system", "minute").agg(
        F.percentile("sequential_ms", 0.95).alias("p95"),
        (F.sum("n_errors") / F.sum("n_spans")).alias("error_rate"))
    rules = [("latency_p95", F.col("p95") > p95_limit, p95_minutes),
             ("error_rate", F.col("error_rate") > error_limit, error_minutes)]
    breaches = reduce(DataFrame.unionByName, [
        m.filter(cond).select(F.lit(name).alias("metric"), "system", "minute", F.lit(n).alias("_need"))
        for name, cond, n in rules])
    idx = (F.unix_seconds("minute") / 60).cast("long")
    w = Window.partitionBy("metric", "system").orderBy("minute")
    b = breaches.withColumn("_island", idx - F.row_number().over(w))
    runs = b.groupBy("metric", "system", "_island").agg(
        F.min("minute").alias("start_minute"), F.max("minute").alias("end_minute"),
        F.count(F.lit(1)).cast("int").alias("minutes"), F.first("_need").alias("_need"))
    return runs.filter(F.col("minutes") >= F.col("_need")).select(
        "metric", "system", "start_minute", "end_minute", "minutes")


THRESHOLD_ALERTS_SQL = """
with r as (select system, request_id, date_trunc('minute', min(ts)) as minute,
        sum(case when status = 'ok' and latency_ms >= 0 then latency_ms end) as lat,
        count(*) as n, count(*) filter (where status <> 'ok') as bad
      from request_spans group by system, request_id),
m as (select system, minute, quantile_cont(lat, 0.95) as p95, sum(bad) / sum(n) as er from r group by system, minute),
b as (select 'latency_p95' as metric, system, minute, 5 as need from m where p95 > 250
      union all select 'error_rate', system, minute, 3 from m where er > 0.01),
i as (select *, epoch(minute)::bigint // 60 - row_number() over (partition by metric, system order by minute) as isl from b)
select metric, system, min(minute) as start_minute, max(minute) as end_minute, count(*)::int as minutes
from i group by metric, system, isl having count(*) >= any_value(need)
"""
