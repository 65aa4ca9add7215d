"""Experiment design and analysis: arm assignment, sample sizes, lifts with
tests, guardrails, rollout gates, revenue projection and re-fire value.

Every analysis first reduces the outcome log to a few rows per arm (and
stage) with one partial-then-final aggregate, so the work grows with the log
but the shuffles carry only per-arm sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import as_int, attach_scalars, distinct_rows, hex_md5
from basketrank.functions.ordering import global_row_number
from basketrank.functions.stats import t_p_value, z_p_value

STAGES = ["canary_5", "canary_20", "canary_50", "full"]
CANARY_STAGES = ["canary_5", "canary_20", "canary_50"]


def _outcomes(outcomes: DataFrame, stages: list[str] = STAGES) -> DataFrame:
    return distinct_rows(outcomes).filter(F.col("stage").isin(stages))


def assign_arms(diners: DataFrame, salt: str = "addon-exp-1",
                strata: tuple[str, ...] = ("city", "user_type")) -> DataFrame:
    """Half control, half treatment within each stratum, repeatably.

    Users are ordered inside their stratum by the MD5 of ``salt:user_id``; the
    first ceil(n / 2) are control. The order is a distributed sort with
    per-stratum offsets, so a stratum holding a third of all users is still
    split over many tasks.
    """
    d = diners.select("user_id", *strata).withColumn("_h", hex_md5(F.lit(salt), "user_id"))
    ranked = global_row_number(d, [F.col("_h"), F.col("user_id")], "_rn", list(strata))
    sizes = d.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
    j = ranked.join(F.broadcast(sizes), [ranked[s].eqNullSafe(sizes[s]) for s in strata])
    j = j.select(*[ranked[s] for s in strata], "user_id", "_rn", "_n")
    stratum = F.concat_ws("|", *[F.col(s) for s in strata])
    return j.select("user_id", stratum.alias("stratum"),
                    F.when(F.col("_rn") <= F.ceil(F.col("_n") / 2), "control")
                    .otherwise("treatment").alias("arm"))


ASSIGN_ARMS_SQL = """
with d as (select user_id, city, user_type, md5('addon-exp-1:' || user_id) as h from diners),
r as (select *, row_number() over (partition by city, user_type order by h, user_id) as rn,
        count(*) over (partition by city, user_type) as n from d)
select user_id, concat_ws('|', city, user_type) as stratum,
  case when rn <= ceil(n / 2) then 'control' else 'treatment' end as arm from r
"""


def sample_sizes(orders: DataFrame, rail: DataFrame, aov_effect: float = 15.0,
                 items_effect: float = 0.15, rate_effect: float = 0.02,
                 z_a: float = C.Z_ALPHA, z_b: float = C.Z_BETA, min_days: int = 28) -> DataFrame:
    """Required users per arm and test days for order value, items per order
    and add-to-cart rate, with spread, base rate and traffic taken from history."""
    o = distinct_rows(orders, ["order_date", "total_amount", "item_count"])
    om = o.agg(F.avg("total_amount").alias("aov_m"), F.stddev_samp("total_amount").alias("aov_sd"),
               F.avg("item_count").alias("it_m"), F.stddev_samp("item_count").alias("it_sd"),
               F.count_distinct("order_id").alias("_orders"),
               F.count_distinct("order_date").alias("_dates"))
    rm = rail.filter(F.col("impression")).agg(F.avg(as_int("add_to_cart")).alias("p0"))
    s = attach_scalars(om, rm)
    daily = F.col("_orders") / F.col("_dates") / 2.0

    def mean_row(name, m, sd, eff):
        n = F.ceil(2 * F.pow((z_a + z_b) * F.col(sd) / F.lit(eff), 2)).cast("bigint")
        return s.select(F.lit(name).alias("metric"), F.col(m).alias("baseline"), F.col(sd).alias("sd"),
                        F.lit(float(eff)).alias("effect"), n.alias("n_per_arm"), daily.alias("_daily"))
    p0 = F.col("p0")
    p1 = p0 + rate_effect
    p = (p0 + p1) / 2
    n_prop = F.ceil(F.pow((z_a * F.sqrt(2 * p * (1 - p)) + z_b * F.sqrt(p0 * (1 - p0) + p1 * (1 - p1)))
                          / (p1 - p0), 2)).cast("bigint")
    prop = s.select(F.lit("acceptance").alias("metric"), p0.alias("baseline"),
                    F.sqrt(p0 * (1 - p0)).alias("sd"), F.lit(float(rate_effect)).alias("effect"),
                    n_prop.alias("n_per_arm"), daily.alias("_daily"))
    rows = reduce(DataFrame.unionByName, [mean_row("aov", "aov_m", "aov_sd", aov_effect),
                                          mean_row("items", "it_m", "it_sd", items_effect), prop])
    return rows.select("metric", "baseline", "sd", "effect", "n_per_arm",
                       F.greatest(F.lit(min_days), F.ceil(F.col("n_per_arm") / F.col("_daily")))
                       .cast("int").alias("days"))


SAMPLE_SIZES_SQL = """
with o as (select distinct * from food_orders),
s as (select avg(total_amount) as aov_m, stddev_samp(total_amount) as aov_sd, avg(item_count) as it_m,
        stddev_samp(item_count) as it_sd, count(distinct order_id) / count(distinct order_date) / 2 as daily
      from o),
r as (select avg(add_to_cart::int) as p0 from rail_impressions where impression),
m as (
  select 'aov' as metric, aov_m as baseline, aov_sd as sd, 15.0 as effect,
    ceil(2 * pow((1.959964 + 0.841621) * aov_sd / 15.0, 2))::bigint as n, daily from s
  union all
  select 'items', it_m, it_sd, 0.15, ceil(2 * pow((1.959964 + 0.841621) * it_sd / 0.15, 2))::bigint, daily from s
  union all
  select 'acceptance', p0, sqrt(p0 * (1 - p0)), 0.02,
    ceil(pow((1.959964 * sqrt(2 * ((p0 + p0 + 0.02) / 2) * (1 - (p0 + p0 + 0.02) / 2))
              + 0.841621 * sqrt(p0 * (1 - p0) + (p0 + 0.02) * (1 - (p0 + 0.02)))) / 0.02, 2))::bigint, daily
  from r, s)
select metric, baseline, sd, effect, n as n_per_arm, greatest(28, ceil(n / daily))::int as days from m
"""


def _arm_moments(o: DataFrame, metrics: list[str]) -> DataFrame:
    """(metric, arm, n, mean, var) from one aggregate over the outcome log."""
    aggs = []
    for m in metrics:
        aggs += [F.count(m).alias(f"{m}__n"), F.avg(m).alias(f"{m}__mean"), F.var_samp(m).alias(f"{m}__var")]
    g = o.groupBy("arm").agg(*aggs)
    long = g.select("arm", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}__n").alias("n"), F.col(f"{m}__mean").alias("mean"),
                 F.col(f"{m}__var").alias("var")) for m in metrics])).alias("s")).select("arm", "s.*")
    return long


def ab_lift(outcomes: DataFrame, metrics: tuple[str, ...] = ("aov", "accepted", "items"),
            stages: list[str] = STAGES) -> DataFrame:
    """Arm means, relative lift and two-sided pooled-variance t-test per metric."""
    long = _arm_moments(_outcomes(outcomes, stages), list(metrics))
    c = long.filter(F.col("arm") == "control").select(
        "metric", F.col("n").alias("n_c"), F.col("mean").alias("m_c"), F.col("var").alias("v_c"))
    t = long.filter(F.col("arm") == "treatment").select(
        "metric", F.col("n").alias("n_t"), F.col("mean").alias("m_t"), F.col("var").alias("v_t"))
    j = c.join(t, "metric", "full")
    dfree = F.col("n_c") + F.col("n_t") - 2
    s2 = F.try_divide((F.col("n_c") - 1) * F.col("v_c") + (F.col("n_t") - 1) * F.col("v_t"), dfree)
    se = F.sqrt(s2 * (F.lit(1.0) / F.col("n_c") + F.lit(1.0) / F.col("n_t")))
    tstat = F.try_divide(F.col("m_t") - F.col("m_c"), se)
    j = j.select("metric", F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"),
                 F.col("m_c").alias("mean_control"), F.col("m_t").alias("mean_treatment"),
                 F.try_divide(F.col("m_t") - F.col("m_c"), F.col("m_c")).alias("lift"),
                 tstat.alias("t_stat"), dfree.alias("_df"))
    return j.select("metric", "n_control", "n_treatment", "mean_control", "mean_treatment", "lift",
                    "t_stat", t_p_value(F.col("t_stat"), F.col("_df")).alias("p_value"))


def proportion_test(outcomes: DataFrame, stages: list[str] = STAGES) -> DataFrame:
    """Two-sided z-test of the share of sessions with an accepted add-on."""
    o = _outcomes(outcomes, stages)
    g = o.agg(F.count_if(F.col("arm") == "control").alias("n_control"),
              F.count_if(F.col("arm") == "treatment").alias("n_treatment"),
              F.count_if((F.col("arm") == "control") & (F.col("accepted") > 0)).alias("_a_c"),
              F.count_if((F.col("arm") == "treatment") & (F.col("accepted") > 0)).alias("_a_t"))
    rc = F.try_divide(F.col("_a_c"), F.col("n_control"))
    rt = F.try_divide(F.col("_a_t"), F.col("n_treatment"))
    p = F.try_divide(F.col("_a_c") + F.col("_a_t"), F.col("n_control") + F.col("n_treatment"))
    se = F.sqrt(p * (1 - p) * (F.lit(1.0) / F.col("n_treatment") + F.lit(1.0) / F.col("n_control")))
    g = g.select("n_control", "n_treatment", rc.alias("rate_control"), rt.alias("rate_treatment"),
                 F.try_divide(rt - rc, se).alias("z"))
    return g.select("*", z_p_value(F.col("z")).alias("p_value"))


def _arm_rates(o: DataFrame) -> DataFrame:
    return o.groupBy("arm").agg(
        (1 - F.avg(as_int("abandoned"))).alias("completion"),
        F.avg("completion_time").alias("time"),
        F.avg(as_int("dismissed")).alias("dismiss"),
        F.avg(as_int("crashed")).alias("crash"),
        F.avg(as_int("abandoned")).alias("abandon"),
        F.avg("accepted").alias("accept"))


def guardrails(outcomes: DataFrame, stages: list[str] = STAGES, completion_drop: float = 0.01,
               time_increase: float = 0.10, dismiss_increase: float = 0.05) -> DataFrame:
    """Completion, checkout time, dismissals and crashes must not worsen beyond limits."""
    r = _arm_rates(_outcomes(outcomes, stages))
    rules = ["completion", "time", "dismiss", "crash"]
    long = r.select("arm", F.explode(F.array(*[
        F.struct(F.lit(x).alias("rule"), F.col(x).cast("double").alias("v")) for x in rules])).alias("s")
    ).select("arm", "s.*")
    p = long.groupBy("rule").agg(F.first(F.when(F.col("arm") == "control", F.col("v")), True).alias("control"),
                                 F.first(F.when(F.col("arm") == "treatment", F.col("v")), True).alias("treatment"))
    delta = F.col("treatment") - F.col("control")
    passed = (F.when(F.col("rule") == "completion", -delta < completion_drop)
              .when(F.col("rule") == "time", F.try_divide(F.col("treatment"), F.col("control")) - 1 < time_increase)
              .when(F.col("rule") == "dismiss", delta < dismiss_increase)
              .otherwise(delta <= 0))
    return p.select("rule", "control", "treatment", delta.alias("delta"),
                    F.coalesce(passed, F.lit(False)).alias("passed"))


GUARDRAILS_SQL = """
with o as (select distinct * from experiment_outcomes
           where stage in ('canary_5','canary_20','canary_50','full')),
a as (select arm, 1 - avg(abandoned::int) as completion, avg(completion_time) as time,
        avg(dismissed::int) as dismiss, avg(crashed::int) as crash from o group by arm),
c as (select * from a where arm = 'control'), t as (select * from a where arm = 'treatment')
select 'completion' as rule, c.completion as control, t.completion as treatment,
  t.completion - c.completion as delta, -(t.completion - c.completion) < 0.01 as passed from c, t
union all select 'time', c.time, t.time, t.time - c.time, t.time / c.time - 1 < 0.10 from c, t
union all select 'dismiss', c.dismiss, t.dismiss, t.dismiss - c.dismiss, t.dismiss - c.dismiss < 0.05 from c, t
union all select 'crash', c.crash, t.crash, t.crash - c.crash, t.crash - c.crash <= 0 from c, t
"""


def canary_gate(outcomes: DataFrame, stages: list[str] = CANARY_STAGES, abandon_increase: float = 0.02,
                accept_drop: float = 0.05, crash_increase: float = 0.0001) -> DataFrame:
    """Per canary stage: abandonment, acceptance and crash checks; a stage passes
    only if its checks and those of every earlier stage pass."""
    o = _outcomes(outcomes, stages)
    g = o.groupBy("stage").agg(*[
        F.avg(F.when(F.col("arm") == arm, as_int(c) if c != "accepted" else F.col(c))).alias(f"{n}_{arm[0]}")
        for arm in ("control", "treatment") for n, c in
        (("abandon", "abandoned"), ("accept", "accepted"), ("crash", "crashed"))])
    order = F.create_map(*[x for i, s in enumerate(stages) for x in (F.lit(s), F.lit(i))])
    ok_acc = F.when(F.col("accept_c") == 0, F.lit(True)).otherwise(
        F.try_divide(F.col("accept_c") - F.col("accept_t"), F.col("accept_c")) < accept_drop)
    g = g.select("stage", order[F.col("stage")].alias("_i"),
                 F.coalesce(F.col("abandon_t") - F.col("abandon_c") < abandon_increase, F.lit(False)).alias("ok_abandon"),
                 F.coalesce(ok_acc, F.lit(False)).alias("ok_accept"),
                 F.coalesce(F.col("crash_t") - F.col("crash_c") < crash_increase, F.lit(False)).alias("ok_crash"))
    # At most a handful of stage rows remain, so an unpartitioned window is cheap here.
    w = Window.orderBy("_i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = F.col("ok_abandon") & F.col("ok_accept") & F.col("ok_crash")
    return g.select("stage", "ok_abandon", "ok_accept", "ok_crash",
                    F.bool_and(both).over(w).alias("passed"))


CANARY_GATE_SQL = """
with o as (select distinct * from experiment_outcomes where stage in ('canary_5','canary_20','canary_50')),
g as (select stage,
        avg(case when arm='control' then abandoned::int end) as ab_c, avg(case when arm='treatment' then abandoned::int end) as ab_t,
        avg(case when arm='control' then accepted end) as ac_c, avg(case when arm='treatment' then accepted end) as ac_t,
        avg(case when arm='control' then crashed::int end) as cr_c, avg(case when arm='treatment' then crashed::int end) as cr_t
      from o group by stage),
k as (select stage, case stage when 'canary_5' then 0 when 'canary_20' then 1 else 2 end as i,
        coalesce(ab_t - ab_c < 0.02, false) as ok_abandon,
        coalesce(case when ac_c = 0 then true else (ac_c - ac_t) / ac_c < 0.05 end, false) as ok_accept,
        coalesce(cr_t - cr_c < 0.0001, false) as ok_crash from g)
select stage, ok_abandon, ok_accept, ok_crash,
  bool_and(ok_abandon and ok_accept and ok_crash) over (order by i rows between unbounded preceding and current row) as passed
from k
"""


def revenue_uplift(outcomes: DataFrame, orders: DataFrame, stages: list[str] = STAGES,
                   months: float = 6.0) -> DataFrame:
    """Per arm: value, items and rail take-up of completed sessions, and the
    projected monthly and yearly revenue difference of treatment."""
    o = _outcomes(outcomes, stages).filter(~F.col("abandoned"))
    g = o.groupBy("arm").agg(F.count(F.lit(1)).alias("n"), F.avg("aov").alias("aov"),
                             F.avg("items").alias("items"),
                             F.avg(as_int(F.col("accepted") > 0)).alias("rail_share"))
    monthly = orders.agg((F.count_distinct("order_id") / months).alias("_monthly"))
    ctrl = g.filter(F.col("arm") == "control").select(F.col("aov").alias("_aov_c"))
    j = attach_scalars(attach_scalars(g, monthly), ctrl)
    up = F.when(F.col("arm") == "treatment", (F.col("aov") - F.col("_aov_c")) * F.col("_monthly")).otherwise(0.0)
    return j.select("arm", "n", "aov", "items", "rail_share", up.alias("monthly_uplift"),
                    (up * 12).alias("yearly_uplift"))


REVENUE_UPLIFT_SQL = """
with o as (select distinct * from experiment_outcomes
           where stage in ('canary_5','canary_20','canary_50','full') and not abandoned),
g as (select arm, count(*) as n, avg(aov) as aov, avg(items) as items, avg((accepted > 0)::int) as rail_share
      from o group by arm),
m as (select count(distinct order_id) / 6.0 as monthly from food_orders)
select g.arm, g.n, g.aov, g.items, g.rail_share,
  case when g.arm = 'treatment' then (g.aov - c.aov) * m.monthly else 0 end as monthly_uplift,
  case when g.arm = 'treatment' then 12 * (g.aov - c.aov) * m.monthly else 0 end as yearly_uplift
from g, m, (select aov from g where arm = 'control') c
"""


def refire_value(rail: DataFrame, shown: int = 8, capped_reach: float = 0.35) -> DataFrame:
    """Expected add-ons per fire with reach decaying by the chance of an earlier
    accept, and the gain of unlimited firing over a two-fire cap."""
    r = distinct_rows(rail, ["impression", "fire_sequence", "add_to_cart"]).filter(F.col("impression"))
    g = r.groupBy(F.col("fire_sequence").alias("fire")).agg(
        (F.count_if("add_to_cart") / F.count(F.lit(1))).alias("rate"))
    # One row per fire number remains: the recursion runs on that tiny table.
    w = Window.orderBy("fire").rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("_f", F.collect_list(1 - F.pow(1 - F.col("rate"), shown)).over(w))
    g = g.withColumn("reach", F.aggregate("_f", F.lit(1.0), lambda acc, x: acc * x))
    g = g.withColumn("expected", F.col("rate") * shown * F.col("reach"))
    tot = g.agg(F.sum("expected").alias("_all"),
                F.sum(F.when(F.col("fire") == 1, F.col("expected"))).alias("_e1"),
                F.coalesce(F.sum(F.when(F.col("fire") == 2, F.col("rate"))), F.lit(0.0)).alias("_r2"))
    j = attach_scalars(g, tot)
    gain = F.col("_all") - (F.coalesce(F.col("_e1"), F.lit(0.0)) + F.col("_r2") * shown * capped_reach)
    return j.select(F.col("fire").cast("int").alias("fire"), "rate", "reach", "expected", gain.alias("gain"))


REFIRE_VALUE_SQL = """
with r as (select distinct * from rail_impressions),
g as (select fire_sequence as fire, count(*) filter (where add_to_cart) / count(*) as rate
      from r where impression group by fire_sequence),
h as (select fire, rate,
        coalesce(exp(sum(ln(1 - pow(1 - rate, 8))) over (order by fire rows between unbounded preceding and 1 preceding)), 1.0) as reach
      from g),
e as (select *, rate * 8 * reach as expected from h)
select fire::int as fire, rate, reach, expected,
  (select sum(expected) from e) - ((select coalesce(sum(expected), 0) from e where fire = 1)
     + (select coalesce(sum(rate), 0) from e where fire = 2) * 8 * 0.35) as gain
from e
"""
