"""Ranking metrics per group (order), averaged without weights.

Every metric is computed from one table of per-group values, built with
windows that all partition by the group key, so one shuffle serves them all.
Groups are small (one order's candidates); a metric never gathers more than
one group into a window partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketrank.functions.common import one_row, round_half_up

KS = (5, 10)


def per_group_values(scored: DataFrame, group: str = "order_id", score: str = "score",
                     label: str = "label", tie: tuple = ("item_id", "interaction_id"),
                     keys: tuple = (), ks: tuple = KS) -> DataFrame:
    """One row per (keys, group) of 2+ rows with size, positives, AUC, DCG/IDCG
    at each k, hits at each k and the rank of the first positive.

    Rankings sort by score descending, ties by ``tie``; NDCG averages the gain
    of rows tied on score instead of breaking the tie.
    """
    keys = list(keys)
    g = [*keys, group]
    df = scored.select(*g, F.col(score).alias("_s"), F.col(label).cast("double").alias("_y"),
                       *[F.col(t).alias(f"_t{i}") for i, t in enumerate(tie)])
    wg = Window.partitionBy(*g)
    df = df.withColumn("_size", F.count(F.lit(1)).over(wg)).filter(F.col("_size") >= 2)
    order = [F.col("_s").desc()] + [F.col(f"_t{i}").asc() for i in range(len(tie))]
    df = df.withColumns({
        "_r": F.row_number().over(Window.partitionBy(*g).orderBy(*order)),
        "_ir": F.row_number().over(Window.partitionBy(*g).orderBy(F.col("_y").desc())),
        "_gain": F.avg("_y").over(Window.partitionBy(*g, "_s")),
        "_pos_at": F.sum("_y").over(Window.partitionBy(*g, "_s")),
        "_cnt_at": F.count(F.lit(1)).over(Window.partitionBy(*g, "_s")),
    })
    # AUC by Mann-Whitney: negatives strictly below a score level plus half the tied ones.
    neg_at = F.col("_cnt_at") - F.col("_pos_at")
    w_below = Window.partitionBy(*g).orderBy(F.col("_s").asc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_neg_upto", F.sum(1 - F.col("_y")).over(w_below))
    df = df.withColumn("_auc_part", F.col("_y") * (F.col("_neg_upto") - neg_at + 0.5 * neg_at))
    disc = 1.0 / F.log2(F.col("_r") + 1)
    idisc = 1.0 / F.log2(F.col("_ir") + 1)
    aggs = [F.first("_size").alias("size"), F.sum("_y").alias("npos"), F.sum("_auc_part").alias("_aucnum"),
            F.min(F.when(F.col("_y") > 0, F.col("_r"))).alias("first_pos")]
    for k in ks:
        aggs += [F.sum(F.when(F.col("_r") <= k, F.col("_gain") * disc).otherwise(0.0)).alias(f"dcg{k}"),
                 F.sum(F.when(F.col("_ir") <= k, F.col("_y") * idisc).otherwise(0.0)).alias(f"idcg{k}"),
                 F.sum(F.when(F.col("_r") <= k, F.col("_y")).otherwise(0.0)).alias(f"hits{k}")]
    pg = df.groupBy(*g).agg(*aggs)
    nneg = F.col("size") - F.col("npos")
    return pg.withColumn("auc", F.when((F.col("npos") > 0) & (nneg > 0),
                                       F.col("_aucnum") / (F.col("npos") * nneg))).drop("_aucnum")


def summarize(per_group: DataFrame, keys: tuple = (), ks: tuple = KS, digits: int = 4) -> DataFrame:
    """Average per-group values by ``keys`` into one row per key."""
    def r(c: Column) -> Column:
        return round_half_up(c, digits)
    aggs = [F.count(F.lit(1)).alias("n_groups"), F.sum("size").alias("n_rows"),
            F.count("auc").alias("n_auc_groups"), r(F.coalesce(F.avg("auc"), F.lit(0.5))).alias("auc"),
            r(F.avg(F.coalesce(1.0 / F.col("first_pos"), F.lit(0.0)))).alias("mrr")]
    for k in ks:
        ndcg = F.when(F.col("npos") > 0, F.col(f"dcg{k}") / F.col(f"idcg{k}")).otherwise(0.0)
        aggs += [F.count_if(F.col("size") >= k).alias(f"n_groups_{k}"),
                 r(F.avg(F.when(F.col("size") >= k, ndcg))).alias(f"ndcg_{k}"),
                 r(F.avg(F.col(f"hits{k}") / F.least(F.lit(k), F.col("size")))).alias(f"precision_{k}"),
                 r(F.avg((F.col(f"hits{k}") > 0).cast("double"))).alias(f"hit_rate_{k}"),
                 r(F.avg(F.when(F.col("npos") > 0, F.col(f"hits{k}") / F.col("npos")))).alias(f"recall_{k}")]
    g = per_group.groupBy(*keys) if keys else per_group.groupBy()
    return g.agg(*aggs)


def group_auc(scored: DataFrame, **kw) -> DataFrame:
    """Mean ROC AUC over groups holding both classes (0.5 if none)."""
    s = summarize(per_group_values(scored, **kw))
    return s.select(F.col("n_auc_groups").alias("n_groups"), "auc")


def ndcg(scored: DataFrame, ks: tuple = KS, **kw) -> DataFrame:
    """Mean NDCG at each k over groups with at least k rows."""
    s = summarize(per_group_values(scored, ks=ks, **kw), ks=ks)
    return reduce(DataFrame.unionByName, [
        s.select(F.lit(k).alias("k"), F.col(f"n_groups_{k}").alias("n_groups"), F.col(f"ndcg_{k}").alias("ndcg"))
        for k in ks])


def topk_metrics(scored: DataFrame, ks: tuple = KS, **kw) -> DataFrame:
    """Mean precision, hit rate and recall at each k, and mean reciprocal rank."""
    s = summarize(per_group_values(scored, ks=ks, **kw), ks=ks)
    return reduce(DataFrame.unionByName, [
        s.select(F.lit(k).alias("k"), F.col(f"precision_{k}").alias("precision"),
                 F.col(f"hit_rate_{k}").alias("hit_rate"), F.col(f"recall_{k}").alias("recall"), "mrr")
        for k in ks])


def catalog_coverage(scored: DataFrame, catalogue: DataFrame, k: int = 5, group: str = "order_id",
                     score: str = "score", tie: tuple = ("item_id", "interaction_id")) -> DataFrame:
    """Distinct items ranked in some group's top k, over catalogue size and over rows."""
    wg = Window.partitionBy(group)
    order = [F.col(score).desc()] + [F.col(t).asc() for t in tie]
    df = scored.withColumn("_size", F.count(F.lit(1)).over(wg)).withColumn(
        "_r", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    top = df.filter((F.col("_size") >= 2) & (F.col("_r") <= k)).agg(F.count_distinct("item_id").alias("n_top_items"))
    n_cat = catalogue.agg(F.count(F.lit(1)).alias("_cat"))
    n_rows = scored.agg(F.count(F.lit(1)).alias("_rows"))
    return one_row(top, n_cat, n_rows).select(
        "n_top_items", (F.col("n_top_items") / F.col("_cat")).alias("coverage"),
        (F.col("n_top_items") / F.col("_rows")).alias("coverage_rows"))


def _ranked_sql(score_sql: str = "-position") -> str:
    return f"""
with t as (select distinct * from rail_impressions where order_date between date '2025-06-02' and date '2025-06-30'),
s as (select order_id, item_id, interaction_id, add_to_cart::int as y, {score_sql} as s,
        count(*) over (partition by order_id) as n from t),
r as (select *, row_number() over (partition by order_id order by s desc, item_id, interaction_id) as r,
        row_number() over (partition by order_id order by y desc) as ir,
        avg(y) over (partition by order_id, s) as gain from s where n >= 2)
"""


NDCG_SQL = _ranked_sql() + """,
g as (select order_id, any_value(n) as n, sum(y) as npos,
        sum(case when r <= 5 then gain / log2(r + 1) else 0 end) as d5,
        sum(case when ir <= 5 then y / log2(ir + 1) else 0 end) as i5,
        sum(case when r <= 10 then gain / log2(r + 1) else 0 end) as d10,
        sum(case when ir <= 10 then y / log2(ir + 1) else 0 end) as i10
      from r group by order_id)
select 5 as k, count(*) filter (where n >= 5) as n_groups,
  round(avg(case when n >= 5 then case when npos > 0 then d5 / i5 else 0 end end), 4) as ndcg from g
union all
select 10, count(*) filter (where n >= 10),
  round(avg(case when n >= 10 then case when npos > 0 then d10 / i10 else 0 end end), 4) from g
"""

TOPK_METRICS_SQL = _ranked_sql() + """,
g as (select order_id, any_value(n) as n, sum(y) as npos, min(case when y = 1 then r end) as fp,
        sum(case when r <= 5 then y else 0 end) as h5, sum(case when r <= 10 then y else 0 end) as h10
      from r group by order_id)
select 5 as k, round(avg(h5 / least(5, n)), 4) as precision, round(avg((h5 > 0)::int), 4) as hit_rate,
  round(avg(case when npos > 0 then h5 / npos end), 4) as recall, round(avg(coalesce(1 / fp, 0)), 4) as mrr from g
union all
select 10, round(avg(h10 / least(10, n)), 4), round(avg((h10 > 0)::int), 4),
  round(avg(case when npos > 0 then h10 / npos end), 4), round(avg(coalesce(1 / fp, 0)), 4) from g
"""

GROUP_AUC_SQL = _ranked_sql() + """,
p as (select a.order_id, sum(case when a.s > b.s then 1 when a.s = b.s then 0.5 else 0 end) as w,
        count(*) as pairs
      from r a join r b on a.order_id = b.order_id and a.y = 1 and b.y = 0 group by a.order_id)
select count(*) as n_groups, coalesce(round(avg(w / pairs), 4), 0.5) as auc from p
"""

CATALOG_COVERAGE_SQL = _ranked_sql() + """
select count(distinct item_id) as n_top_items,
  count(distinct item_id) / (select count(*) from menu_items) as coverage,
  count(distinct item_id) / (select count(*) from s) as coverage_rows
from r where r <= 5
"""
