"""Baseline scorers, propensity weights and the first-stage shortlist."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import (as_int, attach_scalars, cart_items, distinct_rows,
                                         exact_percentile_of_counts, lit_date, train_rows)
from basketrank.operators.items import dated_lines


def labelled(rail: DataFrame) -> DataFrame:
    """Rail rows with ``label`` = add_to_cart as 0/1."""
    return rail.withColumn("label", as_int("add_to_cart"))


def group_carts(candidates: DataFrame) -> DataFrame:
    """(order_id, cart_item): the distinct items of the cart logged on each
    group's first row (lowest fire, then position, then interaction id)."""
    first = candidates.groupBy("order_id").agg(F.min_by(
        "cart_state", F.struct("fire_sequence", "position", "interaction_id")).alias("_cs"))
    return first.select("order_id", F.explode(F.array_distinct(cart_items("_cs"))).alias("cart_item"))


def score_random(candidates: DataFrame, seed: int = 42) -> DataFrame:
    """Uniform score in [0, 1) from a keyed MD5 hash of (seed, interaction id)."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), "interaction_id")), 1, 13), 16, 10)
    return candidates.withColumn("score", h.cast("double") / float(16 ** 13))


def popularity_counts(lines: DataFrame, orders: DataFrame, as_of: _dt.date = C.TRAIN_END,
                      days: int = 30) -> tuple[DataFrame, DataFrame]:
    """Line counts per (restaurant, item) and per item over the ``days`` before ``as_of``."""
    start = as_of - _dt.timedelta(days=days)
    dl = dated_lines(lines, orders, as_of, start)
    by_rest = dl.groupBy("restaurant_id", "item_id").agg(F.count(F.lit(1)).alias("_nr"))
    by_item = dl.groupBy("item_id").agg(F.count(F.lit(1)).alias("_ni"))
    return by_rest, by_item


def score_popularity(candidates: DataFrame, lines: DataFrame, orders: DataFrame,
                     as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """Recent line count of (restaurant, item), else of the item anywhere, else 0."""
    by_rest, by_item = popularity_counts(lines, orders, as_of)
    j = candidates.join(by_rest, ["restaurant_id", "item_id"], "left").join(by_item, "item_id", "left")
    s = F.when(F.col("_nr") > 0, F.col("_nr")).when(F.col("_ni") > 0, F.col("_ni")).otherwise(0)
    return j.withColumn("score", s.cast("double")).drop("_nr", "_ni")


SCORE_POPULARITY_SQL = """
with t as (select distinct * from rail_impressions where order_date between date '2025-06-02' and date '2025-06-30'),
o as (select distinct order_id, restaurant_id from food_orders
      where order_date between date '2025-03-31' and date '2025-04-30'),
l as (select o.restaurant_id, l.item_id from (select distinct * from order_lines) l join o on o.order_id = l.order_id),
r as (select restaurant_id, item_id, count(*) as n from l group by 1, 2),
i as (select item_id, count(*) as n from l group by 1)
select t.interaction_id, coalesce(case when r.n > 0 then r.n end, case when i.n > 0 then i.n end, 0)::double as score
from t left join r on r.restaurant_id = t.restaurant_id and r.item_id = t.item_id
left join i on i.item_id = t.item_id
"""


def _cart_pair_scores(candidates: DataFrame, pairs: DataFrame, value: str, how: str) -> DataFrame:
    carts = group_carts(candidates)
    c = candidates.select("interaction_id", "order_id", "item_id").join(carts, "order_id")
    p = pairs.select(F.col("item_a").alias("cart_item"), F.col("item_b").alias("item_id"), F.col(value).alias("_v"))
    j = c.join(p, ["cart_item", "item_id"], "left")
    v = F.coalesce("_v", F.lit(0.0)).cast("double")
    agg = F.sum(v) if how == "sum" else F.max(v)
    s = j.groupBy("interaction_id").agg(agg.alias("score"))
    return candidates.join(s, "interaction_id", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))


def score_cooccurrence(candidates: DataFrame, cooc: DataFrame) -> DataFrame:
    """Sum of co-occurrence counts of the candidate with the group's cart items."""
    return _cart_pair_scores(candidates, cooc, "n_orders", "sum")


def score_pmi(candidates: DataFrame, pmi_pairs: DataFrame) -> DataFrame:
    """Best signed PMI of the candidate with the group's cart; a missing pair counts 0."""
    return _cart_pair_scores(candidates, pmi_pairs, "pmi", "max")


_CART_SQL = """
with t as (select distinct * from rail_impressions where order_date between date '2025-06-02' and date '2025-06-30'),
f as (select order_id, arg_min(cart_state, (fire_sequence, position, interaction_id)) as cs from t group by 1),
c as (select distinct order_id, unnest(string_split(cs, '|')) as cart_item from f),
o as (select distinct order_id from food_orders where order_date <= date '2025-04-30'),
b as (select distinct l.order_id, l.item_id from order_lines l join o on o.order_id = l.order_id where l.item_id is not null),
"""

SCORE_COOCCURRENCE_SQL = _CART_SQL + """
p as (select x.item_id as a, y.item_id as b, count(*) as n from b x join b y
      on x.order_id = y.order_id and x.item_id <> y.item_id group by 1, 2)
select t.interaction_id, coalesce(sum(coalesce(p.n, 0)), 0)::double as score
from t left join c on c.order_id = t.order_id left join p on p.a = c.cart_item and p.b = t.item_id
group by t.interaction_id
"""

SCORE_PMI_SQL = _CART_SQL + """
n as (select item_id, count(*) as n from b group by 1),
tt as (select count(distinct order_id) as tt from b),
p as (select x.item_id as a, y.item_id as b, count(*) as n from b x join b y
      on x.order_id = y.order_id and x.item_id <> y.item_id group by 1, 2 having count(*) >= 3),
q as (select p.a, p.b, log2(p.n * tt.tt / (na.n * nb.n)) as pmi from p join n na on na.item_id = p.a
      join n nb on nb.item_id = p.b, tt)
select t.interaction_id, coalesce(max(coalesce(q.pmi, 0)), 0) as score
from t left join c on c.order_id = t.order_id left join q on q.a = c.cart_item and q.b = t.item_id
group by t.interaction_id
"""


def shortlist(scored: DataFrame, n: int = 30, group: str = "order_id") -> DataFrame:
    """Top ``n`` rows per group by score, ties by item id then interaction id."""
    w = Window.partitionBy(group).orderBy(F.col("score").desc(), "item_id", "interaction_id")
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def position_propensity(rail: DataFrame, as_of: _dt.date = C.TRAIN_END, floor: float = 0.01) -> DataFrame:
    """Train-period add-to-cart rate per position, floored: an examination propensity."""
    t = train_rows(rail, as_of)
    return t.groupBy("position").agg(
        F.count(F.lit(1)).alias("n"),
        F.greatest(F.avg(as_int("add_to_cart")), F.lit(floor)).alias("propensity"))


POSITION_PROPENSITY_SQL = """
select position, count(*) as n, greatest(avg(add_to_cart::int), 0.01) as propensity
from (select distinct * from rail_impressions) r where order_date <= date '2025-04-30' group by position
"""


def ips_weights(rail: DataFrame, as_of: _dt.date = C.TRAIN_END, cap_quantile: float = 0.95) -> DataFrame:
    """Inverse-propensity weights of train rows, positives capped at the
    ``cap_quantile`` of their raw weights.

    Raw weights take one value per position, so the exact percentile is read
    off the per-value counts instead of collecting every weight.
    """
    t = train_rows(rail, as_of).select("interaction_id", "position", as_int("add_to_cart").alias("label"))
    prop = F.broadcast(position_propensity(rail, as_of).select("position", "propensity"))
    j = t.join(prop, "position", "left")
    raw = F.when(F.col("label") == 1, 1.0 / F.coalesce("propensity", F.lit(0.5))).otherwise(1.0)
    j = j.withColumn("_raw", raw)
    counts = j.filter(F.col("label") == 1).groupBy("_raw").agg(F.count(F.lit(1)).alias("_c"))
    cap = exact_percentile_of_counts(counts, "_raw", "_c", cap_quantile).withColumnRenamed("value", "_cap")
    return attach_scalars(j, cap).select(
        "interaction_id", "label",
        F.when(F.col("label") == 1, F.least("_raw", F.coalesce("_cap", F.col("_raw")))).otherwise(1.0).alias("weight"))


IPS_WEIGHTS_SQL = """
with t as (select distinct * from rail_impressions where order_date <= date '2025-04-30'),
p as (select position, greatest(avg(add_to_cart::int), 0.01) as pr from t group by position),
j as (select t.interaction_id, t.add_to_cart::int as label,
        case when t.add_to_cart then 1 / coalesce(p.pr, 0.5) else 1 end as raw
      from t left join p on p.position = t.position),
c as (select quantile_cont(raw, 0.95) as cap from j where label = 1)
select interaction_id, label, case when label = 1 then least(raw, coalesce(cap, raw)) else 1 end as weight
from j, c
"""


def logq_correction(candidates: DataFrame, rail: DataFrame, lines: DataFrame, orders: DataFrame,
                    as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """Popularity score minus ln(item's share of train impressions + 1e-9)."""
    scored = score_popularity(candidates, lines, orders, as_of)
    t = train_rows(rail, as_of)
    share = attach_scalars(t.groupBy("item_id").agg(F.count(F.lit(1)).alias("_ni")),
                           t.agg(F.count(F.lit(1)).alias("_nt")))
    share = share.select("item_id", (F.col("_ni") / F.col("_nt")).alias("_share"))
    j = scored.join(share, "item_id", "left")
    return j.select("interaction_id", "score",
                    (F.col("score") - F.log(F.coalesce("_share", F.lit(1e-6)) + 1e-9)).alias("corrected"))


def score_composite(features: DataFrame, cols: list[str]) -> DataFrame:
    """Mean of the given features, each divided by its maximum (0 if the maximum
    is not positive). The maxima form a one-row broadcast aggregate."""
    mx = features.agg(*[F.max(c).alias(f"_mx_{c}") for c in cols])
    j = attach_scalars(features, mx)
    parts = [F.when(F.col(f"_mx_{c}") > 0, F.col(c) / F.col(f"_mx_{c}")).otherwise(0.0) for c in cols]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return j.withColumn("score", total / len(cols)).drop(*[f"_mx_{c}" for c in cols])


SCORE_RANDOM_SQL = """
select interaction_id,
  ('0x' || substr(md5('42:' || interaction_id), 1, 13))::ubigint::double / pow(16, 13) as score
from (select distinct * from rail_impressions where order_date between date '2025-06-02' and date '2025-06-30')
"""
