"""Temporal splits, whole-group sampling and rolling training windows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import hex_md5, lit_date
from basketrank.functions.ordering import running_totals

SAMPLE_CAPS = {"train": 200_000, "validation": 80_000, "test": 80_000}


def split_of(date_col: str = "order_date", train_end: _dt.date = C.TRAIN_END,
             validation: tuple = C.VALIDATION, test: tuple = C.TEST):
    """'train', 'validation' or 'test' by date, null for gap days and dates outside."""
    d = F.col(date_col)
    return (F.when(d <= lit_date(train_end), "train")
            .when(d.between(lit_date(validation[0]), lit_date(validation[1])), "validation")
            .when(d.between(lit_date(test[0]), lit_date(test[1])), "test"))


def temporal_split(rail: DataFrame, **bounds) -> DataFrame:
    """Every rail row with its split; gap days and dates outside the periods are dropped."""
    s = split_of(**bounds)
    return rail.select("interaction_id", "order_id", "order_date", s.alias("split")).filter(
        F.col("split").isNotNull())


TEMPORAL_SPLIT_SQL = """
select interaction_id, order_id, order_date,
  case when order_date <= date '2025-04-30' then 'train'
       when order_date between date '2025-05-02' and date '2025-05-31' then 'validation'
       else 'test' end as split
from rail_impressions
where order_date <= date '2025-04-30' or order_date between date '2025-05-02' and date '2025-05-31'
   or order_date between date '2025-06-02' and date '2025-06-30'
"""


def group_sample(rail: DataFrame, caps: dict[str, int] = SAMPLE_CAPS, seed: int = 42,
                 group: str = "order_id") -> DataFrame:
    """Whole ranking groups per split, taken in keyed-hash order while the running
    row count stays within the split's cap; a group is never split.

    The running count is a distributed prefix sum over the hash order, so no
    split has to pass through one task.
    """
    s = temporal_split(rail)
    sizes = s.groupBy("split", group).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_h", hex_md5(F.lit(str(seed)), group))
    cum = running_totals(sizes, [F.col("_h"), F.col(group)], {"_cum": F.col("_n")}, ["split"])
    cap = F.create_map(*[x for k, v in caps.items() for x in (F.lit(k), F.lit(v))])
    chosen = cum.filter(F.col("_cum") <= cap[F.col("split")]).select("split", group)
    return s.join(chosen, ["split", group], "left_semi").select("interaction_id", group, "split")


GROUP_SAMPLE_SQL = """
with s as (select interaction_id, order_id,
             case when order_date <= date '2025-04-30' then 'train'
                  when order_date between date '2025-05-02' and date '2025-05-31' then 'validation'
                  when order_date between date '2025-06-02' and date '2025-06-30' then 'test' end as split
           from rail_impressions),
g as (select split, order_id, count(*) as n, md5('42:' || order_id) as h from s where split is not null group by all),
c as (select *, sum(n) over (partition by split order by h, order_id rows between unbounded preceding and current row) as cum
      from g)
select s.interaction_id, s.order_id, s.split from s join c using (split, order_id)
where c.cum <= case c.split when 'train' then 200000 when 'validation' then 80000 else 80000 end
"""


def rolling_training_set(rail: DataFrame, as_of: _dt.date = C.DATA_END, days: int = 120,
                         holdout: int = 14) -> DataFrame:
    """A ``days``-long training window ending before a ``holdout``-day recent
    holdout that ends at ``as_of``; rows outside both are dropped.

    Every row weighs 1.0: a season from the previous year would join at half
    weight, but the logs start in the current year.
    """
    end = lit_date(as_of)
    hold_start = F.date_sub(end, holdout - 1)
    train_start = F.date_sub(end, holdout + days - 1)
    train_end = F.date_sub(end, holdout)
    d = F.col("order_date")
    role = F.when(d.between(hold_start, end), "holdout").when(d.between(train_start, train_end), "train")
    return rail.select("interaction_id", "order_date", role.alias("role"), F.lit(1.0).alias("weight")).filter(
        F.col("role").isNotNull())


ROLLING_TRAINING_SET_SQL = """
select interaction_id, order_date,
  case when order_date between date '2025-06-30' - 13 and date '2025-06-30' then 'holdout' else 'train' end as role,
  1.0 as weight
from rail_impressions
where order_date between date '2025-06-30' - 133 and date '2025-06-30'
"""
