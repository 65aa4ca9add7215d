"""Global orderings without funnelling a table through one task.

A window with ``orderBy`` but no ``partitionBy`` moves every row to a single
partition. These helpers instead sort with range partitioning, compute
running sums inside each partition, and add the totals of the partitions
before it, so the work stays spread over the cluster. The sorted table is
checkpointed once so that both passes see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketrank.session import checkpoint_root


def running_totals(df: DataFrame, order_cols: list, values: dict[str, Column],
                   key_cols: list[str] | None = None) -> DataFrame:
    """Add inclusive running sums of ``values`` in the order ``order_cols``.

    With ``key_cols`` the sums restart at each key (keys sort first). Keys
    are expected to be few (strata, splits, metric groups); their totals are
    broadcast. ``order_cols`` must break all ties for a repeatable result.
    """
    key_cols = list(key_cols or [])
    spark = df.sparkSession
    checkpoint_root(spark)
    sort_cols = [F.col(k).asc_nulls_first() for k in key_cols] + [
        (F.col(c) if isinstance(c, str) else c) for c in order_cols]
    names = list(values)
    base = (df.withColumns(values).orderBy(*sort_cols)
            .withColumn("_pid", F.spark_partition_id())
            .checkpoint(eager=True))
    w_local = (Window.partitionBy("_pid").orderBy(*sort_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = base.withColumns({f"_loc_{n}": F.sum(n).over(w_local) for n in names})
    part_tot = base.groupBy("_pid").agg(*[F.sum(n).alias(f"_pt_{n}") for n in names])
    w_part = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    part_off = part_tot.select(
        "_pid", *[F.coalesce(F.sum(f"_pt_{n}").over(w_part), F.lit(0)).alias(f"_po_{n}")
                  for n in names])
    out = local.join(F.broadcast(part_off), "_pid")
    out = out.withColumns({n: F.col(f"_loc_{n}") + F.col(f"_po_{n}") for n in names})
    if key_cols:
        key_tot = base.groupBy(*key_cols).agg(*[F.sum(n).alias(f"_kt_{n}") for n in names])
        w_key = Window.orderBy(*[F.col(k).asc_nulls_first() for k in key_cols]).rowsBetween(
            Window.unboundedPreceding, -1)
        key_off = key_tot.select(
            *[F.col(k).alias(f"_k_{k}") for k in key_cols],
            *[F.coalesce(F.sum(f"_kt_{n}").over(w_key), F.lit(0)).alias(f"_ko_{n}") for n in names])
        cond = None
        for k in key_cols:
            c = out[k].eqNullSafe(key_off[f"_k_{k}"])
            cond = c if cond is None else cond & c
        out = out.join(F.broadcast(key_off), cond)
        out = out.withColumns({n: F.col(n) - F.col(f"_ko_{n}") for n in names})
    drop = [c for c in out.columns if c.startswith(("_loc_", "_po_", "_ko_", "_k_", "_pid"))]
    return out.drop(*drop)


def global_row_number(df: DataFrame, order_cols: list, name: str = "row_number",
                      key_cols: list[str] | None = None) -> DataFrame:
    """Row number from 1 in a global (or per-key) order, computed without one task."""
    return running_totals(df, order_cols, {name: F.lit(1).cast("long")}, key_cols)


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                      probs: dict[str, float]) -> DataFrame:
    """Exact percentiles per group with linear interpolation between order statistics.

    Matches ``percentile`` (and NumPy's default) but needs no group to fit in
    one task's memory: values are ranked by a distributed sort and only the
    order statistics needed are picked out. Returns one row per group with a
    column per entry of ``probs``.
    """
    vals = df.select(*group_cols, value_col).filter(F.col(value_col).isNotNull())
    ranked = global_row_number(vals, [F.col(value_col)], "_rn", group_cols)
    counts = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    needs = None
    for name, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(p)
        part = counts.select(*group_cols, F.lit(name).alias("_p"),
                             (F.floor(h) + 1).alias("_lo"), (F.ceil(h) + 1).alias("_hi"),
                             (h - F.floor(h)).alias("_frac"))
        needs = part if needs is None else needs.unionByName(part)
    want = (needs.select(*group_cols, F.col("_lo").alias("_rn"))
            .unionByName(needs.select(*group_cols, F.col("_hi").alias("_rn"))).distinct())
    cond = [ranked[c].eqNullSafe(want[c]) for c in group_cols] + [ranked["_rn"] == want["_rn"]]
    picked = ranked.join(F.broadcast(want), cond, "left_semi").select(*group_cols, "_rn", value_col)
    lo = picked.select(*group_cols, F.col("_rn").alias("_lo"), F.col(value_col).alias("_vlo"))
    hi = picked.select(*group_cols, F.col("_rn").alias("_hi"), F.col(value_col).alias("_vhi"))
    res = (needs.join(lo, [*group_cols, "_lo"]).join(hi, [*group_cols, "_hi"])
           .select(*group_cols, "_p", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("_v")))
    return res.groupBy(*group_cols).pivot("_p", list(probs)).agg(F.first("_v"))
