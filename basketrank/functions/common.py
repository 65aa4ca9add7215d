"""Column helpers shared by the operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrank import config as C


# Identifier columns of the fact tables: rows that share their table's key are
# copies of one another, so keeping these columns keeps every distinct row.
ID_COLUMNS = ["interaction_id", "outcome_id", "order_id", "position_in_cart"]


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact repeated rows counted once (logs carry redelivered copies).

    With ``cols``, only those columns plus the identifier columns present are
    kept before repeats are dropped, so the scan and the shuffle carry just
    what the caller uses. The result is a hash aggregate on all kept columns,
    so later filters on any of them are pushed below it to the scan.
    """
    if cols is None:
        return df.dropDuplicates()
    keep = list(dict.fromkeys([*[c for c in ID_COLUMNS if c in df.columns], *cols]))
    return df.select(*keep).dropDuplicates()


def lit_date(d: _dt.date | str) -> Column:
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def as_int(c: Column | str) -> Column:
    """Booleans and flags as 0/1 integers; null stays null."""
    return (F.col(c) if isinstance(c, str) else c).cast("int")


def flag(cond: Column) -> Column:
    """1 where the condition holds, else 0 (null counts as 0)."""
    return F.when(cond, 1).otherwise(0)


def round_half_up(c: Column, digits: int) -> Column:
    """Spark's ``round`` rounds half away from zero on the decimal value."""
    return F.round(c, digits)


def hex_md5(*parts: Column | str, sep: str = ":") -> Column:
    """Lowercase hex MD5 of the parts joined by ``sep``: a portable, repeatable key."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws(sep, *[c.cast("string") for c in cols]))


def cart_items(cart_state: Column | str = "cart_state") -> Column:
    """The logged cart: item ids joined by a pipe."""
    c = F.col(cart_state) if isinstance(cart_state, str) else cart_state
    return F.split(c, r"\|")


def latest_checkouts(checkouts: DataFrame) -> DataFrame:
    """One row per order id: the retry with the latest ``ts``.

    Retries of one order with the same ts are equal in content, so any of them
    may win. ``max_by`` aggregates partially before the shuffle.
    """
    cols = checkouts.columns
    return (checkouts.groupBy("order_id")
            .agg(F.max_by(F.struct(*cols), F.col("ts")).alias("_r"))
            .select("_r.*"))


def cart_item_ids(items: Column | str = "items") -> Column:
    """Distinct item ids of a live cart (array of item structs)."""
    c = F.col(items) if isinstance(items, str) else items
    return F.array_distinct(F.filter(F.transform(c, lambda x: x["item_id"]), lambda x: x.isNotNull()))


def in_period(date_col: str, start: _dt.date | None, end: _dt.date | None) -> Column:
    c = F.col(date_col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= lit_date(start))
    if end is not None:
        cond = cond & (c <= lit_date(end))
    return cond


def train_orders(orders: DataFrame, as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """Distinct orders dated up to ``as_of``."""
    return distinct_rows(orders).filter(F.col("order_date") <= lit_date(as_of))


def train_rows(rail: DataFrame, as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """Distinct rail impressions dated up to ``as_of``."""
    return distinct_rows(rail).filter(F.col("order_date") <= lit_date(as_of))


def test_rows(rail: DataFrame, period: tuple = C.TEST) -> DataFrame:
    """Distinct rail impressions of the test period."""
    return distinct_rows(rail).filter(in_period("order_date", *period))


def meal_period_from_hour(hour: Column) -> Column:
    """Meal period of an hour: periods start at 7, 11, 15, 18 and 22; null if unknown."""
    expr = F.when(hour.isNull() | (hour < 0), F.lit(None).cast("string"))
    starts = C.MEAL_START_HOURS
    for (h, name), nxt in zip(starts, starts[1:] + [(24, None)]):
        expr = expr.when((hour >= h) & (hour < nxt[0]), F.lit(name))
    return expr.otherwise(F.lit(starts[-1][1]))


def users_mean_spend(orders: DataFrame) -> DataFrame:
    """(user_id, usual): mean order value over all distinct orders."""
    return distinct_rows(orders, ["user_id", "total_amount"]).groupBy("user_id").agg(
        F.avg("total_amount").alias("usual"))


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast, so no shuffle of ``df`` is needed.
    """
    one = scalars.withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one").drop("_one")


def one_row(*aggs: DataFrame) -> DataFrame:
    """Combine several one-row aggregates side by side."""
    out = aggs[0]
    for a in aggs[1:]:
        out = attach_scalars(out, a)
    return out


def exact_percentile_of_counts(counts: DataFrame, value: str, count: str, p: float) -> DataFrame:
    """Exact percentile (linear interpolation) from a table of (value, count).

    For columns with few distinct values this avoids gathering every row:
    only the small value-count table is ordered. Returns one row, ``value``.
    """
    from pyspark.sql import Window
    w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = counts.withColumn("_cum", F.sum(count).over(w)).withColumn("_start", F.col("_cum") - F.col(count))
    n = counts.agg(F.sum(count).alias("_n"))
    j = attach_scalars(c, n)
    h = (F.col("_n") - 1) * p
    j = j.withColumns({"_lo": F.floor(h), "_hi": F.ceil(h), "_frac": h - F.floor(h)})
    in_lo = (F.col("_lo") >= F.col("_start")) & (F.col("_lo") < F.col("_cum"))
    in_hi = (F.col("_hi") >= F.col("_start")) & (F.col("_hi") < F.col("_cum"))
    agg = j.agg(F.max(F.when(in_lo, F.col(value))).alias("_vlo"),
                F.max(F.when(in_hi, F.col(value))).alias("_vhi"), F.first("_frac").alias("_frac"))
    return agg.select((F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("value"))
