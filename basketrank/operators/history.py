"""Statistics as they stood before a given date.

Facts are first summed per entity and day, so a running window over one entity
spans at most one row per calendar day, however many rows the entity has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import as_int, distinct_rows
from basketrank.operators.baskets import baskets, pair_counts
from basketrank.operators.items import dated_lines
from basketrank.operators.splits import split_of
from basketrank.session import checkpoint_root, stored

ALL_DAYS = None


def totals_before(keys: DataFrame, daily: DataFrame, by: list[str], totals: dict[str, tuple]) -> DataFrame:
    """Per distinct (``by``, order_date) of ``keys``: totals of the rows of ``daily`` dated before it.

    ``totals`` maps an output column to (aggregate function, column of ``daily``,
    days to look back or ALL_DAYS). Totals are null where no earlier row exists.
    """
    sources = list({column for _, column, _ in totals.values()})
    wanted = keys.select(*by, "order_date").distinct().withColumn("_wanted", F.lit(True))
    rows = wanted.unionByName(daily.select(*by, "order_date", *sources), allowMissingColumns=True)
    w = Window.partitionBy(*by).orderBy(F.unix_date("order_date"))
    return rows.select(*by, "order_date", "_wanted", *[
        agg(column).over(w.rangeBetween(Window.unboundedPreceding if days is ALL_DAYS else -days, -1)).alias(name)
        for name, (agg, column, days) in totals.items()]).filter("_wanted").drop("_wanted")


def daily_pairs(lines: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per day: orders holding each ordered item pair, orders holding each item, and all orders with items."""
    checkpoint_root(lines.sparkSession)
    dates = distinct_rows(orders, ["order_date"]).select("order_id", "order_date").distinct()
    dated = baskets(lines).join(dates, "order_id").checkpoint()  # read three times
    pairs = pair_counts(dated, by=["order_date"])
    items = (dated.select("order_date", F.explode("items").alias("item_id")).groupBy("item_id", "order_date")
             .agg(F.count(F.lit(1)).alias("n")))
    return pairs, items, dated.groupBy("order_date").agg(F.count(F.lit(1)).alias("n"))


def pmi_before(keys: DataFrame, daily: tuple[DataFrame, DataFrame, DataFrame], min_count: int = 3) -> DataFrame:
    """Signed base-2 PMI per (item_a, item_b, order_date) of ``keys``, from orders of earlier days.

    ``daily`` comes from ``daily_pairs``. Pairs seen together in fewer than ``min_count`` of them have no row.
    """
    pairs, items, total = daily
    both = stored(totals_before(keys, pairs, ["item_a", "item_b"], {"n_ab": (F.sum, "n_ab", ALL_DAYS)}).filter(
        F.col("n_ab") >= min_count), "pair_totals")  # read three times
    each = both.select(F.explode(F.array("item_a", "item_b")).alias("item_id"), "order_date")
    n = totals_before(each, items, ["item_id"], {"n": (F.sum, "n", ALL_DAYS)})
    n_all = totals_before(both, total, [], {"n_all": (F.sum, "n", ALL_DAYS)})
    return (both.join(n.select(F.col("item_id").alias("item_a"), "order_date", F.col("n").alias("n_a")),
                      ["item_a", "order_date"])
            .join(n.select(F.col("item_id").alias("item_b"), "order_date", F.col("n").alias("n_b")),
                  ["item_b", "order_date"])
            .join(n_all, "order_date")
            .select("item_a", "item_b", "order_date",
                    F.log2(F.col("n_ab") * F.col("n_all") / (F.col("n_a") * F.col("n_b"))).alias("pmi")))


def point_in_time_features(rail: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each train, validation and test impression with what was known before its date."""
    rows = stored(distinct_rows(rail, ["user_id", "restaurant_id", "item_id", "order_date", "add_to_cart", "cart_size"])
                  .withColumn("split", split_of()), "dated_impressions")
    used = rows.filter(F.col("split").isNotNull())
    bought = distinct_rows(orders, ["user_id", "restaurant_id", "order_date", "total_amount"])
    count = F.count(F.lit(1))
    users = totals_before(
        used, bought.groupBy("user_id", "order_date").agg(
            count.alias("n"), F.sum("total_amount").alias("amount"), F.count("total_amount").alias("n_amount"),
            F.max("order_date").alias("last")),
        ["user_id"], {"user_orders": (F.sum, "n", ALL_DAYS), "_amount": (F.sum, "amount", ALL_DAYS),
                      "_n_amount": (F.sum, "n_amount", ALL_DAYS), "_last": (F.max, "last", ALL_DAYS)})
    accepts = totals_before(
        used, rows.groupBy("user_id", "order_date").agg(F.sum(as_int("add_to_cart")).alias("a"),
                                                        F.count("add_to_cart").alias("n")),
        ["user_id"], {"_accepts": (F.sum, "a", ALL_DAYS), "_shown": (F.sum, "n", ALL_DAYS)})
    items = totals_before(
        used, dated_lines(lines, orders, None).groupBy("item_id", "order_date").agg(
            count.alias("n"), F.count_if("is_addon").alias("addons")),
        ["item_id"], {"item_30d": (F.sum, "n", 30), "_lines": (F.sum, "n", ALL_DAYS),
                      "_addons": (F.sum, "addons", ALL_DAYS)})
    restaurants = totals_before(
        used, bought.groupBy("restaurant_id", "order_date").agg(count.alias("n")),
        ["restaurant_id"], {"restaurant_orders": (F.sum, "n", ALL_DAYS)})
    in_cart = stored(used.select("interaction_id", "order_id", "order_date", "cart_size", F.col("item_id").alias("item_b"))
               .join(distinct_rows(lines, ["item_id"]).withColumnRenamed("item_id", "item_a"), "order_id")
               .filter(F.col("position_in_cart") <= F.col("cart_size"))
               .select("interaction_id", "item_a", "item_b", "order_date"), "cart_pairs")
    best = (in_cart.join(pmi_before(in_cart, daily_pairs(lines, orders)), ["item_a", "item_b", "order_date"], "left")
            .groupBy("interaction_id").agg(F.max(F.coalesce("pmi", F.lit(0.0))).alias("pmi")))
    joined = (used.join(users, ["user_id", "order_date"], "left").join(accepts, ["user_id", "order_date"], "left")
              .join(items, ["item_id", "order_date"], "left")
              .join(restaurants, ["restaurant_id", "order_date"], "left").join(best, "interaction_id", "left"))

    def share(part: str, whole: str, default: float):
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(default)

    def total(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return joined.select(
        "interaction_id", "split", F.col("add_to_cart").alias("label"), total("user_orders"),
        share("_amount", "_n_amount", C.DEFAULT_AOV).alias("user_aov"),
        F.coalesce(F.datediff("order_date", "_last"), F.lit(C.DEFAULT_RECENCY)).alias("recency"),
        share("_accepts", "_shown", C.DEFAULT_ACCEPT_RATE).alias("user_accept"), total("item_30d"),
        share("_addons", "_lines", C.DEFAULT_ADDON_RATE).alias("item_addon"), total("restaurant_orders"),
        F.coalesce("pmi", F.lit(0.0)).alias("pmi"))


POINT_IN_TIME_SQL = """
with r as (select distinct * from rail_impressions),
u as (select *, case when order_date <= date '2025-04-30' then 'train'
        when order_date between date '2025-05-02' and date '2025-05-31' then 'validation'
        when order_date between date '2025-06-02' and date '2025-06-30' then 'test' end as split from r),
s as (select * from u where split is not null),
o as (select distinct * from food_orders),
l as (select l.*, o.order_date from (select distinct * from order_lines) l join o using (order_id)),
us as (select k.user_id, k.order_date, count(*) as n, avg(total_amount) as aov, max(o.order_date) as last
       from (select distinct user_id, order_date from s) k
       join o on o.user_id = k.user_id and o.order_date < k.order_date group by all),
ac as (select k.user_id, k.order_date, avg(r.add_to_cart::int) as rate
       from (select distinct user_id, order_date from s) k
       join r on r.user_id = k.user_id and r.order_date < k.order_date group by all),
i as (select k.item_id, k.order_date, count(*) filter (where l.order_date >= k.order_date - 30) as n30,
        avg(l.is_addon::int) as addon
      from (select distinct item_id, order_date from s) k
      join l on l.item_id = k.item_id and l.order_date < k.order_date group by all),
re as (select k.restaurant_id, k.order_date, count(*) as n from (select distinct restaurant_id, order_date from s) k
       join o on o.restaurant_id = k.restaurant_id and o.order_date < k.order_date group by all),
b as (select distinct order_id, item_id, order_date from l where item_id is not null),
c as (select s.interaction_id, s.order_date, s.item_id as item_b, x.item_id as item_a from s
      join (select distinct * from order_lines) x on x.order_id = s.order_id and x.position_in_cart <= s.cart_size),
d as (select distinct item_a, item_b, order_date from c where item_a <> item_b),
p as (select x.item_id as item_a, y.item_id as item_b, x.order_date, count(*) as n from b x
      join b y on x.order_id = y.order_id and x.item_id <> y.item_id group by all),
n as (select item_id, order_date, count(*) as n from b group by all),
t as (select order_date, count(distinct order_id) as n from b group by all),
ab as (select d.item_a, d.item_b, d.order_date, sum(p.n) as n_ab from d join p on p.item_a = d.item_a
       and p.item_b = d.item_b and p.order_date < d.order_date group by all having sum(p.n) >= 3),
m as (select ab.*, log2(n_ab * (select sum(n) from t where t.order_date < ab.order_date)
        / ((select sum(n) from n where n.item_id = ab.item_a and n.order_date < ab.order_date)
         * (select sum(n) from n where n.item_id = ab.item_b and n.order_date < ab.order_date))) as pmi from ab),
g as (select c.interaction_id, max(coalesce(m.pmi, 0)) as pmi from c left join m
      on m.item_a = c.item_a and m.item_b = c.item_b and m.order_date = c.order_date group by all)
select s.interaction_id, s.split, s.add_to_cart as label, coalesce(us.n, 0) as user_orders,
  coalesce(us.aov, 350) as user_aov, coalesce(s.order_date - us.last, 999)::int as recency,
  coalesce(ac.rate, 0.1) as user_accept, coalesce(i.n30, 0) as item_30d, coalesce(i.addon, 0.1) as item_addon,
  coalesce(re.n, 0) as restaurant_orders, coalesce(g.pmi, 0) as pmi
from s left join us on us.user_id = s.user_id and us.order_date = s.order_date
left join ac on ac.user_id = s.user_id and ac.order_date = s.order_date
left join i on i.item_id = s.item_id and i.order_date = s.order_date
left join re on re.restaurant_id = s.restaurant_id and re.order_date = s.order_date
left join g on g.interaction_id = s.interaction_id
"""
