"""Cold start and exploration: item posteriors, Thompson slates, priors for
new restaurants and vectors for new items."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from basketrank.functions.common import as_int, distinct_rows
from basketrank.functions.ordering import running_totals
from basketrank.session import stored


def item_posteriors(rail: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Impressions, clicks, adds, rates and Beta(1 + adds, 1 + impressions - adds)
    per shown item. An earlier posterior table may be passed as ``prior``:
    its counts are added, so feedback can be folded in incrementally."""
    r = distinct_rows(rail, ["item_id", "impression", "click", "add_to_cart"]).filter(F.col("impression"))
    c = r.groupBy("item_id").agg(F.count(F.lit(1)).alias("impressions"),
                                 F.count_if("click").alias("clicks"), F.count_if("add_to_cart").alias("adds"))
    if prior is not None:
        c = (c.unionByName(prior.select("item_id", "impressions", "clicks", "adds"))
             .groupBy("item_id").agg(*[F.sum(x).alias(x) for x in ("impressions", "clicks", "adds")]))
    return c.select("item_id", "impressions", "clicks", "adds",
                    (F.col("clicks") / F.col("impressions")).alias("click_rate"),
                    (F.col("adds") / F.col("impressions")).alias("accept_rate"),
                    (1.0 + F.col("adds")).alias("alpha"),
                    (1.0 + F.col("impressions") - F.col("adds")).alias("beta"))


ITEM_POSTERIORS_SQL = """
select item_id, count(*) as impressions, count(*) filter (where click) as clicks,
  count(*) filter (where add_to_cart) as adds,
  count(*) filter (where click) / count(*) as click_rate, count(*) filter (where add_to_cart) / count(*) as accept_rate,
  1.0 + count(*) filter (where add_to_cart) as alpha, 1.0 + count(*) - count(*) filter (where add_to_cart) as beta
from (select distinct * from rail_impressions) r where impression group by item_id
"""


def most_shown_baseline(posteriors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most shown items and the plain mean of their accept rates."""
    top = posteriors.orderBy(F.col("impressions").desc(), F.col("item_id").asc()).limit(k)
    w = Window.orderBy(F.col("impressions").desc(), F.col("item_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "impressions",
                      "accept_rate", F.avg("accept_rate").over(Window.partitionBy()).alias("mean_accept"))


MOST_SHOWN_BASELINE_SQL = """
with p as (select item_id, count(*) as impressions, count(*) filter (where add_to_cart) / count(*) as accept_rate
           from (select distinct * from rail_impressions) r where impression group by item_id),
t as (select * from p order by impressions desc, item_id limit 20)
select row_number() over (order by impressions desc, item_id)::int as rank, item_id, impressions, accept_rate,
  avg(accept_rate) over () as mean_accept from t
"""


@pandas_udf(T.DoubleType())
def _beta_draw(key: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    """One Beta(a, b) draw per row from a generator seeded by the row's key."""
    out = np.empty(len(key))
    for i, (k, x, y) in enumerate(zip(key.to_numpy(), a.to_numpy(), b.to_numpy())):
        out[i] = np.random.default_rng(int(k) & 0xFFFFFFFFFFFFFFFF).beta(x, y)
    return pd.Series(out)


def thompson_slates(cands: DataFrame, posteriors: DataFrame, menu_sizes: DataFrame, k: int = 8,
                    seed: int = 42, min_menu: int = 3) -> DataFrame:
    """Top ``k`` candidates per request by one posterior draw each.

    The draw depends only on (seed, order, item): its generator is seeded by a
    hash of those values, so results do not depend on partitioning.
    """
    c = cands.join(menu_sizes.filter(F.col("menu_size") >= min_menu).select("restaurant_id"), "restaurant_id", "left_semi")
    j = c.join(posteriors.select("item_id", "alpha", "beta"), "item_id", "left")
    key = F.xxhash64(F.lit(seed), F.col("order_id"), F.col("item_id"))
    j = j.withColumn("draw", _beta_draw(key, F.coalesce("alpha", F.lit(1.0)), F.coalesce("beta", F.lit(1.0))))
    w = Window.partitionBy("order_id").orderBy(F.col("draw").desc(), "item_id")
    return (j.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("order_id", "rank", "item_id", "draw"))


def exploration_curve(requests: DataFrame, step: int = 100) -> DataFrame:
    """Cumulative accept rate and distinct items shown at every ``step``-th session.

    Sessions are numbered in (ts, order_id) order by a distributed running
    sum; distinct items are counted at the session where each is first shown.
    """
    s = requests.select(
        "order_id", "ts",
        F.size("recs_shown").cast("long").alias("_shown"),
        F.size(F.array_distinct(F.coalesce("recs_accepted", F.array().cast("array<string>")))).cast("long").alias("_acc"))
    firsts = (requests.select("order_id", "ts", F.explode("recs_shown").alias("r"))
              .groupBy(F.col("r")["item_id"].alias("item_id"))
              .agg(F.min(F.struct("ts", "order_id")).alias("_f"))
              .groupBy(F.col("_f")["order_id"].alias("order_id")).agg(F.count(F.lit(1)).alias("_new")))
    s = s.join(firsts, "order_id", "left").withColumn("_new", F.coalesce("_new", F.lit(0)).cast("long"))
    t = running_totals(s, [F.col("ts"), F.col("order_id")],
                       {"session": F.lit(1).cast("long"), "shown": F.col("_shown"),
                        "accepted": F.col("_acc"), "distinct_items": F.col("_new")})
    return t.filter(F.col("session") % step == 0).select(
        "session", "shown", "accepted",
        F.when(F.col("shown") > 0, F.col("accepted") / F.col("shown")).alias("accept_rate"), "distinct_items")


def cuisine_transfer(rail: DataFrame, restaurants: DataFrame, menu_items: DataFrame, k: int = 5) -> DataFrame:
    """Priors for a new restaurant from its cuisine: accept rate, restaurant and
    item counts and the ``k`` most accepted add-ons."""
    r = distinct_rows(rail, ["restaurant_id", "item_id", "impression", "add_to_cart"]).filter(
        F.col("impression")).join(
        restaurants.select("restaurant_id", "cuisine_type"), "restaurant_id")
    rate = r.groupBy("cuisine_type").agg((F.count_if("add_to_cart") / F.count(F.lit(1))).alias("accept_rate"))
    adds = r.filter(F.col("add_to_cart")).groupBy("cuisine_type", "item_id").agg(F.count(F.lit(1)).alias("_a"))
    w = Window.partitionBy("cuisine_type").orderBy(F.col("_a").desc(), "item_id")
    top = (adds.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
           .groupBy("cuisine_type").agg(F.array_sort(F.collect_list(F.struct("_r", "item_id"))).alias("_t")))
    nrest = restaurants.groupBy("cuisine_type").agg(F.count_distinct("restaurant_id").alias("n_restaurants"))
    nitem = (menu_items.join(restaurants.select("restaurant_id", "cuisine_type"), "restaurant_id")
             .groupBy("cuisine_type").agg(F.count_distinct("item_id").alias("n_items")))
    j = nrest.join(rate, "cuisine_type", "left").join(nitem, "cuisine_type", "left").join(top, "cuisine_type", "left")
    return j.select("cuisine_type", "accept_rate", "n_restaurants",
                    F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
                    F.coalesce(F.transform("_t", lambda s: s["item_id"]), F.array().cast("array<string>")).alias("top_addons"))


SHORT_NAME = 6


def _subsets(words: str) -> Column:
    """Every subset of a sorted array of words, the empty one included."""
    return F.aggregate(words, F.array(F.array().cast("array<string>")),
                       lambda found, w: F.concat(found, F.transform(found, lambda s: F.concat(s, F.array(w)))))


def _added(vectors: str) -> Column:
    """The sum of an array of vectors."""
    zeros = F.array_repeat(F.lit(0.0), F.size(F.col(vectors)[0]))
    return F.aggregate(vectors, zeros, lambda total, v: F.zip_with(total, v, lambda a, b: a + b))


def _sources_of_short(new: DataFrame, known: DataFrame) -> DataFrame:
    """(item_id, n, total): number and vector sum of the ``known`` items that share a word with each new one.

    By inclusion and exclusion: items holding any of its words are those holding each
    subset of them, added for odd and taken off for even sizes. So items are summed per
    subset of words, and no item meets another.
    """
    kind = ["category", "cuisine_type", "subset"]
    sets = known.withColumn("subset", F.explode(_subsets("words"))).filter(F.size("subset") > 0)
    place = F.posexplode(F.concat(F.array(F.lit(1.0)), "vec")).alias("place", "value")  # place 0 counts the items
    sums = (sets.select(*kind, place).groupBy(*kind, "place").agg(F.sum("value").alias("value")).groupBy(*kind)
            .agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("sums")))
    sign = F.when(F.size("subset") % 2 == 1, 1.0).otherwise(-1.0)
    parts = (new.withColumn("subset", F.explode(_subsets("words"))).join(sums, kind)
             .select("item_id", F.transform("sums", lambda x: x * sign).alias("part")))
    total = parts.groupBy("item_id").agg(F.collect_list("part").alias("parts")).withColumn("total", _added("parts"))
    return total.filter(F.col("total")[0] > 0.5).select(
        "item_id", F.round(F.col("total")[0]).cast("long").alias("n"), F.expr("slice(total, 2, size(total) - 1)").alias("total"))


def _sources_by_word(new: DataFrame, known: DataFrame) -> DataFrame:
    """What ``_sources_of_short`` returns, from the pairs of items themselves: for long names, which have too many subsets."""
    known = known.select("category", "cuisine_type", F.explode("words").alias("word"), F.col("item_id").alias("_src"), "vec")
    pairs = (new.select("item_id", "category", "cuisine_type", F.explode("words").alias("word"))
             .join(known, ["category", "cuisine_type", "word"]).dropDuplicates(["item_id", "_src"]))
    return pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.collect_list("vec").alias("vs")).select(
        "item_id", "n", _added("vs").alias("total"))


def new_item_embeddings(menu_items: DataFrame, vectors: DataFrame, posteriors: DataFrame,
                        restaurants: DataFrame, min_impressions: int = 50, boost: float = 0.10) -> DataFrame:
    """Vectors for items with fewer than ``min_impressions`` impressions: the mean
    vector of established items sharing category, cuisine and a name word,
    with a score boost; established items keep their own vector.
    """
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("item_name"), F.lit(r"(?U)\b\w\w+\b"), 0)))
    m = stored(menu_items.join(restaurants.select("restaurant_id", "cuisine_type"), "restaurant_id", "left")
               .join(posteriors.select("item_id", "impressions"), "item_id", "left")
               .join(vectors, "item_id", "left")
               .select("item_id", "category", "cuisine_type", F.coalesce("impressions", F.lit(0)).alias("impressions"),
                       "vec", words.alias("words")), "item_names")
    named = m.dropDuplicates(["item_id"])
    known, new = named.filter(F.col("impressions") >= min_impressions), named.filter(F.col("impressions") < min_impressions)
    short = F.size("words") <= SHORT_NAME
    found = (_sources_of_short(new.filter(short), known.filter(short))
             .unionByName(_sources_by_word(new.filter(short), known.filter(~short)))
             .unionByName(_sources_by_word(new.filter(~short), known)))
    # Rounding takes off what is left of terms that cancel out.
    mean = (found.groupBy("item_id").agg(F.sum("n").alias("n_sources"), F.collect_list("total").alias("totals"))
            .select("item_id", "n_sources", F.transform(_added("totals"), lambda x: F.round(x / F.col("n_sources"), 12)).alias("_mv")))
    out = m.select("item_id", "impressions", "vec").join(mean, "item_id", "left")
    is_new = F.col("impressions") < min_impressions
    return out.select("item_id", is_new.alias("is_new"), F.coalesce("n_sources", F.lit(0)).alias("n_sources"),
                      F.when(is_new & F.col("_mv").isNotNull(), F.col("_mv")).otherwise(F.col("vec")).alias("vec"),
                      F.when(is_new, 1.0 + boost).otherwise(1.0).alias("score_boost"))
