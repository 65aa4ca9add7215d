"""Basket and sequence mining: co-occurrence, PMI, meal templates, item sequences.

Pairs are generated only inside one order after its lines are reduced to
distinct items, so a basket contributes at most (menu size)² pairs and
redelivered copies add nothing. Pair counts aggregate partially before the
shuffle on the pair key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrank import config as C
from basketrank.functions.common import attach_scalars, distinct_rows, lit_date
from basketrank.functions.ordering import global_row_number
from basketrank.session import checkpoint_root


def order_items(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, item_id) pairs: an item counts once per order."""
    return lines.select("order_id", "item_id").filter(F.col("item_id").isNotNull()).distinct()


def baskets(lines: DataFrame) -> DataFrame:
    """(order_id, items): each order's distinct items, sorted. One shuffle on the
    order key; a basket is bounded by one restaurant's menu."""
    return (lines.select("order_id", "item_id").filter(F.col("item_id").isNotNull())
            .groupBy("order_id").agg(F.array_sort(F.collect_set("item_id")).alias("items")))


def _pairs(items, ordered: bool):
    """Pairs of a basket's items: both orders of each pair, or item_a < item_b once."""
    keep = (lambda x, y: x != y) if ordered else (lambda x, y: x < y)
    return F.flatten(F.transform(items, lambda x: F.transform(
        F.filter(items, lambda y: keep(x, y)), lambda y: F.struct(x.alias("item_a"), y.alias("item_b")))))


def pair_counts(bk: DataFrame, ordered: bool = True, by: list[str] | None = None) -> DataFrame:
    """(item_a, item_b, n_ab): orders holding both items; both directions when ``ordered``,
    and apart for each value of the basket columns ``by``.

    Pairs are generated inside each basket and counted with a partial
    aggregate before the shuffle, so a popular pair is pre-summed per task."""
    by = by or []
    return (bk.select(*by, F.explode(_pairs(F.col("items"), ordered)).alias("p"))
            .groupBy(*by, F.col("p.item_a").alias("item_a"), F.col("p.item_b").alias("item_b"))
            .agg(F.count(F.lit(1)).alias("n_ab")))


def cooccurrence(lines: DataFrame) -> DataFrame:
    """Orders containing each ordered pair of different items (symmetric)."""
    return pair_counts(baskets(lines)).withColumnRenamed("n_ab", "n_orders")


COOCCURRENCE_SQL = """
with b as (select distinct order_id, item_id from order_lines where item_id is not null)
select x.item_id as item_a, y.item_id as item_b, count(*) as n_orders
from b x join b y on x.order_id = y.order_id and x.item_id <> y.item_id
group by 1, 2
"""


def _with_item_counts(pairs: DataFrame, bk: DataFrame) -> DataFrame:
    n_a = bk.select(F.explode("items").alias("item_id")).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    total = bk.agg(F.count(F.lit(1)).alias("_N"))
    j = (pairs.join(n_a.select(F.col("item_id").alias("item_a"), F.col("n").alias("n_a")), "item_a")
         .join(n_a.select(F.col("item_id").alias("item_b"), F.col("n").alias("n_b")), "item_b"))
    return attach_scalars(j, total)


def materialised_baskets(lines: DataFrame) -> DataFrame:
    """Baskets written once to the shared checkpoint folder: pair counts, item
    counts and the order total all read them, so the lines are scanned once."""
    checkpoint_root(lines.sparkSession)
    return baskets(lines).checkpoint()


def dated_baskets(lines: DataFrame, orders: DataFrame, as_of: _dt.date = C.TRAIN_END) -> DataFrame:
    """Materialised baskets of the orders dated up to ``as_of``."""
    dated = orders.filter(F.col("order_date") <= lit_date(as_of)).select("order_id").distinct()
    return materialised_baskets(lines.join(dated, "order_id", "left_semi"))


def pmi(lines: DataFrame, orders: DataFrame, as_of: _dt.date = C.TRAIN_END,
        min_count: int = 3) -> DataFrame:
    """Signed base-2 PMI of ordered item pairs in orders dated up to ``as_of``."""
    b = dated_baskets(lines, orders, as_of)
    return pmi_of_counts(pair_counts(b), b, min_count)


def pmi_of_counts(pairs: DataFrame, bk: DataFrame, min_count: int = 3) -> DataFrame:
    """Signed base-2 PMI of the ``pairs`` that at least ``min_count`` of the baskets ``bk`` hold."""
    j = _with_item_counts(pairs.filter(F.col("n_ab") >= min_count), bk)
    return j.select("item_a", "item_b", "n_ab",
                    F.log2(F.col("n_ab") * F.col("_N") / (F.col("n_a") * F.col("n_b"))).alias("pmi"))


PMI_SQL = """
with o as (select distinct order_id from food_orders where order_date <= date '2025-04-30'),
b as (select distinct l.order_id, l.item_id from order_lines l join o on o.order_id = l.order_id
      where l.item_id is not null),
n as (select item_id, count(*) as n from b group by item_id),
t as (select count(distinct order_id) as t from b),
p as (select x.item_id as item_a, y.item_id as item_b, count(*) as n_ab
      from b x join b y on x.order_id = y.order_id and x.item_id <> y.item_id group by 1, 2 having count(*) >= 3)
select p.item_a, p.item_b, p.n_ab, log2(p.n_ab * t.t / (na.n * nb.n)) as pmi
from p join n na on na.item_id = p.item_a join n nb on nb.item_id = p.item_b, t
"""


def positive_pmi(lines: DataFrame, min_count: int = 3, max_basket: int = 8) -> DataFrame:
    """Positive natural-log PMI of unordered pairs (item_a < item_b), 4 decimals.

    Pair counts come only from baskets of at most ``max_basket`` distinct
    items; N and item counts come from all baskets.
    """
    b = materialised_baskets(lines)
    small = b.filter(F.size("items") <= max_basket)
    p = pair_counts(small, ordered=False).filter(F.col("n_ab") >= min_count)
    j = _with_item_counts(p, b)
    v = F.round(F.log(F.col("n_ab") * F.col("_N") / (F.col("n_a") * F.col("n_b"))), 4)
    return j.select("item_a", "item_b", "n_ab", v.alias("pmi")).filter(F.col("pmi") > 0)


POSITIVE_PMI_SQL = """
with b as (select distinct order_id, item_id from order_lines where item_id is not null),
s as (select order_id from b group by order_id having count(*) <= 8),
n as (select item_id, count(*) as n from b group by item_id),
t as (select count(distinct order_id) as t from b),
p as (select x.item_id as item_a, y.item_id as item_b, count(*) as n_ab
      from b x join b y on x.order_id = y.order_id and x.item_id < y.item_id
      where x.order_id in (select order_id from s) group by 1, 2 having count(*) >= 3),
v as (select p.item_a, p.item_b, p.n_ab, round(ln(p.n_ab * t.t / (na.n * nb.n)), 4) as pmi
      from p join n na on na.item_id = p.item_a join n nb on nb.item_id = p.item_b, t)
select * from v where pmi > 0
"""


def symmetric(pairs: DataFrame) -> DataFrame:
    """Both directions of an unordered pair table."""
    return pairs.unionByName(pairs.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"),
                                          *[c for c in pairs.columns if c not in ("item_a", "item_b")]))


def default_templates(spark) -> DataFrame:
    """The fixed meal template of each known cuisine."""
    rows = [(c, C.TEMPLATE_OVERRIDES.get(c, C.DEFAULT_TEMPLATE)) for c in C.CUISINES]
    return spark.createDataFrame(rows, "cuisine_type string, default array<string>")


def meal_templates(lines: DataFrame, orders: DataFrame, restaurants: DataFrame,
                   share: float = 0.3, min_orders: int = 50) -> DataFrame:
    """Per cuisine, the known categories present in at least ``share`` of its
    orders of 2+ distinct items (``main`` if none); thin cuisines keep the default."""
    l = distinct_rows(lines, ["item_id", "category"]).filter(F.col("item_id").isNotNull())
    per_order = l.groupBy("order_id").agg(
        F.count_distinct("item_id").alias("_k"),
        F.collect_set(F.when(F.col("category").isin(C.KNOWN_CATEGORIES), F.col("category"))).alias("_cats"))
    o = distinct_rows(orders, ["restaurant_id"]).select("order_id", "restaurant_id").distinct()
    j = (per_order.filter(F.col("_k") >= 2).join(o, "order_id")
         .join(restaurants.select("restaurant_id", "cuisine_type"), "restaurant_id"))
    agg = j.groupBy("cuisine_type").agg(
        F.count(F.lit(1)).alias("n_orders"),
        *[F.avg(F.array_contains("_cats", c).cast("double")).alias(f"_s_{c}") for c in C.KNOWN_CATEGORIES])
    learned_req = F.filter(F.array(*[F.when(F.col(f"_s_{c}") >= share, F.lit(c)) for c in C.KNOWN_CATEGORIES]),
                           lambda x: x.isNotNull())
    d = default_templates(lines.sparkSession).join(agg, "cuisine_type", "left")
    learned = F.coalesce(F.col("n_orders"), F.lit(0)) >= min_orders
    order_idx = F.create_map(*[x for i, c in enumerate(C.KNOWN_CATEGORIES) for x in (F.lit(c), F.lit(i))])
    dflt = F.transform(F.array_sort(F.transform("default", lambda x: F.struct(order_idx[x].alias("i"), x.alias("c")))),
                       lambda s: s["c"])
    req = F.when(learned, F.when(F.size(learned_req) > 0, learned_req).otherwise(F.array(F.lit("main")))
                 ).otherwise(dflt)
    return d.select("cuisine_type", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
                    req.alias("required"), learned.alias("learned"))


def item_vocabulary(lines: DataFrame) -> DataFrame:
    """(item_id, code): distinct sold items in code-point order, numbered from 1."""
    items = lines.select("item_id").filter(F.col("item_id").isNotNull()).distinct()
    v = global_row_number(items, [F.col("item_id")], "code")
    return v.select("item_id", F.col("code").cast("int").alias("code"))


def item_sequences(lines: DataFrame, min_len: int = 2) -> DataFrame:
    """Each order's distinct items in cart order (first position), as vocabulary codes."""
    l = distinct_rows(lines, ["item_id"]).filter(F.col("item_id").isNotNull())
    first = l.groupBy("order_id", "item_id").agg(F.min("position_in_cart").alias("pos"))
    coded = first.join(item_vocabulary(lines), "item_id")
    seq = coded.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "item_id", "code"))).alias("_s"))
    seq = seq.select("order_id", F.transform("_s", lambda s: s["code"]).alias("seq"),
                     F.transform("_s", lambda s: s["item_id"]).alias("item_seq"))
    return seq.filter(F.size("seq") >= min_len).withColumn("length", F.size("seq"))


ITEM_SEQUENCES_SQL = """
with l as (select distinct * from order_lines where item_id is not null),
v as (select item_id, row_number() over (order by item_id)::int as code
      from (select distinct item_id from l) x),
f as (select order_id, item_id, min(position_in_cart) as pos from l group by 1, 2),
s as (select f.order_id, list(v.code order by f.pos, f.item_id) as seq
      from f join v on v.item_id = f.item_id group by f.order_id)
select order_id, seq, len(seq)::int as length from s where len(seq) >= 2
"""


def _last_padded(arr, n: int):
    tail = F.slice(arr, F.greatest(F.size(arr) - n + 1, F.lit(1)), n)
    return F.concat(F.array_repeat(F.lit(0), F.greatest(F.lit(n) - F.size(tail), F.lit(0))), tail)


def next_item_examples(sequences: DataFrame, max_len: int = 20) -> DataFrame:
    """Input = sequence without its last item, target = without its first;
    both keep their last ``max_len`` codes and are left-padded with 0."""
    n = F.size("seq")
    inp = F.slice("seq", 1, n - 1)
    tgt = F.slice("seq", 2, n - 1)
    return sequences.select("order_id", _last_padded(inp, max_len).alias("input"),
                            _last_padded(tgt, max_len).alias("target"))


def transition_probabilities(sequences: DataFrame) -> DataFrame:
    """p(b | a) from consecutive item pairs of sequences (column ``item_seq``)."""
    steps = sequences.select(F.explode(F.arrays_zip(
        F.slice("item_seq", 1, F.size("item_seq") - 1).alias("a"),
        F.slice("item_seq", 2, F.size("item_seq") - 1).alias("b"))).alias("t")).select("t.a", "t.b")
    c = steps.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("a")
    return c.select("a", "b", (F.col("n") / F.sum("n").over(w)).alias("p"))
