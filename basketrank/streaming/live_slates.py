"""Add-on slates that follow the event stream.

One stream keeps, for each user, the cart of the latest session and how often each
item was shown on each day that can still change. Events may arrive up to ten
minutes late, so those newer than the watermark are kept as they are and replayed in
time order; older ones are already part of the cart. After each micro-batch the
slates of the users it touched are computed anew and replace the old ones whole.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from basketrank.operators.slates import candidates, cart_pmi
from basketrank.streaming.keyed_table import KeyedTable
from basketrank.streaming.sinks import run_available

GAP_MS = 30 * 60_000
DAY_MS = 86_400_000
WATERMARK = "10 minutes"
SHOWN_OFTEN = 3
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LIVE_CART = "user_id string, cart array<string>, restaurant_id string, as_of timestamp, tired array<string>"
_EVENT = "at long, id string, action string, item string, restaurant string"


def apply_events(cart: tuple | None, events: list[tuple]) -> tuple | None:
    """The latest session after ``events`` (at, id, action, item, restaurant) in time order.

    A session is (end in ms, restaurant of its last event, items with repeats). An
    event 30 minutes or more after the last one starts a new session; a remove takes
    out one copy of its item, if there is one.
    """
    for at, _, action, item, restaurant in events:
        items = list(cart[2]) if cart and at - cart[0] < GAP_MS else []
        if action == "add":
            items.append(item)
        elif action == "remove" and item in items:
            items.remove(item)
        cart = (at, restaurant, items)
    return cart


class LiveCart(StatefulProcessor):
    """Keeps one user's cart and showings; gives the user's new cart after each call."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.cart = handle.getValueState("cart", "end long, restaurant string, items array<string>")
        self.recent = handle.getValueState("recent", f"events array<struct<{_EVENT.replace(' ', ':').replace(',:', ', ')}>>")
        self.shown = handle.getMapState("shown", "day long, item string", "times int")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        cart = tuple(self.cart.get()) if self.cart.exists() else None
        recent = {e[1]: tuple(e) for e in (self.recent.get()[0] if self.recent.exists() else ())}
        times: dict[tuple[int, str], int] = {}
        for r in rows:
            if r.items is None:
                recent[r.event_id] = (r.at, r.event_id, r.action, r.item_id, r.restaurant_id)
                continue
            for item in set(r.items) - {None}:
                day = (r.at // DAY_MS, item)
                times[day] = times.get(day, 0) + 1
        for day, n in times.items():
            self.shown.updateValue(day, ((self.shown.getValue(day)[0] if self.shown.containsKey(day) else 0) + n,))
        in_order = sorted(recent.values())
        settled = [e for e in in_order if e[0] < watermark]  # nothing on time can come before these any more
        cart = apply_events(cart, settled)
        if settled and cart:
            self.cart.update(cart)
        if in_order[len(settled):] or recent:
            self.recent.update((in_order[len(settled):],))
        self._wake(watermark)
        cart = apply_events(cart, in_order[len(settled):])
        if cart:
            end, restaurant, items = cart
            tired = [item for (day, item), (n,) in self.shown.iterator() if day == end // DAY_MS and n >= SHOWN_OFTEN]
            yield Row(user_id=key[0], cart=sorted({i for i in items if i is not None}), restaurant_id=restaurant,
                      as_of=_dt.datetime.fromtimestamp(end / 1000, _dt.timezone.utc), tired=sorted(tired))

    def _wake(self, watermark: int) -> None:
        """See to the state again when the day is over."""
        for t in list(self.handle.listTimers()):
            self.handle.deleteTimer(t)
        self.handle.registerTimer((watermark // DAY_MS + 1) * DAY_MS + GAP_MS)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        """Forget what no event can change any more; the slate itself stays in its table."""
        watermark = timerValues.getCurrentWatermarkInMs()
        recent = [tuple(e) for e in self.recent.get()[0]] if self.recent.exists() else []
        cart = apply_events(tuple(self.cart.get()) if self.cart.exists() else None, sorted(recent))
        today = watermark // DAY_MS
        for day in [d for d in self.shown.keys() if d[0] < today]:
            self.shown.removeKey(day)
        if cart and cart[0] < min(watermark - GAP_MS, today * DAY_MS):
            self.cart.clear()
            self.recent.clear()
            cart = None
        if cart or any(True for _ in self.shown.keys()):
            self._wake(watermark)
        return iter(())

    def close(self) -> None:
        pass


def live_carts(events: DataFrame) -> DataFrame:
    """The stream of users' latest carts (``LIVE_CART``) from the stream of ingested events; late ones do not count."""
    e = events.filter(~F.col("is_late") & F.col("user_id").isNotNull() & F.col("topic").isin("cart_events", "impression_events"))
    shown = F.when(F.col("topic") == "impression_events", F.coalesce("items", F.array().cast("array<string>")))
    e = e.select("user_id", "event_id", "event_ts", F.unix_millis("event_ts").alias("at"), "action", "item_id", "restaurant_id", shown.alias("items"))
    return e.withWatermark("event_ts", WATERMARK).groupBy("user_id").transformWithState(LiveCart(), LIVE_CART, "Update", "EventTime")


def slates_of(carts: DataFrame, menu_items: DataFrame, diners: DataFrame, stock: DataFrame, ppmi: DataFrame,
              popularity: DataFrame, k: int = 10) -> DataFrame:
    """One row per cart (``LIVE_CART``): user_id, as_of and slate, its best ``k`` add-ons as (rank, item_id, score).

    Candidates are the restaurant's items outside the cart, in stock or of unknown
    stock, not shown too often that day, and veg for veg diners. They are ordered by
    summed positive PMI with the cart, then popularity, then id. Without candidates
    the slate is empty, so that it still replaces an older one.
    """
    requests = carts.withColumn("order_id", F.col("user_id"))  # one request per user
    gone = stock.filter("units_on_hand = 0").select("item_id")
    cands = candidates(requests, menu_items, diners).join(gone, "item_id", "left_anti")
    cands = cands.join(carts.select("user_id", "tired"), "user_id").filter(~F.array_contains("tired", F.col("item_id")))
    scored = (cands.join(cart_pmi(cands, requests, ppmi).select("order_id", "item_id", "pmi_sum"), ["order_id", "item_id"], "left")
              .join(popularity.select("item_id", "popularity"), "item_id", "left")
              .select("user_id", "item_id", F.round(F.coalesce("pmi_sum", F.lit(0.0)), 4).alias("score"),
                      F.coalesce("popularity", F.lit(0.0)).alias("popularity")))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("popularity"), "item_id")
    top = (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).groupBy("user_id")
           .agg(F.array_sort(F.collect_list(F.struct("rank", "item_id", "score"))).alias("slate")))
    return carts.select("user_id", "as_of").join(top, "user_id", "left")


def slate_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = spark.createDataFrame([], "user_id string, as_of timestamp, slate array<struct<rank:int,item_id:string,score:double>>").schema
    return KeyedTable(root, schema, ["user_id"], [])


def follow_slates(spark: SparkSession, events: DataFrame, table: KeyedTable, checkpoint: str, menu_items: DataFrame,
                  diners: DataFrame, stock: DataFrame, ppmi: DataFrame, popularity: DataFrame) -> None:
    """Bring the slates in ``table`` up to date with all events available now.

    Started again with the same folders, it goes on where it stopped.
    """
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)  # what keyed state with timers needs
    try:
        writer = live_carts(events).writeStream.outputMode("update").foreachBatch(
            lambda carts, batch_id: table.put(slates_of(carts, menu_items, diners, stock, ppmi, popularity), batch_id))
        run_available(writer, "live_slates", spark, checkpoint)
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)


def read_slates(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The newest slates: one row per user and rank."""
    return table.read(spark).select("user_id", "as_of", F.explode("slate").alias("s")).select("user_id", "s.rank", "s.item_id", "s.score", "as_of")


# The same slates computed from the whole log at once, for checking the stream.
def _live_slates_sql() -> str:
    from basketrank.operators.baskets import POSITIVE_PMI_SQL
    from basketrank.operators.items import ITEM_POPULARITY_SQL
    from basketrank.streaming.sessions import FATIGUE_STREAM_SQL, _sessionized_sql
    return _sessionized_sql("topic = 'cart_events'") + f""",
g as (select user_id, sid, max(event_ts) as as_of, arg_max(restaurant_id, (event_ts, event_id)) as restaurant_id from s group by all),
u as (select * from g qualify row_number() over (partition by user_id order by sid desc) = 1),
n as (select s.user_id, s.item_id, s.action, s.event_ts, s.event_id,
        sum(case action when 'add' then 1 when 'remove' then -1 else 0 end)
          over (partition by s.user_id, s.item_id order by s.event_ts, s.event_id) as level
      from s join u using (user_id, sid)),
-- copies left = level at the end, raised by each remove that found none
held as (select user_id, item_id from n group by all
      having arg_max(level, (event_ts, event_id)) - least(min(level), 0) > 0 and item_id is not null),
f as ({FATIGUE_STREAM_SQL}),
p as ({POSITIVE_PMI_SQL}),
q as ({ITEM_POPULARITY_SQL}),
k as (select u.user_id, u.as_of, m.item_id from u join menu_items m using (restaurant_id)
      left join diners d on d.user_id = u.user_id left join item_stock i on i.item_id = m.item_id
      left join f on f.user_id = u.user_id and f.event_date = cast(u.as_of as date)
      where (not coalesce(d.is_veg_preference, false) or m.is_veg) and coalesce(i.units_on_hand, 1) <> 0
        and coalesce(f.shown[m.item_id], 0) < 3
        and not exists (from held h where h.user_id = u.user_id and h.item_id = m.item_id)),
v as (select k.user_id, k.as_of, k.item_id, round(coalesce(sum(p.pmi), 0), 4) as score
      from k left join held h on h.user_id = k.user_id
      left join p on p.item_a = least(h.item_id, k.item_id) and p.item_b = greatest(h.item_id, k.item_id) group by all),
r as (select v.*, row_number() over (partition by user_id order by score desc, coalesce(popularity, 0) desc, item_id)::int as rank
      from v left join q using (item_id))
select user_id, rank, item_id, score, as_of from r where rank <= 10
"""


LIVE_SLATES_SQL = _live_slates_sql()
