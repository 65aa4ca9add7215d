"""Baseline scores are computed once and then read by every metric and segment."""

import datetime as dt
import math

import pytest

from basketrank.plans import evaluation
from basketrank.sources.tables import SCHEMAS, Tables, write_table

APRIL, JUNE = dt.date(2025, 4, 10), dt.date(2025, 6, 10)
# Made up for the test: item a is in five baskets, b in four of them; c is once with a and once with d.
BASKETS = {"o1": "ab", "o2": "ab", "o3": "ab", "o4": "ab", "o5": "ac", "o6": "cd"}


@pytest.fixture
def tables(spark, tmp_path):
    def write(name, rows):
        schema = SCHEMAS[name]
        full = [tuple(r.get(f) for f in schema.names) for r in rows]
        write_table(spark.createDataFrame(full, schema), f"{tmp_path}/{name}.parquet")
    write("food_orders", [{"order_id": o, "user_id": "u", "restaurant_id": "r", "order_date": APRIL} for o in BASKETS])
    write("order_lines", [{"order_id": o, "item_id": i, "position_in_cart": n} for o, items in BASKETS.items()
                          for n, i in enumerate(items, 1)])
    write("rail_impressions", [
        {"interaction_id": f"x{i}", "order_id": "t", "user_id": "u", "restaurant_id": "r", "item_id": i, "position": n,
         "add_to_cart": i == "b", "cart_state": "a", "cart_size": 1, "fire_sequence": 1, "order_date": JUNE}
        for n, i in enumerate("bc", 1)])
    return Tables(spark, str(tmp_path))


def test_scores_by_hand_without_reading_the_tables_again(tables):
    scored = evaluation.scored_baselines(tables)
    found = {(r["system"], r["item_id"]): r["score"] for r in scored.collect() if r["system"] != "random"}
    assert found == pytest.approx({
        ("popularity", "b"): 4, ("popularity", "c"): 2, ("cooccurrence", "b"): 4, ("cooccurrence", "c"): 1,
        ("pmi", "b"): math.log2(4 * 6 / (5 * 4)), ("pmi", "c"): 0})
    assert not [f for f in scored.inputFiles() if tables.root in f]
