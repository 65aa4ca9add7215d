"""Vectors of new items: sums over subsets of name words equal a comparison of all pairs."""

import pytest

from basketrank.operators import coldstart as cs

# Made up for the test: item, name, category, impressions, vector.
ITEMS = [
    ("k1", "Paneer Masala Bowl", "main", 60, [1.0, 0.0]), ("k2", "Masala Dosa", "main", 50, [0.0, 1.0]),
    ("k3", "Plain Dosa", "side", 90, [0.5, 0.5]), ("k4", "One Two Three Four Five Six Seven Dosa", "main", 70, [0.0, 3.0]),
    ("n1", "Masala Paneer Dosa", "main", 0, [9.0, 9.0]), ("n2", "Iced Tea", "main", 3, [7.0, 0.0]),
    ("n3", "Bowl One Two Three Four Five Six Masala", "main", 1, [8.0, 8.0]), ("n4", "Masala Bowl", "main", 49, [6.0, 6.0]),
]


def test_means_equal_those_of_all_pairs(spark):
    menu = spark.createDataFrame([(i, "r", n, c) for i, n, c, _, _ in ITEMS],
                                 "item_id string, restaurant_id string, item_name string, category string")
    vectors = spark.createDataFrame([(i, v) for i, _, _, _, v in ITEMS], "item_id string, vec array<double>")
    seen = spark.createDataFrame([(i, k) for i, _, _, k, _ in ITEMS], "item_id string, impressions bigint")
    restaurants = spark.createDataFrame([("r", "Indian")], "restaurant_id string, cuisine_type string")
    got = {r["item_id"]: r for r in cs.new_item_embeddings(menu, vectors, seen, restaurants).collect()}
    assert len(got) == len(ITEMS)
    for item, name, category, shown, vec in ITEMS:
        like = [v for _, n, c, k, v in ITEMS if k >= 50 and c == category and set(n.split()) & set(name.split())]
        like = like if shown < 50 else []
        want = [sum(x) / len(like) for x in zip(*like)] if like else vec
        assert got[item]["n_sources"] == len(like) and got[item]["vec"] == pytest.approx(want)


def test_sums_do_not_need_pairs(spark):
    """A word shared by 300 known and 300 new items costs sums per subset of words, not 90,000 pairs."""
    rows = [(str(i), "main", "Indian", ["dosa", f"w{i % 7}"], [1.0, float(i)]) for i in range(300)]
    known = spark.createDataFrame(rows, "item_id string, category string, cuisine_type string, words array<string>, vec array<double>")
    got = cs._sources_of_short(known, known).collect()
    assert len(got) == 300 and {(r["n"], *r["total"]) for r in got} == {(300, 300.0, 300.0 * 299 / 2)}
