"""Similarity of shown items to the cart against a plain loop over small tables."""

from __future__ import annotations

import re

import pytest

from basketrank.operators.items import tfidf_embeddings
from basketrank.plans import baskets
from basketrank.sources.tables import Tables
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_a_plain_loop(spark, scale):
    t = Tables(spark, data_root(scale))
    menu = {r["item_id"]: r for r in t.menu_items.collect()}
    vectors = {r["item_id"]: r["vec"] for r in tfidf_embeddings(t.menu_items).collect()}
    lines = {}
    for r in t.order_lines.collect():
        lines.setdefault(r["order_id"], set()).add((r["position_in_cart"], r["item_id"]))
    found = {r["interaction_id"]: r for r in baskets.cart_similarity(spark, data_root(scale)).collect()}
    rail = {r["interaction_id"]: r for r in t.rail_impressions.collect()}
    assert found.keys() == rail.keys()

    def words(item):
        return set(re.findall(r"\w\w+", (menu[item]["item_name"] or "").lower())) if item in menu else set()
    for key, r in rail.items():
        shown = r["item_id"]
        cart = {i for place, i in lines.get(r["order_id"], ()) if place <= r["cart_size"]}
        sims = [sum(a * b for a, b in zip(vectors.get(shown, []), vectors.get(i, []))) for i in cart] or [0.0]
        others = set().union(*map(words, cart))
        either = words(shown) | others
        overlap = len(words(shown) & others) / len(either) if either else 0.0
        same = any(shown in menu and i in menu and menu[i]["category"] == menu[shown]["category"] != "unknown"
                   for i in cart)
        got = found[key]
        assert [got["sim_max"], got["sim_avg"], got["sim_min"], got["complementarity"], got["name_overlap"]] == \
            pytest.approx([max(sims), sum(sims) / len(sims), min(sims), 1 - max(sims), overlap], abs=1e-9)
        assert got["same_category"] == same
