"""Feature groups built on their own have the values of the whole matrix."""

import datetime as dt

from basketrank.operators import matrix as mx
from basketrank.sources.tables import SCHEMAS


def made_up(spark, table, *rows):
    """Rows made up for the test; fields that are left out are null."""
    names = SCHEMAS[table].names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def test_groups_equal_the_whole_matrix(spark):
    days = [dt.date(2025, 3, d) for d in range(1, 7)]
    place = {"user_id": "u", "restaurant_id": "r", "city": "Delhi", "mealtime": "dinner", "is_weekend": False, "order_hour": 19}
    menu = [("a", "Paneer Curry", "main"), ("b", "Garlic Naan", "bread"), ("c", "Mango Lassi", "drink")]
    diners = made_up(spark, "diners", {"user_id": "u", "city": "Delhi", "is_veg_preference": True, "signup_date": dt.date(2024, 1, 1)})
    restaurants = made_up(spark, "restaurants", {
        "restaurant_id": "r", "restaurant_name": "R", "city": "Delhi", "cuisine_type": "North Indian", "price_tier": "mid",
        "price_multiplier": 1.0, "avg_rating": 4.0, "is_chain": False})
    items = made_up(spark, "menu_items", *[{"item_id": i, "restaurant_id": "r", "item_name": n, "category": c, "price": 100.0,
                                            "is_veg": True, "is_bestseller": i == "b"} for i, n, c in menu])
    orders = made_up(spark, "food_orders", *[place | {"order_id": f"o{d.day}", "order_date": d, "total_amount": 300.0, "item_count": 2}
                                             for d in days])
    lines = made_up(spark, "order_lines", *[
        {"order_id": f"o{d.day}", "item_id": i, "category": c, "price": 100.0, "quantity": 1, "is_addon": at > 0, "position_in_cart": at + 1}
        for d in days for at, (i, _, c) in enumerate(menu[:2] if d.day < 6 else menu[1:])])
    rail = made_up(spark, "rail_impressions", *[
        place | {"interaction_id": f"{d.day}{i}", "order_id": f"o{d.day}", "item_id": i, "position": 1, "impression": True, "click": False,
                 "add_to_cart": i == "b", "cart_state": "a", "cart_size": 1, "fire_sequence": 1, "order_date": d}
        for d in days for i in "bc"])
    stats, rows = mx.fit_stats(diners, restaurants, items, orders, lines, rail), mx.rail_rows(rail)
    whole = mx.assemble(rows, stats).cache()
    assert whole.filter("sem_comp_pmi != 0 or aff_user_cat_share not in (0, 1 / 6)").count() > 0
    for group in ("sem_", "aff_"):
        part = mx.assemble(rows, stats, [group])
        features = mx.feature_columns(part.columns)
        assert features == [c for c in mx.feature_columns(whole.columns) if c.startswith(group)]
        assert sorted(part.select("row_id", *features).collect()) == sorted(whole.select("row_id", *features).collect())
