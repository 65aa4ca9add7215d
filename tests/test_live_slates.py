"""Slates that follow the stream equal those computed from the whole log."""

import datetime as dt

import pytest
from basketrank.streaming import live_slates


def test_cart_is_replayed_in_time_order():
    minute = 60_000
    cart = live_slates.apply_events(None, [(0, "a", "add", "tea", "R1"), (minute, "b", "add", "tea", "R1"),
                                           (2 * minute, "c", "remove", "tea", "R2"), (3 * minute, "d", "remove", "cake", "R2")])
    assert cart == (3 * minute, "R2", ["tea"])
    assert live_slates.apply_events(cart, [(33 * minute - 1, "e", "add", "pie", "R1")]) == (33 * minute - 1, "R1", ["tea", "pie"])
    assert live_slates.apply_events(cart, [(33 * minute, "e", "remove", "tea", "R3")]) == (33 * minute, "R3", [])
