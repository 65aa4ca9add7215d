"""Domains, split dates and defaults shared by all operators.

Operators take these as parameter defaults so that nothing is tied to a
particular dataset; callers may pass their own values.
"""

from __future__ import annotations

import datetime as _dt

# Temporal split of the six months of logs (inclusive bounds). The first day of
# May and of June are gap days that belong to no split.
TRAIN_END = _dt.date(2025, 4, 30)
VALIDATION = (_dt.date(2025, 5, 2), _dt.date(2025, 5, 31))
TEST = (_dt.date(2025, 6, 2), _dt.date(2025, 6, 30))
DATA_START = _dt.date(2025, 1, 1)
DATA_END = _dt.date(2025, 6, 30)

# Closed domains of the categorical columns.
CITIES = ["Mumbai", "Delhi", "Bangalore", "Hyderabad", "Pune"]
USER_TYPES = ["new", "occasional", "regular", "power"]
CUISINES = ["North Indian", "South Indian", "Chinese", "Biryani", "Street Food",
            "Continental", "Maharashtrian"]
PRICE_TIERS = ["budget", "mid", "premium"]
CATEGORIES = ["main", "side", "drink", "dessert", "bread", "unknown"]
KNOWN_CATEGORIES = ["main", "side", "drink", "dessert", "bread"]
MEAL_PERIODS = ["breakfast", "lunch", "snack", "dinner", "late_night"]

# Categories that make a generic complete meal.
GENERIC_MEAL = ["main", "side", "drink", "dessert"]

# Display order of menu categories; `unknown` is shown as side.
MENU_ORDER = ["main", "bread", "side", "drink", "dessert"]

# Meal templates used when a cuisine has too little history to learn one:
# main, side and drink, plus bread for North Indian, minus side for Street Food.
DEFAULT_TEMPLATE = ["main", "side", "drink"]
TEMPLATE_OVERRIDES = {
    "North Indian": ["main", "side", "drink", "bread"],
    "Street Food": ["main", "drink"],
}

# Hour at which each meal period starts when only the hour is known.
MEAL_START_HOURS = [(7, "breakfast"), (11, "lunch"), (15, "snack"),
                    (18, "dinner"), (22, "late_night")]

# Profile used for users without history.
DEFAULT_AOV = 350.0
DEFAULT_BASKET = 2.0
DEFAULT_WEEKEND_SHARE = 0.28
DEFAULT_MEAN_PRICE = 150.0
DEFAULT_CLICK_RATE = 0.15
DEFAULT_ACCEPT_RATE = 0.10
DEFAULT_ADDON_RATE = 0.10
DEFAULT_RECENCY = 999
DEFAULT_VEG_RATIO = 0.35
DEFAULT_TENURE_DAYS = 180
ZONE_ADDON_RATE = 0.15

# Test statistics: two-sided alpha 0.05 and power 0.8.
Z_ALPHA = 1.959964
Z_BETA = 0.841621
