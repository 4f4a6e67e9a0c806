"""Label scales of the reports, kept as data.

Each scale is an ordered list of (upper bound, label) pairs checked with a strict
"less than" (or "greater than" for the supply scale); a value that passes no
bound, including NULL, takes the final label.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Staging price categories: below 0, 20, 50, 100 EUR/MWh, else very high.
PRICE_CATEGORY = [(0, "negative"), (20, "low"), (50, "medium"), (100, "high")], "very_high"

# Hourly report price tiers (negative, low, medium, high, very high).
HOURLY_PRICE_TIER = [(0, "负价格"), (50, "低价"), (100, "中价"), (150, "高价")], "极高价"

# Price report tiers (negative, very low, low, medium, high, very high).
PRICE_REPORT_TIER = [(0, "负价格"), (30, "极低价"), (50, "低价"), (80, "中价"), (120, "高价")], "极高价"

# Residual-load status (wind and solar cover demand, ample, favourable, top-up needed).
RENEWABLE_STATUS = [(0, "风光充分"), (5000, "风光充足"), (10000, "风光有利")], "需补充"

# Supply status by supply ratio, checked with "greater than" (abundant, surplus, balanced, shortfall).
SUPPLY_STATUS = [(1.2, "充盈"), (1.0, "盈余"), (0.95, "平衡")], "缺口"

# Six-hour bands of the day.
TIME_PERIOD = [(6, "Night (00-06)"), (12, "Morning (06-12)"), (18, "Afternoon (12-18)")], "Evening (18-24)"


def below(x: Column, scale) -> Column:
    bounds, other = scale
    expr = None
    for bound, label in bounds:
        expr = F.when(x < bound, label) if expr is None else expr.when(x < bound, label)
    return expr.otherwise(other)


def above(x: Column, scale) -> Column:
    bounds, other = scale
    expr = None
    for bound, label in bounds:
        expr = F.when(x > bound, label) if expr is None else expr.when(x > bound, label)
    return expr.otherwise(other)


def price_category(price: Column) -> Column:
    """Staging price category; NULL without a price."""
    return F.when(price.isNotNull(), below(price, PRICE_CATEGORY))
