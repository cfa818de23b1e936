"""Predicates and aggregates over event columns. All string comparisons are exact."""

from __future__ import annotations

from footfall.functions.numbers import is_finite
from footfall.functions.sql import string_literal

IS_VALID_EVENT = "(user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL)"

# Audience rules count a search as browsing; product rankings count page views only.
IS_BROWSE = "(event_type IN ('VIEW_PRODUCT', 'SEARCH'))"
IS_PRODUCT_VIEW = "(event_type = 'VIEW_PRODUCT')"
IS_ADD = "(event_type = 'ADD_CART')"
IS_REMOVE = "(event_type = 'REMOVE_CART')"
IS_PURCHASE = "(event_type = 'PURCHASE')"
IS_FAILED_PAYMENT = "(event_type = 'PAYMENT_FAILED')"
IS_PAYMENT = "(event_type IN ('PURCHASE', 'PAYMENT_FAILED'))"
IS_LOGOUT = "(event_type = 'LOGOUT')"

CART_DELTA = f"CASE WHEN {IS_ADD} THEN 1 WHEN {IS_REMOVE} THEN -1 ELSE 0 END"

# Spark treats NaN as greater than every number, so convert it to null before any comparison.
ORDER_VALUE = f"if({IS_PURCHASE} AND NOT isnan(price), price, NULL)"
FINITE_ORDER_VALUE = f"if({IS_PURCHASE} AND {is_finite('price')}, price, NULL)"

IS_CHECKOUT_STEP = "(event_type IN ('ADD_CART', 'PURCHASE', 'PAYMENT_FAILED'))"
CHECKOUT_COUNTS = {
    "cart_adds": f"count_if({IS_ADD})",
    "purchases": f"count_if({IS_PURCHASE})",
    "failed_payments": f"count_if({IS_FAILED_PAYMENT})",
}


def is_browse_in_category(category: str) -> str:
    """Check whether the event is a product view or a search in ``category``."""
    return f"({IS_BROWSE} AND category <=> {string_literal(category)})"
