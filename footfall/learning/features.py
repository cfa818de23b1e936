"""Per-user behavioural features. None is derived from an id or a reported profile.

They are built from integer sums, so they do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from footfall.functions.events import (
    IS_ADD,
    IS_BROWSE,
    IS_LOGOUT,
    IS_PAYMENT,
    IS_PRODUCT_VIEW,
    IS_REMOVE,
    is_browse_in_category,
)
from footfall.functions.numbers import is_finite
from footfall.functions.sql import columns
from footfall.functions.times import in_hour_range, window_start
from footfall.model import FOCUS_CATEGORY
from footfall.operators.events import NIGHT_HOURS
from footfall.plans.timeline import RunningAggregate, Timeline

IS_NIGHT = f"({in_hour_range('hour(ts)', *NIGHT_HOURS)})"
LOG_PRICE = f"if(price > 0 AND {is_finite('price')}, log1p(price), NULL)"

_IS_NON_PAYMENT = f"NOT {IS_PAYMENT}"
_VISIT_COUNT = f"greatest(count_if(event_type = 'LOGIN'), count_if({IS_LOGOUT}), 1)"
_VIEWS_PER_VISIT = f"log1p(count_if({IS_BROWSE}) / {_VISIT_COUNT})"
# Events per active 15-second window distinguish fast shoppers from slow ones.
_ACTIVITY_WINDOW = f"if({_IS_NON_PAYMENT}, {window_start('ts', 15)}, NULL)"
_ACTIVE_WINDOW_COUNT = f"count(nullif({_ACTIVITY_WINDOW}, _spell_before))"
_LOG_EVENT_RATE = (
    f"ln((count_if({_IS_NON_PAYMENT}) + 1) / ({_ACTIVE_WINDOW_COUNT} + 0.3d))"
)
_DAY_PARTS = ((0, 4), (4, 7), (7, 21), (21, 23))


def _smoothed_rate(condition: str, base_condition: str) -> str:
    """Return SQL for the ratio of ``condition`` events to ``base_condition`` events.

    The ratio shrinks towards 0 for users with few base events.
    """
    return f"count_if({condition}) / (count_if({base_condition}) + 1)"


def _mean_log_price(condition: str) -> str:
    scaled_log_price = f"if({condition}, bigint(1000 * {LOG_PRICE}), NULL)"
    return f"coalesce(try_divide(sum({scaled_log_price}), 1000 * count({scaled_log_price})), 0d)"


BROWSING_FEATURES = {
    "activity": f"log1p(count_if({_IS_NON_PAYMENT}))",
    "visits": f"ln({_VISIT_COUNT})",
    "additions": f"log1p(count_if({IS_ADD}))",
    "pace": _LOG_EVENT_RATE,
    "pace_squared": f"pow({_LOG_EVENT_RATE}, 2)",
    "views_per_visit": _VIEWS_PER_VISIT,
    "views_per_visit_squared": f"pow({_VIEWS_PER_VISIT}, 2)",
    "adds_per_visit": f"log1p(count_if({IS_ADD}) / {_VISIT_COUNT})",
    "adds_per_view": _smoothed_rate(IS_ADD, IS_BROWSE),
    "removals_per_add": _smoothed_rate(IS_REMOVE, IS_ADD),
    "pages_per_view": _smoothed_rate(IS_PRODUCT_VIEW, IS_BROWSE),
    "focus_per_view": _smoothed_rate(is_browse_in_category(FOCUS_CATEGORY), IS_BROWSE),
    "item_price": _mean_log_price(_IS_NON_PAYMENT),
    **{
        f"hours_{start}_to_{end}": _smoothed_rate(
            f"{_IS_NON_PAYMENT} AND {in_hour_range('hour(ts)', start, end)}",
            _IS_NON_PAYMENT,
        )
        for start, end in _DAY_PARTS
    },
}

PAYMENT_FEATURES = {
    "has_paid": f"double(count_if({IS_PAYMENT}) > 0)",
    "payments_per_visit": f"log1p(count_if({IS_PAYMENT}) / {_VISIT_COUNT})",
    "payments_per_add": _smoothed_rate(IS_PAYMENT, IS_ADD),
    "order_value": _mean_log_price(IS_PAYMENT),
    "order_value_squared": f"pow({_mean_log_price(IS_PAYMENT)}, 2)",
}


def aggregate_user_features(events: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row per user with the given aggregates, which may include any feature above.

    Events are shuffled before aggregation because a user's partial aggregates are much wider
    than an event row.
    """
    previous_window = RunningAggregate("max", _ACTIVITY_WINDOW, include_current=False)
    ordered_df = Timeline.of(events).running(events, _spell_before=previous_window)
    return ordered_df.groupBy("user_id").agg(*columns(**aggregates))


def with_feature_vector(
    df: DataFrame, expressions: Iterable[str], output_col: str = "features"
) -> DataFrame:
    """Assemble ``expressions`` into a single vector column."""
    elements = ", ".join(f"double({expression})" for expression in expressions)
    return df.withColumn(output_col, array_to_vector(expr(f"array({elements})")))
