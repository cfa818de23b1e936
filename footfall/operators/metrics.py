"""Traffic, conversion and ranking metrics per time window.

Metrics records are built in two stages. :func:`compute_window_counts` groups by window, breakdown
and entry, which spreads a skewed window across tasks and is also a valid streaming aggregation.
:func:`build_metric_records` then aggregates the counts of each completed window into one row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from footfall.functions.events import (
    CHECKOUT_COUNTS,
    IS_CHECKOUT_STEP,
    IS_PRODUCT_VIEW,
    IS_PURCHASE,
)
from footfall.functions.numbers import conversion_pct, per_second
from footfall.functions.sql import (
    columns,
    string_literal,
    string_literals,
    named_struct,
)
from footfall.functions.times import DAY, HOUR, MINUTE, seconds_between, window_start
from footfall.plans.ranking import get_top_n_per_group

WINDOW_SECONDS = 15
TOP_N = 5
GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# Maps each counter name to its (filter condition, grouping column).
COUNTER_SPECS = {
    "events_by_type": ("true", "event_type"),
    "views_by_product": (IS_PRODUCT_VIEW, "product"),
    "purchases_by_product": (IS_PURCHASE, "product"),
    "purchases_by_city": (IS_PURCHASE, "city"),
    "events_by_user": ("true", "user_id"),
}
BREAKDOWNS = (
    "events_by_type",
    "views_by_product",
    "purchases_by_product",
    "purchases_by_city",
)
RANKINGS = {"views_by_product": "viewed", "purchases_by_product": "purchased"}

_RANK_ORDER = "total_events DESC, entry"
# Referencing the count blocks predicate pushdown, so both branches reuse the aggregate's shuffle.
_IS_RANKED = f"((breakdown IN ({string_literals(RANKINGS)})) <=> (total_events > 0))"


def _explode_counter_entries(
    events: DataFrame, counters: Iterable[str], *passthrough_cols: str
) -> DataFrame:
    """Return one row per event and matching counter, with the grouping value as ``entry``."""
    specs = {name: COUNTER_SPECS[name] for name in counters}
    counter_args = ", ".join(
        f"{string_literal(name)}, if({condition}, {column}, NULL)"
        for name, (condition, column) in specs.items()
    )
    return (
        events.filter(" OR ".join(condition for condition, _ in specs.values()))
        .selectExpr(
            *passthrough_cols,
            f"stack({len(specs)}, {counter_args}) AS (breakdown, entry)",
        )
        .filter("entry IS NOT NULL")
    )


def compute_window_counts(
    events: DataFrame,
    seconds: int,
    counters: Iterable[str] = tuple(COUNTER_SPECS),
    time: str = "ts",
) -> DataFrame:
    """Count batch or streaming events per window, counter (``breakdown``) and ``entry``."""
    return (
        _explode_counter_entries(events, counters, time)
        .groupBy(window(time, f"{seconds} seconds"), "breakdown", "entry")
        .agg(*columns(total_events="count(*)"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )


def _aggregate_counts(
    counts: DataFrame, group_keys: Sequence[str], top_n: int, **extra_aggs: str
) -> DataFrame:
    """Return one row per group. To keep arrays small, count users and collect only top products."""
    unranked = counts.filter(f"NOT {_IS_RANKED}")
    top_entries = get_top_n_per_group(
        counts.filter(_IS_RANKED), [*group_keys, "breakdown"], _RANK_ORDER, top_n
    )

    def count_events(condition: str) -> str:
        predicate = f"breakdown = 'events_by_type' AND {condition}"
        return f"coalesce(sum(if({predicate}, total_events, 0)), 0)"

    def collect_entries(breakdown: str) -> str:
        item = named_struct(place="place", name="entry", n="total_events")
        items = f"sort_array(collect_list(if(breakdown = '{breakdown}', {item}, NULL)))"
        return (
            f"transform({items}, item -> {named_struct(name='item.name', n='item.n')})"
        )

    aggs = columns(
        total_events=count_events("true"),
        active_users="count_if(breakdown = 'events_by_user')",
        cart_adds=count_events("entry = 'ADD_CART'"),
        purchases=count_events("entry = 'PURCHASE'"),
        failed_payments=count_events("entry = 'PAYMENT_FAILED'"),
        events_by_type=collect_entries("events_by_type"),
        top_viewed=collect_entries("views_by_product"),
        top_purchased=collect_entries("purchases_by_product"),
        purchases_by_city=collect_entries("purchases_by_city"),
        **extra_aggs,
    )
    return (
        unranked.unionByName(top_entries, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*aggs)
        .selectExpr("*", f"{conversion_pct()} AS conversion_pct")
    )


def build_metric_records(counts: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Build one metrics record per window from that window's complete counts.

    The four lists are arrays of ``(name, n)``: types and cities sorted by name, products by rank.
    """
    rate = per_second("total_events", seconds_between("window_start", "window_end"))
    records = _aggregate_counts(counts, ["window_start", "window_end"], top_n)
    return records.selectExpr("*", f"{rate} AS events_per_second")


def window_metrics(
    events: DataFrame,
    seconds: int = WINDOW_SECONDS,
    top_n: int = TOP_N,
    time: str = "ts",
) -> DataFrame:
    """Build a record per non-empty window of batch events. See :func:`build_metric_records`."""
    return build_metric_records(
        compute_window_counts(events, seconds, time=time), top_n
    )


def run_summary(events: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Build a single metrics record over all events, with the first and last timestamps."""
    aggs = columns(total_events="count(*)", first_ts="min(ts)", last_ts="max(ts)")
    counts = (
        _explode_counter_entries(events, COUNTER_SPECS, "ts")
        .groupBy("breakdown", "entry")
        .agg(*aggs)
    )
    return _aggregate_counts(
        counts, [], top_n, first_ts="min(first_ts)", last_ts="max(last_ts)"
    )


def top_products(
    events: DataFrame,
    seconds: int = DAY,
    top_n: int = TOP_N,
    counters: Iterable[str] = tuple(RANKINGS),
) -> DataFrame:
    """Return the most viewed and most purchased products per window, breaking ties by name."""
    counts = compute_window_counts(events, seconds, counters)
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{label}'" for name, label in RANKINGS.items()
    )
    top_entries = get_top_n_per_group(
        counts, ["window_start", "breakdown"], _RANK_ORDER, top_n
    )
    return top_entries.selectExpr(
        "window_start",
        f"CASE breakdown {when_clauses} END AS ranking",
        "place",
        "entry AS product",
        "total_events",
    )


def compute_window_totals(
    events: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute event counts, event rate, active users and conversion per non-empty window.

    Unless ``active_users`` is selected, this is a single aggregation that shuffles only
    per-window partial results.
    """
    aggs = columns(
        total_events="count(*)",
        active_users="count(DISTINCT user_id)",
        **CHECKOUT_COUNTS,
    )
    return (
        events.groupBy(*columns(window_start=window_start("ts", seconds)))
        .agg(*aggs)
        .selectExpr(
            "*",
            f"{per_second('total_events', seconds)} AS events_per_second",
            f"{conversion_pct()} AS conversion_pct",
        )
    )


def traffic_by_grain(
    events: DataFrame, grains: Mapping[str, int] = GRAINS
) -> DataFrame:
    """Compute event count, event rate and exact active users at several time grains.

    ``grains`` maps names to window durations in seconds. Events are pre-aggregated per user at
    the finest grain, so every duration must be a multiple of the shortest.
    """
    finest_grain = min(grains.values())
    if any(seconds % finest_grain for seconds in grains.values()):
        raise ValueError("every grain must be a multiple of the shortest one")
    grain_args = ", ".join(
        f"{string_literal(name)}, {seconds}" for name, seconds in grains.items()
    )
    return (
        events.groupBy("user_id", *columns(start=window_start("ts", finest_grain)))
        .agg(*columns(n="count(*)"))
        .selectExpr("*", f"stack({len(grains)}, {grain_args}) AS (grain, seconds)")
        .groupBy(
            "grain", "seconds", *columns(window_start=window_start("start", "seconds"))
        )
        .agg(*columns(total_events="sum(n)", active_users="count(DISTINCT user_id)"))
        .selectExpr(
            "grain",
            "window_start",
            "total_events",
            f"{per_second('total_events', 'seconds')} AS events_per_second",
            "active_users",
        )
    )


def conversion_drilldown(events: DataFrame) -> DataFrame:
    """Build a cube of checkout counts, buyers and conversion by day, category and profile.

    ``rolled_up`` is the grouping ID bitmask of rolled-up dimensions (day = 4, category = 2,
    profile = 1), which distinguishes subtotals from null dimension values.
    """
    dimensions = ("event_date", "category", "agent_type")
    sums = {name: f"sum({name})" for name in CHECKOUT_COUNTS}
    return (
        events.filter(IS_CHECKOUT_STEP)
        .selectExpr(
            "*",
            "to_date(ts) AS event_date",
            f"if({IS_PURCHASE}, user_id, NULL) AS buyer",
        )
        .groupBy(*dimensions, "buyer")
        .agg(*columns(**CHECKOUT_COUNTS))
        .cube(*dimensions)
        .agg(
            *columns(
                rolled_up="int(grouping_id())", **sums, buyers="count(DISTINCT buyer)"
            )
        )
        .selectExpr(
            "rolled_up",
            *dimensions,
            *sums,
            "buyers",
            f"{conversion_pct()} conversion_pct",
        )
    )
