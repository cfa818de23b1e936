"""Feed health and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.events import IS_ADD, IS_BROWSE, IS_PAYMENT, IS_REMOVE
from footfall.functions.numbers import is_finite
from footfall.functions.sql import columns, string_literals
from footfall.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    window_start,
)
from footfall.model import EVENT_TYPES
from footfall.operators.metrics import WINDOW_SECONDS
from footfall.operators.wire import REJECT_REASONS
from footfall.plans.lineage import materialise
from footfall.plans.lookups import join_lookup
from footfall.plans.ranking import compute_exact_percentiles

LATE_SECONDS = 10 * MINUTE
PRICE_BAND = (0.95, 1.08)


def ingest_quality(parsed_messages: DataFrame) -> DataFrame:
    """Count messages by outcome, misrouted events and unknown types per topic and arrival date.

    ``parsed_messages`` is the parsed result of :func:`footfall.operators.wire.merge_messages`.
    """
    quality_aggs = columns(
        messages="count(*)",
        accepted="count_if(reject_reason IS NULL)",
        **{
            reason: f"count_if(reject_reason = '{reason}')" for reason in REJECT_REASONS
        },
        misrouted=f"count_if({IS_PAYMENT} <> in_payment_feed)",
        unknown_types=f"count_if(event_type NOT IN ({string_literals(EVENT_TYPES)}))",
    )
    return parsed_messages.groupBy(
        "topic", *columns(arrival_date="to_date(arrived_at)")
    ).agg(*quality_aggs)


def offset_audit(messages: DataFrame) -> DataFrame:
    """Report redeliveries, missing offsets and the offset to resume from per topic partition.

    Offsets are packed into a bitmap of 64-bit words, which avoids a sort and spreads a skewed
    partition over all tasks. A run of offsets starts at each set bit whose preceding bit is clear.
    An offset in a word's last bit emits a carry bit, so runs continue across word boundaries.
    """
    partition_keys = ("topic", "partition_no")
    word_index = "shiftright(offset_no, 6)"
    bit_index = "int(offset_no & 63)"
    stack_args = f"{word_index}, shiftleft(1L, {bit_index}), 0L, if({bit_index} = 63, {word_index} + 1, NULL), 0L, 1L"
    word_aggs = columns(
        present="bit_or(present)",
        continued="bit_or(continued)",
        deliveries="count_if(present <> 0)",
        first_offset="min(offset_no)",
        last_offset="max(offset_no)",
        last_arrival="max(arrived_at)",
    )
    partition_aggs = columns(
        deliveries="sum(deliveries)",
        offsets="sum(bit_count(present))",
        runs="sum(bit_count(present & ~(shiftleft(present, 1) | continued)))",
        first_offset="min(first_offset)",
        next_offset="max(last_offset) + 1",
        last_arrival="max(last_arrival)",
    )
    return (
        messages.selectExpr(
            "*", f"stack(2, {stack_args}) AS (word, present, continued)"
        )
        .filter("word IS NOT NULL")
        .groupBy(*partition_keys, "word")
        .agg(*word_aggs)
        .groupBy(*partition_keys)
        .agg(*partition_aggs)
        .selectExpr(
            *partition_keys,
            "deliveries",
            "deliveries - offsets AS redeliveries",
            "first_offset",
            "next_offset",
            "next_offset - first_offset - offsets AS missing_offsets",
            "runs - 1 AS gaps",
            "last_arrival",
        )
    )


def compute_arrival_lag(
    events: DataFrame, late_seconds: int = LATE_SECONDS
) -> DataFrame:
    """Compute the exact median, 99th percentile and maximum arrival lag per event type.

    Lag is negative when the producer's clock runs ahead.
    """
    lag_histogram = events.groupBy(
        "event_type", *columns(value=micros_between("ts", "arrived_at"))
    )
    lag_histogram = materialise(lag_histogram.agg(*columns(copies="count(*)")), "lags")
    lag_aggs = columns(
        total_events="sum(copies)",
        early_events="sum(if(value < 0, copies, 0))",
        late_events=f"sum(if(value > {late_seconds * MICROS_PER_SECOND}, copies, 0))",
        longest="max(value)",
    )
    return (
        lag_histogram.groupBy("event_type")
        .agg(*lag_aggs)
        .join(
            compute_exact_percentiles(lag_histogram, "event_type", (50, 99)),
            "event_type",
        )
        .selectExpr(
            "* EXCEPT (p50, p99, longest)",
            f"p50 / {MICROS_PER_SECOND}d AS lag_p50",
            f"p99 / {MICROS_PER_SECOND}d AS lag_p99",
            f"longest / {MICROS_PER_SECOND}d AS lag_max",
        )
    )


def shared_user_ids(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Find user ids shared by multiple agents and count the windows where those agents overlap."""
    agent_events = events.filter("agent_id IS NOT NULL")
    user_aggs = columns(
        agents="count(DISTINCT agent_id)",
        agent_types="count(DISTINCT agent_type)",
        total_events="sum(n)",
    )
    shared_ids = (
        agent_events.groupBy("user_id", "agent_id", "agent_type")
        .agg(*columns(n="count(*)"))
        .groupBy("user_id")
        .agg(*user_aggs)
        .filter("agents > 1")
    )
    overlap_counts = (
        agent_events.groupBy(
            "user_id", *columns(window_start=window_start("ts", window_seconds))
        )
        .agg(*columns(clash="min(agent_id) <> max(agent_id)"))
        .filter("clash")
        .groupBy("user_id")
        .agg(*columns(clashing_windows="count(*)"))
    )
    return shared_ids.join(overlap_counts, "user_id", "left").fillna(
        0, ["clashing_windows"]
    )


def catalog_audit(
    events: DataFrame, catalog: DataFrame, price_band: tuple[float, float] = PRICE_BAND
) -> DataFrame:
    """Reconcile products, categories and item prices in events, valid or not, with the catalog.

    A product is ``listed``, ``unlisted`` (events only) or ``unseen`` (catalog only). Payments
    are excluded because their price is the order total.
    """
    is_item = f"product IS NOT NULL AND ({IS_BROWSE} OR {IS_ADD} OR {IS_REMOVE})"
    item_events = events.filter(is_item).selectExpr(
        "seq", "product", "category", "price", "1L AS n"
    )
    # Zero-count placeholder rows ensure that every catalog product appears in the result.
    placeholders = catalog.selectExpr("product", "0L AS n")
    catalog_lookup = catalog.selectExpr(
        "product", "category listed_category", "base_price", "true listed"
    )
    min_ratio, max_ratio = price_band
    is_price_in_band = f"{is_finite('price')} AND price BETWEEN base_price * {min_ratio}d AND base_price * {max_ratio}d"
    product_aggs = columns(
        status="if(sum(n) = 0, 'unseen', if(max(listed), 'listed', 'unlisted'))",
        total_events="sum(n)",
        wrong_category="sum(if(category = listed_category, 0, n)) FILTER (WHERE listed)",
        off_price=f"sum(if({is_price_in_band}, 0, n)) FILTER (WHERE listed)",
    )
    product_rows = item_events.unionByName(placeholders, allowMissingColumns=True)
    return (
        join_lookup(product_rows, catalog_lookup, ["product"], "left")
        .groupBy("product")
        .agg(*product_aggs)
    )
