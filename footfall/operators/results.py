"""Parse and validate the metrics records and detections published to the result topics."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from footfall.functions import strict_json
from footfall.functions.sql import (
    evaluate_once,
    string_literal,
    named_struct,
    expand_struct_once,
)
from footfall.functions.strict_json import as_bigint, as_double, as_string
from footfall.functions.times import parse_local_time
from footfall.model import AUDIENCE_TOPIC, METRICS_TOPIC, POSITION_COLUMNS
from footfall.operators.audiences import LABEL_SEPARATOR

RECENT_DETECTIONS = 30

# JSON keys of a metrics message: scalar KPIs, then maps of counts by name.
_KPI_KEYS = ("eventosTotales", "eventosPorSegundo", "usuariosActivos", "conversion")
_LIST_JSON_KEYS = {
    "events_by_type": "eventosPorTipo",
    "top_viewed": "topProductosVistos",
    "top_purchased": "topProductosComprados",
    "purchases_by_city": "comprasPorCiudad",
}
_CHECKOUT_TYPES = {
    "cart_adds": "ADD_CART",
    "purchases": "PURCHASE",
    "failed_payments": "PAYMENT_FAILED",
}

# Variants preserve the JSON type, so numeric strings can be distinguished from numbers.
_METRICS_SCHEMA = ", ".join(
    [
        "timestamp string",
        *(f"{key} variant" for key in _KPI_KEYS),
        *(f"{key} map<string, variant>" for key in _LIST_JSON_KEYS.values()),
    ]
)
_DETECTION_SCHEMA = (
    "user_id string, agent_type string, audiencias string, timestamp string"
)
_MEMBERSHIP_SCHEMA = "user_id variant, audiencias variant, timestamp string"


def validate_json_objects(messages: DataFrame) -> DataFrame:
    """Set ``reject_reason`` on messages whose payload is not a single JSON object."""
    is_valid = strict_json.is_object("payload")
    return evaluate_once(messages, reject_reason=f"if({is_valid}, NULL, 'malformed')")


def validate_json(messages: DataFrame) -> DataFrame:
    """Set ``reject_reason`` on messages whose payload is not a single JSON value of any type."""
    is_valid = strict_json.is_json("payload")
    return evaluate_once(messages, reject_reason=f"if({is_valid}, NULL, 'malformed')")


def _filter_json_objects(messages: DataFrame, topic: str) -> DataFrame:
    return messages.filter(
        f"topic = {string_literal(topic)} AND {strict_json.is_object('payload')}"
    )


def _with_parsed_payload(messages: DataFrame, schema: str) -> DataFrame:
    """Parse the payload and add its fields as ``body_<key>`` columns."""
    return expand_struct_once(
        messages, strict_json.decode("payload", schema), prefix="body_"
    )


def _checkout_count_exprs(cast_fn: Callable[[str], str]) -> list[str]:
    """Build expressions for the checkout counts, defaulting to 0 if missing or non-numeric."""
    entries = {
        name: f"body_eventosPorTipo['{event_type}']"
        for name, event_type in _CHECKOUT_TYPES.items()
    }
    return [
        f"coalesce({cast_fn(entry)}, 0) AS {name}" for name, entry in entries.items()
    ]


def _get_latest_messages(messages: DataFrame, limit: int) -> DataFrame:
    return messages.orderBy(
        *map(desc, ("arrived_at", "partition_no", "offset_no"))
    ).limit(limit)


def decode_metrics(messages: DataFrame, topic: str = METRICS_TOPIC) -> DataFrame:
    """Parse well-formed metrics messages into typed rows, preserving the published list order."""
    item = named_struct(name="item.key", n=as_bigint("item.value"))
    return _with_parsed_payload(
        _filter_json_objects(messages, topic), _METRICS_SCHEMA
    ).selectExpr(
        *POSITION_COLUMNS,
        "body_timestamp AS stamp",
        f"{as_bigint('body_eventosTotales')} AS total_events",
        f"{as_double('body_eventosPorSegundo')} AS events_per_second",
        f"{as_bigint('body_usuariosActivos')} AS active_users",
        f"{as_double('body_conversion')} AS conversion_pct",
        *_checkout_count_exprs(as_bigint),
        *(
            f"transform(map_entries(body_{key}), item -> {item}) AS {name}"
            for name, key in _LIST_JSON_KEYS.items()
        ),
    )


def decode_detections(messages: DataFrame, topic: str = AUDIENCE_TOPIC) -> DataFrame:
    """Parse well-formed detection messages into typed rows."""
    return _select_detection_columns(_filter_json_objects(messages, topic))


def _select_detection_columns(valid_messages: DataFrame) -> DataFrame:
    return _with_parsed_payload(valid_messages, _DETECTION_SCHEMA).selectExpr(
        *POSITION_COLUMNS,
        "arrived_at",
        "body_timestamp AS stamp",
        "body_user_id AS user_id",
        "body_agent_type AS agent_type",
        "body_audiencias AS audiences",
    )


def extract_alert_metrics(messages: DataFrame, topic: str = METRICS_TOPIC) -> DataFrame:
    """Extract the metrics used by alert rules. Missing or non-numeric values default to 0."""
    schema = "conversion variant, eventosPorTipo map<string, variant>"
    return _with_parsed_payload(
        _filter_json_objects(messages, topic), schema
    ).selectExpr(
        *POSITION_COLUMNS,
        "arrived_at",
        f"coalesce({as_double('body_conversion')}, 0) AS conversion_pct",
        *_checkout_count_exprs(as_double),
    )


def get_latest_metrics(messages: DataFrame, topic: str = METRICS_TOPIC) -> DataFrame:
    """Return the latest metrics record as dashboard panel rows: KPIs, charts and lists."""
    kpi_exprs = {key: as_double(f"body_{key}") for key in _KPI_KEYS}
    kpi_exprs["conversion"] = f"coalesce({kpi_exprs['conversion']}, 0d)"
    kpi_structs = ", ".join(
        named_struct(entry=string_literal(key), amount=expr)
        for key, expr in kpi_exprs.items()
    )
    entry_struct = named_struct(entry="item.key", amount=as_double("item.value"))
    panels = [f"'kpi', array({kpi_structs})"] + [
        f"'{key}', transform(map_entries(body_{key}), item -> {entry_struct})"
        for key in _LIST_JSON_KEYS.values()
    ]
    return (
        _with_parsed_payload(
            _get_latest_messages(_filter_json_objects(messages, topic), 1),
            _METRICS_SCHEMA,
        )
        .selectExpr(f"explode(map({', '.join(panels)})) AS (panel, items)")
        .selectExpr("panel", "posexplode(items) AS (index, item)")
        .selectExpr("panel", "index + 1 AS place", "item.entry", "item.amount")
    )


def recent_audiences(
    messages: DataFrame, limit: int = RECENT_DETECTIONS, topic: str = AUDIENCE_TOPIC
) -> DataFrame:
    """Return the latest detections, ranked newest first. Users are not deduplicated."""
    rank_expr = "row_number() OVER (ORDER BY arrived_at DESC, partition_no DESC, offset_no DESC)"
    return _select_detection_columns(
        _get_latest_messages(_filter_json_objects(messages, topic), limit)
    ).selectExpr(
        f"{rank_expr} AS place", "arrived_at", "user_id", "agent_type", "audiences"
    )


def validate_memberships(messages: DataFrame, topic: str = AUDIENCE_TOPIC) -> DataFrame:
    """Parse ``user_id``, ``labels`` and ``ts``, setting ``reject_reason`` on invalid messages."""
    separator = string_literal(re.escape(LABEL_SEPARATOR))
    decoded = evaluate_once(
        _with_parsed_payload(
            messages.filter(f"topic = {string_literal(topic)}"), _MEMBERSHIP_SCHEMA
        ),
        user_id=as_string("body_user_id"),
        labels=f"array_remove(split({as_string('body_audiencias')}, {separator}), '')",
        ts=parse_local_time("body_timestamp"),
    )
    return evaluate_once(
        decoded.select(*messages.columns, "user_id", "labels", "ts"),
        reject_reason=f"""CASE
            WHEN NOT {strict_json.is_object("payload")} THEN 'malformed'
            WHEN user_id IS NULL OR labels IS NULL THEN 'missing_field'
            WHEN ts IS NULL THEN 'bad_timestamp' END""",
    )
