"""Render metrics records, detections and events as JSON or console text.

Key names and wording match what the dashboard and its operators expect. Functions that render
a complete message add it as ``payload``, the column that sinks publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.numbers import format_ratio, format_shortest_double
from footfall.functions.sql import string_literal, named_struct
from footfall.functions.times import format_iso_timestamp, seconds_between
from footfall.model import AUDIENCE_TOPIC, METRICS_TOPIC
from footfall.operators.wire import KEEP_NULLS

METRIC_LISTS = ("events_by_type", "top_viewed", "top_purchased", "purchases_by_city")
METRICS_TABLE_SCHEMA = (
    "window_start timestamp, window_end timestamp, total_events bigint, "
    "events_per_second double, active_users bigint, conversion_pct double, "
    "events_by_type string, top_viewed string, top_purchased string, purchases_by_city string"
)

# Fixed console templates for metrics reports, detections and events.
_REPORT_TEMPLATE = """
================ METRICAS (ultimos %ds) ================
Eventos totales: %d  (%s eventos/seg)
Usuarios activos (distintos): %d
Eventos por tipo: {%s}
Conversion (PURCHASE / ADD_CART): %s%%
Top productos vistos: [%s]
Top productos comprados: [%s]
Compras por ciudad: {%s}
==========================================================
"""
_DETECTION_LINE_TEMPLATE = "[AUDIENCIA DETECTADA] Usuario %s (%s) -> %s"
_EVENT_LINE_TEMPLATE = (
    "Evento{event='%s', product='%s', category='%s', city='%s', price=%s, "
    "user_id='%s', agent_type='%s', timestamp='%s'}"
)
_USER_WIDTH = 10
_PROFILE_WIDTH = 20


def format_list(entries: str) -> str:
    """Return a SQL expression that formats an array of ``(name, n)`` as ``a=2, b=1``."""
    return f"array_join(transform({entries}, item -> concat(item.name, '=', item.n)), ', ')"


def _filled(template: str, *values: str) -> str:
    return f"format_string({string_literal(template)}, {', '.join(values)})"


def _pad_right(expr: str, width: int) -> str:
    """Right-pad ``expr`` with spaces to ``width`` without truncating. Nulls render as ``null``."""
    coalesced = f"coalesce({expr}, 'null')"
    return f"rpad({coalesced}, greatest(length({coalesced}), {width}))"


def render_metrics_table(records: DataFrame) -> DataFrame:
    """Flatten metrics records, formatting the four array columns as strings."""
    return records.selectExpr(
        "window_start",
        "window_end",
        "total_events",
        "events_per_second",
        "active_users",
        "conversion_pct",
        *(f"{format_list(name)} AS {name}" for name in METRIC_LISTS),
    )


def render_metrics_json(records: DataFrame, stamp: str = "window_end") -> DataFrame:
    """Add a JSON payload to each metrics record. Top-N lists become objects in rank order.

    ``stamp`` is the SQL expression for the message timestamp. The default, the window end, makes
    replays deterministic; use ``current_timestamp()`` for the publish time.
    """
    message = named_struct(
        timestamp=format_iso_timestamp(stamp),
        eventosTotales="total_events",
        eventosPorSegundo="events_per_second",
        usuariosActivos="active_users",
        eventosPorTipo="map_from_entries(events_by_type)",
        conversion="conversion_pct",
        topProductosVistos="map_from_entries(top_viewed)",
        topProductosComprados="map_from_entries(top_purchased)",
        comprasPorCiudad="map_from_entries(purchases_by_city)",
    )
    return records.selectExpr("*", f"to_json({message}) AS payload")


def render_metrics_report(records: DataFrame) -> DataFrame:
    """Add a multi-line console report to each metrics record."""
    seconds = f"bigint({seconds_between('window_start', 'window_end')})"
    report = _filled(
        _REPORT_TEMPLATE,
        seconds,
        "total_events",
        format_ratio("total_events", seconds, 2),
        "active_users",
        format_list("events_by_type"),
        format_ratio("100 * purchases", "cart_adds", 1),
        format_list("top_viewed"),
        format_list("top_purchased"),
        format_list("purchases_by_city"),
    )
    return records.selectExpr("*", f"{report} AS payload")


def render_audiences_json(
    detections: DataFrame, stamp: str = format_iso_timestamp("ts")
) -> DataFrame:
    """Add a JSON payload to each detection. ``stamp`` is the formatted timestamp expression."""
    message = named_struct(
        user_id="user_id",
        agent_type="agent_type",
        audiencias="audiences",
        timestamp=stamp,
    )
    return detections.selectExpr("*", f"to_json({message}, {KEEP_NULLS}) AS payload")


def audience_lines(detections: DataFrame) -> DataFrame:
    """Add a console line to each detection."""
    user = _pad_right("user_id", _USER_WIDTH)
    profile = _pad_right("agent_type", _PROFILE_WIDTH)
    line = _filled(_DETECTION_LINE_TEMPLATE, user, profile, "audiences")
    return detections.selectExpr("*", f"{line} AS payload")


def event_lines(events: DataFrame) -> DataFrame:
    """Add a debug line to each event. Nulls render as ``null``."""
    line = _filled(
        _EVENT_LINE_TEMPLATE,
        "event_type",
        "product",
        "category",
        "city",
        format_shortest_double("price"),
        "user_id",
        "agent_type",
        format_iso_timestamp("ts"),
    )
    return events.selectExpr("*", f"{line} AS payload")


def with_envelopes(
    messages: DataFrame, metrics_topic: str = METRICS_TOPIC
) -> DataFrame:
    """Add the message type (``kind``) and a JSON ``envelope`` tagged with that type.

    The payload is embedded verbatim to preserve key order, which encodes the product rankings.
    """
    kind = f"if(topic = {string_literal(metrics_topic)}, 'metrica', 'audiencia')"
    envelope = f"""concat('{{"tipo":"', {kind}, '","data":', payload, '}}')"""
    return messages.selectExpr("*", f"{kind} AS kind", f"{envelope} AS envelope")


def build_result_feed(metrics: DataFrame, audiences: DataFrame) -> DataFrame:
    """Union metrics and audience messages into one feed of ``topic`` and ``payload``."""
    return metrics.selectExpr(f"'{METRICS_TOPIC}' AS topic", "payload").unionByName(
        audiences.selectExpr(f"'{AUDIENCE_TOPIC}' AS topic", "payload")
    )
