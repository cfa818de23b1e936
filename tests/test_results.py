"""Tests for parsing published result records. Malformed messages are synthetic test data."""

import json

from footfall.model import AUDIENCE_TOPIC, METRICS_TOPIC
from footfall.operators import alerts, render, results
from tests.builders import at, messages
from tests.compare import assert_rows_equal

VALID_JSON = ["1", "null", '"text"', " [1, {}] ", '{"a": 1, "a": {"b": [null]}}']
INVALID_JSON = [
    None,
    "",
    " ",
    "1 2",
    "1,2",
    "1] [2",
    "{} x",
    "{}]",
    "[1,]",
    "{'a': 1}",
    "NaN",
    "01",
]


def test_validate_json_requires_single_complete_value(spark):
    validated_df = results.validate_json(messages(spark, VALID_JSON + INVALID_JSON))
    valid_df = validated_df.filter("reject_reason IS NULL")
    assert_rows_equal(valid_df.select("payload"), [(text,) for text in VALID_JSON])
    for row in render.with_envelopes(valid_df).collect():
        assert json.loads(row.envelope) == {
            "tipo": "audiencia",
            "data": json.loads(row.payload),
        }


def test_decode_metrics_nulls_invalid_fields_independently(spark):
    payloads = [
        '{"eventosTotales": 1.5, "eventosPorSegundo": "2", "eventosPorTipo": [1], "conversion": 3}',
        '{"eventosTotales": 1e30, "eventosPorTipo": {"ADD_CART": 4, "PURCHASE": "x"}}',
        '{"eventosTotales": 9007199254740993, "Conversion": 1, "eventosPorSegundo": {"a": true}}',
    ]
    decoded_df = results.decode_metrics(messages(spark, payloads, METRICS_TOPIC))
    assert_rows_equal(
        decoded_df.select(
            "total_events", "events_per_second", "conversion_pct", "cart_adds"
        ),
        [
            (None, None, 3.0, 0),
            (None, None, None, 4),
            (9007199254740993, None, None, 0),
        ],
    )


def test_panels_use_only_latest_valid_record(spark):
    payloads = [
        '{"usuariosActivos": 5, "comprasPorCiudad": {"Northtown": 1}}',
        '{"eventosTotales": 3, "topProductosVistos": {"z": 2, "a": "x"}, "eventosPorTipo": "{}"}',
        '{"eventosTotales": ',
    ]
    assert_rows_equal(
        results.get_latest_metrics(messages(spark, payloads, METRICS_TOPIC)),
        [
            ("kpi", 1, "eventosTotales", 3.0),
            ("kpi", 2, "eventosPorSegundo", None),
            ("kpi", 3, "usuariosActivos", None),
            ("kpi", 4, "conversion", 0.0),
            ("topProductosVistos", 1, "z", 2.0),
            ("topProductosVistos", 2, "a", None),
        ],
    )


def test_alert_messages(spark):
    payloads = [
        '{"conversion": 6.3, "eventosPorTipo": {"ADD_CART": 16}}',
        '{"conversion": "50", "eventosPorTipo": {"ADD_CART": 1, "PAYMENT_FAILED": 2.0}}',
        '{"conversion": 12.0}',
    ]
    metrics_df = results.extract_alert_metrics(messages(spark, payloads, METRICS_TOPIC))
    assert_rows_equal(
        alerts.with_messages(alerts.evaluate_alerts(metrics_df)).select(
            "offset_no", "message"
        ),
        [
            (0, "Conversión baja: 6.3% de los carritos terminan en compra."),
            (1, "Conversión baja: 0% de los carritos terminan en compra."),
            (1, "Alta tasa de pagos rechazados: 2 fallidos vs 0 exitosos."),
        ],
    )


def test_memberships_require_string_fields_and_valid_timestamp(spark):
    valid_record = {
        "user_id": "7",
        "audiencias": "A / B |  | C|D",
        "timestamp": "2025-03-03T00:01",
    }
    overrides = [{}, {"user_id": 7}, {"audiencias": ["A"]}, {"timestamp": "2025-03-03"}]
    payloads = [
        *(json.dumps(valid_record | override) for override in overrides),
        None,
        "[]",
    ]
    validated_df = results.validate_memberships(
        messages(spark, payloads, AUDIENCE_TOPIC)
    )
    reasons = [
        None,
        "missing_field",
        "missing_field",
        "bad_timestamp",
        "malformed",
        "malformed",
    ]
    assert_rows_equal(
        validated_df.select("offset_no", "reject_reason"), enumerate(reasons)
    )
    valid_df = validated_df.filter("reject_reason IS NULL").select(
        "user_id", "labels", "ts"
    )
    assert_rows_equal(valid_df, [("7", ["A / B", "C|D"], at(60))])
