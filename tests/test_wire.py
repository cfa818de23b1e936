"""Tests for event message decoding and encoding. Malformed messages are synthetic test data."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from footfall.functions.numbers import format_plain_double, format_shortest_double
from footfall.model import EVENT_FIELDS, EVENT_FIELDS_SCHEMA
from footfall.operators import wire
from tests.builders import at, events, make_dataframe, messages
from tests.compare import assert_rows_equal, collect_rows


def login(extra_fields="", timestamp="2025-03-03T00:00:07"):
    return f'{{"event": "LOGIN", "user_id": "ann", "timestamp": "{timestamp}"{extra_fields}}}'


PAYLOADS_BY_REJECT_REASON = {
    None: [
        login(),
        f" \n{login()}\t",
        login(', "product": null, "price": null'),
        login(', "product": "{[\\"\\\\\\/\\u00e9]}"'),
        login(', "\\u0063ity": "Northtown"'),
        login(', "product": "' + "\\n long " * 20_000 + '"'),
        login().replace("LOGIN", "SOMETHING_NEW"),
        login().replace("ann", ""),
        login(timestamp="2024-02-29T23:59"),
    ],
    "malformed": [
        None,
        "",
        "null",
        f"[{login()}]",
        login()[:-1],
        login() + " x",
        login() + login(),
        login(","),
        login().replace('"', "'"),
        login(', "product": "raw\ttab"'),
        login(', "product": "\\x41"'),
        login(', "city": {"name": "Northtown"}'),
        login(', "coupon": []'),
        login(', "price": NaN'),
        login(', "price": 012'),
        login(', "price": true'),
        login(', "price": "NaN"'),
        login(', "price": "12d"'),
        login(', "price": ""'),
        login(', "price": "n/a", "coupon": 1'),
    ],
    "unknown_field": [login(', "coupon": null'), login(', "City": "x"'), '{"": 1}'],
    "missing_field": [
        "{}",
        login().replace('"ann"', "null"),
        login(timestamp="soon").replace("LOGIN", "PURCHASE"),
    ],
    "bad_timestamp": [
        '{"event": "LOGIN", "user_id": "ann"}',
        login(timestamp="2025-03-03"),
        login(timestamp="2025-03-03 00:00:07"),
        login(timestamp="2025-03-03T00:00:07Z"),
        login(timestamp="2025-03-03T00:00:07\\n"),
        login(timestamp="2025-03-03T00:00:07.1234567890"),
        login(timestamp="2025-02-29T00:00:07"),
        login(timestamp="2025-03-03T24:00:00"),
        login(timestamp="2025-3-3T00:00:07"),
    ],
}


@pytest.mark.parametrize("reason", PAYLOADS_BY_REJECT_REASON)
def test_reject_reasons(spark, reason):
    parsed_rows = wire.parse_events(
        messages(spark, PAYLOADS_BY_REJECT_REASON[reason])
    ).collect()
    assert [row.payload for row in parsed_rows if row.reject_reason != reason] == []
    assert len(parsed_rows) == len(PAYLOADS_BY_REJECT_REASON[reason])
    if reason:
        assert all(row[field] is None for row in parsed_rows for field in EVENT_FIELDS)


def test_values_are_cast_but_not_normalised(spark):
    payloads = [
        login(', "price": 12, "product": " a\\tb "', "2025-03-03T00:01"),
        login(', "price": "12.5", "product": 7', "2025-03-03T00:00:01.999999999"),
        login(', "price": -1e2, "product": false'),
    ]
    assert_rows_equal(
        wire.parse_events(messages(spark, payloads)).select(
            "price", "product", "ts", "stamp"
        ),
        [
            (12.0, " a\tb ", at(60), "2025-03-03T00:01"),
            (12.5, "7", at(1.999999), "2025-03-03T00:00:01.999999999"),
            (-100.0, "false", at(7), "2025-03-03T00:00:07"),
        ],
    )


def test_strict_mode_raises_on_rejected_message_even_when_only_counting(spark):
    assert wire.parse_events(messages(spark, [login()]), strict=True).count() == 1
    parsed_df = wire.parse_events(messages(spark, [login(), "{}"]), strict=True)
    with pytest.raises(
        SparkRuntimeException, match="user-events/0/1 is rejected: missing_field"
    ):
        wire.get_accepted_events(parsed_df).count()


texts = st.text(st.characters(codec="utf-8"))
prices = st.none() | st.floats(allow_nan=False, allow_infinity=False)
timestamps = st.integers(-(10**9), 10**9).map(at)
optional_texts = st.none() | texts


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            texts,
            optional_texts,
            optional_texts,
            texts,
            prices,
            timestamps,
            texts,
            *[optional_texts] * 3,
        ),
        min_size=25,
    )
)
def test_encode_parse_round_trip(spark, rows):
    encoded_df = wire.encode_events(
        make_dataframe(spark, rows, EVENT_FIELDS_SCHEMA)
    ).select("payload")
    assert collect_rows(wire.parse_events(encoded_df).select(*EVENT_FIELDS)) == rows


def test_topic_routing_and_optional_price(spark):
    encoded_rows = (
        wire.encode_events(events(spark, ann="P9 Fnan Vinf I")).orderBy("seq").collect()
    )
    assert [row.topic for row in encoded_rows] == ["purchase-events"] * 2 + [
        "user-events"
    ] * 2
    non_price_keys = [key for key in wire.WIRE_KEYS if key != "price"]
    assert [list(json.loads(row.payload)) for row in encoded_rows] == [
        [*wire.WIRE_KEYS],
        *[non_price_keys] * 3,
    ]


def test_double_formatting(spark):
    expected = [
        (0.0, "0.0", "0"),
        (12.0, "12.0", "12"),
        (-640.25, "-640.25", "-640.25"),
        (0.1 + 0.2, "0.30000000000000004", "0.30000000000000004"),
        (0.001, "0.001", "0.001"),
        (5e-4, "5.0E-4", "0.0005"),
        (1e7, "1.0E7", "10000000"),
        (-12345678.9, "-1.23456789E7", "-12345678.9"),
        (float("nan"), "NaN", "NaN"),
    ]
    df = make_dataframe(spark, [(value,) for value, *_ in expected], "x double")
    assert_rows_equal(
        df.selectExpr("x", format_shortest_double("x"), format_plain_double("x")),
        expected,
    )
    assert spark.sql(f"SELECT {format_shortest_double('2e23d')}").first()[0] == "2.0E23"


def test_price_overflow_parses_as_infinity(spark):
    prices = ["1e999", "-1e999", '"1e999"', json.dumps('"Infinity"')]
    parsed_df = wire.parse_events(
        messages(spark, [login(f', "price": {price}') for price in prices])
    )
    infinity = float("inf")
    expected = [
        (infinity, None),
        (-infinity, None),
        (infinity, None),
        (None, "malformed"),
    ]
    assert (
        parsed_df.orderBy("offset_no").select("price", "reject_reason").collect()
        == expected
    )
