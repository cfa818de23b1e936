"""JSON event serialization: decoding with validation, and encoding with topic routing.

All transformations are row-wise and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions import strict_json
from footfall.functions.events import IS_PAYMENT
from footfall.functions.numbers import is_finite
from footfall.functions.sql import (
    evaluate_once,
    string_literal,
    string_literals,
    named_struct,
    expand_struct_once,
)
from footfall.functions.times import format_iso_timestamp, parse_local_time
from footfall.model import EVENT_FIELDS, PAYMENT_TOPIC, POSITION_COLUMNS, USER_TOPIC

# JSON keys of an event message, in the same order as the event columns they map to.
WIRE_KEYS = (
    "event",
    "product",
    "category",
    "city",
    "price",
    "timestamp",
    "user_id",
    "company",
    "agent_id",
    "agent_type",
)
REJECT_REASONS = ("malformed", "unknown_field", "missing_field", "bad_timestamp")

# Read all values as strings, since a price may be quoted and a name may be an unquoted number.
_WIRE_SCHEMA = ", ".join(f"{key} string" for key in WIRE_KEYS)
_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
# An unquoted number that overflows a double is decoded as "Infinity", including the quotes.
_UNQUOTED_PRICE_PATTERN = r'"price"\s*+:\s*+-?+\d'
KEEP_NULLS = "map('ignoreNullFields', 'false')"


def merge_messages(user_messages: DataFrame, payment_messages: DataFrame) -> DataFrame:
    """Union the two input feeds, adding ``in_payment_feed`` to identify each row's source."""
    return user_messages.selectExpr("*", "false AS in_payment_feed").unionByName(
        payment_messages.selectExpr("*", "true AS in_payment_feed")
    )


def parse_events(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Add the decoded event columns and a ``reject_reason`` to every message.

    The reason is the first that applies, or null if the message is accepted:

    - ``malformed``: not a single flat JSON object, or a non-numeric price;
    - ``unknown_field``: a key that is not in the event schema;
    - ``missing_field``: no event type or user, or a purchase without a city;
    - ``bad_timestamp``: no valid local date and time.

    Decoded columns are null for rejected messages. ``stamp`` is the raw timestamp string.
    With ``strict``, the first rejected message fails the job.
    """
    unknown_keys = (
        f"array_except(json_object_keys(payload), array({string_literals(WIRE_KEYS)}))"
    )
    typed = evaluate_once(
        expand_struct_once(
            messages, strict_json.decode("payload", _WIRE_SCHEMA), prefix="sent_"
        ),
        _shape=f"""CASE
            WHEN {strict_json.is_flat_object("payload", WIRE_KEYS)} THEN NULL
            WHEN NOT {strict_json.is_flat_object("payload")} THEN 'malformed'
            WHEN size({unknown_keys}) > 0 THEN 'unknown_field' END""",
        _price=f"""CASE
            WHEN sent_price RLIKE {string_literal(_DECIMAL_PATTERN)} THEN double(sent_price)
            WHEN endswith(sent_price, 'Infinity"') AND payload RLIKE {string_literal(_UNQUOTED_PRICE_PATTERN)}
            THEN try_cast(btrim(sent_price, '"') AS double) END""",
        _ts=parse_local_time("sent_timestamp"),
    )
    validated = evaluate_once(
        typed,
        reject_reason="""CASE
            WHEN sent_price IS NOT NULL AND _price IS NULL THEN 'malformed'
            WHEN _shape IS NOT NULL THEN _shape
            WHEN sent_event IS NULL OR sent_user_id IS NULL THEN 'missing_field'
            WHEN sent_event = 'PURCHASE' AND sent_city IS NULL THEN 'missing_field'
            WHEN _ts IS NULL THEN 'bad_timestamp' END""",
    )
    if strict:
        position_cols = ", ".join(POSITION_COLUMNS)
        error_message = f"format_string('message %s/%d/%d is rejected: %s', {position_cols}, reject_reason)"
        validated = validated.filter(
            f"assert_true(reject_reason IS NULL, {error_message}) IS NULL"
        )

    field_exprs = {
        field: f"sent_{key}" for field, key in zip(EVENT_FIELDS, WIRE_KEYS, strict=True)
    }
    field_exprs |= {"price": "_price", "ts": "_ts", "stamp": "sent_timestamp"}
    return validated.selectExpr(
        *messages.columns,
        "reject_reason",
        *(
            f"if(reject_reason IS NULL, {expr}, NULL) AS {name}"
            for name, expr in field_exprs.items()
        ),
    )


def clear_accepted_payloads(parsed: DataFrame) -> DataFrame:
    """Set ``payload`` to null for accepted messages, since the decoded columns replace it."""
    payload_expr = "if(reject_reason IS NULL, NULL, payload) AS payload"
    return parsed.selectExpr("* EXCEPT (payload)", payload_expr)


def get_accepted_events(parsed: DataFrame) -> DataFrame:
    """Return the parsed events that passed validation."""
    return parsed.filter("reject_reason IS NULL").drop("reject_reason", "payload")


def rejected(messages: DataFrame) -> DataFrame:
    """Return the raw messages that have a ``reject_reason``, for a quarantine table."""
    rejected_messages = messages.filter("reject_reason IS NOT NULL")
    return rejected_messages.select(
        *POSITION_COLUMNS, "arrived_at", "payload", "reject_reason"
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Add each event's JSON ``payload`` and destination ``topic``.

    Null fields are serialized, except that a null or non-finite price is omitted.
    """
    field_exprs = dict(zip(WIRE_KEYS, EVENT_FIELDS, strict=True)) | {
        "timestamp": format_iso_timestamp("ts")
    }
    exprs_without_price = {
        key: expr for key, expr in field_exprs.items() if key != "price"
    }
    return events.selectExpr(
        "*",
        f"if({IS_PAYMENT}, '{PAYMENT_TOPIC}', '{USER_TOPIC}') AS topic",
        f"""if({is_finite("price")},
            to_json({named_struct(**field_exprs)}, {KEEP_NULLS}),
            to_json({named_struct(**exprs_without_price)}, {KEEP_NULLS})) AS payload""",
    )
