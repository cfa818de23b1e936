"""Builders for small, synthetic test tables."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.model import EVENT_SCHEMA, MESSAGE_SCHEMA, USER_TOPIC

START = datetime(2025, 3, 3)

_EVENT_TYPE_CODES = {
    "I": "LOGIN",
    "O": "LOGOUT",
    "V": "VIEW_PRODUCT",
    "S": "SEARCH",
    "A": "ADD_CART",
    "X": "REMOVE_CART",
    "P": "PURCHASE",
    "F": "PAYMENT_FAILED",
}
_EVENT_PATTERN = re.compile(
    r"([A-Z])(e?)(nan|inf|[-\d.]+)?(?::([^@]*))?(?:@([-\d.]+))?"
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START`` (midnight on a Monday)."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))
    }
    records = [
        row if isinstance(row, dict) else dict(zip(fields, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Iterable[dict | tuple], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def make_event_rows(event_specs: dict[str, str]) -> list[dict]:
    """Parse one event spec per user, such as ``I Ve:lamp A:lamp P20.5@60 O``, into rows.

    The event codes are login (I), logout (O), view (V), search (S), add to cart (A), remove from
    cart (X), purchase (P) and failed payment (F). A code may be followed by ``e`` for Electronics,
    a price, ``:product`` and ``@second``. Without ``@second``, an event occurs one second after
    the previous one.
    """
    rows = []
    for user_id, spec in event_specs.items():
        offset_seconds = -1.0
        for token in spec.split():
            code, electronics, price, product, time = _EVENT_PATTERN.fullmatch(
                token
            ).groups()
            offset_seconds = float(time) if time else offset_seconds + 1
            rows.append(
                {
                    "seq": len(rows),
                    "event_type": _EVENT_TYPE_CODES[code],
                    "product": product,
                    "category": "Electronics" if electronics else "Garden",
                    "city": "Northtown",
                    "price": float(price) if price else None,
                    "ts": at(offset_seconds),
                    "user_id": user_id,
                    "agent_type": "REGULAR",
                    "arrived_at": at(offset_seconds),
                }
            )
    return rows


def events(spark: SparkSession, **event_specs: str) -> DataFrame:
    """Build an events DataFrame from specs keyed by user ID. See :func:`make_event_rows`."""
    return make_dataframe(spark, make_event_rows(event_specs), EVENT_SCHEMA)


def serialize_event(event: dict) -> str:
    """Serialize an event row to the JSON payload a producer would send."""
    fields = (
        "product",
        "category",
        "city",
        "price",
        "user_id",
        "company",
        "agent_id",
        "agent_type",
    )
    timestamp = event["ts"] and event["ts"].isoformat()
    body = {"event": event["event_type"], "timestamp": timestamp}
    return json.dumps(body | {name: event.get(name) for name in fields})


def make_message_rows(
    payloads: Iterable[str | None], topic: str = USER_TOPIC
) -> list[dict]:
    """Build one message row per payload, with consecutive offsets, arriving one second apart."""
    return [
        {
            "topic": topic,
            "partition_no": 0,
            "offset_no": n,
            "arrived_at": at(n),
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]


def messages(
    spark: SparkSession, payloads: Iterable[str | None], topic: str = USER_TOPIC
) -> DataFrame:
    return make_dataframe(spark, make_message_rows(payloads, topic), MESSAGE_SCHEMA)
