"""Generate a small e-commerce dataset that covers edge cases.

All data, including the intentionally malformed messages, is synthetic. The guest account is a
skewed key with over a third of the events, from overlapping visits. Timestamps tie, fall on window
boundaries and arrive out of order; every nullable column contains nulls; names require escaping.
"""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

from footfall.model import (
    AUDIENCE_TOPIC,
    METRICS_TOPIC,
    PAYMENT_TOPIC,
    TABLE_SCHEMAS,
    USER_TOPIC,
)
from tests.builders import at, serialize_event, write_table

_SECONDS_PER_DAY = 86_400
_NAN, _INF = float("nan"), float("inf")

_USERS = [
    "",
    " ana",
    "ana",
    "Ana",
    'o\'hara "jr"\\',
    "üñí",
    *(f"user{n}" for n in range(24)),
]
_EVENT_TYPE_WEIGHTS = {
    "LOGIN": 4,
    "SEARCH": 10,
    "VIEW_PRODUCT": 46,
    "ADD_CART": 12,
    "REMOVE_CART": 7,
    "PURCHASE": 6,
    "PAYMENT_FAILED": 3,
    "LOGOUT": 9,
    "purchase": 1,
    "": 1,
}
_PRODUCTS = [
    "",
    "Lamp",
    "lamp",
    'Screen 27"',
    "a=1, b",
    "two\nlines",
    "Ｚ wide",
    "🌙 moon",
    "Rake",
]
_CATEGORIES = ["Electronics", "Electronics", "Electronics", "electronics", "Garden", ""]
_CITIES = ["Northtown", "Ávila", "", "tab\tcity"]
_PRICES = [0.0, -5.0, 9.5, 10.0, 10.8, 640.25, 1500.0, 1500.01, 99999.99, _NAN]
_PROFILES = [
    "REGULAR",
    "NIGHT_OWL",
    "A_PROFILE_WITH_A_VERY_LONG_NAME",
    "EMPTY_HOURS",
    "regular",
]
_START_OFFSETS = [0, 7, 1800, 3590, 5 * 3600 - 5, 22 * 3600 - 5, _SECONDS_PER_DAY - 20]
_EVENT_GAPS = [0, 0, 0, 1, 1, 2, 5, 15, 0.25]
_ARRIVAL_LAGS = (
    [0] * 14 + [0.5] * 10 + [3, 20, 40, 600, -600, 600.001, -601, 2 * _SECONDS_PER_DAY]
)
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[1]",
    '{"event": "LOG',
    "{'event': 'LOGIN'}",
    "{} trailing",
    "{}",
]

_FIXED_TABLES = {
    "saved_user_state": [
        ("guest", 4, 3, 2, 2, 1600.0, 2, "REGULAR"),
        ("ana", -3, -1, 0, 5, _NAN, -2, None),
        ("user1", 0, 0, 1, 1, -9.0, 7, "NIGHT_OWL"),
        ("user2", 9, 9, 0, 0, 0.0, 0, "REGULAR"),
        ("never returns", 1, 1, -1, 1, 20.0, 1, "REGULAR"),
    ],
    "product_catalog": [
        ("Lamp", "Electronics", 10.0),
        ("", "", 640.0),
        ("Rake", "Garden", _NAN),
        ("🌙 moon", "Garden", -5.0),
        ("Never seen", "Garden", 1.0),
    ],
    "campaign_periods": [
        (1, "BASELINE", at(-400 * _SECONDS_PER_DAY), at(_SECONDS_PER_DAY)),
        (2, "BASELINE", at(3600), at(3 * _SECONDS_PER_DAY + 7)),
        (3, "BASELINE", at(3 * _SECONDS_PER_DAY + 7), at(4 * _SECONDS_PER_DAY)),
        (4, "FAIR", at(_SECONDS_PER_DAY + 0.5), at(6 * _SECONDS_PER_DAY + 1800)),
        (5, "FAIR", at(_SECONDS_PER_DAY + 0.5), at(6 * _SECONDS_PER_DAY + 1800)),
        (6, "FAIR", at(2 * _SECONDS_PER_DAY), at(2 * _SECONDS_PER_DAY + 10)),
        (7, "ENDLESS", at(8 * _SECONDS_PER_DAY), None),
        (8, "EMPTY", at(_SECONDS_PER_DAY), at(_SECONDS_PER_DAY)),
        (9, "REVERSED", at(5 * _SECONDS_PER_DAY), at(_SECONDS_PER_DAY)),
        (10, "FUTURE", at(900 * _SECONDS_PER_DAY), None),
        (11, "UNPLANNED", at(-25_000 * _SECONDS_PER_DAY), at(2 * _SECONDS_PER_DAY)),
        (12, "QUIET", at(11 * _SECONDS_PER_DAY + 9000), at(12 * _SECONDS_PER_DAY)),
    ],
    "campaign_plans": [
        ("BASELINE", None, 1.0, 1.0, 1.0, []),
        ("FAIR", "A fair.", 1.2, _NAN, 0.9, ["Garden", "Garden", None, ""]),
        ("ENDLESS", None, 2.0, 2.0, 2.0, ["Electronics"]),
        ("EMPTY", None, 1.0, 1.0, 1.0, ["Garden"]),
        ("QUIET", None, 1.0, 1.0, 1.0, []),
        ("UNSCHEDULED", None, 1.0, 1.0, 1.0, []),
    ],
    "shopper_profiles": [
        ("REGULAR", 2, 4, 0.5, 0.5, 10.0, 1500.0, 5, 23),
        ("NIGHT_OWL", 0, 9, 0.5, 0.5, _NAN, 10.0, 22, 1),
        ("A_PROFILE_WITH_A_VERY_LONG_NAME", 5, 1, 0.5, 0.5, 0.0, _NAN, None, 3),
        ("EMPTY_HOURS", 1, 1, 0.5, 0.5, -_INF, _INF, 4, 4),
        ("UNUSED", 1, 2, 0.5, 0.5, 1.0, 2.0, None, None),
    ],
    "model_replies": [(1, at(0), None, None, None)],
    "audience_rules": [
        (30, "BASKET", "open_cart", 1.0, None),
        (31, "BASKET", "open_cart", 1.0, None),
        (5, "BIG", "max_purchase", 600.0, _NAN),
        (90, "BIG", "lifetime_purchases", 1.0, 4.5),
        (20, "", "view_count", None, None),
        (40, "IDLE", "purchases", _NAN, 0.0),
        (41, "IDLE", "cart_adds", None, 1.0),
        (42, "IDLE", "category_views", 1.0, _INF),
        (1, "NEVER", "View_Count", None, None),
        (2, "NEVER", "view_count", 0.0, None),
    ],
}


class EdgeCaseDataset:
    """Test tables, available as row lists in ``rows`` and as Parquet files in ``folder``."""

    def __init__(self, folder: Path, seed: int = 7, visits: int = 260) -> None:
        self._random = random.Random(seed)
        self._offsets: Counter = Counter()
        self.folder = str(folder)
        messages = self._messages(self._events(visits))
        self.rows = _FIXED_TABLES | {
            "shop_events": self._events(visits),
            "user_messages": [row for row in messages if row["topic"] == USER_TOPIC],
            "payment_messages": [
                row for row in messages if row["topic"] == PAYMENT_TOPIC
            ],
            "result_messages": self._results(visits),
        }
        for table_name, rows in self.rows.items():
            shuffled = self._random.sample(rows, len(rows))
            write_table(
                folder / f"{table_name}.parquet", shuffled, TABLE_SCHEMAS[table_name]
            )

    def _happens(self, probability: float) -> bool:
        return self._random.random() < probability

    def _events(self, visits: int) -> list[dict]:
        choice, rows = self._random.choice, []
        for _ in range(visits):
            user_id = "guest" if self._happens(0.4) else choice(_USERS)
            agent_id = f"client{self._random.randrange(900)}"
            offset_seconds = choice(
                [0, 1, 2, 3, 5, 6, 8, 9, 10, 13]
            ) * _SECONDS_PER_DAY + choice(_START_OFFSETS)
            for _ in range(self._random.randint(1, 20)):
                offset_seconds += choice(_EVENT_GAPS)
                event = {
                    "event_type": self._random.choices(
                        list(_EVENT_TYPE_WEIGHTS), list(_EVENT_TYPE_WEIGHTS.values())
                    )[0],
                    "product": choice(_PRODUCTS),
                    "category": choice(_CATEGORIES),
                    "city": choice(_CITIES),
                    "price": choice(_PRICES),
                    "ts": at(offset_seconds),
                    "user_id": user_id,
                    "company": "Shop",
                    "agent_id": agent_id,
                    "agent_type": choice(_PROFILES),
                }
                event |= {column: None for column in event if self._happens(0.03)}
                for _ in range(2 if self._happens(0.05) else 1):
                    rows.append(
                        event
                        | {"arrived_at": at(offset_seconds + choice(_ARRIVAL_LAGS))}
                    )
        seq_numbers = self._random.sample(range(-len(rows), 10**11), len(rows))
        return [row | {"seq": seq} for row, seq in zip(rows, seq_numbers, strict=True)]

    def _deliveries(
        self, topic: str, arrived_at: datetime, payload: str | None
    ) -> list[dict]:
        """Build a message at its partition's next offset, with occasional gaps and duplicates."""
        partition_no = self._random.randrange(3)
        self._offsets[topic, partition_no] += self._random.choice(
            [1] * 30 + [2, 64, 65, 10**10]
        )
        message = {
            "topic": topic,
            "partition_no": partition_no,
            "offset_no": self._offsets[topic, partition_no],
            "arrived_at": arrived_at,
            "payload": (
                self._random.choice(_MALFORMED_PAYLOADS)
                if self._happens(0.04)
                else payload
            ),
        }
        return [message] * (2 if self._happens(0.05) else 1)

    def _messages(self, events: list[dict]) -> list[dict]:
        rows = []
        for event in sorted(events, key=lambda event: event["arrived_at"]):
            is_payment = event["event_type"] in ("PURCHASE", "PAYMENT_FAILED")
            topic = PAYMENT_TOPIC if is_payment != self._happens(0.03) else USER_TOPIC
            payload = serialize_event(event).replace("NaN", '"12.5"')
            if self._happens(0.02):
                payload = payload.replace('"city"', '"City"')
            rows += self._deliveries(topic, event["arrived_at"], payload)
        return rows

    def _results(self, count: int) -> list[dict]:
        choice, rows = self._random.choice, []
        for n in range(count):
            arrived_at = at(n // 3)
            metrics = {
                "timestamp": arrived_at.isoformat(),
                "eventosTotales": n,
                "eventosPorSegundo": round(n / 15, 2),
                "usuariosActivos": choice([1, 20, None]),
                "eventosPorTipo": {
                    event_type: choice([0, 3, 10])
                    for event_type in _EVENT_TYPE_WEIGHTS
                    if self._happens(0.7)
                },
                "conversion": choice([0.0, 6.3, 12.0, 19.9, 20.0, 300.0, None]),
                "topProductosVistos": dict.fromkeys(
                    self._random.sample(_PRODUCTS, 5), 2
                ),
                "topProductosComprados": {},
                "comprasPorCiudad": {"Northtown": 2, "Ávila": None},
            }
            detection = {
                "user_id": choice([*_USERS[:6], None]),
                "agent_type": choice([*_PROFILES, None]),
                "audiencias": choice(
                    ["A / B", "A / B | C", "C | C", "", " | c |  C", None]
                ),
                "timestamp": choice([at(60 * (n % 7)).isoformat(), "2025-03-03"]),
                "extra": [1, {"nested": None}],
            }
            topic, body = choice(
                [(METRICS_TOPIC, metrics), (AUDIENCE_TOPIC, detection)]
            )
            sampled_fields = {
                key: value for key, value in body.items() if not self._happens(0.05)
            }
            topic = "other-topic" if self._happens(0.02) else topic
            rows += self._deliveries(topic, arrived_at, json.dumps(sampled_fields))
        return rows
