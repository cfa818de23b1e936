"""SQL expressions for strict JSON validation and parsing.

``from_json`` is lenient: it accepts single quotes and ``NaN``, and ignores anything after the
first value. These expressions distinguish such input from standard JSON.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from footfall.functions.sql import string_literal

# Possessive quantifiers keep matching linear and avoid stack overflows on long values.
_WHITESPACE = r"[ \t\r\n]*+"
# Java matches enumerated characters with one table lookup and runs a greedy class iteratively.
# A quote or a backslash must follow, so every backtracking step fails immediately.
_UNESCAPED_CHARS = (
    r'[^"\\' + "".join(rf"\x{codepoint:02x}" for codepoint in range(0x20)) + "]*"
)
_STRING = (
    rf'"{_UNESCAPED_CHARS}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED_CHARS})*+"'
)
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_SCALAR = rf"(?:{_STRING}|{_NUMBER}|null|true|false)"
_OBJECT_START = rf"\A{_WHITESPACE}\{{"

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def decode(text: str, schema: str) -> str:
    """Parse ``text`` with ``schema``. A type mismatch nulls only the affected field."""
    return f"from_json({text}, {string_literal(schema)}, {_STRICT_OPTIONS})"


def is_json(text: str) -> str:
    """Check whether ``text`` is exactly one JSON value; false for null.

    The text is wrapped in an array, followed by its own hash as a sentinel. The array parses as two
    elements ending in the sentinel only if the text is a single complete value.
    """
    sentinel = f"cast(xxhash64({text}) AS string)"
    elements = decode(f"concat('[', {text}, ',', {sentinel}, ']')", "array<string>")
    return f"(slice({elements}, 2, 2) <=> array({sentinel}))"


def is_object(text: str) -> str:
    """Check whether ``text`` is exactly one JSON object; false for null."""
    return f"({text} RLIKE {string_literal(_OBJECT_START)} AND {is_json(text)})"


def is_flat_object(text: str, keys: Iterable[str] | None = None) -> str:
    """Check whether ``text`` is a single JSON object with no nested values; false for null.

    If ``keys`` is given, only those keys are allowed, and they must not use escape sequences.
    """
    key_pattern = (
        _STRING if keys is None else '"(?:' + "|".join(map(re.escape, keys)) + ')"'
    )
    member_pattern = f"{key_pattern}{_WHITESPACE}:{_WHITESPACE}{_SCALAR}{_WHITESPACE}"
    pattern = rf"{_OBJECT_START}{_WHITESPACE}(?:{member_pattern}(?:,{_WHITESPACE}{member_pattern})*+)?+\}}{_WHITESPACE}\z"
    return f"coalesce({text} RLIKE {string_literal(pattern)}, false)"


def as_double(variant: str) -> str:
    """Cast a variant to double if it is a JSON number, else null. Quoted numbers yield null."""
    is_numeric = f"schema_of_variant({variant}) NOT IN ('STRING', 'BOOLEAN')"
    return f"if({is_numeric}, try_cast({variant} AS double), NULL)"


def as_bigint(variant: str) -> str:
    """Cast a variant to bigint if it is an integral JSON number within range, else null."""
    return f"if({as_double(variant)} % 1 = 0, try_cast({variant} AS bigint), NULL)"


def as_string(variant: str) -> str:
    """Cast a variant to string if it is a JSON string, else null."""
    return (
        f"if(schema_of_variant({variant}) = 'STRING', cast({variant} AS string), NULL)"
    )
