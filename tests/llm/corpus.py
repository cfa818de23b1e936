"""Synthetic text, document table builders and edge-case rows for corpus tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "a b n row start end length ids shard part score kept component spans body c".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: object, num_words: int, syllables: str = "ba de fi ko lu ma ne pi ra su te vo"
) -> str:
    """Generate seeded random words of one to three syllables, with occasional periods."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


EDGE_CASE_ROWS: Rows = [
    (-(2**63), generate_text("least id", 30)),
    (2**63 - 1, generate_text("least id", 30)),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b "),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "Ünï cödé 😀 é ́x 漢字 it's\x00 ΟΔΟΣ 12,5% " * 4),
    (9007, generate_text("long", 30_000)),
    (9008, "z" * 3_000),
    (9009, generate_text("repeated row", 40)),
    (9009, generate_text("repeated row", 40)),
    (9010, "an id with two texts"),
    (9010, "the greater of them"),
    (None, generate_text("no id", 20)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build a multi-partition ``(doc_id, text, *extra_cols)`` DataFrame plus conflicting columns."""
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        **dict.fromkeys(extra_cols, pa.string()),
    }
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash"))
    )


def deduplicate_by_id(rows: Rows) -> dict[int, str]:
    """Map each non-null ID, in ascending order, to its greatest text, treating null as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def split_words(text: str) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWER))


def get_shingles(text: str) -> set[tuple[str, ...]]:
    """Return the distinct five-word shingles. A text of one to four words is a single shingle."""
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def jaccard(first: set, second: set) -> float:
    """Return the Jaccard similarity of two sets."""
    return len(first & second) / len(first | second)


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan has a Python operator, which runs outside the JVM."""
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
