"""Skew-resistant joins on low-cardinality keys to a lookup table that is usually small."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

BROADCAST_ROWS_SETTING = "spark.footfall.broadcastRows"
_MAX_BROADCAST_ROWS = 100_000
_MAX_BROADCAST_BYTES = 32 * 2**20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: Literal["inner", "left", "left_semi"] = "inner",
) -> DataFrame:
    """Join a batch or streaming ``df`` to ``lookup`` without sending a hot key to a single task.

    The lookup's size is checked eagerly. A small lookup is broadcast. A larger one uses a salted
    join: it is replicated once per core, and each row's hash selects one replica.
    """
    spark = df.sparkSession
    max_rows = int(spark.conf.get(BROADCAST_ROWS_SETTING, str(_MAX_BROADCAST_ROWS)))
    collected = lookup.limit(max_rows + 1).toArrow()
    if collected.num_rows <= max_rows and collected.nbytes <= _MAX_BROADCAST_BYTES:
        return df.join(
            broadcast(spark.createDataFrame(collected)), list(join_keys), how
        )

    num_salts = spark.sparkContext.defaultParallelism
    salted = df.selectExpr("*", f"pmod(hash(*), {num_salts}) AS _salt")
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")
