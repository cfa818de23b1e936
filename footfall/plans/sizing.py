"""Shuffle partition sizing by row count, to keep per-task memory bounded.

Spark coalesces shuffle partitions by compressed size and never exceeds the session's configured
partition count. Events compress so well that a single task would otherwise sort millions of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.footfall.taskRows"
_DEFAULT_ROWS_PER_TASK = 300_000


def estimate_num_tasks(spark: SparkSession, num_rows: int) -> int | None:
    """Return the number of tasks needed for ``num_rows``, or ``None`` if one per core is enough."""
    num_tasks = -(
        -num_rows // int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    )
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def spread(df: DataFrame, num_tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if ``num_tasks`` is set; grouping by them needs no second shuffle."""
    return df.repartition(num_tasks, *keys) if num_tasks else df
