"""Export audience member lists for campaign tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.audiences import (
    DEFAULT_RULES,
    Rule,
    get_current_members,
    label_sessions,
)
from footfall.operators.sessions import session_table
from footfall.sources.folders import Folder

_SCHEMA = "audience string, user_id string, agent_type string, detected_ts timestamp"
_PARTITION_PREFIX = "audience="


def export_lists(
    events: DataFrame, path: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> None:
    """Write the audiences of each user's last closed session to ``<path>/audience=<label>``.

    All new partitions are staged before they replace the old ones, and partitions of empty
    audiences are removed. Old partitions are moved to ``_former``, which readers ignore.
    """
    output_dir = Folder(events.sparkSession, path)
    staging_dir = output_dir.staging()
    members = get_current_members(label_sessions(session_table(events), rules))
    members.hint("rebalance", "audience").write.parquet(
        staging_dir.path, partitionBy="audience"
    )

    backup_dir = (
        output_dir / f"_former/export-{len((output_dir / '_former').names('export-'))}"
    )
    old_partitions = output_dir.names(_PARTITION_PREFIX)
    new_partitions = staging_dir.names(_PARTITION_PREFIX)
    for partition in sorted({*old_partitions, *new_partitions}):
        if partition in old_partitions:
            (output_dir / partition).publish_as(backup_dir / partition)
        if partition in new_partitions:
            (staging_dir / partition).publish_as(output_dir / partition)


def read_audience_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read the audience members from the current export."""
    return (
        spark.read.schema(_SCHEMA)
        .parquet(path)
        .selectExpr("audience", "* EXCEPT (audience)")
    )
