"""Incremental audience classification, with per-user state persisted between loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.model import DETECTION_SCHEMA, USER_STATE_SCHEMA
from footfall.operators.audiences import DEFAULT_RULES, Rule, detections
from footfall.operators.sessions import clean_state, session_table, user_state
from footfall.sources.outputs import AppendTable, UpsertTable


def state_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the user state table. ``merge_action`` records how each row was last written."""
    return UpsertTable(
        spark, path, f"{USER_STATE_SCHEMA}, merge_action string", key=["user_id"]
    )


def import_state(saved: DataFrame, table: UpsertTable) -> None:
    """Bootstrap a :func:`state_table` from externally saved state, written as load 0."""
    table.write(clean_state(saved).selectExpr("*", "'kept' AS merge_action"), 0)


def merge_events(events: DataFrame, table: UpsertTable, load_no: int) -> None:
    """Merge a load of events into the state table, reading and upserting only the affected users.

    Merging the same load again is a no-op. New loads must arrive in load number order, each with
    later events than the previous one.
    """
    if _is_load_pending(table, load_no):
        state = user_state(session_table(events, saved=table.read(keys=events)))
        merge_action = "if(resumed, 'updated', 'inserted') AS merge_action"
        table.write(state.selectExpr("*", merge_action), load_no)


def detections_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the detections table, which includes the user's purchase count at detection time."""
    return AppendTable(spark, path, f"{DETECTION_SCHEMA}, lifetime_purchases bigint")


def resume_audiences(
    events: DataFrame,
    saved: DataFrame,
    table: AppendTable,
    load_no: int,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> None:
    """Classify a load of events starting from the ``saved`` state, without modifying that state."""
    if not table.has(load_no):
        table.write(detections(session_table(events, saved=saved), rules), load_no)


def classify_load(
    events: DataFrame, folder: str, load_no: int, rules: Sequence[Rule] = DEFAULT_RULES
) -> None:
    """Apply one load of events to the ``detections`` and ``state`` tables in ``folder``.

    Detections are written first, so that if the job fails between the two writes, a retry still
    reads the previous state.
    """
    spark = events.sparkSession
    state = state_table(spark, f"{folder}/state")
    if _is_load_pending(state, load_no):
        output_table = detections_table(spark, f"{folder}/detections")
        resume_audiences(events, state.read(keys=events), output_table, load_no, rules)
        merge_events(events, state, load_no)


def _is_load_pending(table: UpsertTable, load_no: int) -> bool:
    """Return whether the load still needs to be merged. Raise if it arrives out of order."""
    if load_no < 1:
        raise ValueError(
            "loads of events are numbered from 1; load 0 is the imported state"
        )
    merged_loads = table.loads()
    if load_no not in merged_loads and load_no < max(merged_loads, default=load_no):
        raise ValueError(
            f"load {load_no} comes too late: load {merged_loads[-1]} is already merged"
        )
    return load_no not in merged_loads
