"""Audience queries over historical events."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import user_state
from footfall.jobs.audience_lists import export_lists, read_audience_lists
from footfall.jobs.reports import report
from footfall.operators import audience_reports, audiences, briefs, render
from footfall.operators.sessions import session_table
from footfall.runtime import new_folder
from footfall.sources.tables import Tables


def _load_labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audiences.label_sessions(session_table(Tables(spark, data_dir).events()))


def _load_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return audiences.detections(session_table(Tables(spark, data_dir).events()))


def classify_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logouts whose session matches at least one of the five standard rules."""
    return _load_detections(spark, data_dir).select(
        "seq", "user_id", "agent_type", "ts", "audiences"
    )


def classify_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify closed sessions using the custom rules table, and report invalid conditions."""
    tables = Tables(spark, data_dir)
    conditions_df = tables.read("audience_rules")
    invalid_df = audiences.find_unknown_conditions(conditions_df)
    report(invalid_df, new_folder(spark, "unknown-counters"), logging.WARNING)
    return audiences.classify_with_rules(session_table(tables.events()), conditions_df)


def resume_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume classification from each user's saved state and read back the detections table."""
    tables = Tables(spark, data_dir)
    table = user_state.detections_table(spark, new_folder(spark, "detections"))
    user_state.resume_audiences(
        tables.events(), tables.read("saved_user_state"), table, load_no=0
    )
    return table.read()


def export_audience_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each audience's current members and read back the exported lists."""
    folder = new_folder(spark, "audience-lists")
    export_lists(Tables(spark, data_dir).events(), folder)
    return read_audience_lists(spark, folder)


def audiences_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render historical detections as JSON messages to backfill the audience topic."""
    return render.render_audiences_json(_load_detections(spark, data_dir)).select(
        "seq", "payload"
    )


def audience_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render historical detections as console lines."""
    return render.audience_lines(_load_detections(spark, data_dir)).selectExpr(
        "seq", "payload AS line"
    )


def audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions and users in each audience."""
    return audience_reports.audience_sizes(_load_labelled_sessions(spark, data_dir))


def audience_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each combination of audiences is detected in the same session."""
    return audience_reports.audience_combinations(
        _load_labelled_sessions(spark, data_dir)
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users shared by each pair of audiences."""
    return audience_reports.audience_overlap(_load_labelled_sessions(spark, data_dir))


def audience_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership intervals of each user in each audience."""
    return audience_reports.audience_spells(Tables(spark, data_dir).events())


def audience_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each audience's return and purchase rates within a day of a session."""
    return audience_reports.audience_outcomes(Tables(spark, data_dir).events())


def arrival_order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logouts whose audiences differ between arrival order and event-time order."""
    return audience_reports.arrival_order_drift(Tables(spark, data_dir).events())


def describe_audiences(
    spark: SparkSession, data_dir: str, model: briefs.LanguageModel | None = None
) -> DataFrame:
    """Build a description and a campaign suggestion per audience from logged model responses."""
    tables = Tables(spark, data_dir)
    return briefs.describe_audiences(
        tables.events(), model, tables.read("model_replies")
    )
