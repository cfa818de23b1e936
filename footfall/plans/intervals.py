"""Point-in-interval range joins, implemented as equi-joins on time buckets."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from footfall.functions.sql import columns
from footfall.functions.times import DAY, MICROS_PER_SECOND
from footfall.plans.lookups import join_lookup

ENDLESS = 2**62

# Bucket widths in microseconds: a day, 64 days, and one bucket for all time.
_BUCKET_WIDTHS = (DAY * MICROS_PER_SECOND, 64 * DAY * MICROS_PER_SECOND, 2**63 - 1)
_MAX_BUCKETS = 64


def merge_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Merge each key's ``[start_ts, end_ts)`` intervals into non-overlapping spans.

    The spans are ``[span_start, span_end)`` in microseconds. A null end means unbounded, and empty
    or reversed intervals are dropped.
    """
    window_spec = f"PARTITION BY {key} ORDER BY span_start, span_end"
    prev_max_end = f"max(span_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.selectExpr(
            key,
            "unix_micros(start_ts) AS span_start",
            f"coalesce(unix_micros(end_ts), {ENDLESS}) AS span_end",
        )
        .filter("span_start < span_end")
        .selectExpr("*", f"span_start > {prev_max_end} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS span_no")
        .groupBy(key, "span_no")
        .agg(*columns(span_start="min(span_start)", span_end="max(span_end)"))
        .drop("span_no")
    )


def join_spans(df: DataFrame, time_col: str, spans: DataFrame) -> DataFrame:
    """Join each row to every span that contains its ``time_col``. ``df`` may be streaming.

    Each span is exploded into the buckets it overlaps, at the smallest width that keeps the bucket
    count bounded, and each row probes one bucket per width in use. This avoids a nested loop join,
    even for unbounded spans.
    """
    return (
        _join_on_buckets(df, time_col, spans, "inner").filter("_inside").drop("_inside")
    )


def label_by_spans(
    df: DataFrame, time_col: str, spans: DataFrame, key: str
) -> DataFrame:
    """Return the rows of :func:`join_spans`, plus copies with a null ``key`` so no row is lost.

    The number of null-key copies is unspecified. They are meant for min/max over all rows.
    """
    joined = _join_on_buckets(df, time_col, spans, "left")
    return joined.withColumn(key, expr(f"if(_inside, {key}, NULL)")).drop("_inside")


def _join_on_buckets(
    df: DataFrame, time_col: str, spans: DataFrame, how: Literal["inner", "left"]
) -> DataFrame:
    """Join rows to candidate spans by bucket; ``_inside`` flags spans that contain the row."""
    width_cases = " ".join(
        f"WHEN (span_end - span_start) div {width} < {_MAX_BUCKETS} THEN {width}"
        for width in _BUCKET_WIDTHS
    )
    bucketed_spans = spans.selectExpr(
        "*", f"CASE {width_cases} END AS _width"
    ).selectExpr(
        "*", "explode(sequence(span_start div _width, span_end div _width)) AS _bucket"
    )
    micros = f"unix_micros({time_col})"
    widths = (
        bucketed_spans.selectExpr("collect_set(_width)").first()[0]
        or _BUCKET_WIDTHS[:1]
    )
    probe_keys = ", ".join(
        f"{width}L, {micros} div {width}" for width in sorted(widths)
    )
    probes = df.selectExpr(
        "*", f"stack({len(widths)}, {probe_keys}) AS (_width, _bucket)"
    )
    return (
        join_lookup(probes, bucketed_spans, ["_width", "_bucket"], how)
        .selectExpr("*", f"span_start <= {micros} AND {micros} < span_end AS _inside")
        .drop("_width", "_bucket", "span_start", "span_end")
    )
