"""Hourly traffic forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.sql import columns
from footfall.functions.times import HOUR, window_start
from footfall.jobs.reports import report, write_snapshot
from footfall.learning.holdout import HOLDOUT_DAYS
from footfall.plans.lineage import materialise


def forecast_traffic(
    events: DataFrame, folder: str, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Forecast hourly event counts for the last ``days`` dates from the preceding dates.

    Each forecast is the median count over the same hour of day (weighted twice) and the two
    adjacent hours. The median is robust to flash sales, which cannot be predicted from history.
    The errors of the forecast and of a constant baseline are written to ``errors`` in ``folder``.
    """
    epoch_hour = f"unix_seconds({window_start('ts', HOUR)}) div {HOUR}"
    hourly_counts = events.groupBy(*columns(hour_no=epoch_hour)).agg(
        *columns(events="count(*)")
    )
    hourly_counts = materialise(hourly_counts, "hourly-traffic")
    min_hour, max_hour = hourly_counts.selectExpr(
        "min(hour_no)", "max(hour_no)"
    ).first()
    start, end = (
        (0, 0) if min_hour is None else (min_hour // 24 * 24, (max_hour // 24 + 1) * 24)
    )
    cutoff = end if min_hour is None else end - 24 * days

    def get_zero_filled_counts(start_hour: int, end_hour: int) -> DataFrame:
        calendar = events.sparkSession.range(
            start_hour, max(start_hour, end_hour)
        ).toDF("hour_no")
        return calendar.join(hourly_counts, "hour_no", "left").fillna(0)

    train_df = get_zero_filled_counts(start, cutoff)
    hourly_medians = (
        train_df.selectExpr("*", "explode(array(-1, 0, 0, 1)) AS shift")
        .groupBy(*columns(hour_of_day="pmod(hour_no + shift, 24)"))
        .agg(*columns(typical="median(events)"))
    )
    forecast = write_snapshot(
        get_zero_filled_counts(cutoff, end)
        .selectExpr("*", "pmod(hour_no, 24) AS hour_of_day")
        .join(hourly_medians, "hour_of_day", "left")
        .selectExpr(
            f"timestamp_seconds(hour_no * {HOUR}) AS window_start",
            "events AS actual_events",
            "coalesce(typical, 0d) AS forecast_events",
        ),
        f"{folder}/forecast",
    )
    baseline = train_df.selectExpr("median(events)").scalar()
    errors = forecast.withColumn("constant", baseline).selectExpr(
        "median(abs(actual_events - forecast_events)) AS forecast_error",
        "median(abs(actual_events - constant)) AS constant_error",
    )
    report(errors, f"{folder}/errors")
    return forecast
