"""Tests for window metrics, their rounding and rendering, trends and alerts."""

import pytest

from footfall.operators import alerts, metrics, render, trends
from footfall.operators.alerts import LOW_CONVERSION, PAYMENT_FAILURES
from tests.builders import at, events, make_dataframe
from tests.compare import assert_rows_equal

SECONDS_PER_DAY = 86_400

# Each case is one 15-second window: counts of events, cart adds, purchases and failed payments,
# followed by the expected event rate, conversion percentage and alerts.
WINDOWS = {
    "quiet": (111, 19, 6, 0, 7.4, 31.6, []),
    "ordinary": (128, 13, 3, 0, 8.53, 23.1, []),
    "busy": (150, 21, 7, 0, 10.0, 33.3, []),
    "no additions": (2, 0, 2, 0, 0.13, 0.0, []),
    "above 100%": (4, 1, 3, 0, 0.27, 300.0, []),
    "exactly 20%": (6, 5, 1, 0, 0.4, 20.0, []),
    "19.96% counts as 20%": (601, 501, 100, 0, 40.07, 20.0, []),
    "a half goes up": (17, 16, 1, 0, 1.13, 6.3, [LOW_CONVERSION]),
    "failures at exactly 30%": (23, 10, 10, 3, 1.53, 100.0, [PAYMENT_FAILURES]),
    "failures below 30%": (22, 10, 10, 2, 1.47, 100.0, []),
    "both alerts": (2, 1, 0, 1, 0.13, 0.0, [LOW_CONVERSION, PAYMENT_FAILURES]),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    """Return the event rate, conversion and alerts per case. Case n occupies window n."""
    event_specs = {}
    for n, (name, (total, adds, purchases, failures, *_)) in enumerate(WINDOWS.items()):
        event_codes = ("A" * adds + "P" * purchases + "F" * failures).ljust(total, "I")
        event_specs[name] = " ".join(f"{code}@{15 * n}" for code in event_codes)
    events_df = events(spark, **event_specs)
    alert_rows = alerts.compute_window_alerts(events_df).orderBy("alert").collect()
    records = metrics.window_metrics(events_df).orderBy("window_start").collect()
    return {
        name: (
            record.events_per_second,
            record.conversion_pct,
            [
                row.alert
                for row in alert_rows
                if row.window_start == record.window_start
            ],
        )
        for name, record in zip(WINDOWS, records, strict=True)
    }


@pytest.mark.parametrize("case", WINDOWS)
def test_rate_conversion_and_alerts(outcomes, case):
    assert outcomes[case] == WINDOWS[case][4:]


def test_records_use_floating_point_rounding_and_reports_use_exact_rounding(spark):
    hourly_df = metrics.window_metrics(events(spark, ann="I " * 522), seconds=3600)
    record = render.render_metrics_report(hourly_df).first()
    assert record.events_per_second == 0.14
    assert "Eventos totales: 522  (0.15 eventos/seg)\n" in record.payload


def test_metric_lists_handle_window_boundaries_and_gaps(spark):
    events_df = events(
        spark, ann="V:f V:e V:d V:c V:b V:z V:z S:s V P@14.999", bob="I@15 P:a@60"
    )
    rendered_df = render.render_metrics_table(metrics.window_metrics(events_df))
    type_counts = "PURCHASE=1, SEARCH=1, VIEW_PRODUCT=8"
    assert_rows_equal(
        rendered_df.select("window_start", *render.METRIC_LISTS),
        [
            (at(0), type_counts, "z=2, b=1, c=1, d=1, e=1", "", "Northtown=1"),
            (at(15), "LOGIN=1", "", "", ""),
            (at(60), "PURCHASE=1", "", "a=1", "Northtown=1"),
        ],
    )


def test_json_message_and_text_report(spark):
    records = metrics.window_metrics(
        events(spark, ann='V:é V:é V:27" A', bob="I"), seconds=30
    )
    assert render.render_metrics_json(records).first().payload == (
        '{"timestamp":"2025-03-03T00:00:30","eventosTotales":5,"eventosPorSegundo":0.17,'
        '"usuariosActivos":2,"eventosPorTipo":{"ADD_CART":1,"LOGIN":1,"VIEW_PRODUCT":3},'
        '"conversion":0.0,"topProductosVistos":{"é":2,"27\\"":1},"topProductosComprados":{},'
        '"comprasPorCiudad":{}}'
    )
    assert render.render_metrics_report(records).first().payload.split("\n") == [
        "",
        "================ METRICAS (ultimos 30s) ================",
        "Eventos totales: 5  (0.17 eventos/seg)",
        "Usuarios activos (distintos): 2",
        "Eventos por tipo: {ADD_CART=1, LOGIN=1, VIEW_PRODUCT=3}",
        "Conversion (PURCHASE / ADD_CART): 0.0%",
        'Top productos vistos: [é=2, 27"=1]',
        "Top productos comprados: []",
        "Compras por ciudad: {}",
        "=" * 58,
        "",
    ]


def test_json_message_can_use_publish_timestamp(spark):
    records = metrics.window_metrics(events(spark, ann="I"))
    payload = (
        render.render_metrics_json(records, stamp="current_timestamp()").first().payload
    )
    assert payload > '{"timestamp":"2025-03-04'


def test_coarser_grain_must_be_multiple_of_finer_grain(spark):
    with pytest.raises(ValueError, match="multiple"):
        metrics.traffic_by_grain(events(spark, ann="I"), {"short": 20, "long": 50})


def test_trends_span_page_boundaries_and_time_gaps(spark):
    totals = [n * n % 17 for n in range(40)]
    rows = [(at(n * n * 900), total, total / 2) for n, total in enumerate(totals)]
    metrics_df = make_dataframe(
        spark,
        rows,
        "window_start timestamp, total_events bigint, conversion_pct double",
    )
    result_df = trends.compute_metric_trends(metrics_df, span=5, page_rows=7)
    expected = []
    for n, (start, total, _) in enumerate(rows):
        recent = totals[max(n - 4, 0) : n + 1]
        expected.append(
            (start, total - totals[n - 1] if n else None, sum(recent) / len(recent))
        )
    assert_rows_equal(
        result_df.select("window_start", "events_change", "events_mean"), expected
    )


def test_alert_episode_can_span_multiple_days(spark):
    hours = [*range(20, 75), 76, 95, 120]
    events_df = events(spark, ann=" ".join(f"A@{hour * 3600}" for hour in hours))
    episodes_df = alerts.build_alert_episodes(
        alerts.compute_window_alerts(events_df, 3600), 3600
    )
    assert_rows_equal(
        episodes_df.select("episode_start", "episode_end", "window_count", "cart_adds"),
        [
            (at(start_hour * 3600), at((start_hour + length) * 3600), length, length)
            for start_hour, length in [(20, 55), (76, 1), (95, 1), (120, 1)]
        ],
    )


def test_user_lapses_on_seventh_inactive_day(spark):
    events_df = events(
        spark,
        gone="I",
        back=f"I I@{7 * SECONDS_PER_DAY}",
        new=f"I@{6 * SECONDS_PER_DAY} I@{8 * SECONDS_PER_DAY}",
    )
    daily_df = trends.compute_rolling_active_users(events_df)
    result_df = daily_df.selectExpr("day(event_date)", "* EXCEPT (event_date)")
    assert_rows_equal(
        result_df,
        [(3, 2, 2, 2, 0), (9, 1, 3, 1, 0), (10, 1, 2, 0, 1), (11, 1, 2, 0, 0)],
    )
