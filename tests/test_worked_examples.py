"""Test queries on small tables against hand-calculated results."""

import json

import pytest

from footfall.catalog import get_all_queries
from footfall.model import (
    AUDIENCE_TOPIC,
    METRICS_TOPIC,
    PAYMENT_TOPIC,
    TABLE_SCHEMAS,
    USER_TOPIC,
)
from footfall.operators.audiences import AT_RISK, OPEN_CART, PREMIUM
from tests.builders import (
    at,
    make_event_rows,
    make_message_rows,
    serialize_event,
    write_table,
)
from tests.compare import assert_rows_equal

DAY, WEEK = 86_400, 7 * 86_400
MONDAY, TUESDAY = at(0).date(), at(DAY).date()


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on events (sequences or rows) and any extra tables."""

    def run_query(name, events=(), **tables):
        tables["shop_events"] = (
            make_event_rows(events) if isinstance(events, dict) else events
        )
        for table, schema in TABLE_SCHEMAS.items():
            write_table(
                tmp_path / name / f"{table}.parquet", tables.get(table, []), schema
            )
        return get_all_queries()[name](spark, str(tmp_path / name))

    return run_query


def changed(sequences, **overrides):
    """Build event rows from sequences, overriding each given column with one value per row."""
    rows = make_event_rows(sequences)
    for column, values in overrides.items():
        rows = [row | {column: value} for row, value in zip(rows, values, strict=True)]
    return rows


def test_audience_sizes_combinations_and_overlap(ask):
    sequences = {"ann": "A O P2000 A O O", "bob": "P2000 O A", "cy": "V V V V S O"}
    assert_rows_equal(
        ask("audience_sizes", sequences),
        [(OPEN_CART, 2, 1, 0.4), (PREMIUM, 2, 2, 0.4), (AT_RISK, 1, 1, 0.2)],
    )
    single_label_rows = [
        (label, 1, 1, 1, 0.25) for label in (OPEN_CART, PREMIUM, AT_RISK)
    ]
    two_label_row = (f"{OPEN_CART} | {PREMIUM}", 2, 1, 1, 0.25)
    assert_rows_equal(
        ask("audience_combinations", sequences), [*single_label_rows, two_label_row]
    )
    assert_rows_equal(
        ask("audience_overlap", sequences),
        [
            (OPEN_CART, PREMIUM, 1, 2, 1, 0.5),
            (OPEN_CART, AT_RISK, 1, 1, 0, 0.0),
            (PREMIUM, AT_RISK, 2, 1, 0, 0.0),
        ],
    )


def test_membership_period_ends_only_on_closed_session_without_label(ask):
    assert_rows_equal(
        ask("audience_spells", {"ann": "A O A@900000 O O A O V"}),
        [
            ("ann", OPEN_CART, 0, 2, at(1), at(900_002)),
            ("ann", OPEN_CART, 3, 1, at(900_004), None),
        ],
    )


def test_follow_up_window_includes_one_day_boundary(ask):
    sequences = {
        "edge": "A O P@86401",
        "over": "A O P@86402",
        "back": "A O V",
        "plain": "O P@0",
    }
    assert_rows_equal(
        ask("audience_outcomes", sequences),
        [(OPEN_CART, 3, 2, 1, 1 / 3), ("NONE", 1, 1, 1, 1.0)],
    )


def test_payment_arriving_after_logout_causes_label_drift(ask):
    rows = changed({"ann": "A P2000 O O"}, arrived_at=[at(0), at(2.5), at(2), at(3)])
    assert_rows_equal(
        ask("arrival_order_drift", rows),
        [(2, "ann", at(2), PREMIUM, OPEN_CART), (3, "ann", at(3), "", PREMIUM)],
    )


def test_custom_rules_use_inclusive_bounds_and_require_all_conditions(ask):
    rules = [
        (5, "PAIR", "cart_adds", 2.0, 2.0),
        (9, "PAIR", "purchases", None, 0.0),
        (7, "ANY", "view_count", float("nan"), None),
        (1, "NEVER", "coupons", None, None),
    ]
    actual_df = ask(
        "classify_with_rules", {"ann": "A A O A A P O A A"}, audience_rules=rules
    )
    assert_rows_equal(
        actual_df,
        [
            ("ann", 0, "PAIR", at(2), 1),
            ("ann", 0, "ANY", at(2), 2),
            ("ann", 1, "ANY", at(6), 1),
        ],
    )


def test_campaigns_count_overlaps_once_and_exclude_end_time(ask):
    sequences = {"ann": "A@0 A P100 O@9 Ve@10 A", "bob": "P300@15 S O@19 V@20 V@29"}
    tables = {
        "campaign_periods": [
            (1, "BASELINE", at(-50), at(10)),
            (2, "FAIR", at(10), at(18)),
            (3, "FAIR", at(14), at(20)),
            (4, "ENDLESS", at(25), None),
            (5, "REVERSED", at(20), at(0)),
        ],
        "campaign_plans": [
            ("FAIR", None, 1.5, 1.1, 2.0, ["Electronics", "Electronics"]),
            ("UNRUN", None, 1.0, 1.0, 1.0, []),
        ],
    }
    assert_rows_equal(
        ask("compare_campaigns", sequences, **tables),
        [
            ("BASELINE", 4, 1, 10.0, 0.4, 50.0),
            ("FAIR", 5, 2, 10.0, 0.5, 100.0),
            ("ENDLESS", 1, 1, 5.0, 0.2, 0.0),
            ("REVERSED", 0, 0, 0.0, 0.0, 0.0),
        ],
    )
    assert_rows_equal(
        ask("campaign_lift", sequences, **tables),
        [
            ("FAIR", 1.5, 2.0, 1.1, 1.25, 2.0, 3.0, 0.5),
            ("UNRUN", 1.0, None, 1.0, None, 1.0, None, None),
        ],
    )
    audience_mix_df = ask(
        "campaign_audience_mix", {"ann": "A@0 O@15 O A O@20"}, **tables
    )
    assert_rows_equal(audience_mix_df, [("FAIR", OPEN_CART, 1, 1, 0.5)])


def test_summary_limits_products_but_not_cities_or_conversion(ask):
    sequences = {"ann": "A P:f P:f P:e P:d", "bob": "P:c P:b P:Z P@40"}
    rows = changed(sequences, city=["x", "g", "f", "e", "d", "c", "b", "b", None])
    products = "f=2, Z=1, b=1, c=1, d=1"
    cities = "b=2, c=1, d=1, e=1, f=1, g=1"
    assert_rows_equal(
        ask("run_summary", rows), [(9, 2, at(0), at(40), 800.0, products, cities)]
    )


def test_session_is_attributed_to_profile_at_logout(ask):
    sequences = {"ann": "V S A P-5 Pinf P20 O O V", "bob": "A O"}
    rows = changed(sequences, agent_type=[*"XXXXXXRRR", "R", None])
    assert_rows_equal(
        ask("segment_behaviour", rows),
        [
            ("R", 2, 1, 2.0, 1.0, 0.5, 0.5, -5.0, 20.0),
            (None, 1, 1, 1.0, 0.0, None, 0.0, None, None),
        ],
    )


def test_profile_bounds_are_inclusive_except_end_hour(ask):
    profiles = [("REGULAR", 1, 1, 0.5, 0.5, 10.0, 20.0, 22, 1)]
    sequences = {"ann": "V P10 P20 P20.5 Pnan O@3599 O@3600 V@79200"}
    actual_df = ask("profile_conformance", sequences, shopper_profiles=profiles)
    assert_rows_equal(actual_df, [("REGULAR", 8, 1, 3, 1, 2, 1)])


def test_frequent_buyer_requires_three_purchases_on_same_date(ask):
    sequences = {"ann": "P O P P P", "split": "P@86398 P P", "failing": "P P F"}
    assert_rows_equal(ask("frequent_in_window", sequences), [(at(0), "ann", 4, at(3))])


def test_category_affinity_requires_sixty_percent_of_product_views(ask):
    sequences = {"edge": "Ve Ve O Ve V V S", "under": "Ve V Se Se", "searcher": "Se"}
    assert_rows_equal(ask("category_affinity", sequences), [("edge", 5, 3, 0.6)])


def test_open_session_is_at_risk_after_five_product_views(ask):
    sequences = {
        "ann": "A O I V V V V V F",
        "searcher": "V V V V S",
        "undecided": "V V V V V A X",
        "gone": "V V V V V O",
    }
    assert_rows_equal(
        ask("open_sessions_at_risk", sequences), [("ann", 1, 5, at(2), at(8))]
    )


def test_top_products_are_limited_to_five_despite_ties(ask):
    sequences = {
        "ann": "V:f V:f V:e V:d V:c V:b V:Z S:s S:s V V P1:a P1:a P99:b V:late@86400"
    }
    viewed = [
        (MONDAY, "viewed", n, name, 1 + (n == 1)) for n, name in enumerate("fZbcd", 1)
    ]
    purchased = [(MONDAY, "purchased", 1, "a", 2), (MONDAY, "purchased", 2, "b", 1)]
    next_day = (TUESDAY, "viewed", 1, "late", 1)
    assert_rows_equal(ask("top_products", sequences), [*viewed, *purchased, next_day])


def test_recent_audiences_returns_latest_thirty_valid_detections(ask):
    # The last two payloads are intentionally malformed.
    payloads = [json.dumps({"user_id": f"user{n}"}) for n in range(31)] + ["[]", "{"]
    rows = make_message_rows(payloads, AUDIENCE_TOPIC)
    rows += [rows[30], *make_message_rows(["{}"] * 40, METRICS_TOPIC)]
    ranked_offsets = enumerate([30, *range(30, 1, -1)], 1)
    expected = [(rank, at(n), f"user{n}", None, None) for rank, n in ranked_offsets]
    assert_rows_equal(ask("recent_audiences", result_messages=rows), expected)


def test_row_filters_and_calendar_enrichment(ask):
    sequences = {"ann": "V:a@17999 Ve@18000 Se:a@79199 P-1@79200 F@431999 A@432000"}
    expected_by_query = {
        "within_hours": [0, 3, 4, 5],
        "product_views": [0],
        "purchases": [3],
        "payment_events": [3, 4],
    }
    for name, seq_numbers in expected_by_query.items():
        assert_rows_equal(ask(name, sequences).select("seq"), zip(seq_numbers))
    calendar_df = ask("enrich_calendar", sequences).filter("seq >= 4")
    assert_rows_equal(
        calendar_df.select("event_hour", "weekday_no", "is_weekend"),
        [(23, 4, False), (0, 5, True)],
    )


def test_debug_line_formats_nulls_and_large_prices(ask):
    expected_line = (
        "Evento{event='PURCHASE', product='null', category='Garden', city='Northtown', "
        "price=1.0E7, user_id='ann', agent_type='REGULAR', timestamp='2025-03-03T00:00:01'}"
    )
    assert_rows_equal(
        ask("event_lines", {"ann": "P10000000@1.9"}), [(0, expected_line)]
    )


def test_browse_flags_include_searches_and_exclude_cart_adds(ask):
    flags_df = ask("browse_flags", {"ann": "Ve Se V Ae"})
    expected = [(0, True, True), (1, True, True), (2, True, False), (3, False, False)]
    assert_rows_equal(flags_df.select("seq", *flags_df.columns[-2:]), expected)


def test_detection_line_pads_fields_without_truncating(ask):
    prefix = "[AUDIENCIA DETECTADA] Usuario"
    suffix = f"(REGULAR{' ' * 13}) -> {PREMIUM}"
    assert_rows_equal(
        ask("audience_lines", {"ann": "P2000 O", "a rather long id": "P2000 O"}),
        [
            (1, f"{prefix} ann{' ' * 7} {suffix}"),
            (3, f"{prefix} a rather long id {suffix}"),
        ],
    )


def test_boundary_event_is_assigned_to_later_window(ask):
    assert_rows_equal(
        ask("traffic_by_grain", {"ann": "V V@59 V@60", "bob": "V"}),
        [
            ("minute", at(0), 3, 0.05, 2),
            ("minute", at(60), 1, 0.02, 1),
            ("hour", at(0), 4, 0.0, 2),
            ("day", at(0), 4, 0.0, 2),
        ],
    )


def test_null_category_is_distinct_from_subtotal(ask):
    rows = changed(
        {"ann": "A P P F V"}, category=["Garden", "Garden", None, None, "Toys"]
    )
    actual_df = ask("conversion_drilldown", rows).filter("rolled_up IN (5, 7)")
    assert_rows_equal(
        actual_df.drop("event_date", "agent_type"),
        [
            (5, "Garden", 1, 1, 0, 1, 100.0),
            (5, None, 0, 1, 1, 1, 0.0),
            (7, None, 1, 2, 1, 1, 200.0),
        ],
    )


def test_funnel_counts_only_ordered_steps_within_session(ask):
    sequences = {
        "all": "S A F P",
        "failed": "V A F",
        "reversed": "P A V",
        "split": "V A O P",
    }
    assert_rows_equal(ask("session_funnel", sequences), [(MONDAY, 5, 4, 3, 2, 1)])


def test_transitions_from_logout_are_excluded(ask):
    assert_rows_equal(
        ask("event_transitions", {"ann": "S S@2 S@6 O@7 V"}),
        [("SEARCH", "SEARCH", 2, 2 / 3, 3.0), ("SEARCH", "LOGOUT", 1, 1 / 3, 1.0)],
    )


def test_offset_audit_counts_gaps_and_redeliveries(ask):
    offsets = [3, 4, 4, 7, 200]
    rows = [
        row | {"offset_no": n} for row, n in zip(make_message_rows([None] * 5), offsets)
    ]
    actual_df = ask("offset_audit", user_messages=rows)
    assert_rows_equal(actual_df, [(USER_TOPIC, 0, 5, 1, 3, 201, 194, 2, at(4))])


def test_message_can_be_both_misrouted_and_of_unknown_type(ask):
    purchase, unknown_event = changed(
        {"ann": "P P"}, event_type=["PURCHASE", "purchase"]
    )
    tables = {
        "user_messages": make_message_rows([serialize_event(purchase), None, "{}"]),
        "payment_messages": make_message_rows(
            [serialize_event(unknown_event)], PAYMENT_TOPIC
        ),
    }
    assert_rows_equal(
        ask("ingest_quality", **tables),
        [
            (USER_TOPIC, MONDAY, 3, 1, 1, 0, 1, 0, 1, 0),
            (PAYMENT_TOPIC, MONDAY, 1, 1, 0, 0, 0, 0, 1, 1),
        ],
    )
    assert ask("merge_events", **tables).count() == 4


def test_catalog_price_tolerance_is_inclusive(ask):
    catalog = [("rake", "Garden", 100.0), ("hoe", "Garden", 1.0)]
    sequences = {"ann": "V95:rake V108:rake Ae108.5:rake X:rake P1:rake V1:Rake"}
    assert_rows_equal(
        ask("catalog_audit", sequences, product_catalog=catalog),
        [
            ("rake", "listed", 4, 1, 2),
            ("Rake", "unlisted", 1, None, None),
            ("hoe", "unseen", 0, 0, 0),
        ],
    )


def test_shared_user_id_conflicts_require_same_window(ask):
    rows = changed(
        {"ann": "V@14 V@15 V@29 V", "bob": "V V"}, agent_id=[*"aba", None, "c", None]
    )
    assert_rows_equal(ask("shared_user_ids", rows), [("ann", 2, 1, 3, 1)])


def test_tied_values_get_same_customer_score(ask):
    sequences = {
        "ann": "P0.005 Pnan P-3 P1000000000",
        "bob": "P2@3",
        "cy": "P2@9",
        "never": "F",
    }
    assert_rows_equal(
        ask("customer_value", sequences),
        [
            ("ann", at(3), 4, 1, 1, 4, 1),
            ("bob", at(3), 1, 200, 1, 1, 2),
            ("cy", at(9), 1, 200, 4, 1, 2),
        ],
    )


def test_cohort_retention_includes_weeks_with_no_active_users(ask):
    sequences = {"ann": f"V@{WEEK - 1} P@{2 * WEEK}", "bob": "P", "cy": f"V@{2 * WEEK}"}
    assert_rows_equal(
        ask("cohort_retention", sequences),
        [
            (MONDAY, 0, 2, 2, 1, 1.0),
            (MONDAY, 1, 2, 0, 0, 0.0),
            (MONDAY, 2, 2, 1, 1, 0.5),
            (at(2 * WEEK).date(), 0, 1, 1, 0, 1.0),
        ],
    )
