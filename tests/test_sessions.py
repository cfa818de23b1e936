"""Test session counters and audience rules against known cases and an event-by-event replay."""

from itertools import product

import pytest

from footfall.operators import audiences, sessions
from footfall.operators.audiences import (
    AT_RISK,
    CATEGORY_INTEREST,
    FREQUENT,
    OPEN_CART,
    PREMIUM,
)
from footfall.plans.timeline import Timeline
from tests.builders import events
from tests.compare import assert_rows_equal

# Each case is a user's event sequence and the labels expected at each logout.
CASES = {
    "empty session": ("I O", [[]]),
    "cart left open": ("I V A O", [[OPEN_CART]]),
    "cart emptied": ("I V A X O", [[]]),
    "floor at zero": ("I X A O", [[OPEN_CART]]),
    "purchase clears the whole cart": ("I A A P100 O", [[]]),
    "add after a purchase": ("I A P100 A O", [[OPEN_CART]]),
    "failed payment changes nothing": ("I A F2000 O", [[OPEN_CART]]),
    "login does not reset": ("I A I O", [[OPEN_CART]]),
    "a pause does not reset": ("A O@9000000", [[OPEN_CART]]),
    "logout resets": ("I A O O", [[OPEN_CART], []]),
    "open session gives nothing": ("I A O I A", [[OPEN_CART]]),
    "frequent and stays so": (
        "P10 O P10 O P10 O I O",
        [[], [], [FREQUENT], [FREQUENT]],
    ),
    "null prices still count": ("P P P O", [[FREQUENT]]),
    "premium boundary and reset": ("P1500 O P1500.01 O I O", [[], [PREMIUM], []]),
    "NaN is no price": ("Pnan O P2000 O", [[], [PREMIUM]]),
    "NaN hides no price": ("P2000 Pnan O", [[PREMIUM]]),
    "share of exactly 60%": ("Ve Ve Ve V V O", [[CATEGORY_INTEREST, AT_RISK]]),
    "share of 50%": ("Ve V O", [[]]),
    "search counts as a view": ("Se O", [[CATEGORY_INTEREST]]),
    "risk boundary": ("V V V V O V V V S S O", [[], [AT_RISK]]),
    "a removed add still blocks risk": ("V V V V V A X O", [[]]),
    "ties in time go by seq": ("A@5 O@5 X@5 O@5", [[OPEN_CART], []]),
    "time goes before seq": ("O@9 A@1", [[OPEN_CART]]),
    "four labels": (
        "Ve P10 P10 P2000 A O",
        [[OPEN_CART, FREQUENT, PREMIUM, CATEGORY_INTEREST]],
    ),
}


@pytest.fixture(scope="module")
def labelled(spark):
    events_df = events(
        spark, **{name: sequence for name, (sequence, _) in CASES.items()}
    )
    return (
        audiences.label_sessions(sessions.session_table(events_df))
        .orderBy("session_no")
        .collect()
    )


@pytest.mark.parametrize("case", CASES)
def test_labels_at_each_logout(labelled, case):
    assert [row.labels for row in labelled if row.user_id == case] == CASES[case][1]


def replay(sequence):
    """Yield the session number, step number, cart size and lifetime purchases after each event."""
    session_no = step_no = cart_size = lifetime_purchases = 0
    for event_code in sequence.split():
        step_no += 1
        cart_size = {"A": cart_size + 1, "X": max(cart_size - 1, 0), "P": 0}.get(
            event_code, cart_size
        )
        lifetime_purchases += event_code == "P"
        yield session_no, step_no, cart_size, lifetime_purchases
        if event_code == "O":
            session_no = session_no + 1
            step_no = 0
            cart_size = 0


@pytest.mark.usefixtures("small_blocks")
def test_counters_match_replay_for_short_sequences_and_skewed_users(spark):
    sequences = {"".join(codes): " ".join(codes) for codes in product("AXPO", repeat=5)}
    combined = " ".join(sequences.values())
    sequences |= {
        "busy": combined,
        "never leaves": combined.replace("O", "X").replace("P", "A"),
    }
    events_df = events(spark, **sequences)
    assert set(Timeline.of(events_df).busy_users) == {"busy", "never leaves"}

    per_event = [
        (user, *state)
        for user, sequence in sequences.items()
        for state in replay(sequence)
    ]
    per_session = {(user, session_no): rest for user, session_no, *rest in per_event}
    counters = ("open_cart", "lifetime_purchases")
    assert_rows_equal(
        sessions.sessionize(events_df).select(
            "user_id", "session_no", "step_no", *counters
        ),
        per_event,
    )
    assert_rows_equal(
        sessions.session_table(events_df).select(
            "user_id", "session_no", "total_events", *counters
        ),
        [(*key, *rest) for key, rest in per_session.items()],
    )


def test_thresholds_category_and_rules_are_configurable(spark):
    sessions_df = sessions.session_table(
        events(spark, ann="V P20 O F O"), category="Garden"
    )
    rules = [
        audiences.Rule("it's ${stuck} \\", "failed_payments > 0"),
        audiences.premium_rule(above=10),
        audiences.category_rule(share=1),
    ]
    assert_rows_equal(
        audiences.detections(sessions_df, rules).select("session_no", "audiences"),
        [(0, f"{PREMIUM} | {CATEGORY_INTEREST}"), (1, "it's ${stuck} \\")],
    )


def test_user_state_covers_only_the_open_session(spark):
    sessions_df = sessions.session_table(
        events(spark, gone="Ve A P9 O", here="P5 O Se V A A X P-1 A")
    )
    counters = (
        "view_count",
        "category_views",
        "cart_adds",
        "open_cart",
        "max_purchase",
    )
    assert_rows_equal(
        sessions.user_state(sessions_df).select(
            "user_id", *counters, "lifetime_purchases"
        ),
        [("gone", 0, 0, 0, 0, 0.0, 1), ("here", 2, 1, 3, 1, 0.0, 2)],
    )


def test_abandoned_sessions_exclude_sessions_with_purchases(spark):
    sessions_df = sessions.session_table(
        events(spark, removed="A X O", bought="A P A O", still_in="A")
    )
    assert_rows_equal(
        sessions.filter_abandoned_sessions(sessions_df).select("user_id"),
        [("removed",)],
    )
