"""Test audience briefs using a stub language model with synthetic responses."""

import json

import pytest

from footfall.model import TABLE_SCHEMAS
from footfall.operators import audiences, briefs
from tests.builders import at, events, make_dataframe


@pytest.fixture(scope="module")
def history(spark):
    return events(spark, ann="V A O V V P A O", bob="P2000 O")


def test_renders_template_from_metrics_without_model(history):
    briefs_by_audience = {
        row.audience: row for row in briefs.describe_audiences(history).collect()
    }
    assert briefs_by_audience.keys() == {audiences.OPEN_CART, audiences.PREMIUM}
    brief = briefs_by_audience[audiences.OPEN_CART]
    assert brief.written_by == "template" and "reminder" in brief.suggestion
    assert "1.5 views" in brief.description and "50% of them buy" in brief.description


def test_prompt_omits_user_ids_and_invalid_response_falls_back_to_template(history):
    def stub_model(prompt):
        response = json.dumps({"description": prompt, "suggestion": "Free shipping."})
        return "Sorry." if "PREMIUM" in prompt else response

    briefs_by_audience = {
        row.audience: row
        for row in briefs.describe_audiences(history, stub_model).collect()
    }
    brief = briefs_by_audience[audiences.OPEN_CART]
    assert (brief.written_by, brief.suggestion) == ("model", "Free shipping.")
    assert "category Garden" in brief.description and "ann " not in brief.description
    assert briefs_by_audience[audiences.PREMIUM].written_by == "template"


def test_uses_latest_valid_logged_reply(spark, history):
    def make_reply_row(offset_seconds, audience, category, description, status="ok"):
        prompt = (
            f"Describe audience {audience} (profile REGULAR, category {category})"
            " as JSON with description and suggestion."
        )
        body = json.dumps({"description": description, "suggestion": "A voucher."})
        return 100 - offset_seconds, at(offset_seconds), prompt, status, body

    reply_rows = [
        make_reply_row(1, audiences.OPEN_CART, "Garden", "older"),
        make_reply_row(2, audiences.OPEN_CART, "Garden", "newest good"),
        make_reply_row(3, audiences.OPEN_CART, "Garden", "withheld", status="filtered"),
        make_reply_row(4, audiences.OPEN_CART, "Garden", 7),
        make_reply_row(5, audiences.OPEN_CART, "Garden", " "),
        make_reply_row(6, audiences.OPEN_CART, "unknown", "less specific"),
        make_reply_row(7, audiences.PREMIUM, "unknown", "no category"),
    ]
    replies_df = make_dataframe(spark, reply_rows, TABLE_SCHEMAS["model_replies"])
    briefs_df = briefs.describe_audiences(history, replies=replies_df).select(
        "description", "written_by"
    )
    assert sorted(briefs_df.collect()) == [
        ("newest good", "log"),
        ("no category", "log"),
    ]


def test_uses_latest_non_null_user_profile(spark):
    profile_expr = "array('WAVERER', 'BIG_SPENDER', NULL)[int(seq div 2)] AS agent_type"
    events_df = events(spark, ann="A O A O A O").selectExpr(
        "* EXCEPT (agent_type)", profile_expr
    )
    assert briefs.audience_facts(events_df).first().main_profile == "BIG_SPENDER"
