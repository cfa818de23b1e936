"""Plain-language audience briefs for campaign planners."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from footfall.functions import strict_json
from footfall.functions.events import IS_BROWSE
from footfall.functions.sql import columns, evaluate_once, string_literal
from footfall.operators import audiences
from footfall.operators.sessions import session_table
from footfall.plans.lineage import materialise

# Takes a prompt and returns the model's response. It is called on the executors.
LanguageModel = Callable[[str], str]

_DESCRIPTION_TEMPLATE = (
    "%d users in %d sessions, most often of profile %s. A session has %.1f views and "
    "%.1f cart additions on average; %.0f%% of them buy and %.0f%% leave a filled cart."
)
_PROMPT_TEMPLATE = "Describe audience %s (profile %s, category %s) as JSON with description and suggestion."
_UNKNOWN = "'unknown'"
_SUGGESTIONS = {
    audiences.OPEN_CART: "Send a reminder that shows the products left in the cart.",
    audiences.FREQUENT: "Invite them to a loyalty programme with early access to sales.",
    audiences.PREMIUM: "Offer personal service and high-end bundles rather than discounts.",
    audiences.CATEGORY_INTEREST: "Announce new devices and the accessories that go with them.",
    audiences.AT_RISK: "Help them decide with comparisons or a small first-order coupon.",
}
_DEFAULT_SUGGESTION = "Try a small campaign against a control group first."


def audience_facts(events: DataFrame) -> DataFrame:
    """Summarise each audience's size, average behaviour, and most common profile and category.

    Uses each user's latest reported profile within the audience and their most browsed category.
    """
    user_aggs = columns(
        profile="max_by(agent_type, if(agent_type IS NULL, NULL, session_no))",
        sessions="count(*)",
        views="sum(view_count)",
        adds="sum(cart_adds)",
        buying="count_if(purchases > 0)",
        open_carts="count_if(open_cart > 0)",
    )
    audience_aggs = columns(
        users="count(*)",
        sessions="sum(sessions)",
        main_profile="mode(profile, true)",
        main_category="mode(category, true)",
        views_per_session="sum(views) / sum(sessions)",
        adds_per_session="sum(adds) / sum(sessions)",
        buying_share="sum(buying) / sum(sessions)",
        open_cart_share="sum(open_carts) / sum(sessions)",
    )
    top_categories = (
        events.where(f"{IS_BROWSE} AND category IS NOT NULL")
        .groupBy("user_id", "category")
        .count()
        .groupBy("user_id")
        .agg(*columns(category="min_by(category, (-count, category))"))
    )
    return (
        audiences.detections(session_table(events))
        .selectExpr("*", "explode(labels) AS audience")
        .groupBy("audience", "user_id")
        .agg(*user_aggs)
        .join(top_categories, "user_id", "left")
        .groupBy("audience")
        .agg(*audience_aggs)
    )


def describe_audiences(
    events: DataFrame,
    model: LanguageModel | None = None,
    replies: DataFrame | None = None,
) -> DataFrame:
    """Return one row per audience with metrics, a ``description`` and a campaign ``suggestion``.

    ``written_by`` records the source of the text. In priority order: the latest valid response to
    the audience's prompt in ``replies`` (``log``), a new ``model`` response, a logged response to
    a fallback prompt without the category and/or profile, and finally a ``template``.
    """
    facts = materialise(audience_facts(events), "audience-facts")
    prompt_exprs = ", ".join(
        f"format_string({string_literal(_PROMPT_TEMPLATE)}, audience, {profile}, {category})"
        for profile in (f"coalesce(main_profile, {_UNKNOWN})", _UNKNOWN)
        for category in (f"coalesce(main_category, {_UNKNOWN})", _UNKNOWN)
    )
    prompts = facts.selectExpr(
        "audience", f"posexplode(array({prompt_exprs})) AS (choice, prompt)"
    )
    candidates = _build_template_briefs(facts)
    pending_prompts = prompts.where("choice = 0")
    if replies is not None:
        latest_reply_agg = columns(
            newest="max_by((description, suggestion), (answered_at, reply_id))"
        )
        latest_replies = (
            _parse_responses(replies.where("status = 'ok'"))
            .groupBy("prompt")
            .agg(*latest_reply_agg)
        )
        logged_briefs = prompts.join(latest_replies, "prompt").selectExpr(
            "*", "newest.*", "'log' AS written_by"
        )
        candidates = candidates.union(logged_briefs.select(*candidates.columns))
        pending_prompts = pending_prompts.join(latest_replies, "prompt", "left_anti")
    if model is not None:
        candidates = candidates.union(
            _query_model(model, pending_prompts).select(*candidates.columns)
        )
    best_brief_agg = columns(
        brief="min_by((description, suggestion, written_by), choice)"
    )
    selected_briefs = (
        candidates.groupBy("audience")
        .agg(*best_brief_agg)
        .select("audience", "brief.*")
    )
    return facts.join(selected_briefs, "audience")


def _build_template_briefs(facts: DataFrame) -> DataFrame:
    format_args = (
        f"users, sessions, coalesce(main_profile, {_UNKNOWN}), views_per_session, "
        "adds_per_session, 100 * buying_share, 100 * open_cart_share"
    )
    when_clauses = " ".join(
        f"WHEN {string_literal(label)} THEN {string_literal(text)}"
        for label, text in _SUGGESTIONS.items()
    )
    return facts.selectExpr(
        "audience",
        "double('inf') AS choice",
        f"format_string({string_literal(_DESCRIPTION_TEMPLATE)}, {format_args}) AS description",
        f"CASE audience {when_clauses} ELSE {string_literal(_DEFAULT_SUGGESTION)} END AS suggestion",
        "'template' AS written_by",
    )


def _query_model(model: LanguageModel, prompts: DataFrame) -> DataFrame:
    """Return valid model responses, materialised so later reads do not call the model again."""

    @pandas_udf("string")
    def call_model(prompt_batch: pd.Series) -> pd.Series:
        return prompt_batch.map(model)

    responses = materialise(prompts.withColumn("body", call_model("prompt")), "answers")
    return _parse_responses(responses).selectExpr("*", "'model' AS written_by")


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Parse ``body`` as a JSON object, keeping rows with a non-blank description and suggestion."""
    parsed_body = strict_json.decode("body", "description variant, suggestion variant")
    text_fields = {
        name: strict_json.as_string(f"brief.{name}")
        for name in ("description", "suggestion")
    }
    return (
        evaluate_once(responses.where(strict_json.is_object("body")), brief=parsed_body)
        .select("*", *columns(**text_fields))
        .where(" AND ".join(rf"{name} RLIKE r'\S'" for name in text_fields))
    )
