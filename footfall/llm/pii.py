"""Detect and mask PII with weak supervision, using only built-in SQL functions.

The finders in :mod:`footfall.llm.pii_labelers` generate candidate spans, and its labeling functions
vote on them. A single aggregation counts each combination of votes and span features across the
corpus. Expectation-maximisation estimates labeler reliabilities from those counts, and the
resulting soft labels train a logistic span classifier. The classifier is compiled to a SQL
expression, so inference needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from footfall.functions.sql import string_literals, named_struct
from footfall.llm.label_model import (
    POSITIVE_PRIOR,
    estimate_reliabilities,
    logit,
    compute_posteriors,
)
from footfall.llm.logistic import fit_logistic
from footfall.llm.pii_labelers import (
    CANDIDATE_FINDERS,
    KINDS,
    LABELERS,
    CandidateFinder,
)
from footfall.llm.sql_lists import let, running

_TEXT = "coalesce(string(text), '')"
_CONTEXT_CHARACTERS = 40

# Span features the classifier uses in addition to the labeler votes and the PII kind.
_SHAPE_FEATURES = {
    "long": "length(c.value) >= 16",
    "has_digit": "c.value RLIKE '[0-9]'",
    "has_space": "contains(c.value, ' ')",
    "opens_sentence": r"c.before RLIKE r'(?:^|[.!?]\s+|\n)\z'",
}


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and classifier weights for votes, shape features and PII kinds."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]
    kind_biases: tuple[float, ...]

    def probability(self, span: str) -> str:
        """Build a SQL expression for the probability that a candidate span is PII."""
        terms = [
            f"{weight!r}D * {span}.features[{i}]"
            for i, weight in enumerate(self.weights)
        ]
        bias = f"array({', '.join(f'{bias!r}D' for bias in self.kind_biases)})[{span}.kind_no]"
        return f"1 / (1 + exp(-({' + '.join([bias, *terms])})))"


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit a span model on the unlabeled candidates of all rows, or use the priors if none exist.

    Collects one row per combination of kind, votes and shape features, of which there are few.
    """
    candidates = docs.selectExpr(f"inline({_candidates_expr()})")
    count_rows = sorted(candidates.groupBy("kind_no", "features").count().collect())
    features = np.array([row.features for row in count_rows]).reshape(
        -1, len(LABELERS) + len(_SHAPE_FEATURES)
    )
    one_hot_kinds = np.eye(len(KINDS))[[row.kind_no for row in count_rows]]
    counts = np.array([row["count"] for row in count_rows], float)

    votes = features[:, : len(LABELERS)]
    reliabilities = estimate_reliabilities(votes, counts)
    prior = [
        *logit(reliabilities),
        *[0] * len(_SHAPE_FEATURES),
        *[logit(POSITIVE_PRIOR)] * len(KINDS),
    ]
    soft_labels = compute_posteriors(votes, reliabilities)
    coefficients = fit_logistic(
        np.hstack([features, one_hot_kinds]), soft_labels, counts, np.array(prior)
    )
    weights, biases = (
        tuple(part.tolist()) for part in np.split(coefficients, [features.shape[1]])
    )
    return SpanModel(dict(zip(LABELERS, reliabilities.tolist())), weights, biases)


def find_pii_spans(
    docs: DataFrame, model: SpanModel, threshold: float = 0.6, output_col: str = "spans"
) -> DataFrame:
    """Add a column of the PII spans in each row's full text, sorted by start and then by kind.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``probability``
    and a ``certain`` flag. Certain spans are always kept, even if they overlap. Other spans must
    reach ``threshold`` and must not be contained in an earlier span. Null or empty text has no
    spans. Each row's result depends only on its text, and empty input returns no rows.
    """
    fields = {name: f"s.{name}" for name in ("start", "end", "probability")}
    span = named_struct(kind=_kind_name("s"), **fields, certain="NOT s.doubtful")
    return docs.withColumn(
        output_col,
        expr(f"transform({_accepted_spans_expr(model, threshold)}, s -> {span})"),
    )


def mask_pii_spans(
    docs: DataFrame, model: SpanModel, threshold: float = 0.6
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Null text and all other characters, rows
    and columns are left unchanged.
    """
    previous_end = "if(at = 0, 0, found[at - 1].byte_end)"
    preceding_text = (
        f"string(substring(bytes, {previous_end} + 1, s.byte_start - {previous_end}))"
    )
    masked_segment = f"if(s.byte_start < {previous_end}, '', concat({preceding_text}, '[', upper({_kind_name('s')}), ']'))"
    trailing_text = "string(substring(bytes, element_at(found, -1).byte_end + 1))"
    concatenated = f"concat(array_join(transform(found, (s, at) -> {masked_segment}), ''), {trailing_text})"
    masked_text = f"if(size(found) = 0, string(text), {let('bytes', f'binary({_TEXT})', concatenated)})"
    return docs.withColumn(
        "text", expr(let("found", _accepted_spans_expr(model, threshold), masked_text))
    )


def _kind_name(span: str) -> str:
    return f"array({string_literals(KINDS)})[{span}.kind_no]"


def _accepted_spans_expr(model: SpanModel, threshold: float) -> str:
    """Build SQL for the sorted accepted spans, replacing ``byte_end`` with its running maximum."""
    sort_fields = {
        name: f"s.{name}"
        for name in ("start", "kind_no", "doubtful", "end", "byte_start")
    }
    scored_span = named_struct(
        **sort_fields, byte_end="s.byte_end", probability=model.probability("s")
    )
    likely_spans = (
        f"sort_array(filter(transform({_candidates_expr()}, s -> {scored_span}),"
        f" s -> NOT s.doubtful OR s.probability >= {threshold}))"
    )
    extended_span = named_struct(
        **sort_fields, byte_end="reach[n]", probability="s.probability"
    )
    accepted_spans = (
        f"filter(transform(likely, (s, n) -> {extended_span}),"
        " (s, n) -> n = 0 OR NOT s.doubtful OR reach[n] > reach[n - 1])"
    )
    running_max_end = running("transform(likely, s -> s.byte_end)", "greatest({}, {})")
    return let("likely", likely_spans, let("reach", running_max_end, accepted_spans))


def _candidates_expr() -> str:
    """Build SQL for an array of all finders' candidate spans in the ``text`` column."""
    finder_exprs = ", ".join(
        f"if({finder.hint}, {_matches_expr(finder)}, array())"
        for finder in CANDIDATE_FINDERS
    )
    return let(
        "body", _TEXT, let("has_digit", "body RLIKE '[0-9]'", f"concat({finder_exprs})")
    )


def _matches_expr(finder: CandidateFinder) -> str:
    """Build SQL for one finder's candidate spans in ``body``.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """
    pattern = f"r'{finder.pattern}'"
    match_with_context = named_struct(
        value="value",
        before=f"right(gaps[n], {_CONTEXT_CHARACTERS})",
        after=f"left(gaps[n + 1], {_CONTEXT_CHARACTERS})",
        end="ends[n]",
        byte_end="byte_ends[n]",
    )
    shape_features = ", ".join(
        f"int({feature})" for feature in _SHAPE_FEATURES.values()
    )
    candidate = named_struct(
        kind_no=str(KINDS.index(finder.kind)),
        doubtful=str(finder.rule is None),
        start="c.end - length(c.value)",
        end="c.end",
        byte_start="c.byte_end - octet_length(c.value)",
        byte_end="c.byte_end",
        features=f"concat({finder.ballot()}, array({shape_features}))",
    )
    valid_matches = f"filter(transform(hits, (value, n) -> {match_with_context}), c -> {finder.rule or 'true'})"
    spans = f"transform({valid_matches}, c -> {candidate})"
    for name, length_fn in (("ends", "length"), ("byte_ends", "octet_length")):
        segment_lengths = (
            f"transform(hits, (value, n) -> {length_fn}(gaps[n]) + {length_fn}(value))"
        )
        spans = let(name, running(segment_lengths, "{} + {}"), spans)
    spans_or_empty = (
        f"if(size(hits) = 0, array(), {let('gaps', f'split(body, {pattern})', spans)})"
    )
    return let("hits", f"regexp_extract_all(body, {pattern}, 0)", spans_or_empty)
