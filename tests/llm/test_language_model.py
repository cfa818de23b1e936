"""Test the suffix tree language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from footfall.llm.context_tree import (
    INTERPOLATION_WEIGHTS,
    find_frequent_contexts,
    tokenize_texts,
)
from footfall.llm.language_model import TreeSettings, fit_suffix_tree
from footfall.runtime import get_shared_folder
from footfall.sources.folders import Folder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, deduplicate_by_id, split_words


class ReferenceLanguageModel:
    def __init__(self, texts, settings):
        self.depth = settings.max_depth
        self.counts = defaultdict(Counter)
        self.trust = {}
        for history, token in (step for text in texts for step in self.steps(text)):
            for start in range(self.depth + 1):
                self.counts[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.counts.items()
        }
        min_count = settings.min_count
        for context in sorted(
            (c for c in self.counts if c and self.totals[c] >= min_count), key=len
        ):
            total = self.totals[context]
            ratios = [
                (
                    n,
                    (n - 1)
                    / (total - 1)
                    / self.probability(context[1:], token, left_out=1),
                )
                for token, n in self.counts[context].items()
            ]
            gain, weight = max(
                (
                    sum(
                        n * math.log(1 - weight + weight * ratio) for n, ratio in ratios
                    ),
                    weight,
                )
                for weight in INTERPOLATION_WEIGHTS
            )
            if gain >= max(settings.min_gain, settings.min_divergence * total):
                self.trust[context] = weight

    def steps(self, text):
        tokens = (*[None] * self.depth, *split_words(text), None)
        return [
            (tokens[i - self.depth : i], tokens[i])
            for i in range(self.depth, len(tokens))
        ]

    def probability(self, context, token, left_out=0):
        if not context:
            smoothed_total = (
                self.totals[()] - left_out + 0.1 * (len(self.counts[()]) + 1)
            )
            return (self.counts[()][token] - left_out + 0.1) / smoothed_total
        backoff_prob = self.probability(context[1:], token, left_out)
        if context not in self.trust:
            return backoff_prob
        context_prob = (self.counts[context][token] - left_out) / (
            self.totals[context] - left_out
        )
        return backoff_prob + self.trust[context] * (context_prob - backoff_prob)

    def row(self, text):
        steps = self.steps(text)
        return (
            len(steps),
            sum(token in self.counts[()] for _, token in steps),
            self.totals[()],
            sum(math.log10(self.probability((), token)) for _, token in steps),
            sum(math.log10(self.probability(*step)) for step in steps),
        )


def generate_context_dependent_text(seed):
    """Generate text in which the word after "of the" depends on the word before that phrase."""
    rng = random.Random(seed)
    phrases = ["King of the castle", "top of the morning", "end of the road"]
    return " ".join(
        f"{rng.choice(phrases)} filler{rng.randrange(300)}" for _ in range(15)
    )


@pytest.mark.parametrize(
    "settings",
    [TreeSettings(), TreeSettings(3, 1e-3, shard_tokens=9_000, broadcast_counts=500)],
)
def test_scores_match_reference_model(spark, settings):
    training = [
        (n, generate_context_dependent_text(n)) for n in range(60)
    ] + EDGE_CASE_ROWS
    reversed_text = " ".join(reversed(generate_context_dependent_text(100).split()))
    eval_rows = [
        *training,
        (100, generate_context_dependent_text(100)),
        (101, reversed_text),
        (102, "never seen " * 30_000),
    ]
    model = fit_suffix_tree(documents(spark, training), settings)
    scores = model.score(documents(spark, eval_rows), settings.shard_tokens)
    actual = {row.doc_id: row for row in scores.collect()}

    reference = ReferenceLanguageModel(deduplicate_by_id(training).values(), settings)
    assert actual.keys() == deduplicate_by_id(eval_rows).keys()
    for doc_id, text in deduplicate_by_id(eval_rows).items():
        assert actual[doc_id][1:] == pytest.approx(reference.row(text), rel=1e-9)
    assert model.retained_contexts == len(reference.trust)
    assert ("king", "of", "the") in reference.trust
    outcomes = [*reference.counts[()], "an unknown word"]
    assert sum(
        reference.probability(("top", "of", "the"), t) for t in outcomes
    ) == pytest.approx(1)
    assert actual[100].score > actual[100].base_score > actual[101].score


def test_retains_contexts_with_low_relative_frequency(spark):
    rare_texts = ["quartz lantern glows amber", "paper lantern glows white"]
    training = dict(
        enumerate(
            [*map(generate_context_dependent_text, range(4_000)), *rare_texts * 5]
        )
    )
    eval_texts = dict(
        enumerate(
            [
                *rare_texts,
                "quartz lantern unheard",
                "quartz of the road",
                generate_context_dependent_text(-1),
            ]
        )
    )
    model = fit_suffix_tree(documents(spark, training.items()))
    actual = {
        row.doc_id: row
        for row in model.score(documents(spark, eval_texts.items())).collect()
    }

    reference = ReferenceLanguageModel(training.values(), TreeSettings())
    assert ("quartz",) in reference.trust
    for doc_id, text in eval_texts.items():
        assert actual[doc_id][1:] == pytest.approx(reference.row(text), rel=1e-9)
    assert (
        (model.tree.trust > 0).sum() < model.retained_contexts == len(reference.trust)
    )


def test_scores_match_reference_with_only_root_in_memory(spark):
    settings = TreeSettings(broadcast_share=1.0, shard_tokens=700)
    eval_texts = {n: generate_context_dependent_text(n) for n in range(200)}
    training = {n: eval_texts[n] for n in range(60)}
    model = fit_suffix_tree(documents(spark, training.items()), settings)
    actual = model.score(
        documents(spark, eval_texts.items()), settings.shard_tokens
    ).collect()

    reference = ReferenceLanguageModel(training.values(), settings)
    assert sorted(row.doc_id for row in actual) == list(eval_texts)
    for row in actual:
        assert row[1:] == pytest.approx(reference.row(eval_texts[row.doc_id]), rel=1e-9)
    assert (len(model.tree.hashes), model.retained_contexts) == (
        1,
        len(reference.trust),
    )


def test_pruned_search_finds_all_frequent_contexts():
    texts = [*map(generate_context_dependent_text, range(40)), "", "", "", "", "top"]
    reference = ReferenceLanguageModel(texts, TreeSettings())
    for depth, (_, _, counts) in enumerate(
        find_frequent_contexts(tokenize_texts(pa.array(texts)), 4, 3), 1
    ):
        totals = (
            total
            for context, total in reference.totals.items()
            if len(context) == depth
        )
        assert sorted(counts) == sorted(total for total in totals if total > 3)


def test_fit_deletes_intermediate_context_counts(spark):
    settings = TreeSettings(broadcast_share=1.0)
    model = fit_suffix_tree(
        documents(spark, [(n, generate_context_dependent_text(n)) for n in range(20)]),
        settings,
    )
    assert model.retained_contexts > 0
    assert (Folder(spark, get_shared_folder(spark)) / "footfall").names(
        "branches-"
    ) == []


def test_empty_input(spark):
    model = fit_suffix_tree(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0, 0.0, 0.0)
    ]
