"""Test language identification on held-out texts in synthetic languages."""

from itertools import combinations

import numpy as np
import pytest

from footfall.llm.language_id import (
    LanguageModel,
    fit_languages,
    identify_languages,
    make_codewords,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

SYLLABLES = {
    "aa": "th er on an re he in ed",
    "bb": "sch ein ung er en ge ich ü",
    "cc": "é ou eau on re le ai ment",
    "dd": "ción os as ra que ñ do en",
    "ee": "ст но ра ен ов ко ли",
    "ff": "の に は を た が で",
    "gg": "kk aa ll in en uo ää",
}


def make_labeled_texts(seeds, num_words):
    return [
        (seed, generate_text(seed, num_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, generate_text(1, 50), None), (2, None, "zz"), (3, "123", "zz")]
    return fit_languages(
        documents(spark, make_labeled_texts(range(30), 60) * 2 + invalid_rows, "lang"),
        20,
    )


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (4, 4), (5, 8), (12, 8), (100, 10)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    assert (
        min((a != b).sum() for a, b in combinations(make_codewords(languages), 2))
        >= distance
    )


def test_decode_corrects_single_bit_errors():
    codewords = make_codewords(4)
    model = LanguageModel(
        list("abcd"), codewords, None, np.full(7, 3.0), np.ones(codewords.shape)
    )
    corrupted = codewords[2] * (1 - 2 * np.eye(7))
    assert (model.decode(corrupted).argmax(axis=1) == 2).all()


def test_accuracy_on_held_out_texts(spark, model):
    held_out_docs = documents(spark, make_labeled_texts(range(100, 130), 15), "lang")
    predictions = identify_languages(held_out_docs, model).collect()
    assert model.languages == list(SYLLABLES)
    assert np.mean([row.language.lang == row.lang for row in predictions]) >= 0.99
    assert np.mean([row.language.ambiguous for row in predictions]) <= 0.05


def test_handles_edge_cases_and_scores_full_text(spark, model):
    mixed_text = (
        generate_text(1, 2_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 40_000, SYLLABLES["bb"])
    )
    rows = [*EDGE_CASE_ROWS, (1, mixed_text), (2, "12 + 34 = 46 😀"), (3, "אבג דהו")]
    scored_rows = identify_languages(
        documents(spark, rows), model, output="score"
    ).collect()
    predictions = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows)
    assert {predictions[doc_id] for doc_id in (2, 9001, 9002, 9003)} == {
        ("und", 0.0, None, True)
    }
    assert predictions[1].lang == "bb"
    assert predictions[3].lang in SYLLABLES and predictions[3].ambiguous
    assert all(0 <= result.score <= 1 for result in predictions.values())


@pytest.mark.parametrize(
    "training, expected", [([], "und"), ([(1, "only one", "aa")], "aa")]
)
def test_fewer_than_two_languages(spark, training, expected):
    model = fit_languages(documents(spark, training, "lang"))
    [prediction] = identify_languages(documents(spark, [(1, "word")]), model).collect()
    assert prediction.language.lang == expected
    assert identify_languages(documents(spark, []), model).collect() == []
