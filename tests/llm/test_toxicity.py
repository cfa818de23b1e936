"""Test the string kernel against a reference and the classifier on synthetic and obfuscated insults."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.string_kernel import DECAY, SUBSEQUENCE_LENGTH, MAX_SKIPS, Landmarks
from footfall.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from tests.builders import make_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

INSULTS = ["nitwit", "blockhead", "scoundrel", "numbskull"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def compute_reference_vector(word):
    padded, vector = f"^{word}$", Counter()
    for indices in combinations(range(len(padded)), SUBSEQUENCE_LENGTH):
        if (
            num_skips := indices[-1] - indices[0] + 1 - SUBSEQUENCE_LENGTH
        ) <= MAX_SKIPS:
            vector["".join(padded[i] for i in indices)] += DECAY**num_skips
    return Counter(
        {key: value / math.hypot(*vector.values()) for key, value in vector.items()}
    )


def generate_text_with_word(seed, word, num_prefix_words=30):
    return f"{generate_text(seed, num_prefix_words)} {word} {generate_text(-seed, 10)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text_with_word(n, INSULTS[n % 4] if n < 60 else "neighbour"))
        for n in range(1, 300)
    ]
    labels = [(n, int(n < 60)) for n, _ in rows]
    edge_case_labels = [
        (1, 1),
        (2, 0),
        (None, 1),
        (9001, 1),
        (9002, 0),
        (9004, None),
        (9009, 0),
        (-5, 1),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    return fit_toxicity(
        docs_df, make_dataframe(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


def test_kernel_matches_reference_implementation():
    words = ["nitwit", "nitxwit", "banana", "é😀é", "a", ""]
    vectors = list(map(compute_reference_vector, words))
    expected = np.array(
        [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    )
    landmarks = Landmarks(pa.array(words))
    coefficients = np.arange(6.0)
    assert landmarks.kernel(pa.array(words)) == pytest.approx(expected)
    sums = landmarks.weighted_sums(pa.array(words), coefficients)
    assert sums == pytest.approx(expected @ coefficients)


def test_classifies_held_out_texts(model):
    toxic_texts = [generate_text_with_word(1000 + n, INSULTS[n % 4]) for n in range(50)]
    assert model.scores(pa.array(toxic_texts)).min() >= THRESHOLD
    assert (
        model.scores(pa.array([generate_text(n + 2000, 200) for n in range(200)])).max()
        < THRESHOLD
    )


@pytest.mark.parametrize(
    "disguise",
    ["NITWIT!!", "n.i.t.w.i.t", "block-head", "blockxhead", "scooundrel", "numbskll"],
)
def test_detects_obfuscated_insults(model, disguise):
    assert (
        model.scores(pa.array([generate_text_with_word(1, disguise)]))[0] >= THRESHOLD
    )


@pytest.mark.parametrize(
    "spaced", ["n i t w i t", "B. L. O. C. K. H. E. A. D.", "n\ti\tt\tw\ti\tt"]
)
def test_detects_insults_with_spaced_letters(model, spaced):
    texts = [
        generate_text_with_word(1, spaced),
        "",
        generate_text(2, 40),
        spaced,
        generate_text(3, 40),
    ]
    is_toxic = model.scores(pa.array(texts)) >= THRESHOLD
    assert is_toxic.tolist() == [True, False, False, True, False]


def test_spaced_letters_are_not_flagged_when_benign_or_split_across_texts(model):
    texts = [
        generate_text_with_word(1, "n e i g h b o u r"),
        "a b c d é f",
        "x y",
        "1 2 3",
        "n i t",
        "w i t",
    ]
    assert model.scores(pa.array(texts)).max() < THRESHOLD


def test_keeps_edge_case_rows_and_drops_long_text_with_single_insult(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, generate_text_with_word(1, "nitwit", 50_000))]
    )
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:-1]
    scores = dict(
        score_toxicity(docs_df, model, "score").select("doc_id", "score").collect()
    )
    assert 0 < scores[9001] == scores[9002] < 0.1


def test_empty_tables(spark):
    model = fit_toxicity(documents(spark, []), make_dataframe(spark, [], LABEL_SCHEMA))
    assert model.scores(pa.array(["nitwit", ""])).max() < THRESHOLD
    assert score_toxicity(documents(spark, []), model).collect() == []
