"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and a binary classifier over byte n-grams predicts each of its bits
(Dietterich and Bakiri, 1995). The predicted language is the one whose codeword minimises the loss,
with each bit weighted by its reliability for that language (Escalera, Pujol and Radeva,
"On the decoding process in ternary error-correcting output codes", 2010).

Each bit's classifier uses the log ratio of n-gram frequencies between its positive and negative
languages, counted over all labelled text. Only calibration and reliability are fitted on a sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from footfall.functions.sql import columns
from footfall.llm.arrays import GOLDEN_RATIO_64, sliding_uint64, reduce_lists
from footfall.llm.documents import (
    Batches,
    flatten_to_bytes,
    map_batches,
    apply_text_udf,
    text_slices,
)
from footfall.llm.logistic import fit_logistic
from footfall.plans.ranking import get_top_n_per_group

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 4)
_FEATURE_BITS = 16
# Also used as the sentinel feature index for n-grams that would run past the end of their text.
_NUM_FEATURES = 1 << _FEATURE_BITS
_POSITION_BATCH_SIZE = 1 << 16
# Smoothing term added to a text's byte length when averaging its evidence.
_NEUTRAL_BYTES = 10
_MAX_EXHAUSTIVE_LANGUAGES = 5


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model: a codeword matrix (languages x bits, +1 or -1) and one classifier per bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray
    reliability: np.ndarray

    def decode(self, evidence: np.ndarray) -> np.ndarray:
        """Convert evidence (texts x bits) to language probabilities (texts x languages)."""
        logits = evidence * self.calibration
        losses = sum(
            np.logaddexp(0, -sign * logits)
            @ (self.reliability * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        odds = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        return odds / odds.sum(axis=1, keepdims=True)


def make_codewords(num_langs: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or else pick the best of many random codes."""
    if num_langs <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2, 2**num_langs // 2))
        return 2 * (splits >> np.arange(num_langs)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_splits = np.tile(
        2 * (np.arange(num_langs) % 2) - 1, (math.ceil(6 * math.log2(num_langs)), 1)
    )
    codes = (rng.permuted(balanced_splits, axis=1).T for _ in range(200))
    return min(
        codes,
        key=lambda code: (1.0 * code @ code.T)[np.triu_indices(num_langs, 1)].max(),
    )


def fit_languages(docs: DataFrame, sample_per_language: int = 500) -> LanguageModel:
    """Train a model on all rows with a non-null ``lang`` and at least one letter in ``text``.

    Classifiers are calibrated on at most ``sample_per_language`` rows per language. Training rows
    are not deduplicated. If no rows qualify, the model labels every text as undetermined.
    """
    labelled_df = docs.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
    row_counts = dict(labelled_df.groupBy("lang").count().collect())
    languages = sorted(row_counts)
    codewords = make_codewords(len(languages))
    weights = _fit_bit_weights(labelled_df, languages, codewords)

    lang_ids, evidence = _sample_evidence(
        labelled_df, row_counts, weights, sample_per_language
    )
    sample_counts = np.bincount(lang_ids, minlength=len(languages))
    labels = codewords[lang_ids] > 0
    sample_weights = sample_counts.max(initial=0) / sample_counts[lang_ids]
    # Fit without an intercept so that a text with no evidence favours no language.
    calibration = np.concatenate(
        [
            fit_logistic(
                x[:, None], y, sample_weights, prior=np.array([5.0]), penalty=0.01
            )
            for x, y in zip(evidence.T, labels.T)
        ]
    )
    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, lang_ids, (evidence > 0) == labels)
    reliability = correct_counts / correct_counts.mean(axis=1, keepdims=True)
    return LanguageModel(languages, codewords, weights, calibration, reliability)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_margin: float = 0.5,
    output: str = "language",
) -> DataFrame:
    """Add a struct column with ``lang``, ``score`` (probability), ``runner_up`` and ``ambiguous``.

    A prediction is ambiguous if its margin over the runner-up is below ``min_margin``; ties are
    broken by language name. Null texts and texts with no letters get ``und`` with a score of 0 and
    are ambiguous. Each row is classified by its text alone, and empty input produces empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return_type = (
        "struct<lang: string, score: double, runner_up: string, ambiguous: boolean>"
    )
    prediction = apply_text_udf(
        docs.sparkSession,
        lambda texts: _identify_batch(model_bc.value, min_margin, texts),
        return_type,
    )
    return docs.withColumn(output, prediction)


def _identify_batch(
    model: LanguageModel, min_margin: float, texts: pa.Array
) -> pa.Array:
    # Pad with two zero-probability classes to handle models with fewer than two languages.
    probabilities = np.pad(
        model.decode(_compute_evidence(model.weights, texts)), ((0, 0), (0, 2))
    )
    names = pa.array([*model.languages, None, None], pa.string())
    ranking = np.argsort(-probabilities, axis=1, kind="stable")[:, :2]
    ranking[~np.asarray(pc.match_substring_regex(texts, r"\p{L}"), bool)] = len(
        model.languages
    )
    top_score, runner_up_score = np.take_along_axis(probabilities, ranking, axis=1).T
    fields = {
        "lang": names.take(ranking[:, 0]).fill_null(UNDETERMINED),
        "score": top_score,
        "runner_up": names.take(ranking[:, 1]),
        "ambiguous": top_score - runner_up_score < min_margin,
    }
    return pa.record_batch(fields).to_struct_array()


def _iter_hashed_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (row slice, hashed n-grams, per-text offsets) for each batch and n-gram order."""
    for rows in text_slices(texts):
        lowered = pc.utf8_lower(texts[rows]).cast(pa.string())
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(" ", lowered, " ", "")
        )
        byte_windows = sliding_uint64(data)
        for start in range(0, len(data), _POSITION_BATCH_SIZE):
            batch = byte_windows[start : start + _POSITION_BATCH_SIZE].copy()
            for order in _NGRAM_ORDERS:
                hashes = (
                    (batch & (1 << 8 * order) - 1) + (order << 56)
                ) * GOLDEN_RATIO_64
                features = (hashes >> 64 - _FEATURE_BITS).view(np.int64)
                overruns = (offsets[1:, None] - start - np.arange(1, order)).ravel()
                features[overruns[(overruns >= 0) & (overruns < len(batch))]] = (
                    _NUM_FEATURES
                )
                yield rows, features, np.clip(offsets - start, 0, len(batch))


def _compute_evidence(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return mean log ratios (texts x bits), scaled by each text's fraction of known n-grams."""
    tables = [*weights, weights.any(axis=0) / len(_NGRAM_ORDERS)]
    sums = np.zeros((len(texts), len(tables)))
    for rows, features, offsets in _iter_hashed_ngrams(texts):
        for column, table in enumerate(tables):
            sums[rows, column] += reduce_lists(np.add, table.take(features), offsets)
    means = sums / (pc.binary_length(texts).to_numpy()[:, None] + _NEUTRAL_BYTES)
    return means[:, :-1] * means[:, -1:]


def _count_ngrams(languages: list[str], batches: Batches) -> Batches:
    for batch in batches:
        lang_ids = pc.index_in(
            batch["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        for lang_id in np.unique(lang_ids):
            counts = np.zeros(_NUM_FEATURES + 1, np.int64)
            for _, features, _ in _iter_hashed_ngrams(
                batch["text"].filter(lang_ids == lang_id)
            ):
                counts += np.bincount(features, minlength=len(counts))
            seen = np.flatnonzero(counts[:_NUM_FEATURES])
            yield pa.record_batch(
                {
                    "language": np.full(len(seen), lang_id),
                    "feature": seen,
                    "n": counts[seen],
                }
            )


def _fit_bit_weights(
    labelled_df: DataFrame, languages: list[str], codewords: np.ndarray
) -> np.ndarray:
    """Fit weights (bits x features), collecting at most one row per language and hashed feature."""
    schema = "language int, feature bigint, n bigint"
    counts_df = map_batches(labelled_df, partial(_count_ngrams, languages), schema)
    summed = (
        counts_df.groupBy("language", "feature").agg(*columns(n="sum(n)")).toArrow()
    )
    counts = np.zeros((len(languages), _NUM_FEATURES + 1))
    counts[summed["language"].to_numpy(), summed["feature"].to_numpy()] = summed[
        "n"
    ].to_numpy()
    totals = counts.sum(axis=1, keepdims=True)
    # Apply the same smoothing to both classes so that unseen n-grams get zero weight.
    smoothing = 0.5 / totals.min(initial=1e12)
    class_masks = [1.0 * (codewords == sign).T for sign in (1, -1)]
    pos, neg = (
        mask / np.maximum(mask.sum(axis=1, keepdims=True), 1) for mask in class_masks
    )
    return np.log(
        (pos @ (counts / totals) + smoothing) / (neg @ (counts / totals) + smoothing)
    )


def _sample_evidence(
    labelled_df: DataFrame,
    row_counts: dict[str, int],
    weights: np.ndarray,
    sample_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return language indices and evidence for each language's lowest-hash distinct texts."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(_compute_evidence(weights, texts)), pa.list_(pa.float64()))

    fractions = [
        lit(x) for lang, n in row_counts.items() for x in (lang, 2 * sample_size / n)
    ]
    sample_df = (
        labelled_df.selectExpr("*", "xxhash64(text) / pow(2, 64) + 0.5 AS lot")
        .filter(
            col("lot")
            <= create_map(*fractions).cast("map<string, double>")[col("lang")]
        )
        .withColumn(
            "evidence",
            apply_text_udf(labelled_df.sparkSession, score_batch, "array<double>"),
        )
        .groupBy("lang", "lot")
        .agg(*columns(evidence="first(evidence)"))
    )
    sample = (
        get_top_n_per_group(sample_df, ["lang"], "lot", sample_size)
        .toArrow()
        .sort_by("lot")
    )
    lang_ids = pc.index_in(
        sample["lang"], pa.array(sorted(row_counts), pa.string())
    ).to_numpy()
    return lang_ids, pc.list_flatten(sample["evidence"]).to_numpy().reshape(
        -1, len(weights)
    )
