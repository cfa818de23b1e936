"""Toxicity scoring with a subsequence-kernel SVM trained on labelled sentences.

Scores are max-pooled from words to sentences to documents, so an insult is detected regardless of
document length. Words are lowercased and stripped of non-alphanumeric characters, spaced-out
letters are also scored as one word, and the kernel in :mod:`footfall.llm.string_kernel` tolerates
inserted or deleted letters.

Labels may apply to sentences or whole documents. Every sentence in a clean text is treated as
clean. In a toxic text, the label is assigned to the sentences whose words have the highest log
odds, each represented by its most toxic word (Andrews, Tsochantaridis and Hofmann, "Support vector
machines for multiple-instance learning", 2002). There is no built-in blocklist.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from footfall.functions.sql import columns
from footfall.llm.arrays import (
    sizes_to_offsets,
    owners,
    slice_by_size,
    concat_ranges,
    reduce_lists,
    run_starts,
)
from footfall.llm.documents import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    apply_text_udf,
    text_slices,
    select_id_and_text,
)
from footfall.llm.logistic import fit_logistic, sigmoid
from footfall.llm.string_kernel import KernelMachine, Landmarks, fit_kernel_machine

THRESHOLD = 0.7

_LOOKUP_BYTES = 16 * CHUNK_BYTES
_STEM_LENGTHS = range(3, 9)
_MIN_SPACED_LETTERS = 3
# A sentence is labelled toxic if it has a word that is at least _MIN_ODDS times more likely in
# toxic texts, with log odds of at least _MIN_SHARE_OF_MAX times the maximum in its text.
_MIN_ODDS = 4.0
_MIN_SHARE_OF_MAX = 0.75
_MINING_PASSES = 3
_MINED_WORDS = 1_500
# Prior for the slope and intercept that map a margin to log odds.
_PRIOR_CALIBRATION = np.array([4.0, 0.0])

_SAMPLE_SCHEMA = pa.schema({"text": pa.string(), "toxic": pa.int32()})
_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_MODEL_SCHEMA = pa.schema(
    {
        "landmarks": pa.list_(pa.string()),
        "coefficients": _FLOAT_LIST_TYPE,
        "calibration": _FLOAT_LIST_TYPE,
    }
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``sample_rows`` and ``sample_bytes`` cap the sample for each label."""

    sample_rows: int = 4_000
    sample_bytes: int = 8 << 20
    landmarks: int = 600
    cost: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the logistic calibration that maps its margins to probabilities."""

    machine: KernelMachine
    calibration: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            np.polyval(self.calibration, _compute_max_margins(self.machine, texts))
        )


def fit_toxicity(
    docs: DataFrame,
    labels_df: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on a capped sample of the documents that ``labels_df`` marks ``toxic`` 0 or 1.

    Rows without an id or label are ignored, and an id with both labels is treated as toxic. If
    there are no toxic training examples, the model scores nothing as toxic.
    """

    def train_partition(batches: Batches) -> Batches:
        sample = pa.Table.from_batches(
            (batch.cast(_SAMPLE_SCHEMA) for batch in batches), _SAMPLE_SCHEMA
        )
        model = _train(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1, settings
        )
        params = {
            "landmarks": [model.machine.landmarks.words.to_pylist()],
            "coefficients": [model.machine.coefficients],
            "calibration": [model.calibration],
        }
        yield pa.record_batch(params, _MODEL_SCHEMA)

    sample_df = (
        _sample_per_label(docs, labels_df, settings)
        .repartition(1)
        .sortWithinPartitions("toxic", "n")
    )
    schema = (
        "landmarks array<string>, coefficients array<double>, calibration array<double>"
    )
    model_rows = map_batches(
        sample_df.select(*_SAMPLE_SCHEMA.names), train_partition, schema
    ).collect()
    # Spark schedules no task when it knows the sample is empty, so there may be no model row.
    [(words, coefficients, calibration)] = model_rows or [([], [], _PRIOR_CALIBRATION)]
    svm = KernelMachine(Landmarks(pa.array(words, pa.string())), np.array(coefficients))
    return ToxicityModel(svm, np.array(calibration))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a column with each document's probability of being toxic.

    Each row is scored independently on its full text. Null or empty text scores the same as clearly
    harmless text, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = apply_text_udf(
        docs.sparkSession, lambda t: pa.array(broadcast_model.value.scores(t)), "double"
    )
    return docs.withColumn(output_col, score)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input columns."""
    wrapped_df = docs.selectExpr("text", "struct(*) AS row")
    return (
        score_toxicity(wrapped_df, model)
        .filter(col("toxicity") < threshold)
        .select("row.*")
    )


def _sample_per_label(
    docs: DataFrame, labels_df: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample each label in id hash order up to the row and byte limits, with row number ``n``."""
    texts_df = select_id_and_text(docs)
    labelled_df = (
        labels_df.filter("int(toxic) IN (0, 1)")
        .groupBy(*columns(doc_id="bigint(doc_id)"))
        .agg(*columns(toxic="max(int(toxic))"))
        .join(texts_df, "doc_id", "left_semi")
        .withColumn("lot", xxhash64("doc_id"))
    )
    clean_df, toxic_df = (
        labelled_df.filter(f"toxic = {label}")
        .orderBy("lot")
        .limit(settings.sample_rows)
        for label in (0, 1)
    )
    window = "OVER (PARTITION BY toxic ORDER BY lot, text ROWS UNBOUNDED PRECEDING)"
    return (
        texts_df.join(broadcast(clean_df.union(toxic_df)), "doc_id")
        .filter(f"octet_length(text) <= {settings.sample_bytes}")
        .selectExpr(
            "*", f"count(*) {window} AS n", f"sum(octet_length(text)) {window} AS size"
        )
        .filter(f"n <= {settings.sample_rows} AND size <= {settings.sample_bytes}")
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct normalised words, each occurrence's word index, and the text offsets."""
    word_lists = pc.utf8_split_whitespace(texts.cast(pa.string()))
    raw_words = word_lists.flatten().dictionary_encode()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(raw_words.dictionary), r"[^\p{L}\p{N}]+", ""
    )
    words = normalised.dictionary_encode()
    word_idx = words.indices.take(raw_words.indices).to_numpy()
    return _insert_despaced_words(
        words.dictionary, word_idx, word_lists.offsets.to_numpy()
    )


def _insert_despaced_words(
    words: pa.Array, word_idx: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Join each run of single letters in a text into a word and insert it before the run."""
    is_letter = pc.and_(pc.equal(pc.utf8_length(words), 1), pc.utf8_is_alpha(words))
    letter_pos = np.flatnonzero(is_letter.to_numpy(zero_copy_only=False)[word_idx])
    text_idx = np.searchsorted(offsets, letter_pos, side="right")
    run_offsets = run_starts(letter_pos - np.arange(len(letter_pos)), text_idx)
    sizes = np.diff(run_offsets, append=len(letter_pos))
    is_spaced_word = sizes >= _MIN_SPACED_LETTERS
    if not is_spaced_word.any():
        return words, word_idx, offsets
    starts = letter_pos[run_offsets[is_spaced_word]]
    sizes = sizes[is_spaced_word]
    runs = pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), words.take(word_idx[concat_ranges(starts, sizes)])
    )
    extended = pa.concat_arrays([words, pc.binary_join(runs, "")]).dictionary_encode()
    word_idx = np.insert(word_idx, starts, extended.indices[len(words) :].to_numpy())
    return extended.dictionary, word_idx, offsets + np.searchsorted(starts, offsets)


def _compute_max_margins(svm: KernelMachine, texts: pa.Array) -> np.ndarray:
    """Return the maximum word margin in each text, with the SVM's bias as a lower bound."""
    max_margins = np.empty(len(texts))
    for rows in text_slices(texts, _LOOKUP_BYTES):
        words, word_idx, offsets = _words(texts[rows])
        margins = svm.margins(words)
        for batch in slice_by_size(np.diff(offsets), CHUNK_BYTES):
            batch_offsets = offsets[batch.start : batch.stop + 1]
            batch_margins = margins.take(word_idx[batch_offsets[0] : batch_offsets[-1]])
            max_margins[rows][batch] = reduce_lists(
                np.maximum, batch_margins, batch_offsets - batch_offsets[0], svm.bias
            )
    return np.maximum(max_margins, svm.bias)


def _train(
    texts: pa.Array, is_toxic: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    svm = _fit_word_classifier(*_count_word_labels(texts, is_toxic), settings)
    margins = _compute_max_margins(svm, texts)
    features = np.column_stack([margins, np.ones(len(margins))])
    sample_weights = (
        len(is_toxic) / 2 / np.bincount(is_toxic, minlength=2)[is_toxic.astype(int)]
    )
    return ToxicityModel(
        svm, fit_logistic(features, is_toxic, sample_weights, _PRIOR_CALIBRATION)
    )


def _count_word_labels(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words with their toxic and clean sentence counts.

    A toxic sentence counts only for its most toxic word, and a clean one for all of its words.
    Sentences are deduplicated, and any that appears in a clean text is treated as clean.
    """
    sentence_lists = pc.split_pattern_regex(texts, r"[.!?]\s+|\n")
    sentences = sentence_lists.flatten().dictionary_encode()
    occurrences = sentences.indices.to_numpy()
    text_offsets = sentence_lists.offsets.to_numpy()
    text_idx = owners(np.diff(text_offsets))
    is_candidate = np.ones(len(sentences.dictionary), bool)
    is_candidate[occurrences[~is_toxic[text_idx]]] = False

    words, all_word_idx, offsets = _words(sentences.dictionary)
    pairs = np.sort(owners(np.diff(offsets)) << 32 | all_word_idx)
    word_idx, sentence_idx = pairs[run_starts(pairs)].view("<i4").reshape(-1, 2).T
    candidate_counts = np.bincount(
        word_idx[is_candidate[sentence_idx]], minlength=len(words)
    )
    clean_counts = np.bincount(word_idx, minlength=len(words)) - candidate_counts
    log_odds = _compute_log_odds(
        words,
        candidate_counts,
        clean_counts * candidate_counts.sum() / max(clean_counts.sum(), 1),
    )

    order = np.argsort(log_odds, kind="stable")
    offsets = np.searchsorted(sentence_idx, np.arange(len(is_candidate) + 1))
    top_word_idx = order[reduce_lists(np.maximum, np.argsort(order)[word_idx], offsets)]
    scores = (log_odds[top_word_idx] * is_candidate)[occurrences]
    thresholds = (
        _MIN_SHARE_OF_MAX * reduce_lists(np.maximum, scores, text_offsets)[text_idx]
    )
    toxic_sentences = np.unique(
        occurrences[scores >= np.maximum(thresholds, np.log(_MIN_ODDS))]
    )
    return (
        words,
        np.bincount(top_word_idx[toxic_sentences], minlength=len(words)),
        clean_counts,
    )


def _compute_log_odds(
    words: pa.Array, observed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Return each word's smoothed log ratio of ``observed`` to ``expected`` counts in toxic texts.

    A word that appears in no clean text uses the best pooled score of its stems if that is higher.
    """
    log_odds = np.log1p(observed) - np.log1p(expected)
    lengths = pc.utf8_length(words).to_numpy()
    for stem_length in _STEM_LENGTHS:
        word_idx = np.flatnonzero(lengths > stem_length)
        stems = pc.utf8_slice_codeunits(words.take(word_idx), 0, stem_length)
        stem_idx = stems.dictionary_encode().indices.to_numpy()
        pooled = [
            np.log1p(np.bincount(stem_idx, counts[word_idx]))[stem_idx]
            for counts in (observed, expected)
        ]
        stem_log_odds = np.where(
            expected[word_idx] == 0, pooled[0] - pooled[1], -np.inf
        )
        log_odds[word_idx] = np.maximum(log_odds[word_idx], stem_log_odds)
    return np.where(lengths > 0, log_odds, 0)


def _fit_word_classifier(
    words: pa.Array,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    settings: ToxicitySettings,
) -> KernelMachine:
    """Fit an SVM on the top-scoring words of toxic sentences, using hard negative mining.

    Each pass adds the clean words that the current model scores as most toxic. Up to half of the
    landmarks are reserved for the most frequent toxic words, and the rest are hard negatives.
    """
    positives = np.flatnonzero(toxic_counts > clean_counts)
    positives = positives[np.argsort(-toxic_counts[positives], kind="stable")]
    negatives = np.flatnonzero((clean_counts > 0) & (toxic_counts <= clean_counts))
    train_idx = positives
    landmark_idx = positives[: settings.landmarks // 2]
    svm = None
    for _ in range(_MINING_PASSES + 1):
        if svm is not None:
            negatives = negatives[
                np.argsort(-svm.margins(words.take(negatives)), kind="stable")
            ]
            landmark_idx = np.append(
                landmark_idx, negatives[: settings.landmarks // 2 // _MINING_PASSES]
            )
            train_idx = np.append(train_idx, negatives[:_MINED_WORDS])
            negatives = negatives[_MINED_WORDS:]
        labels = np.where(np.arange(len(train_idx)) < len(positives), 1.0, -1.0)
        sample_weights = settings.cost * np.sqrt(
            np.maximum(toxic_counts, clean_counts)[train_idx]
        )
        svm = fit_kernel_machine(
            Landmarks(words.take(landmark_idx)),
            words.take(train_idx),
            labels,
            sample_weights,
        )
    return svm
