"""Evaluate the model-based corpus queries on held-out documents from the sample tables."""

import zlib

import pandas as pd
import pytest

from footfall.llm import queries


@pytest.fixture
def held_out(spark, data_root):
    """Provide a function that runs a query and joins its held-out rows to documents and labels."""
    data_dir = data_root / "sf0.01"

    def run_query(query, held_out_fold, num_folds):
        result = query(spark, str(data_dir)).toPandas()
        docs = pd.read_parquet(data_dir / "documents.parquet")
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        fold_ids = [
            zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in result.doc_id
        ]
        assert result.held_out.tolist() == [fold == held_out_fold for fold in fold_ids]
        labels = pd.read_parquet(data_dir / "labels.parquet")
        return result[result.held_out].merge(docs).merge(labels, how="left")

    return run_query


def test_language_identification_accuracy(held_out):
    result = held_out(queries.document_languages, 2, 4)
    assert (result.lang_pred == result.lang).mean() >= 0.95


def test_toxicity_recall_and_false_positive_rate(held_out):
    result = held_out(queries.toxicity_scores, 1, 3)
    assert result.predicted.tolist() == (result.score >= 0.7).tolist()
    assert result[result.toxic == 1].predicted.mean() >= 0.8
    assert result[result.toxic == 0].predicted.mean() <= 0.03


def test_language_model_outperforms_unigram_baseline(held_out):
    result = held_out(queries.language_model_scores, 0, 10)
    assert result.score.sum() > result.base_score.sum()
