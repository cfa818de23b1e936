"""Predefined corpus queries: each applies one operator to a directory's ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.sql import columns
from footfall.llm.decontamination import find_leaks
from footfall.llm.language_id import fit_languages, identify_languages
from footfall.llm.language_model import fit_suffix_tree
from footfall.llm.near_duplicates import find_near_duplicate_groups
from footfall.llm.packing import pack_sequences
from footfall.llm.pii import find_pii_spans, fit_span_model
from footfall.llm.repeats import remove_repeated_substrings
from footfall.llm.token_files import read_token_files, write_token_files
from footfall.llm.tokenizer import Vocabulary
from footfall.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from footfall.runtime import new_folder

TOKENIZER_FILE = "word_bpe_49k.json"
FILE_END_ID = 2
SEQUENCE_END_ID = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return each one's offset and checksum."""
    output_dir = new_folder(spark, "token-files")
    vocabulary = Vocabulary.read(TOKENIZER_FILE, FILE_END_ID, wordwise=True)
    write_token_files(read_corpus_table(spark, data_dir), output_dir, vocabulary)
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-confirmed ones."""
    docs = read_corpus_table(spark, data_dir)
    pii_spans = find_pii_spans(docs, fit_span_model(docs))
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.certain AND s.kind = '{kind}')))"
        for kind in ("email", "ip", "card", "phone")
    }
    digest = f"sha2({spans_template.format('filter(spans, s -> s.certain)')}, 256)"
    return pii_spans.select(
        "doc_id",
        *columns(**counts, base_sha256=digest, spans=spans_template.format("spans")),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a suffix tree language model trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=10)
    scores = fit_suffix_tree(docs.filter(f"NOT {held_out}")).score(docs)
    return scores.selectExpr("doc_id", f"{held_out} AS held_out", "* EXCEPT (doc_id)")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for deduplicating substrings of 100 bytes or more.

    Only the first occurrence of each substring is kept.
    """
    return remove_repeated_substrings(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    return identify_languages(
        docs, fit_languages(docs.filter(f"NOT {held_out}"))
    ).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "language.lang AS lang_pred",
        "language.score",
        "language.ambiguous",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(f"NOT {held_out}")
    return score_toxicity(docs, fit_toxicity(docs, labels)).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "toxicity AS score",
        f"int(toxicity >= {THRESHOLD}D) AS predicted",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and closest item."""
    docs = read_corpus_table(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    agg_exprs = columns(
        n="count(DISTINCT item_id)",
        closest="max(similarity)",
        closest_item="min_by(item_id, (-similarity, item_id))",
    )
    joined = docs.select("doc_id").join(
        leaks.groupBy("doc_id").agg(*agg_exprs), "doc_id", "left"
    )
    return joined.selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "coalesce(closest, 0D) AS similarity",
        "closest_item",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into power-of-two-length sequences and return their sources and checksums."""
    vocabulary = Vocabulary.read(TOKENIZER_FILE, SEQUENCE_END_ID, wordwise=True)
    return pack_sequences(read_corpus_table(spark, data_dir), vocabulary).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "batch_no",
    )


def _in_fold(fold: int, of: int) -> str:
    return f"(crc32(string(doc_id)) % {of} = {fold})"
