"""Five-stage pipeline that turns raw documents into training sequences.

The stages filter toxic documents, remove near duplicates, drop documents that contain a benchmark
item, mask PII, and pack the remaining text into sequences. Every stage except the last preserves
its input columns. See each operator for how it handles edge cases.

When run as a script, it checkpoints each stage's output to the given folder and resumes from it.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from footfall.llm.decontamination import drop_leaks
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.packing import pack_sequences
from footfall.llm.pii import fit_span_model, mask_pii_spans
from footfall.llm.queries import SEQUENCE_END_ID, TOKENIZER_FILE, read_corpus_table
from footfall.llm.tokenizer import Vocabulary
from footfall.llm.toxicity import drop_toxic, fit_toxicity
from footfall.plans.lineage import write_once
from footfall.runtime import build_session, new_folder
from footfall.sources.folders import Folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the ``labels`` table and drop documents scored as toxic. Empty texts are kept."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate group. Keep all empty texts; drop null ids."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Empty texts are kept."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every row and recompute ``n_chars`` if present. Null texts stay null."""
    masked = mask_pii_spans(docs, fit_span_model(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into power-of-two-length sequences. Empty texts yield only the end token."""
    return pack_sequences(
        docs, Vocabulary.read(TOKENIZER_FILE, SEQUENCE_END_ID, wordwise=True)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", mask_pii),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in a new working folder and return the sequences."""
    *_, sequences = run_stages(spark, sf_dir, new_folder(spark, "corpus")).values()
    return sequences


def run_stages(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, DataFrame]:
    """Run the stages, checkpointing each as Parquet in ``folder``, and return the outputs by name.

    Outputs are committed atomically and completed stages are skipped, so rerunning resumes after a
    failure. Raises ``ValueError`` if the folder was initialized for a different ``sf_dir``. Changes
    to the input tables are not detected, so use a new folder when they change.
    """
    output_dir = Folder(spark, folder)
    _claim_output_dir(output_dir, sf_dir.rstrip("/"))
    docs = read_corpus_table(spark, sf_dir)
    results = {}
    for name, stage in STAGES:
        checkpoint_dir = output_dir / name
        if not checkpoint_dir.exists():
            staging_dir = output_dir.staging()
            write_once(stage(spark, docs, sf_dir), staging_dir.path)
            staging_dir.publish_as(checkpoint_dir)
        docs = results[name] = spark.read.parquet(checkpoint_dir.path)
    return results


def _claim_output_dir(output_dir: Folder, source: str) -> None:
    marker = output_dir / "_source"
    if not marker.exists():
        staged_marker = output_dir.staging()
        staged_marker.write_text(source)
        staged_marker.publish_as(marker)
    if (recorded_source := marker.read_text()) != source:
        raise ValueError(
            f"{output_dir.path} holds the results for {recorded_source}, not for {source}"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print the row count after each stage."""
    parser = ArgumentParser(description="Turn raw documents into training sequences.")
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--folder", required=True, help="shared folder for each stage's result"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    results = run_stages(spark, args.data, args.folder)
    for name, df in {
        "documents": read_corpus_table(spark, args.data),
        **results,
    }.items():
        print(f"{name:16} {df.count():>15,} rows")


if __name__ == "__main__":
    main()
