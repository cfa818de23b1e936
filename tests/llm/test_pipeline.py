"""End-to-end pipeline tests on a small corpus. All toxic text and PII are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

import corpus_pipeline
from footfall.llm.queries import SEQUENCE_END_ID, TOKENIZER_FILE, read_corpus_table
from footfall.llm.tokenizer import Vocabulary
from tests.builders import write_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, deduplicate_by_id, generate_text

BENCHMARK_ITEM = generate_text("item", 25)
TOXIC_ROWS = [
    (
        n,
        f"{generate_text(n, 20)} {('nitwit', 'scoundrel')[n % 2]} {generate_text(-n, 9)}",
    )
    for n in range(30)
]
CLEAN_ROWS = [(n, generate_text(n, 30)) for n in range(30, 130)]
INJECTED_ROWS = [
    # The first of these near duplicates is toxic, so deduplication keeps the second.
    (200, f"{generate_text('twin', 90)} nitwit"),
    (201, generate_text("twin", 90)),
    (202, f"{generate_text('twin', 90)} again"),
    (203, f"{generate_text('leak', 60)} {BENCHMARK_ITEM}"),
    (204, "Write to ann@example.org soon."),
]


@pytest.fixture
def corpus(spark, tmp_path):
    """Provide a function that writes rows as corpus tables and returns their directory."""

    def write_corpus(rows):
        data_dir = tmp_path / "data"
        docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
        docs.write.parquet(str(data_dir / "documents.parquet"))
        labels = [(doc_id, int(doc_id < 30)) for doc_id in range(10, 120)]
        write_table(data_dir / "labels.parquet", labels, "doc_id bigint, toxic int")
        write_table(
            data_dir / "benchmark.parquet",
            [(0, BENCHMARK_ITEM)],
            "item_id bigint, text string",
        )
        return str(data_dir)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    rows = [*TOXIC_ROWS, *CLEAN_ROWS, *INJECTED_ROWS, *EDGE_CASE_ROWS]
    data_dir = corpus(rows)
    outputs = corpus_pipeline.run_stages(spark, data_dir, str(tmp_path / "stages"))
    input_dtypes = read_corpus_table(spark, data_dir).dtypes
    assert all(result.dtypes == input_dtypes for result in list(outputs.values())[:-1])
    remaining_ids = {doc_id for doc_id, _ in rows}
    dropped_ids_by_stage = {
        "toxicity": {*range(30), 200},
        "near_duplicates": {202, 9005, 2**63 - 1, None},
        "decontamination": {203},
        "pii": set(),
    }
    for stage, dropped_ids in dropped_ids_by_stage.items():
        remaining_ids -= dropped_ids
        assert {row.doc_id for row in outputs[stage].collect()} == remaining_ids, stage
    assert outputs["pii"].filter("NOT n_chars <=> length(text)").isEmpty()

    texts = deduplicate_by_id(rows) | {204: "Write to [EMAIL] soon."}
    tokenizer = Tokenizer.from_str(
        Vocabulary.read(TOKENIZER_FILE, SEQUENCE_END_ID).definition
    )
    packed = defaultdict(list)
    for chunk in sorted(outputs["packing"].collect(), key=lambda chunk: chunk.start):
        packed[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert packed == {
        n: [*tokenizer.encode(texts[n]).ids, SEQUENCE_END_ID] for n in remaining_ids
    }


def test_empty_corpus(spark, corpus, tmp_path):
    outputs = corpus_pipeline.run_stages(spark, corpus([]), str(tmp_path / "stages"))
    assert [result.isEmpty() for result in outputs.values()] == [True] * len(
        corpus_pipeline.STAGES
    )


def test_rerun_resumes_from_failed_stage(corpus, tmp_path, monkeypatch, capsys):
    started_stages = []

    def run_filters(data_dir, **conditions):
        def make_filter_stage(name):
            def stage(spark, docs, sf_dir):
                started_stages.append(name)
                return docs.filter(conditions[name])

            return name, stage

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_filter_stage, conditions))
        )
        corpus_pipeline.main(["--data", data_dir, "--folder", str(tmp_path / "stages")])

    data_dir = corpus(CLEAN_ROWS)
    with pytest.raises(PySparkException, match="outage"):
        run_filters(
            data_dir,
            first="doc_id < 90",
            second="assert_true(doc_id < 80, 'outage') IS NULL",
        )
    run_filters(f"{data_dir}/", first="doc_id < 90", second="doc_id >= 50")
    assert started_stages == ["first", "second", "second"]
    summary_rows = [line.split() for line in capsys.readouterr().out.splitlines()]
    counts = {name: int(row_count) for name, row_count, _ in summary_rows}
    assert counts == {"documents": 100, "first": 60, "second": 40}
    with pytest.raises(ValueError, match="holds the results for"):
        run_filters(str(tmp_path / "other"), first="true")


def test_run_recomputes_stages_and_returns_final_output(spark, corpus, monkeypatch):
    data_dir = corpus(CLEAN_ROWS)
    upper_bounds = iter([90, 50, 90, 40])

    def filter_by_id(spark, docs, sf_dir):
        return docs.filter(f"doc_id < {next(upper_bounds)}")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", filter_by_id), ("second", filter_by_id)]
    )
    assert [corpus_pipeline.run(spark, data_dir).count() for _ in range(2)] == [20, 10]
