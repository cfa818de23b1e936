"""Test that results are unchanged when every Python task fails once after finishing its work."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import GroupedData

from footfall.llm.near_duplicates import find_near_duplicate_groups
from footfall.llm.packing import pack_sequences
from footfall.llm.queries import FILE_END_ID, TOKENIZER_FILE
from footfall.llm.repeats import remove_repeated_substrings
from footfall.llm.token_files import read_token_files, write_token_files
from footfall.llm.tokenizer import Vocabulary
from footfall.runtime import new_folder, temporary_settings
from tests.llm.corpus import documents, generate_text

ROWS = [
    (n, f"{generate_text(n % 7, 60)} {generate_text(n, n % 3)}") for n in range(30)
] + [(30, None), (31, "")]


def vocabulary():
    return Vocabulary.read(TOKENIZER_FILE, FILE_END_ID, wordwise=True)


def token_round_trip(docs):
    folder = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, folder, vocabulary())
    return read_token_files(docs.sparkSession, folder)


def sequences(docs):
    return pack_sequences(docs, vocabulary())


def fail_first_attempts(monkeypatch, dataframe_cls, marker_file):
    """Patch Arrow tasks to touch ``marker_file`` and fail at the end of their first attempt."""
    map_in_arrow = dataframe_cls.mapInArrow
    apply_in_arrow = GroupedData.applyInArrow

    def fail_if_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            marker_file.touch()
            raise ConnectionError("the task is lost")

    def flaky_map(df, func, schema):
        def wrapper(batches):
            yield from func(batches)
            fail_if_first_attempt()

        return map_in_arrow(df, wrapper, schema)

    def flaky_apply(grouped, func, schema):
        def wrapper(group):
            result = func(group)
            fail_if_first_attempt()
            return result

        return apply_in_arrow(grouped, wrapper, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map)
    monkeypatch.setattr(GroupedData, "applyInArrow", flaky_apply)


@pytest.mark.parametrize(
    "operator",
    [
        token_round_trip,
        sequences,
        remove_repeated_substrings,
        find_near_duplicate_groups,
    ],
)
def test_task_retries_do_not_change_results(spark, monkeypatch, tmp_path, operator):
    docs = documents(spark, ROWS).coalesce(2)
    marker_file = tmp_path / "lost"
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        baseline = Counter(map(repr, operator(docs).collect()))
        fail_first_attempts(monkeypatch, type(docs), marker_file)
        assert Counter(map(repr, operator(docs).collect())) == baseline
    assert marker_file.exists() and len(baseline) >= len(ROWS)
