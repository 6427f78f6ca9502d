import pytest

from tests.llm.support import make_documents_df, preserves_input_columns, random_text
from tests.support.spark import collect_rows, collect_values
from tillstar.llm.frames import materialize
from tillstar.llm.stages import (
    number_rows_in_write_order,
    resume_stages,
    run_stages,
    compute_tables_version,
)
from tillstar.sources import files


def filters(calls, **conditions):
    """Build one filter stage per condition; each appends its name to `calls` when invoked."""

    def make_stage(name):
        return lambda spark, docs, folder: calls.append(name) or docs.filter(
            conditions[name]
        )

    return [(name, make_stage(name)) for name in conditions]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    docs = make_documents_df(spark, [(n,) for n in range(12)])
    calls = []
    failing_stages = filters(
        calls, even="doc_id % 2 = 0", low="doc_id < 6 OR isnull(raise_error('lost'))"
    )
    with pytest.raises(Exception, match="lost"):
        resume_stages(failing_stages, docs, "", str(tmp_path))
    stages = filters(calls, even="doc_id % 2 = 0", low="doc_id < 6")
    for _ in range(2):
        assert collect_values(
            resume_stages(stages, docs, "", str(tmp_path)), "doc_id"
        ) == [0, 2, 4]
    assert calls == ["even", "low", "low"]

    changed_stages = filters(calls, odd="doc_id % 2 = 1", low="doc_id < 6")
    assert collect_values(
        resume_stages(changed_stages, docs, "", str(tmp_path)), "doc_id"
    ) == [1, 3, 5]


def test_run_stages_deletes_intermediate_tables(spark):
    input_files = []

    def record_inputs(spark, docs, folder):
        input_files.extend(docs.inputFiles())
        return docs

    result = run_stages(
        [("first", record_inputs), ("last", record_inputs)],
        make_documents_df(spark, [(1,)]),
        "",
    )
    assert collect_values(result, "doc_id") == [1]
    assert input_files and not any(
        list(files.list_names(spark, path)) for path in input_files
    )


def test_table_version_changes_when_files_change(spark, tmp_path):
    versions = []
    for doc_id in range(2):
        make_documents_df(spark, [(doc_id,)]).write.mode("append").parquet(
            str(tmp_path)
        )
        versions += [
            compute_tables_version(spark.read.parquet(str(tmp_path))) for _ in range(2)
        ]
    assert versions[0] == versions[1] != versions[2] == versions[3]


def test_row_numbers_follow_write_order_when_larger_files_are_read_first(
    spark, no_broadcasts
):
    docs = make_documents_df(spark, [(n, random_text(n, 5 * n)) for n in range(60)])
    table = materialize(
        docs.repartitionByRange(12, "doc_id").sortWithinPartitions("doc_id")
    )
    assert table.toArrow()["doc_id"].to_pylist() != list(range(60))
    numbered = number_rows_in_write_order(table, "position")
    assert collect_rows(numbered, "doc_id", "position") == [
        (n, n + 1) for n in range(60)
    ]
    assert preserves_input_columns(numbered, docs, "position")

    _, in_memory_ids = zip(
        *collect_rows(number_rows_in_write_order(docs, "step"), "step", "doc_id")
    )
    assert in_memory_ids == tuple(range(60))
