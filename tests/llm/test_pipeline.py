import shutil
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    preserves_input_columns,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.faults import simulate_executor_loss
from tests.support.spark import collect_rows, collect_values
from tillstar.llm.__main__ import main
from tillstar.llm.frames import materialize
from tillstar.llm.jobs import JOBS, read_table


def test_each_stage_handles_injected_documents(spark, data_folder, tmp_path):
    folder = data_folder / "sf0.001"
    shutil.copyfile(folder / "benchmark.parquet", tmp_path / "benchmark.parquet")
    table = pq.read_table(folder / "documents.parquet")
    longest = max(table.to_pylist(), key=lambda row: row["n_chars"])
    (benchmark_text,) = read_table_rows(folder, "benchmark", "text")[0]
    unique_text = " ".join(reversed(longest["text"].split()))
    injected_texts = [
        None,
        "12 + 34",
        longest["text"],
        f"{longest['text']} x",
        f"{unique_text} {benchmark_text}",
    ]
    injected_rows = [
        longest | {"doc_id": n, "text": text}
        for n, text in enumerate(injected_texts, 1000)
    ]
    table = pa.concat_tables([table, pa.Table.from_pylist(injected_rows, table.schema)])
    pq.write_table(table, tmp_path / "documents.parquet")

    input_df = docs = with_conflicting_columns(
        read_table(spark, str(tmp_path), "documents")
    )
    ids_by_stage = [collect_values(docs, "doc_id")]
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = result_df = stage(spark, docs, str(tmp_path))
        simulate_executor_loss(spark)
        docs = materialize(result_df)
        ids_by_stage.append(collect_values(docs, "doc_id"))
        assert name == "sharding" or preserves_input_columns(docs, input_df)

    input_ids, filtered_ids, deduped_ids, clean_ids, mixed_ids, sharded_ids = (
        ids_by_stage
    )
    assert set(input_ids) - set(filtered_ids) == {1000, 1001}
    assert set(deduped_ids) & {longest["doc_id"], 1002, 1003, 1004} == {
        longest["doc_id"],
        1004,
    }
    assert 1004 not in clean_ids and len(clean_ids) > 0.8 * len(input_ids)
    assert set(mixed_ids) < set(clean_ids) and set(Counter(mixed_ids).values()) == {
        1,
        2,
        3,
    }
    assert sharded_ids == mixed_ids and None not in collect_values(docs, "shard_id")
    curriculum = results["source_mixing"].toArrow()["doc_id"].to_pylist()
    assert collect_rows(docs, "step", "doc_id") == list(enumerate(curriculum, start=1))


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, sample, tmp_path, job):
    for name in ("documents", "embeddings", "pages", "benchmark"):
        schema = pq.read_schema(Path(sample, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_cli_runs_job(spark, sample, tmp_path):
    main(
        ["benchmark_contamination", sample, "--output", str(tmp_path / "hits.parquet")]
    )
    output_rows = read_table_rows(tmp_path, "hits", "doc_id")
    assert sorted(output_rows) == sorted(read_table_rows(sample, "documents", "doc_id"))


def test_cli_rerun_skips_completed_stages(spark, data_folder, tmp_path):
    folder = str(data_folder / "sf0.001")
    work_folder = tmp_path / "work"
    for name in ("first", "second"):
        corpus_pipeline.main(
            [folder, str(tmp_path / f"{name}.parquet"), "--work", str(work_folder)]
        )
    first, second = (
        read_table_rows(tmp_path, name, "step", "doc_id")
        for name in ("first", "second")
    )
    assert (
        first
        == second
        == collect_rows(corpus_pipeline.run(spark, folder), "step", "doc_id")
    )
    assert len(list(work_folder.rglob("_SUCCESS"))) == len(corpus_pipeline.STAGES)
