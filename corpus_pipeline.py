"""Turn raw documents into training shards in five stages, materializing each stage's output.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.curriculum import (
    mix_documents,
    plan_curriculum,
    build_rotating_schedules,
)
from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.jobs import read_table
from tillstar.llm.language import fit_language_model, filter_by_language_score
from tillstar.llm.sharding import assign_shards, write_assigned
from tillstar.llm.simhash import drop_near_duplicates
from tillstar.llm.stages import (
    number_rows_in_write_order,
    resume_stages,
    run_stages,
    compute_tables_version,
)
from tillstar.operators.sizing import repartition_small_table
from tillstar.session import build_session
from tillstar.sources import files


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the corpus labels and drop documents in no known language."""
    return filter_by_language_score(
        repartition_small_table(docs, "doc_id"), fit_language_model(docs)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a whole benchmark item or ten consecutive words of one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, in training order."""
    return mix_documents(
        docs,
        plan_curriculum(docs, build_rotating_schedules(docs)),
        with_positions=False,
    )


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a size-bounded shard and its ``step`` in the stored training order.

    Each shard is sorted by ``step``, so merging the shards on it reproduces the curriculum order.
    """
    return assign_shards(number_rows_in_write_order(docs, "step"), order_by="step")


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    If ``work_folder`` is set, each stage's output is checkpointed there, and a rerun on the same
    input files resumes after the last completed stage.

    The first stage drops texts that are null or contain no letters; the second drops duplicates.
    Other nulls and extra columns pass through, and empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    if work_folder is None:
        return run_stages(STAGES, docs, sf_dir)
    version = compute_tables_version(docs, read_table(spark, sf_dir, "benchmark"))
    return resume_stages(STAGES, docs, sf_dir, files.join(work_folder, version))


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn a folder's documents into training shards."
    )
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument(
        "output", help="a new folder, which gets one Parquet folder per shard"
    )
    parser.add_argument(
        "--work", help="keep each stage here, and go on from the finished ones"
    )
    args = parser.parse_args(argv)
    write_assigned(
        run(build_session(), args.folder, args.work), args.output, "step"
    ).show()


if __name__ == "__main__":
    main()
