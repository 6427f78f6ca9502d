"""Pipelines that checkpoint each stage's output to Parquet before the next stage reads it."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    regexp_extract,
    xxhash64,
)

from tillstar.llm.frames import materialize, unwrap_rows, wrap_rows, write_table
from tillstar.operators.joins import lookup
from tillstar.operators.numbering import running_totals
from tillstar.runtime import scratch_folder
from tillstar.sources import files

Stages = Sequence[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]


def run_stages(stages: Stages, docs: DataFrame, folder: str) -> DataFrame:
    """Run all stages and return the final table, deleting intermediates once it is written."""
    spark = docs.sparkSession
    *upstream_stages, (_, final_stage) = stages
    with scratch_folder(spark, "stages") as scratch:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, folder), scratch)
        return materialize(final_stage(spark, docs, folder))


def resume_stages(
    stages: Stages, docs: DataFrame, folder: str, work_folder: str
) -> DataFrame:
    """Run the stages not yet checkpointed in ``work_folder`` and return the final table.

    Each attempt writes to a new folder and is complete once Spark adds the ``_SUCCESS`` marker.
    Its path includes the upstream attempt's id, so rerunning a stage also reruns all downstream
    stages. Nothing is deleted.
    """
    spark, upstream_id = docs.sparkSession, "input"
    for name, stage in stages:
        attempts_folder = files.join(work_folder, name, f"after-{upstream_id}")
        if not (attempt_id := _find_completed_attempt(spark, attempts_folder)):
            attempt_id = uuid.uuid4().hex
            write_table(
                stage(spark, docs, folder), files.join(attempts_folder, attempt_id)
            )
        docs = spark.read.parquet(
            files.escape_glob(files.join(attempts_folder, attempt_id))
        )
        upstream_id = attempt_id
    return docs


def _find_completed_attempt(spark: SparkSession, attempts_folder: str) -> str | None:
    names = files.list_names(spark, attempts_folder)
    completed = (
        n
        for n in names
        if "_SUCCESS" in files.list_names(spark, files.join(attempts_folder, n))
    )
    return min(completed, default=None)


def compute_tables_version(*tables: DataFrame) -> str:
    """Compute a version string from the tables' file paths, sizes and modification times."""
    digests = []
    for table in tables:
        metadata = table.metadataColumn("_metadata")
        digest = xxhash64(
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        )
        file_digests = table.select(digest.alias("digest")).distinct()
        digests.append(
            file_digests.selectExpr("hex(nvl(bit_xor(digest), 0))").first()[0]
        )
    return "-".join(digests)


def number_rows_in_write_order(docs: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``, a 1-based row number in the Parquet table's write order.

    Spark writes sorted rows to numbered files, but reads the largest file first. Only per-file
    row counts are shuffled to recover the order. Rows that do not come from a Parquet table get
    increasing, non-consecutive numbers in their current order.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        rows = wrap_rows(docs, path=metadata["file_path"], index=metadata["row_index"])
    except AnalysisException:
        return docs.withColumn(output_col, monotonically_increasing_id() + 1)
    part_number = regexp_extract("path", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    row_counts = rows.groupBy("path").agg((F.max("index") + 1).alias("n_rows"))
    row_counts = running_totals(row_counts, [part_number, "path"], through="n_rows")
    file_offsets = materialize(
        row_counts.selectExpr("path", "through - n_rows + 1 AS start")
    )
    with_offsets = lookup(rows, file_offsets, ["path"], spread_by="index")
    return unwrap_rows(
        with_offsets.withColumn(output_col, col("start") + col("index")), output_col
    )
