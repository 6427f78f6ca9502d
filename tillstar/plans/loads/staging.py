"""Load CSV exports or an external flat table into the staging table as raw text."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from tillstar.errors import BadInputError, SchemaError
from tillstar.functions import csv_text
from tillstar.model.record import BIGINT, FIELD_NAMES, TEXT
from tillstar.model.star import STAGING
from tillstar.model.table import Table
from tillstar.operators.joins import filter_new_keys, lookup
from tillstar.operators.numbering import get_max_value, number_rows
from tillstar.plans.loads.intake import (
    RECORD_POSITION,
    STAGED_FILES,
    FileIntake,
    count_records_per_file,
)
from tillstar.runtime import cached, checkpoint, run_concurrently
from tillstar.sources.csv_exports import GROUP_BYTES, Exports
from tillstar.sources.locations import Location, open_target
from tillstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_FILES = Table(
    "rejected_files", {"file_name": TEXT, "record_no": BIGINT, "reason": TEXT}
)


def inspect_files(records: DataFrame) -> DataFrame:
    """Return each file's ``record_count`` and its first error's ``record_no`` and ``reason``."""
    expected_count = len(FIELD_NAMES)
    field_count_expr = f"size({csv_text.split_fields('record')})"
    reason_expr = f"""CASE
        WHEN {csv_text.is_well_formed("record", expected_count)} THEN NULL
        WHEN {csv_text.ends_inside_quotes("record")} THEN 'quote left open'
        WHEN record_no > 0 THEN concat({field_count_expr}, ' fields instead of {expected_count}')
    END"""
    return (
        records.withColumn("reason", expr(reason_expr))
        .groupBy("file_name")
        .agg(
            F.max("record_no").alias("record_count"),
            expr(
                "min(struct(record_no, reason)) FILTER (WHERE reason IS NOT NULL) AS flaw"
            ),
        )
        .select("file_name", "record_count", "flaw.*")
    )


def stage_exports(
    folder: str,
    warehouse: Warehouse,
    abort: bool = False,
    pattern: str | None = None,
    group_bytes: int = GROUP_BYTES,
) -> None:
    """Append the folder's new CSV files to staging, loading each file in full or not at all.

    Headers are skipped and fields are mapped by position, without trimming or casting.
    ``load_seq`` is assigned by file name, then record number. A file with an unclosed quote or a
    record without exactly 50 fields is logged in ``rejected_files`` and retried on the next run.
    With ``abort``, only the files before the first rejected file are loaded, and the run fails.

    Files are cached and committed in groups of about ``group_bytes``.
    """
    finished_files = FileIntake(warehouse, STAGED_FILES).finished_files()
    for group in Exports.find(warehouse.spark, folder, pattern, finished_files).groups(
        group_bytes
    ):
        _stage_group(group, warehouse, abort)


def _stage_group(exports: Exports, warehouse: Warehouse, abort: bool) -> None:
    with cached(exports.records(whole_if_open=False)) as records:
        files, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: checkpoint(inspect_files(records)),
                lambda: warehouse.create(STAGING, REJECTED_FILES),
            ],
        )
        accepted, rejected = files.filter("reason IS NULL"), files.filter(
            "reason IS NOT NULL"
        )
        first_error = rejected.orderBy("file_name").first()
        if first_error and abort:
            accepted = accepted.filter(col("file_name") < first_error.file_name)
        fields_expr = csv_text.split_fields("record")
        run_concurrently(
            warehouse.spark,
            [
                lambda: _append_files(records, fields_expr, accepted, warehouse),
                lambda: _report_rejected(rejected, warehouse),
            ],
        )
    if first_error:
        message = f"{first_error.file_name}, record {first_error.record_no}: {first_error.reason}"
        if abort:
            raise BadInputError(message)
        log.warning(
            "files were rejected, see %s; the first is %s", REJECTED_FILES.name, message
        )


def stage_table(df: DataFrame, name: str, warehouse: Warehouse) -> None:
    """Idempotently append a 50-column table to staging, using ``name`` as its source file name.

    Columns are matched by position, not by name. Tables are unordered, so rows are numbered by
    content hash, which keeps the numbering deterministic when a run is resumed.
    """
    if len(df.columns) != len(FIELD_NAMES):
        raise SchemaError(
            f"{name} has {len(df.columns)} columns instead of {len(FIELD_NAMES)}"
        )
    finished_files = FileIntake(warehouse, STAGED_FILES).finished_files()
    if (
        finished_files is not None
        and not finished_files.filter(col("file_name") == name).isEmpty()
    ):
        return
    record_expr = (
        f"array({', '.join(f'string({field})' for field in FIELD_NAMES)}) AS record"
    )
    with_ids = df.toDF(*FIELD_NAMES).selectExpr(
        record_expr, "monotonically_increasing_id() AS copy"
    )
    records = number_rows(
        checkpoint(with_ids), [xxhash64("record"), "copy"], "record_no"
    )
    records = records.withColumn("file_name", lit(name))
    warehouse.create(STAGING)
    _append_files(
        records, "record", checkpoint(count_records_per_file(records)), warehouse
    )


def _append_files(
    records: DataFrame, fields_expr: str, files: DataFrame, warehouse: Warehouse
) -> None:
    """Stage the given files' records. ``fields_expr`` converts ``record`` to an array of values."""
    intake = FileIntake(warehouse, STAGED_FILES)
    staged = warehouse.read(STAGING)
    reservation = intake.reserve(files, after=get_max_value(staged, "load_seq"))
    data_rows = records.filter("record_no > 0")
    sequenced = lookup(
        data_rows, reservation.files, ["file_name"], "record_no", "inner"
    ).selectExpr(
        f"{RECORD_POSITION} AS load_seq",
        "file_name AS source_file",
        "record_no",
        "record",
    )
    if reservation.resumed:
        sequenced = filter_new_keys(sequenced, staged, ["load_seq"])
    rows = sequenced.withColumn("fields", expr(fields_expr)).selectExpr(
        "*", *(f"fields[{index}] AS {name}" for index, name in enumerate(FIELD_NAMES))
    )
    warehouse.append(STAGING, rows)
    intake.finish(reservation)


def _report_rejected(rejected: DataFrame, warehouse: Warehouse) -> None:
    existing = warehouse.read(REJECTED_FILES)
    warehouse.append(
        REJECTED_FILES,
        filter_new_keys(rejected, existing, list(REJECTED_FILES.columns)),
    )


def csv_staging_load(
    spark: SparkSession,
    folder: str,
    target: Location | None = None,
    abort: bool = False,
    pattern: str | None = None,
) -> DataFrame:
    """Load a folder of CSV exports into staging and return the staged records."""
    warehouse = open_target(spark, target, "staging")
    stage_exports(folder, warehouse, abort, pattern)
    return warehouse.read(STAGING).selectExpr(
        "source_file AS file_name", "record_no", *FIELD_NAMES
    )


def csv_file_report(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> DataFrame:
    """Report each CSV export's record count and first malformed record, without loading it.

    Returns one row per file, including empty files.
    """
    exports = Exports.find(spark, folder, pattern)
    return exports.completed(inspect_files(exports.records(whole_if_open=False)))
