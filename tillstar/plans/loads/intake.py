"""File tracking for exactly-once CSV ingestion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstar.errors import BadInputError
from tillstar.model.record import BIGINT, TEXT
from tillstar.model.table import Table
from tillstar.operators.numbering import get_max_value, running_totals
from tillstar.sources.warehouse import Warehouse

_LEDGER_COLUMNS = {"file_name": TEXT, "record_count": BIGINT, "last_position": BIGINT}

STAGED_FILES = Table("staged_files", _LEDGER_COLUMNS)
PUBLISHED_FILES = Table("published_files", _LEDGER_COLUMNS)

RECORD_POSITION = "last_position - record_count + record_no"


def reservations_of(ledger: Table) -> Table:
    return Table(f"{ledger.name}_reserved", ledger.columns)


def count_records_per_file(records: DataFrame) -> DataFrame:
    """Return the ``record_count`` per ``file_name``, excluding the header (record 0)."""
    return records.groupBy("file_name").agg(F.max("record_no").alias("record_count"))


@dataclass(frozen=True)
class Reservation:
    """Reserved positions per file. If ``resumed``, an earlier run may have written some records."""

    files: DataFrame
    resumed: bool


def _require_unchanged(files: DataFrame, reserved: DataFrame) -> None:
    """Raise if a file's record count has changed since its positions were reserved.

    A file that has grown would overlap the next file's position range.
    """
    current_counts = files.selectExpr("file_name", "record_count AS current_count")
    changed = (
        reserved.join(current_counts, "file_name")
        .filter("record_count != current_count")
        .first()
    )
    if changed:
        raise BadInputError(
            f"{changed.file_name} had {changed.record_count} records when a run broke off, and now"
            f" has {changed.current_count}; restore it, and deliver any more under a new name"
        )


class FileIntake:
    """Track file ingestion: reserve positions before writing records, then mark the files finished.

    Positions are persisted before any record is written, so a retry after an interrupted run
    assigns the same positions and can detect records that were already written.
    """

    def __init__(self, warehouse: Warehouse, ledger: Table) -> None:
        self._warehouse = warehouse
        self._finished = ledger
        self._reserved = reservations_of(ledger)

    def finished_files(self) -> DataFrame | None:
        if not self._warehouse.exists(self._finished):
            return None
        return self._warehouse.read(self._finished).select("file_name")

    def reserve(self, files: DataFrame, after: int = 0) -> Reservation:
        """Reserve positions for pending files in file name order, after all existing positions."""
        new_files = files.select("file_name", "record_count")
        resumed = False
        if self._warehouse.exists(self._reserved):
            existing = self._warehouse.read(self._reserved)
            after = max(after, get_max_value(existing, "last_position"))
            resumed = not existing.join(files, "file_name", "left_semi").isEmpty()
            if resumed:
                _require_unchanged(new_files, existing)
            new_files = new_files.join(existing, "file_name", "left_anti")
        cumulative_counts = running_totals(
            new_files, ["file_name"], so_far="record_count"
        )
        self._warehouse.append(
            self._reserved,
            cumulative_counts.withColumn("last_position", col("so_far") + after),
        )
        reserved = self._warehouse.read(self._reserved).join(
            files, "file_name", "left_semi"
        )
        return Reservation(reserved, resumed)

    def finish(self, reservation: Reservation) -> None:
        self._warehouse.append(self._finished, reservation.files)
