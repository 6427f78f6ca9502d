"""Publish CSV exports as JSON messages for the streaming load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstar.functions import csv_text, json_text
from tillstar.model.record import BIGINT, TEXT
from tillstar.model.table import Table
from tillstar.operators.joins import lookup
from tillstar.plans.loads.intake import (
    PUBLISHED_FILES,
    RECORD_POSITION,
    FileIntake,
    count_records_per_file,
)
from tillstar.runtime import cached, checkpoint
from tillstar.sources.csv_exports import GROUP_BYTES, Exports
from tillstar.sources.locations import open_target
from tillstar.sources.messages import MESSAGES, FolderLog, MessageLog
from tillstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PUBLISHED_MESSAGES = Table(
    MESSAGES.name, {**MESSAGES.columns, "file_name": TEXT, "record_no": BIGINT}
)

# Keys from the start, middle and end of a record, included in the output to reveal shifted columns.
_SPOT_CHECK_KEYS = (
    "id",
    "customer_first_name",
    "sale_total_price",
    "product_description",
    "supplier_country",
)


def _parse_headers(records: DataFrame) -> DataFrame:
    """Return each file's distinct header ``names`` and the last index of each (``places``)."""
    header_expr = (
        f"transform({csv_text.split_fields('record')}, name -> coalesce(name, ''))"
    )
    indices_expr = "transform(names, name -> int(size(backwards) - array_position(backwards, name)))"
    return (
        records.filter("record_no = 0")
        .selectExpr("file_name", f"{header_expr} AS header")
        .selectExpr(
            "file_name",
            "array_distinct(header) AS names",
            "reverse(header) AS backwards",
        )
        .selectExpr("file_name", "names", f"{indices_expr} AS places")
    )


def _to_messages(records: DataFrame, files: DataFrame) -> DataFrame:
    file_metadata = files.join(_parse_headers(records), "file_name")
    value_expr = "if(place < size(fields), coalesce(get(fields, place), ''), NULL)"
    return (
        lookup(
            records.filter("record_no > 0"),
            file_metadata,
            ["file_name"],
            "record_no",
            "inner",
        )
        .withColumn("fields", expr(csv_text.split_fields("record")))
        .selectExpr(
            f"{RECORD_POSITION} AS msg_offset",
            "localtimestamp() AS sent_at",
            f"to_json(map_from_arrays(names, transform(places, place -> {value_expr}))) AS payload",
            "file_name",
            "record_no",
        )
    )


def publish_exports(
    folder: str,
    message_log: MessageLog,
    ledger: Warehouse,
    pattern: str | None = None,
    group_bytes: int = GROUP_BYTES,
) -> int:
    """Publish one JSON object per record in the folder's new files and return the message count.

    Keys come from each file's header and values are the raw strings. Missing fields are null and
    extra fields are dropped, so no file is rejected. Offsets are ordered by file name, then record
    number. The ``ledger`` allocates offsets and stores each file's record count in
    ``published_files``, so a log must always be used with the same ledger. Files are cached and
    committed in groups of about ``group_bytes``.
    """
    intake = FileIntake(ledger, PUBLISHED_FILES)
    exports = Exports.find(ledger.spark, folder, pattern, intake.finished_files())
    return sum(
        _publish_group(group, message_log, intake)
        for group in exports.groups(group_bytes)
    )


def _publish_group(
    exports: Exports, message_log: MessageLog, intake: FileIntake
) -> int:
    with cached(exports.records()) as records:
        files = checkpoint(exports.completed(count_records_per_file(records)))
        reservation = intake.reserve(files)
        with cached(_to_messages(records, reservation.files)) as messages:
            unsent = (
                message_log.unpublished(messages) if reservation.resumed else messages
            )
            message_log.publish(unsent)
        intake.finish(reservation)
    file_count, sent_count = files.selectExpr(
        "count(*)", "coalesce(sum(record_count), 0)"
    ).first()
    log.info(
        "sent %d messages from %d files, see %s",
        sent_count,
        file_count,
        PUBLISHED_FILES.name,
    )
    return sent_count


def csv_message_publish(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Publish a folder of CSV exports as JSON messages and return the log's contents.

    The log is the ``sale_messages`` folder inside ``target``.
    """
    ledger = open_target(spark, target, "publish")
    message_log = FolderLog.inside(ledger)
    publish_exports(folder, message_log, ledger, pattern)
    return message_log.read(PUBLISHED_MESSAGES).selectExpr(
        "file_name",
        "record_no",
        "msg_offset AS message_no",
        "payload",
        f"inline(array({json_text.extract_text_values('payload', _SPOT_CHECK_KEYS)}))",
    )
