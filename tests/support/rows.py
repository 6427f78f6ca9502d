"""Builders for small test inputs. All people, companies and addresses are fictional."""

from __future__ import annotations

import csv
import io
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.model.record import FIELD_BY_NAME, FIELD_NAMES, FIELDS
from tillstar.model.star import STAGING
from tillstar.model.table import Table
from tillstar.sources.messages import MESSAGES
from tillstar.sources.warehouse import ParquetWarehouse

HEADER = [field.message_name for field in FIELDS]

_TYPED_FIELDS = {
    "record_id": "1",
    "buyer_age": "34",
    "item_price": "4.50",
    "item_stock_qty": "20",
    "sale_date": "3/5/2024",
    "buyer_id": "1",
    "agent_id": "1",
    "item_id": "1",
    "quantity_sold": "2",
    "total_amount": "9.00",
    "item_weight": "0.30",
    "item_rating": "4.10",
    "item_reviews": "12",
    "item_release_date": "1/15/2020",
    "item_expiry_date": "12/31/2030",
}


def make_sale(**overrides: object) -> dict:
    """Build a valid sale record and apply overrides. Each text field defaults to its own name."""
    return {name: name for name in FIELD_NAMES} | _TYPED_FIELDS | overrides


def make_message(**overrides: object) -> str:
    fields = {
        FIELD_BY_NAME[name].message_name: value
        for name, value in make_sale(**overrides).items()
    }
    return json.dumps(fields, ensure_ascii=False)


def make_csv_export(*records: Mapping, header: Sequence[str] = tuple(HEADER)) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *(record.values() for record in records)])
    return buffer.getvalue()


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def add_rows(
    warehouse: ParquetWarehouse, table: Table, rows: Iterable[Mapping]
) -> None:
    """Append a Parquet file without the table's optional columns, as an external writer would."""
    schema = to_arrow_schema(
        StructType([table.schema[name] for name in table.required])
    )
    folder = Path(warehouse.path(table))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), folder / f"{uuid.uuid4()}.parquet"
    )


def stage_records(
    warehouse: ParquetWarehouse, *records: Mapping, start: int = 1
) -> None:
    numbered = enumerate(records, start)
    rows = (
        {"load_seq": seq, "source_file": "a.csv", **record} for seq, record in numbered
    )
    add_rows(warehouse, STAGING, rows)


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def messages(
    spark: SparkSession, payloads: Iterable[str | None], start: int = 0
) -> DataFrame:
    sent_at = datetime(2024, 3, 5, 12)
    rows = (
        (offset, sent_at, payload) for offset, payload in enumerate(payloads, start)
    )
    return create_df(spark, MESSAGES.schema, rows)
