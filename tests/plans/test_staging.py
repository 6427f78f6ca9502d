"""Tests for staging loads. The malformed exports are synthetic test data."""

import pytest

from tests.support.faults import FailingWarehouse, SimulatedCrash
from tests.support.rows import (
    HEADER,
    make_csv_export,
    create_df,
    make_sale,
    write_files,
)
from tests.support.spark import collect_rows, collect_values
from tillstar.errors import BadInputError, SchemaError
from tillstar.model.star import STAGING
from tillstar.plans.loads.staging import (
    REJECTED_FILES,
    csv_file_report,
    stage_exports,
    stage_table,
)

VALID_CSV = make_csv_export(make_sale(record_id="1"), make_sale(record_id="2"))


def read_staged_rows(warehouse):
    return collect_rows(warehouse.read(STAGING), "load_seq", "source_file", "record_id")


def test_malformed_files_are_rejected_then_loaded_once_fixed(tmp_path, target):
    contents = {
        "a.csv": VALID_CSV + "3,short\n",
        "b.csv": VALID_CSV,
        "c.csv": VALID_CSV + '3,"open\n',
    }
    folder = write_files(tmp_path / "in", contents)
    stage_exports(folder, target)
    assert read_staged_rows(target) == [(1, "b.csv", "1"), (2, "b.csv", "2")]

    write_files(tmp_path / "in", {"a.csv": VALID_CSV})
    stage_exports(folder, target)
    assert read_staged_rows(target)[2:] == [(3, "a.csv", "1"), (4, "a.csv", "2")]
    assert collect_rows(target.read(REJECTED_FILES)) == [
        ("a.csv", 3, "2 fields instead of 50"),
        ("c.csv", 3, "quote left open"),
    ]


def test_abort_stops_at_first_malformed_file(tmp_path, target):
    folder = write_files(
        tmp_path / "in",
        {"a.csv": VALID_CSV, "b.csv": VALID_CSV + "3\n", "c.csv": VALID_CSV},
    )
    with pytest.raises(BadInputError, match="b.csv, record 3"):
        stage_exports(folder, target, abort=True)
    assert read_staged_rows(target) == [(1, "a.csv", "1"), (2, "a.csv", "2")]


def test_resumed_load_keeps_reserved_positions_and_rejects_modified_file(
    tmp_path, target
):
    folder = write_files(tmp_path / "in", {"b.csv": VALID_CSV})
    with pytest.raises(SimulatedCrash):
        stage_exports(folder, FailingWarehouse(target, STAGING))

    write_files(tmp_path / "in", {"b.csv": make_csv_export(*[make_sale()] * 3)})
    with pytest.raises(BadInputError, match="b.csv had 2 records"):
        stage_exports(folder, target)

    write_files(
        tmp_path / "in",
        {"a.csv": make_csv_export(make_sale(record_id="9")), "b.csv": VALID_CSV},
    )
    stage_exports(folder, target)
    assert read_staged_rows(target) == [
        (1, "b.csv", "1"),
        (2, "b.csv", "2"),
        (3, "a.csv", "9"),
    ]


def test_stage_table_maps_columns_by_position_and_is_idempotent(spark, target):
    schema = ", ".join(
        f"{name} {'int' if name == 'id' else 'string'}" for name in HEADER
    )
    external_df = create_df(
        spark,
        schema,
        (make_sale(record_id=source_id).values() for source_id in (1, 1, None)),
    )
    for _ in range(2):
        stage_table(external_df, "old_staging", target)
    assert collect_values(target.read(STAGING), "load_seq") == [1, 2, 3]
    assert collect_rows(
        target.read(STAGING), "record_id", "source_file", "vendor_country"
    ) == [
        (record_id, "old_staging", "vendor_country") for record_id in (None, "1", "1")
    ]
    with pytest.raises(SchemaError, match="49 columns"):
        stage_table(external_df.drop("id"), "narrow", target)


def test_file_groups_are_committed_sequentially_without_changing_positions(
    tmp_path, target
):
    folder = write_files(
        tmp_path / "in",
        {"a.csv": VALID_CSV, "b.csv": VALID_CSV, "c.csv": VALID_CSV + "3\n"},
    )
    with pytest.raises(BadInputError, match="c.csv"):
        stage_exports(folder, target, abort=True, group_bytes=len(VALID_CSV))
    file_names = ["a.csv", "a.csv", "b.csv", "b.csv"]
    assert [row[:2] for row in read_staged_rows(target)] == list(
        enumerate(file_names, start=1)
    )


def test_file_report_has_one_row_per_file(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": VALID_CSV, "b.csv": "", "c.csv": "\n\n", "d.csv": 'id\n"'}
    )
    assert collect_rows(csv_file_report(spark, folder)) == [
        ("a.csv", 2, None, None),
        ("b.csv", 0, None, None),
        ("c.csv", 0, None, None),
        ("d.csv", 1, 1, "quote left open"),
    ]
