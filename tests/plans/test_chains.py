from decimal import Decimal

import pytest

from tests.support.faults import FailingWarehouse, SimulatedCrash
from tests.support.rows import make_csv_export, make_sale, write_files
from tests.support.spark import collect_rows, collect_values
from tillstar.model.star import FACTS
from tillstar.plans.loads.chains import csv_to_marts_run, csv_to_stream_star_run
from tillstar.plans.reports.refresh import MARTS
from tillstar.streaming.sinks import QUARANTINE


def test_batch_pipeline_stops_on_failure_and_reruns_without_duplicates(
    spark, tmp_path, target
):
    folder = write_files(
        tmp_path / "in",
        {"a.csv": make_csv_export(make_sale(), make_sale(), make_sale(item_id="2"))},
    )
    with pytest.raises(SimulatedCrash):
        csv_to_marts_run(spark, folder, FailingWarehouse(target, FACTS))
    assert not any(target.exists(mart.table) for mart in MARTS)

    assert collect_rows(csv_to_marts_run(spark, folder, target)) == [
        ("item_category", 27.0, 6, 2)
    ]
    assert all(target.exists(mart.table) for mart in MARTS)


def test_streaming_pipeline_processes_only_new_files_on_rerun(spark, tmp_path, target):
    folder = write_files(
        tmp_path / "in", {"b.csv": make_csv_export(make_sale(), make_sale(item_id="0"))}
    )
    csv_to_stream_star_run(spark, folder, target)
    write_files(
        tmp_path / "in", {"a.csv": make_csv_export(make_sale(sale_date="4/1/2024"))}
    )
    assert collect_rows(csv_to_stream_star_run(spark, folder, target)) == [
        (2024, 3, 1, Decimal("9.00")),
        (2024, 4, 1, Decimal("9.00")),
    ]
    assert collect_values(target.read(QUARANTINE), "msg_offset") == [2]
