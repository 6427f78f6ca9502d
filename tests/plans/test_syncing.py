from random import Random

import pytest

from tests.support.faults import FailingWarehouse, SimulatedCrash
from tests.support.rows import add_rows, create_df, make_sale
from tests.support.spark import collect_rows, get_shuffle_file_sizes, collect_values
from tillstar.errors import SchemaError
from tillstar.model.record import INT
from tillstar.model.star import RAW_FIELDS, STAGING
from tillstar.model.table import Table
from tillstar.plans.loads.syncing import EXTERNAL_STAGING, sync_staging
from tillstar.sources.database import DatabaseWarehouse


def append_source_records(warehouse, *record_ids):
    records = (make_sale(record_id=record_id).values() for record_id in record_ids)
    warehouse.append(
        EXTERNAL_STAGING, create_df(warehouse.spark, EXTERNAL_STAGING.schema, records)
    )


def test_database_sync_appends_only_new_record_occurrences(spark, target):
    source_db = DatabaseWarehouse.in_process(spark)
    append_source_records(source_db, "a", "a", None)
    sync_staging(spark, source_db.address, target, connections=3)
    append_source_records(source_db, "a", "A", "a ", "")
    for _ in range(2):
        synced_df = sync_staging(spark, source_db.address, target, connections=3)
    first_ids = [None, "a", "a"]
    second_ids = ["", "A", "a", "a "]
    assert collect_rows(synced_df, "pull_no", "record_id") == list(
        zip([1] * 3 + [2] * 4, first_ids + second_ids)
    )
    staged_rows = collect_rows(target.read(STAGING), "load_seq", "source_file")
    assert staged_rows == [(n, f"flat_sales, pull {1 + (n > 3)}") for n in range(1, 8)]


def test_rerun_completes_interrupted_sync(spark, source, target, monkeypatch):
    monkeypatch.setattr("tillstar.plans.loads.syncing._COPIES_PER_RUN", 2)
    append_source_records(source, *"aaaaaab")
    with pytest.raises(SimulatedCrash):
        sync_staging(spark, source, FailingWarehouse(target, STAGING))
    assert collect_values(sync_staging(spark, source, target), "record_id") == list(
        "aaaaaab"
    )
    assert len(set(collect_values(target.read(STAGING), "load_seq"))) == 7


def test_sync_rejects_non_string_source_columns(spark, source, target):
    add_rows(source, Table(EXTERNAL_STAGING.name, RAW_FIELDS | {"buyer_age": INT}), [])
    with pytest.raises(SchemaError, match="all of them text"):
        sync_staging(spark, source, target)


def test_sync_shuffles_each_record_once(spark, source, target):
    rng = Random(1)
    descriptions = sorted(rng.randbytes(2000).hex() for _ in range(500))
    add_rows(
        source,
        EXTERNAL_STAGING,
        (make_sale(item_description=text) for text in descriptions),
    )
    existing_files = get_shuffle_file_sizes(spark)
    synced_df = sync_staging(spark, source, target)
    shuffle_bytes = sum(
        size
        for name, size in get_shuffle_file_sizes(spark).items()
        if name not in existing_files
    )
    assert shuffle_bytes < 1.5 * sum(map(len, descriptions))
    assert collect_values(synced_df, "item_description") == descriptions
    assert collect_values(target.read(STAGING), "load_seq") == list(range(1, 501))


def test_sync_distinguishes_records_with_same_text_in_different_columns(
    spark, source, target
):
    pairs = [(None, "a"), ("", "a"), ("a", None), ("a", ""), ("a", ",b"), ("a,", "b")]
    for batch in (pairs[::2], pairs[1::2]):
        add_rows(
            source,
            EXTERNAL_STAGING,
            ({"item_color": color, "item_size": size} for color, size in batch),
        )
        synced_df = sync_staging(spark, source, target)
    assert collect_rows(synced_df, "item_color", "item_size") == pairs
