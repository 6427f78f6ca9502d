"""Each job processes two batches, restarts between them and then reprocesses the second."""

from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.rows import make_message, messages
from tests.support.spark import collect_rows, collect_values
from tillstar.model.star import BUYER, DIGEST, FACTS, FEED, POSITION, VENDOR
from tillstar.plans.quality.star_audits import assert_key_constraints, count_rows
from tillstar.streaming import aggregates, counters, records
from tillstar.streaming.sinks import OUTCOMES, QUARANTINE
from tillstar.streaming.star import reset_star_schema, keep_star

# The malformed payload is synthetic test data.
FIRST_BATCH = [
    make_message(
        item_id="1", item_name="Rejected", buyer_id="9", vendor_name="X", sale_date=""
    ),
    make_message(item_id="1", item_name="Bowl", vendor_name="M", vendor_city=None),
]
SECOND_BATCH = [
    make_message(
        item_id="1", item_name="Renamed", vendor_name="A", sale_date="1/1/2021"
    ),
    "oops",
    make_message(
        item_id="2", item_name="Bowl", vendor_name=" M ", vendor_city="", record_id=None
    ),
]


@pytest.fixture
def deliver(spark, stream):
    """Run the job on both batches and return a table's rows after each one."""

    def run(job, table, *columns, first=FIRST_BATCH, second=SECOND_BATCH):
        stream.log.publish(messages(spark, first))
        stream.run(job)
        initial_rows = collect_rows(
            stream.target.read(table).drop(FEED, DIGEST), *columns
        )

        stream.log.publish(messages(spark, second, start=len(first)))
        stream.run(job)
        # Delete the commit file so Spark treats the batch as having failed after its writes.
        for commit_file in ("1", ".1.crc"):
            Path(stream.checkpoint, "commits", commit_file).unlink(missing_ok=True)
        stream.run(job)
        return initial_rows, collect_rows(
            stream.target.read(table).drop(FEED, DIGEST), *columns
        )

    return run


def test_star_load_is_idempotent_across_restarts(deliver, target):
    initial_rows, final_rows = deliver(
        keep_star, VENDOR.table, "vendor_id", "vendor_name", POSITION
    )
    assert (initial_rows, final_rows) == ([(1, "M", 1)], [(1, "M", 1), (2, "A", 2)])
    assert collect_values(target.read(FACTS), POSITION) == [1, 2, 4]
    assert collect_values(target.read(BUYER.table), "buyer_id") == [1]
    assert collect_rows(target.read(QUARANTINE), "msg_offset", "payload") == [
        (0, FIRST_BATCH[0]),
        (3, "oops"),
    ]
    assert [
        line
        for _, line in collect_rows(target.read(OUTCOMES), "msg_offset", "status_line")
    ] == [
        "ERROR: Missing product or date",
        "OK: id=1",
        "OK: id=1",
        "ERROR: Not well-formed JSON",
        "OK: id=None",
    ]
    assert collect_rows(target.read(counters.TOTALS), "processed", "errors") == [(3, 2)]
    assert_key_constraints(target)

    reset_star_schema(target)
    assert collect_values(count_rows(target), "row_count") == [0] * 7
    assert target.read(QUARANTINE).isEmpty()


def test_clean_records_are_written_exactly_once(deliver):
    _, offsets = deliver(
        records.keep_clean_records, records.CLEAN_RECORDS, "msg_offset"
    )
    assert offsets == [(1,), (2,), (4,)]


def test_late_arriving_sale_updates_earlier_month(deliver):
    initial_rows, final_rows = deliver(
        aggregates.keep_monthly_sales, aggregates.LIVE_MONTHLY_SALES
    )
    assert initial_rows == [(2024, 3, 1, Decimal(9))]
    assert final_rows == [(2021, 1, 1, Decimal(9)), (2024, 3, 2, Decimal(18))]


def test_item_ranking_uses_first_seen_name(deliver):
    initial_rows, final_rows = deliver(
        aggregates.keep_top_item_names, aggregates.LIVE_TOP_ITEM_NAMES
    )
    assert (initial_rows, final_rows) == (
        [("Bowl", 2, Decimal(9))],
        [("Bowl", 6, Decimal(27))],
    )


def test_item_summary_counts_each_sale_once(deliver):
    initial_rows, final_rows = deliver(
        aggregates.keep_item_summary, aggregates.LIVE_ITEM_SUMMARY
    )
    assert (initial_rows, final_rows) == ([(1, 1, 1)], [(1, 2, 3), (2, 1, 3)])


def test_progress_accumulates_across_batches(deliver, target):
    first = ["{}", *[make_message()] * 150]
    second = [None, *[make_message()] * 50, "{}"]
    initial_rows, final_rows = deliver(
        counters.keep_progress, counters.PROGRESS, first=first, second=second
    )
    assert (initial_rows, final_rows) == (
        [(100, 100, 1)],
        [(100, 100, 1), (201, 200, 2)],
    )
    assert collect_rows(target.read(counters.TOTALS).drop(FEED)) == [(202, 200, 3)]


def test_deduplicates_messages_across_restarts(deliver):
    _, unique_rows = deliver(
        records.keep_unique_messages,
        records.UNIQUE_MESSAGES,
        "msg_offset",
        "payload",
        first=["a", None, "a"],
        second=["", None, "a ", "a"],
    )
    assert unique_rows == [(0, "a"), (1, None), (3, ""), (5, "a ")]
