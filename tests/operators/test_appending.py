import pytest

from tests.support.faults import FailingWarehouse, SimulatedCrash
from tests.support.spark import collect_rows, collect_values
from tillstar.model.record import BIGINT, TEXT
from tillstar.model.star import FEED
from tillstar.model.table import Table
from tillstar.operators.appending import FeedAppender, PositionRange

EVENTS = Table("events", {FEED: TEXT, "id": BIGINT})


def offer(spark, appender, first, last):
    appender.append(
        spark.range(first, last + 1, numPartitions=1), PositionRange(first, last)
    )


def test_overlapping_and_late_batches_append_each_position_once(spark, target):
    target.create(EVENTS)
    appender = FeedAppender(target, EVENTS, "tills", "id")
    for first, last in [(5, 7), (7, 9), (1, 5)]:
        offer(spark, appender, first, last)
    assert collect_values(target.read(EVENTS), "id") == list(range(1, 10))


def test_retry_completes_partially_written_batch(spark, target):
    target.create(EVENTS)
    with pytest.raises(SimulatedCrash):
        offer(
            spark,
            FeedAppender(FailingWarehouse(target, EVENTS), EVENTS, "tills", "id"),
            1,
            3,
        )
    offer(spark, FeedAppender(target, EVENTS, "tills", "id"), 1, 3)
    assert collect_values(target.read(EVENTS), "id") == [1, 2, 3]


def test_positions_are_tracked_per_feed(spark, target):
    target.create(EVENTS)
    for feed in ("tills", "web"):
        offer(spark, FeedAppender(target, EVENTS, feed, "id"), 1, 1)
    assert collect_rows(target.read(EVENTS)) == [("tills", 1), ("web", 1)]
