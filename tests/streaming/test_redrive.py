"""Tests for redriving quarantined messages. The invalid messages are synthetic test data."""

from dataclasses import replace

import pytest

from tests.support.faults import FailingWarehouse, SimulatedCrash
from tests.support.rows import make_message, messages
from tests.support.spark import collect_rows, collect_values
from tillstar.model.star import BUYER, FACTS, ITEM, POSITION, VENDOR
from tillstar.plans.quality.star_audits import assert_key_constraints
from tillstar.sources.database import DatabaseWarehouse
from tillstar.streaming.counters import TOTALS
from tillstar.streaming.redrive import redrive
from tillstar.streaming.sinks import QUARANTINE, REDRIVES, get_quarantined_messages
from tillstar.streaming.star import keep_star


def test_interrupted_redrive_recovers_each_sale_exactly_once(spark, stream, target):
    payloads = [
        make_message(buyer_id="1", buyer_postal_code="8" * 21),
        make_message(buyer_id="1", buyer_postal_code="first load"),
        make_message(
            buyer_id="2", buyer_postal_code="9" * 19 + " x", quantity_sold="1e10"
        ),
        make_message(item_id="1e30"),
        "oops",
    ]
    stream.log.publish(messages(spark, payloads))
    stream.run(keep_star)
    with pytest.raises(SimulatedCrash):
        redrive(FailingWarehouse(target, FACTS))
    for _ in range(2):
        redrive(target)

    assert collect_rows(target.read(FACTS), POSITION, "quantity_sold") == [
        (0, 2),
        (1, 2),
        (2, None),
    ]
    buyers = collect_rows(target.read(BUYER.table), "buyer_id", "buyer_postal_code")
    assert buyers == [(1, "first load"), (2, "9" * 19 + " ")]
    assert collect_values(
        get_quarantined_messages(target, stream.feed), "msg_offset"
    ) == [3, 4]
    assert collect_values(target.read(REDRIVES), "reason")[2:] == [
        "Missing product or date",
        "Not well-formed JSON",
    ]
    assert_key_constraints(target)


def test_constraint_violation_is_quarantined_without_partial_writes_or_stream_failure(
    spark, stream
):
    database = DatabaseWarehouse.in_process(spark)
    database.create(FACTS)
    constraint_sql = 'ADD CONSTRAINT no_returns CHECK ("quantity_sold" >= 0)'
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.address)
    connection.createStatement().execute(f"ALTER TABLE {FACTS.name} {constraint_sql}")
    payloads = [
        make_message(
            quantity_sold="-1", buyer_id="5", item_name="Refused", vendor_name="Refused"
        ),
        make_message(),
        make_message(quantity_sold="-1", buyer_id="6", item_size="x" * 51),
    ]
    stream.log.publish(messages(spark, payloads))
    replace(stream, target=database).run(keep_star)
    redrive(database)

    assert collect_values(database.read(FACTS), POSITION) == [1]
    for dimension in (BUYER, ITEM, VENDOR):
        assert collect_rows(
            database.read(dimension.table), dimension.id_column, POSITION
        ) == [(1, 1)]
    assert collect_rows(
        database.read(QUARANTINE), "msg_offset", "outcome", "payload"
    ) == [
        (0, "refused", payloads[0]),
        (2, "over_limit", payloads[2]),
    ]
    assert collect_rows(database.read(TOTALS), "processed", "errors") == [(1, 2)]
    assert [
        "NO_RETURNS" in reason
        for reason in collect_values(database.read(REDRIVES), "reason")
    ] == [True] * 2
