"""The broken messages here are made up for the tests."""

from decimal import Decimal

from tests.support.rows import make_message, messages
from tests.support.spark import get_query_plan, collect_rows
from tillstar.streaming.cleaning import IS_ACCEPTED, validate_messages


def test_the_first_outcome_that_applies_is_given_with_its_reason(spark):
    cases = {
        None: ("malformed", "Not well-formed JSON"),
        make_message()[:-1]: ("malformed", "Not well-formed JSON"),
        "{}": ("empty", "Empty record"),
        f"[{make_message()}]": ("not_object", "Not a JSON object"),
        make_message(item_id=None, item_size="x" * 51, buyer_age="inf"): (
            "over_limit",
            "Over the limit: item_size, buyer_age",
        ),
        make_message(item_id="0.9"): ("missing_key", "Missing product or date"),
        make_message(sale_date="13/45/2024"): (
            "missing_key",
            "Missing product or date",
        ),
        '{"ID": "1"}': ("missing_key", "Missing product or date"),
        make_message(item_size="x" * 50 + " " * 9, buyer_age="old"): ("ok", None),
    }
    judged = collect_rows(
        validate_messages(messages(spark, cases)),
        "msg_offset",
        "payload",
        "outcome",
        "reason",
    )
    assert [row[2:] for row in judged] == list(cases.values())
    assert [row[1] for row in judged] == [*list(cases)[:-1], None]


def test_fields_are_trimmed_then_cut_and_zero_ids_are_unknown(spark):
    sent_and_cleaned = {
        "record_id": (" 7 ", "7"),
        "buyer_first_name": ("\xa0\t", None),
        "vendor_address": (
            " " + "\U0001f43e" * 499 + " tail",
            "\U0001f43e" * 499 + " ",
        ),
        "buyer_id": ("0", None),
        "agent_id": (-3, -3),
        "quantity_sold": ("0", 0),
        "total_amount": (2.675, Decimal("2.68")),
        "item_color": (False, "false"),
    }
    payload = make_message(
        **{name: sent for name, (sent, _) in sent_and_cleaned.items()}
    )
    row = validate_messages(messages(spark, [payload])).first()
    assert (row.outcome, row.sent_id) == ("ok", " 7 ")
    for name, (_, cleaned) in sent_and_cleaned.items():
        assert row[name] == cleaned


def test_a_payload_is_parsed_once_however_it_is_filtered(spark):
    plan = get_query_plan(
        validate_messages(messages(spark, ["{}"])).filter(IS_ACCEPTED)
    )
    assert plan.count("from_json") == 1


def test_a_message_of_strings_and_nulls_skips_the_general_passes(spark, monkeypatch):
    for step in ("shape_problem", "_with_nested_values_quoted"):
        monkeypatch.setattr(
            f"tillstar.functions.json_text.{step}", "raise_error({})".format
        )
    row = validate_messages(
        messages(spark, [make_message(item_name='"a": [1', buyer_age=None)])
    ).first()
    assert (row.outcome, row.item_name, row.buyer_age) == ("ok", '"a": [1', None)
