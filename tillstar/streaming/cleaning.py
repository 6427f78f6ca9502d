"""Parse, clean and validate sale messages. Works on both streaming and batch DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.functions import json_text
from tillstar.functions.fields import looks_numeric, trim_whitespace, cast_field
from tillstar.model.record import FIELDS, Field
from tillstar.model.star import DIGEST
from tillstar.sources.messages import MESSAGE_DIGEST

MAX_TEXT_LENGTH = 500
IS_ACCEPTED = "outcome = 'ok'"

# Producers send 0 as a sentinel for an unknown id.
_ID_FIELDS = ("buyer_id", "agent_id", "item_id")
_TEXT_FIELDS = tuple(field for field in FIELDS if field.is_text)

_OUTCOME_EXPR = """CASE
    WHEN shape IS NOT NULL THEN shape
    WHEN over_limit != '' THEN 'over_limit'
    WHEN item_id != 0 AND sale_date IS NOT NULL THEN 'ok'
    ELSE 'missing_key'
END"""
_REASON_EXPR = """CASE outcome
    WHEN 'malformed' THEN 'Not well-formed JSON'
    WHEN 'empty' THEN 'Empty record'
    WHEN 'not_object' THEN 'Not a JSON object'
    WHEN 'over_limit' THEN concat('Over the limit: ', over_limit)
    WHEN 'missing_key' THEN 'Missing product or date'
END"""


def _raw_field_expr(field: Field) -> str:
    return f"sent.{field.message_name}"


def _clean_text_fields_expr() -> str:
    """Build an array expression of the trimmed and truncated text fields, with blanks as null.

    One expression per field would make the generated method too large for the JIT to compile.
    """
    trimmed_expr = f"transform(array({', '.join(map(_raw_field_expr, _TEXT_FIELDS))}), text -> {trim_whitespace('text')})"
    return f"transform({trimmed_expr}, text -> if(text = '', NULL, left(text, {MAX_TEXT_LENGTH})))"


def _over_limit_fields_expr() -> str:
    """Build an expression for the comma-separated names of fields that overflow their columns."""
    length_limits = ", ".join(
        f"struct('{field.name}' AS name, {field.max_length or MAX_TEXT_LENGTH} AS max_length)"
        for field in _TEXT_FIELDS
    )
    name_if_too_long = (
        "(text, field) -> if(length(text) > field.max_length, field.name, NULL)"
    )
    overflow_checks = ", ".join(
        f"if({field.name} IS NULL AND {looks_numeric(_raw_field_expr(field))}, '{field.name}', NULL)"
        for field in FIELDS
        if field.is_number
    )
    return f"concat_ws(', ', zip_with(texts, array({length_limits}), {name_if_too_long}), {overflow_checks})"


def _clean_value_expr(field: Field, repair: bool) -> str:
    if field.is_text:
        text_expr = f"get(texts, {_TEXT_FIELDS.index(field)})"
        return (
            f"left({text_expr}, {field.max_length})"
            if repair and field.max_length
            else text_expr
        )
    return f"nullif({field.name}, 0)" if field.name in _ID_FIELDS else field.name


def validate_messages(messages_df: DataFrame, repair: bool = False) -> DataFrame:
    """Parse each message into 50 cleaned fields, an ``outcome`` and, if rejected, a ``reason``.

    Text is trimmed and truncated to 500 characters; blank or unparseable values become null. The
    outcome is the first match among ``malformed``, ``empty``, ``not_object``, ``over_limit``,
    ``missing_key`` (no item or no date) and ``ok``. ``sent_id`` is the raw id from the message,
    and only rejected messages keep their ``payload``.

    With ``repair``, ``over_limit`` never applies: text is truncated to fit its column, and numbers
    that overflow become null.
    """
    keys = [field.message_name for field in FIELDS]
    is_simple_expr = f"{json_text.is_simple_object('payload', keys)} AS is_plain"
    values_expr = json_text.extract_text_values("payload", keys, plain="is_plain")
    # Wrapping the parse in a generator (explode) evaluates it once. With a plain projection, the
    # optimizer could inline it into every downstream filter, once per field.
    parsed_df = (
        messages_df.selectExpr("msg_offset", "payload", MESSAGE_DIGEST, is_simple_expr)
        .selectExpr(
            "*", f"if(is_plain, NULL, {json_text.shape_problem('payload')}) AS shape"
        )
        .selectExpr("*", f"explode(array({values_expr})) AS sent")
    )
    cleaned_df = parsed_df.selectExpr(
        "*",
        f"{_clean_text_fields_expr()} AS texts",
        *(
            f"{cast_field(_raw_field_expr(field), field)} AS {field.name}"
            for field in FIELDS
            if not field.is_text
        ),
    )
    return (
        cleaned_df.selectExpr(
            "*", f"{'NULL' if repair else _over_limit_fields_expr()} AS over_limit"
        )
        .selectExpr("*", f"{_OUTCOME_EXPR} AS outcome")
        .selectExpr(
            "msg_offset",
            DIGEST,
            "outcome",
            f"{_REASON_EXPR} AS reason",
            f"if({IS_ACCEPTED}, NULL, payload) AS payload",
            "sent.id AS sent_id",
            *(
                f"{_clean_value_expr(field, repair)} AS {field.name}"
                for field in FIELDS
            ),
        )
    )
