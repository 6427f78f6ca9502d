"""Slow, simple reference parsers used to verify the Spark expressions."""

from __future__ import annotations

import re
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, localcontext


def parse_number(text: str, scale: int, bound: int) -> Decimal | None:
    """Parse a number, returning None if it is malformed or out of range.

    Integers are truncated and decimals round half away from zero. The upper ``bound`` is exclusive.
    """
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII
    ):
        return None
    value = Decimal(text)
    if value.copy_abs() > 2 * bound:
        return None
    with localcontext() as context:
        context.prec = 100
        value = value.quantize(
            Decimal(1).scaleb(-scale), ROUND_HALF_UP if scale else ROUND_DOWN
        )
    in_range = abs(value) < bound if scale else -bound <= value < bound
    return value if in_range else None


def parse_csv(text: str) -> list[list[str | None]]:
    """Parse CSV text into records, one character at a time."""
    records: list[list[str | None]] = []
    fields: list[str | None] = []
    value, in_quotes, pos = None, False, 0
    while pos < len(text):
        step = 2 if text.startswith('""' if in_quotes else "\r\n", pos) else 1
        token = text[pos : pos + step]
        pos += step
        if token == '"' and (in_quotes or value is None):
            value, in_quotes = value or "", not in_quotes
        elif in_quotes or token not in (",", "\n", "\r\n"):
            value = (value or "") + token[0]
        elif token == ",":
            fields, value = [*fields, value], None
        elif fields or value is not None:
            records.append([*fields, value])
            fields, value = [], None
    return [*records, [*fields, value]] if fields or value is not None else records
