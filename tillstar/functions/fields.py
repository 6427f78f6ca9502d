"""SQL expressions for casting and validating raw text fields.

A number is an optional sign, ASCII digits with an optional decimal point and an optional exponent.
Integers are truncated toward zero; decimals are rounded half away from zero. A date is
month/day/year. Numbers and dates may be padded with any Unicode whitespace. These expressions never
raise on invalid input, regardless of the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, DecimalType

from tillstar.model.record import Field

_PADDING = r"(?U:\s*+)"
_PRINTABLE_ASCII_ENDS = r"(?s)^[!-~].*[!-~]\z"
_NUMBER = rf"^{_PADDING}([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?{_PADDING}\z"
_NON_FINITE = rf"^{_PADDING}[+-]?(?i:nan|inf|infinity){_PADDING}\z"
_PLAIN_INTEGER = r"^-?[0-9]{1,18}\z"
_PLAIN_DECIMAL = r"^-?[0-9]{1,18}(?:\.[0-9]{1,18})?\z"
_DATE = rf"^{_PADDING}([0-9][0-9]?)/([0-9][0-9]?)/(?!0000)([0-9]{{4}}){_PADDING}\z"

# More digits than any numeric type in the record schema can hold.
_OVERFLOW_DIGITS = 20


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace.

    Most values start and end with printable ASCII and are returned without a copy.
    """
    trimmed = rf"regexp_extract({text}, r'(?sU)\S(?:.*\S)?', 0)"
    return f"if({text} RLIKE r'{_PRINTABLE_ASCII_ENDS}', {text}, {trimmed})"


def is_non_blank(text: str) -> str:
    """Check whether the text contains a non-whitespace character. Null input returns null."""
    return rf"({text} RLIKE r'(?U)\S')"


def folded(text: str) -> str:
    """Normalize text for comparison: trim, lowercase and replace null with an empty string."""
    return f"coalesce(lower({trim_whitespace(text)}), '')"


def _scale_and_truncate(text: str, scale: int) -> str:
    """Return the integer part of ``number * 10**scale`` as a signed digit string.

    Shifting the decimal point in the string preserves 64-bit ids, which would lose precision as
    doubles, and makes extreme exponents no more expensive than ordinary ones. This path is rare;
    ``transform`` excludes it from codegen, keeping the generated code small enough for the JIT.
    """
    sign = f"regexp_extract(number, r'{_NUMBER}', 1)"
    integer_length = f"length(regexp_extract(number, r'{_NUMBER}', 2))"
    exponent = f"double(concat(regexp_extract(number, r'{_NUMBER}', 4), '.0'))"
    digits = f"regexp_replace(number, r'{_NUMBER}', '$2$3')"
    point_position = f"greatest({integer_length} + {exponent} + {scale}, 0)"
    n_digits = f"int(least({point_position}, length(number) + {_OVERFLOW_DIGITS}))"
    truncated = f"concat({sign}, '0', rpad({digits}, {n_digits}, '0'))"
    return f"transform(array({text}), number -> {truncated})[0]"


def as_number(text: str, data_type: DataType) -> str:
    """Parse text as an integer or decimal, returning null if blank, invalid or out of range."""
    if isinstance(data_type, DecimalType):
        scale = data_type.scale + 1
        plain_pattern = _PLAIN_DECIMAL
        fallback = f"concat({_scale_and_truncate(text, scale)}, 'E-{scale}')"
    else:
        plain_pattern = _PLAIN_INTEGER
        fallback = _scale_and_truncate(text, 0)
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{plain_pattern}' THEN {text}
        WHEN {text} RLIKE r'{_NUMBER}' THEN {fallback}
    END AS {data_type.simpleString()})"""


def as_date(text: str) -> str:
    """Parse text as a date, returning null unless it is a valid date in year 1 or later."""
    iso_date = f"regexp_replace({text}, r'{_DATE}', '$3-$1-$2')"
    return f"try_cast(CASE WHEN {text} RLIKE r'{_DATE}' THEN {iso_date} END AS DATE)"


def cast_field(text: str, field: Field) -> str:
    """Cast text to the field's data type. Text fields are returned unchanged."""
    if field.is_text:
        return text
    return as_number(text, field.data_type) if field.is_number else as_date(text)


def looks_numeric(text: str) -> str:
    """Check for a number, NaN or infinity. A match that fails to cast is out of range."""
    return f"({text} RLIKE r'{_NUMBER}|{_NON_FINITE}')"


def is_too_long(text: str, field: Field) -> str:
    """Check whether the text exceeds the field's maximum length in code points.

    The byte length is checked first because it needs no scan and rules out nearly every value.
    """
    return f"(octet_length({text}) > {field.max_length} AND length({text}) > {field.max_length})"


def strict_validation_error(text: str, field: Field) -> str:
    """Return the strict validation error code for the text, or null if it is valid.

    The code is the first that applies of ``out_of_range``, ``unreadable``, ``not_whole`` (an integer
    written with a decimal point or exponent) and ``too_long``. Null and blank values are valid.
    """
    if field.is_text:
        too_long = is_too_long(text, field) if field.max_length else "false"
        return f"CASE WHEN {too_long} THEN 'too_long' END"
    out_of_range = looks_numeric(text) if field.is_number else "false"
    not_whole = f"{text} RLIKE '[.eE]'" if field.is_integer else "false"
    return f"""CASE
        WHEN {cast_field(text, field)} IS NOT NULL THEN CASE WHEN {not_whole} THEN 'not_whole' END
        WHEN {out_of_range} THEN 'out_of_range'
        WHEN {is_non_blank(text)} THEN 'unreadable'
    END"""
