"""SQL expressions for strict JSON parsing without precision loss or limits on size or depth.

Spark's parsers read unquoted numbers as doubles and reject deep nesting and very long strings,
keys and numbers. To avoid this, they are given flat objects of strings, and nesting is derived from
bracket positions. All regex repetition is possessive and uses constant stack space.
"""

from __future__ import annotations

from collections.abc import Sequence

_SPACE = r"[ \t\n\r]*+"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_CONTENT}"'
_EMPTY_VALUE = (
    r'^\s*+(?:\{\s*+\}|\[\s*+\]|""|null|false|-?0(?:\.0++)?(?:[eE][-+0-9]++)?)\s*+\z'
)

# RFC 8259 grammar for arrays and objects without nested containers.
_UNESCAPED = r'[^"\\\x00-\x1F]*+'
_VALID_STRING = rf'"{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_SCALAR = f"{_SPACE}(?:{_VALID_STRING}|{_NUMBER}|true|false|null){_SPACE}"
_MEMBER = f"{_SPACE}{_VALID_STRING}{_SPACE}:{_SCALAR}"
_FLAT_CONTAINER = rf"\[(?:{_SCALAR}(?:,{_SCALAR})*+|{_SPACE})\]|\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_SPACE})\}}"

# Matches a bracket outside string literals and all text up to the next such bracket.
_SEGMENT = rf'(?s)[\[\]{{}}](?:[^"\[\]{{}}]++|{_STRING}?+)*+'
_UNLIMITED_LENGTH_OPTION = f"'maxStringLen', '{2**31 - 1}'"
_MAX_ESCAPE_LENGTH = 6


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _all_distinct(keys: str) -> str:
    return _let("keys", keys, "size(keys) = size(array_distinct(keys))")


def _split_segments(text: str) -> str:
    """Split text into one struct per ``_SEGMENT`` match.

    The fields are ``place`` (segment index), ``text``, ``opens`` (whether it starts with an opening
    bracket) and ``depth`` (nesting depth after the bracket). The n-th opening bracket is preceded
    by ``place - n`` closing brackets, so no running sum is needed.
    """
    segments = f"""transform(regexp_extract_all({text}, r'{_SEGMENT}', 0), (part, place) ->
        named_struct('place', place, 'text', part, 'opens', left(part, 1) IN ('[', '{{')))"""
    with_depth = (
        f"""transform(filter(found, s -> s.opens = {is_opening}), (s, n) ->
            named_struct('place', s.place, 'text', s.text, 'opens', s.opens, 'depth', {depth}))"""
        for is_opening, depth in (
            ("true", "2 * n + 1 - s.place"),
            ("false", "s.place - 2 * n - 1"),
        )
    )
    return _let("found", segments, " || ".join(with_depth))


def matches_json_grammar(payload: str) -> str:
    """Perform the ``is_well_formed`` check without the parser's size and depth limits.

    The payload is wrapped in an array and flattened by depth, with a 0 placeholder for each nested
    value. The result must be a sequence of flat arrays and objects.
    """
    wrapped = f"concat('[', {payload}, ']')"
    fragments = f"""flatten(transform({_split_segments(wrapped)}, s -> if(s.opens,
        array(named_struct('depth', s.depth, 'place', s.place, 'text', s.text)),
        array(named_struct('depth', s.depth + 1, 'place', s.place, 'text', left(s.text, 1)),
              named_struct('depth', s.depth, 'place', s.place, 'text', '0 ' || substr(s.text, 2)))
    )))"""
    raw_keys = rf"regexp_extract_all(flat, r'({_STRING})\s*+:\s*+(?:{_STRING})?+')"
    keys_json = f"'[' || array_join({raw_keys}, ',') || ']'"
    keys = f"from_json({keys_json}, 'array<string>', map({_UNLIMITED_LENGTH_OPTION}))"
    has_unique_keys = _all_distinct(keys)
    is_valid = rf"""if(levels RLIKE r'^0 \n\[{_SCALAR}\](?:\n(?:{_FLAT_CONTAINER}))*+\z',
        forall(regexp_extract_all(levels, r'{_FLAT_CONTAINER}', 0),
            flat -> if(startswith(flat, '['), true, {has_unique_keys})),
        false)"""
    return _let("levels", rf"array_join(sort_array({fragments}).text, '\n')", is_valid)


def is_well_formed(payload: str) -> str:
    """Check whether the payload is exactly one valid JSON value with no duplicate object keys.

    Payloads accepted by Spark's parser skip the grammar check. The parser ignores trailing content,
    so the payload is wrapped in an array with its hash as a sentinel, which must be parsed back as
    the second element.
    """
    sentinel = f"xxhash64({payload})"
    parsed_array = (
        f"try_parse_json(concat('[', {payload}, ',', string({sentinel}), ']'))"
    )
    is_parsed = f"try_variant_get({parsed_array}, '$[1]', 'bigint') <=> {sentinel}"
    return f"if({is_parsed}, true, {matches_json_grammar(payload)})"


def shape_problem(payload: str) -> str:
    """Return ``malformed``, ``empty`` or ``not_object``, or null for a valid non-empty object."""
    return rf"""CASE
        WHEN NOT {is_well_formed(payload)} THEN 'malformed'
        WHEN {payload} RLIKE r'{_EMPTY_VALUE}' THEN 'empty'
        WHEN NOT {payload} RLIKE r'^\s*+\{{' THEN 'not_object'
    END"""


def _with_nested_values_quoted(payload: str) -> str:
    escaped = r"""replace(replace(s.text, '\\', '\\\\'), '"', '\\"')"""
    quoted = f"""CASE
        WHEN s.depth > 1 THEN if(s.opens AND s.depth = 2, '"', '') || {escaped}
        WHEN s.depth = 1 AND NOT s.opens THEN left(s.text, 1) || '"' || substr(s.text, 2)
        ELSE s.text
    END"""
    rebuilt = f"array_join(transform(sort_array({_split_segments(payload)}), s -> {quoted}), '')"
    return rf"if({payload} RLIKE r':\s*+[\[{{]', {rebuilt}, {payload})"


def is_simple_object(payload: str, keys: Sequence[str]) -> str:
    """Check whether the payload is an object with short, unique keys and string or null values.

    Such a payload has no ``shape_problem``, and ``extract_text_values`` can parse it directly.
    """
    key = rf'"\w{{1,{max(map(len, keys))}}}+"'
    member = f"{_SPACE}{key}{_SPACE}:{_SPACE}(?:{_VALID_STRING}|null){_SPACE}"
    flat_object = rf"^{_SPACE}\{{{member}(?:,{member})*+\}}{_SPACE}\z"
    has_unique_keys = _all_distinct(f"json_object_keys({payload})")
    return f"if({payload} RLIKE r'{flat_object}', {has_unique_keys}, false)"


def extract_text_values(payload: str, keys: Sequence[str], plain: str = "false") -> str:
    """Extract the given keys into a struct of strings. Non-string values keep their source text.

    All values are quoted before parsing. A member's key is blanked if its value is null or the key
    is too long to be a requested one. Consecutive members that need neither change are copied as a
    block. The rewrite is skipped when ``plain`` indicates that ``is_simple_object`` holds.
    """
    candidate_key = (
        rf'((?:[^"\\]|\\.){{1,{_MAX_ESCAPE_LENGTH * max(map(len, keys))}}}+)"'
    )
    key = rf'"(?:(?!{_STRING_CONTENT}"\s*+:\s*+n){candidate_key}|{_STRING_CONTENT}")'
    unescaped_key = rf'"[^"\\]{{1,{max(map(len, keys))}}}+"'
    unchanged = rf'(?:[^"]*+{unescaped_key}{_SPACE}:{_SPACE}{_STRING})*+[^"]*+'
    member = rf'\G({unchanged}){key}\s*+:\s*+(?:"({_STRING_CONTENT})"|([-+.\w]++))'
    flat_json = _with_nested_values_quoted(payload)
    quoted_json = f"""regexp_replace({flat_json}, r'{member}', '$1"$2":"$3$4"')"""
    schema = ", ".join(f"{name} STRING" for name in keys)
    options = f"map({_UNLIMITED_LENGTH_OPTION}, 'allowUnquotedControlChars', 'true')"
    return f"from_json(if({plain}, {payload}, {quoted_json}), '{schema}', {options})"
