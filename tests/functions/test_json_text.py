"""Tests for JSON validation and extraction. The malformed payloads are synthetic."""

import json
from random import Random

from tests.support.rows import create_df
from tillstar.functions import json_text


def evaluate_expression(spark, expression, texts):
    return dict(
        create_df(spark, "text string", zip(texts))
        .selectExpr("text", expression)
        .collect()
    )


def test_classifies_shape_errors(spark):
    truncated_or_trailing = [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{}',
        "1,2",
        '{"a": 1}]',
    ]
    nonstandard = [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\n"}',
        "\xa0{}",
    ]
    duplicate_keys = ['{"a": 1, "a": 1}', '{"a": {"b": 1, "\\u0062": 2}}']
    expected = dict.fromkeys(
        [*truncated_or_trailing, *nonstandard, *duplicate_keys], "malformed"
    )
    expected |= dict.fromkeys(
        ["{}", " [\n] ", '""', "null", "false", "0", "-0.00e5"], "empty"
    )
    expected |= dict.fromkeys(
        ["[0]", '[{"a": 1}]', '" "', "true", "0.01"], "not_object"
    )
    expected |= dict.fromkeys(['{"a": null}', '\n{\n"a": 1, "A": [2]}\n'])
    assert (
        evaluate_expression(spark, json_text.shape_problem("text"), expected)
        == expected
    )


def test_non_string_values_preserve_raw_json_text(spark):
    expected = {
        '{"b": "x", "a": "\\u0416", "c": 1}': ("Ж", "x"),
        '{"a": 12.50, "b": 9007199254740993.0}': ("12.50", "9007199254740993.0"),
        '{"a": "say \\": 1.50", "b": 1e3}': ('say ": 1.50', "1e3"),
        '{"a": true, "b": [1,2]}': ("true", "[1,2]"),
        '{"c": {"d": [1.50, "]"]}, "a": 2.50, "b": [1.5,{"e":2.5}]}': (
            "2.50",
            '[1.5,{"e":2.5}]',
        ),
        '{"a": null, "B": "x"}': (None, None),
        '{"a": -0, "b": "null"}': ("-0", "null"),
        '{"a": [1.50,\n1e2], "\\u0062": {"x": "\\"}"}}': (
            "[1.50,\n1e2]",
            '{"x": "\\"}"}',
        ),
    }
    assert (
        evaluate_expression(
            spark, json_text.extract_text_values("text", ["a", "b"]), expected
        )
        == expected
    )


def test_ignores_unknown_fields_of_any_depth_or_size(spark):
    extra_fields = [
        '"c": ' + "[" * 9 + "]" * 9,
        '"c": ' + '[{"d":' * 20_000 + "1.5" + "}]" * 20_000,
        '"c": ' + "9" * 1001,
        '"' + "k" * 50_001 + '": 1',
        '"c": "' + "x" * 20_000_001 + '"',
    ]
    payloads = (f'{{{field}, "a": 9007199254740993.0}}' for field in extra_fields)
    df = create_df(spark, "text string", zip(payloads))
    result_df = df.selectExpr(
        json_text.shape_problem("text"), json_text.extract_text_values("text", ["a"])
    )
    assert result_df.collect() == [(None, ("9007199254740993.0",))] * len(extra_fields)


def is_standard_json(text):
    def require_unique_keys(pairs):
        return 1 / (len(dict(pairs)) == len(pairs))

    try:
        json.loads(text, object_pairs_hook=require_unique_keys)
    except (ValueError, ZeroDivisionError):
        return False
    return True


def test_grammar_matches_python_parser_on_fuzzed_input(spark):
    rng = Random(0)

    def random_json(depth):
        children = (
            [random_json(depth - 1) for _ in range(rng.randrange(3))] if depth else []
        )
        members = (f'"{rng.choice("ab]")}": {child}' for child in children)
        scalar = rng.choice(["-0.5e1", "0", "null", '"]"', '"\\"{"', '":"'])
        return rng.choice(
            [scalar, f"[{','.join(children)}]", f"{{{', '.join(members)}}}"]
        )

    def mutate(text):
        offset = rng.randrange(len(text) + 1)
        insertion = rng.choice(["", "", *'[]{}",:0 \\'])
        return text[:offset] + insertion + text[offset + rng.randrange(2) :]

    texts = [mutate(random_json(4)) for _ in range(3000)] + [
        "1],[2",
        '1][[""],"x',
        "{[1]:2}",
        "[1[2]]",
    ]
    expected = {text: is_standard_json(text) for text in texts}
    assert 0.1 < sum(expected.values()) / len(expected) < 0.9
    assert (
        evaluate_expression(spark, json_text.matches_json_grammar("text"), expected)
        == expected
    )


def test_simple_objects_have_no_shape_error_and_need_no_rewriting(spark):
    rng = Random(3)
    keys = ['"a"', '"b"'] * 4 + ['"c"', '"\\u0061"', '"long key"']
    values = ['"x"', '""', '"\\u0416\\n"', '"\\": ["', '"Ж\\\\"'] * 2 + [
        "null",
        "1.50",
        '{"a": 1}',
    ]

    def make_fuzzed_object():
        members = (f"{rng.choice(keys)}: {rng.choice(values)}" for _ in range(3))
        text = "{" + ", ".join(list(members)[: rng.choice([1, 2, 2, 2, 3])]) + "}"
        offset = rng.randrange(len(text) + 1)
        insertion = rng.choice([*[""] * 20, *'{}",: \\\n\f'])
        return text[:offset] + insertion + text[offset:]

    texts = [make_fuzzed_object() for _ in range(3000)] + [None, "", "{}"]
    simple_expr = json_text.is_simple_object("text", ["a", "b"])
    error_expr = json_text.shape_problem("text")
    results = evaluate_expression(spark, f"struct({simple_expr}, {error_expr})", texts)
    assert {error for is_simple, error in results.values() if is_simple} == {None}
    assert results['{"a": "x", "a": "x"}'] == (False, "malformed")
    assert results['{"b": "x", "a": "\\u0416\\n"}'] == (True, None)
    rewritten = evaluate_expression(
        spark, json_text.extract_text_values("text", ["a", "b"]), texts
    )
    assert (
        evaluate_expression(
            spark, json_text.extract_text_values("text", ["a", "b"], simple_expr), texts
        )
        == rewritten
    )
