from datetime import date
from decimal import Decimal
from random import Random

import pytest

from tests.support.brute_force import parse_number
from tests.support.rows import create_df
from tests.support.spark import settings
from tillstar.functions import fields
from tillstar.model.record import AMOUNT, BIGINT, FIELD_BY_NAME, INT, RATING

WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2007\u200a\u2028\u2029\u202f\u205f\u3000"
)


def evaluate_expression(spark, expression, texts):
    df = create_df(spark, "text string", zip(texts)).repartition(1)
    return dict(df.selectExpr("text", expression).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integers_truncate_toward_zero_and_invalid_values_are_null(spark, ansi):
    expected = {
        "7": 7,
        "007": 7,
        "+7": 7,
        "7.": 7,
        "7.9": 7,
        "-3.7": -3,
        ".5": 0,
        "1e3": 1000,
    }
    expected |= {
        f"{WHITE_SPACE}7{WHITE_SPACE}": 7,
        "-2147483648.9": -(2**31),
        "0e99999999999": 0,
    }
    expected |= dict.fromkeys(
        [None, "", " ", ".", "e3", "abc", "1,5", "5d", "1_000", "\x017", "٧"]
    )
    expected |= dict.fromkeys(["2147483648", "1e99999999999", "nan", "-Infinity"])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_expression(spark, fields.as_number("text", INT), expected)
            == expected
        )


def test_ids_preserve_64_bit_precision(spark):
    expected = {
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.99": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "9223372036854775808": None,
    }
    assert (
        evaluate_expression(spark, fields.as_number("text", BIGINT), expected)
        == expected
    )


def test_amounts_round_half_away_from_zero(spark):
    expected = {
        "2.675": Decimal("2.68"),
        "-2.665": Decimal("-2.67"),
        "2.674" + "9" * 60: Decimal("2.67"),
        "5E-3": Decimal("0.01"),
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
    }
    assert (
        evaluate_expression(spark, fields.as_number("text", AMOUNT), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("data_type", "places", "bound"),
    [(INT, 0, 2**31), (BIGINT, 0, 2**63), (RATING, 2, 100), (AMOUNT, 2, 10**10)],
)
def test_random_numeric_strings_match_exact_arithmetic(spark, data_type, places, bound):
    rng = Random(7)

    def random_digits(max_length):
        return "".join(rng.choices("00459912", k=rng.randint(0, max_length)))

    def random_numeric_string():
        exponent = rng.choice(["", "", f"e{random_digits(2)}", f"E-{random_digits(2)}"])
        fraction = rng.choice(["", f".{random_digits(25)}"])
        return rng.choice(["", "-", "+", " "]) + random_digits(21) + fraction + exponent

    numeric_strings = (random_numeric_string() for _ in range(3000))
    expected = {text: parse_number(text, places, bound) for text in numeric_strings}
    assert (
        evaluate_expression(spark, fields.as_number("text", data_type), expected)
        == expected
    )


def test_parses_only_valid_month_first_dates(spark):
    expected = dict.fromkeys(
        ["9/5/2021", "09/05/2021", "\xa09/5/2021\n"], date(2021, 9, 5)
    )
    expected |= {"2/29/2024": date(2024, 2, 29), "1/1/0001": date(1, 1, 1)}
    expected |= {"10/10/1582": date(1582, 10, 10)}
    expected |= dict.fromkeys(
        [None, "", "2/29/2023", "13/1/2021", "0/1/2021", "9/5/0000"]
    )
    expected |= dict.fromkeys(
        ["2021-09-05", "9/5/21", "009/05/2021", "9/ 5/2021", "9/5/2021 x"]
    )
    assert evaluate_expression(spark, fields.as_date("text"), expected) == expected


def test_trims_only_unicode_whitespace(spark):
    expected = {
        None: None,
        "": "",
        WHITE_SPACE: "",
        "a": "a",
        " \U0001f43e ": "\U0001f43e",
    }
    expected |= {
        f"{WHITE_SPACE}a \n b{WHITE_SPACE}": "a \n b",
        "\x1fa\u200b": "\x1fa\u200b",
    }
    assert (
        evaluate_expression(spark, fields.trim_whitespace("text"), expected) == expected
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "buyer_age",
            {None: None, " ": None, " 7 ": None, "7.0": "not_whole", "x": "unreadable"},
        ),
        (
            "buyer_age",
            {"1e1": "not_whole", "1e10": "out_of_range", "+Inf": "out_of_range"},
        ),
        (
            "item_rating",
            {"4.555": None, "99.995": "out_of_range", "NaN": "out_of_range"},
        ),
        (
            "sale_date",
            {
                "": None,
                "3/5/2024": None,
                "2/30/2024": "unreadable",
                "nan": "unreadable",
            },
        ),
        ("buyer_postal_code", {"\U0001f43e" * 20: None, "1" * 20 + " ": "too_long"}),
        ("item_description", {"word " * 9999: None}),
    ],
)
def test_strict_validation_errors(spark, name, expected):
    error_expr = fields.strict_validation_error("text", FIELD_BY_NAME[name])
    assert evaluate_expression(spark, error_expr, expected) == expected
