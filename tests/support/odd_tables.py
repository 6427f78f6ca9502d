"""Small edge-case datasets for all ten input tables, within the limits of their key constraints.

The text is synthetic and deliberately corrupted. Keys are skewed so that a third of all rows
reference dimension member 1, ids use all 64 bits, and rows are unordered.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from decimal import Decimal
from random import Random

from tests.support.rows import HEADER, make_csv_export, make_sale
from tillstar.model.record import DATE, FIELDS, INT, TEXT, Field
from tillstar.model.star import CALENDAR, VENDOR, Dimension

# The last two ids collide when cast to double.
STORED_IDS = [-5, 0, *range(1, 22), 2**53, 2**53 + 1]
DAYS = [
    date(1, 1, 1),
    date(1582, 10, 10),
    *(date(year, month, 28) for year in (2022, 2023) for month in (1, 2, 3, 7, 11, 12)),
    *(date(2024, 1, day) for day in (1, 3, 7, 8, 24, 25, 29, 30, 31)),
    date(2024, 2, 29),
    date(2024, 3, 5),
]

_BLANKS = [None, "", " ", "\xa0"]
_TEXTS = [
    *_BLANKS,
    "Ash",
    "ash",
    " Ash\t",
    "Asha",
    "Bash",
    "Ёж",
    "\U0001f43e",
    "\uffed",
]
_RARE_TEXTS = [
    'say "hi",\nthen \\',
    "it's",
    "x" * 21,
    "é" * 101,
    " " * 30 + "y",
    "z " * 300,
]
_IDS = [
    "2",
    "3",
    "007",
    "7.9",
    "+7",
    " 7\n",
    "0",
    "-5",
    "40",
    "41",
    "4.2e1",
    str(2**53 + 1),
]
_NUMBERS = [
    None,
    "",
    "\u2003",
    "2.675",
    "-3.7",
    ".5",
    "5.",
    "1E-2",
    "1e3",
    "abc",
    "1,5",
    "5d",
]
_RARE_NUMBERS = [
    "2147483648",
    "9223372036854775808",
    "99999999999.99",
    "NaN",
    "-inf",
    "1_000",
]
_DATES = ["1/3/2024", "01/03/2024", " 2/29/2024 ", "7/28/2022", "1/1/0001", "6/1/2031"]
_RARE_DATES = [None, "", "2/30/2024", "2024-03-05", "1/1/0000", "13/1/2024", "9/5/21"]
_PAYLOADS = [
    None,
    "",
    " ",
    "oops",
    "{}",
    "[ ]",
    '""',
    "null",
    "false",
    "0.0",
    "[1]",
    '"s"',
    "true",
]


def _random_raw_value(rng: Random, field: Field) -> str | None:
    draw = rng.random()
    if field.name in ("buyer_id", "agent_id", "item_id") and draw > 0.4:
        return rng.choice(_IDS)
    if field.is_text:
        return rng.choice(_RARE_TEXTS if draw < 0.01 else _TEXTS)
    if not field.is_number:
        return rng.choice(_RARE_DATES if draw < 0.05 else _DATES)
    if draw < 0.08:
        return rng.choice(_RARE_NUMBERS if draw < 0.01 else _NUMBERS)
    return make_sale()[field.name]


def _random_record(rng: Random) -> dict:
    return {field.name: _random_raw_value(rng, field) for field in FIELDS}


def _generate_with_duplicates(
    rng: Random, factory: Callable[[], object], count: int
) -> list:
    values = [factory() for _ in range(count)]
    return values + rng.choices(values[:5], k=count // 5)


def _assign_ids(rng: Random, column: str, rows: list[dict]) -> list[dict]:
    ids = rng.sample(range(-1000, 10**12), len(rows))
    return [{column: row_id, **row} for row_id, row in zip(ids, rows)]


def _random_stored_value(rng: Random, name: str, data_type: object) -> object:
    if name.endswith("_id"):
        return 1 if rng.random() < 1 / 3 else rng.choice([None, 99, *STORED_IDS])
    if data_type == TEXT:
        return rng.choice(_TEXTS)
    if data_type == DATE:
        return rng.choice([None, *DAYS])
    if data_type == INT:
        return rng.choice([None, -1, 0, 1, 2, 3, 2**31 - 1])
    return rng.choice([None, *map(Decimal, ("-4.50", "0.00", "0.01", "4.50", "99.99"))])


def _random_dimension_rows(rng: Random, dimension: Dimension) -> list[dict]:
    table, members = dimension.table, []
    for member_id, day in zip(STORED_IDS, rng.sample(DAYS, len(DAYS)), strict=True):
        member = {
            name: _random_stored_value(rng, name, table.columns[name])
            for name in table.required
        }
        if dimension is CALENDAR:
            member["full_date"] = day
        if dimension is VENDOR:
            member["vendor_name"] = member["vendor_name"] or ""
        members.append(member | {dimension.id_column: member_id})
    return members


def _random_csv_exports(rng: Random) -> dict[str, str]:
    def make_records(count: int) -> list[dict]:
        return [_random_record(rng) for _ in range(count)]

    large_csv = make_csv_export(*make_records(40))
    return {
        "large (1).csv": large_csv,
        "large (1) copy.csv": large_csv,
        "Ёж [2].csv": make_csv_export(*make_records(5))
        .replace("\r\n", "\n\n")
        .rstrip(),
        "swapped.csv": make_csv_export(
            *make_records(5), header=[*HEADER[1::-1], *HEADER[2:]]
        ),
        "short.csv": make_csv_export(*make_records(3)) + "1,2,3\n",
        "long.csv": make_csv_export(*make_records(3), make_sale() | {"surplus": "x"}),
        "open.csv": make_csv_export(*make_records(3)) + '1,"never closed\n2,3\n',
        "header only.csv": make_csv_export(),
        "empty.csv": "",
    }
