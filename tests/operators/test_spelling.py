from collections import defaultdict
from itertools import combinations, product

from tests.support.rows import create_df
from tests.support.spark import collect_rows
from tillstar.operators.spelling import one_edit_keys


def build_edit_keys(spark, names):
    rows = ((row_id, *name) for row_id, name in enumerate(names))
    df = create_df(spark, "id int, name string, city string", rows)
    return one_edit_keys(df, "id", "name", within="city")


def within_one_edit(left, right):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def test_short_names_share_key_iff_within_one_edit_in_same_city(spark):
    alphabet = "a.\U0001f43e"
    spellings = (
        letters for size in range(1, 5) for letters in product(alphabet, repeat=size)
    )
    names = [
        ("".join(letters), city) for letters in spellings for city in ("", "", "a")
    ]
    keys_by_id = defaultdict(set)
    for row_id, key in build_edit_keys(spark, names).collect():
        keys_by_id[row_id].add(key)
    for (i, (name, city)), (j, (other_name, other_city)) in combinations(
        enumerate(names), 2
    ):
        should_match = city == other_city and within_one_edit(name, other_name)
        assert bool(keys_by_id[i] & keys_by_id[j]) == should_match


def test_very_long_names_are_compared_without_truncation_in_linear_time(spark):
    padding = "pet food " * 5000
    keys = build_edit_keys(
        spark, [(padding + middle + padding, "") for middle in ("", "x", "yz")]
    )
    matches = keys.join(keys.toDF("other", "key"), "key").filter("id < other")
    assert collect_rows(matches, "id", "other") == [(0, 1)]
