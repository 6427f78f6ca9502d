from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.support.rows import create_df
from tests.support.spark import collect_rows
from tillstar.operators.pairs import find_repeated_pairs


@pytest.mark.parametrize("tile_size", [4, 1000])
def test_pair_counts_match_brute_force(spark, tile_size):
    rng = Random(4)
    sizes = [1, 1, 2, 2, 3, 3, 4, 4, 5, 9, 9, 17, 30, 30] * 2
    baskets = [sorted(rng.sample(range(-10, 60), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    pairs, basket_count = find_repeated_pairs(
        create_df(spark, "basket int, item bigint", basket_items), ["basket"], tile_size
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    assert basket_count == len(baskets)
    assert collect_rows(pairs) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )


def test_huge_basket_is_counted_without_generating_all_pairs(spark):
    """Generating every pair in the huge basket would produce five billion rows."""
    huge_basket = spark.range(100_000).selectExpr("0 AS basket", "id AS item")
    small_baskets = create_df(
        spark, "basket int, item bigint", [(1, 5), (1, 70_000), (2, 5), (2, -1)]
    )
    pairs, _ = find_repeated_pairs(huge_basket.union(small_baskets), ["basket"])
    assert collect_rows(pairs) == [(5, 70_000, 2)]
