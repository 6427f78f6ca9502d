"""Exact co-occurrence counts for item pairs that share two or more baskets of any size.

Generating all pairs in a huge basket takes quadratic work, and most of them occur only once. A
pair that shares two baskets must share one that is not the largest basket of either item. Each
item is therefore excluded from its largest oversized basket, and only candidate pairs found
elsewhere are verified against the skipped basket. This is prefix filtering, as in set-similarity
joins. The remaining items of oversized baskets are paired in tiles, so no task holds a full basket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, struct

from tillstar.operators.joins import lookup
from tillstar.operators.sizing import shuffle_partitions
from tillstar.runtime import checkpoint

TILE_SIZE = 64

_PAIR_COLUMNS = ("item_a", "item_b")


def find_repeated_pairs(
    basket_items_df: DataFrame, basket_key: Sequence[str], tile_size: int = TILE_SIZE
) -> tuple[DataFrame, int]:
    """Return repeated pairs (``item_a < item_b``) with ``shared`` counts, and the basket count.

    ``basket_items_df`` must have one row per basket and ``item``. It is read several times.
    """
    sizes_df = basket_items_df.groupBy(*basket_key).agg(count("*").alias("size"))
    basket_count, max_size = sizes_df.selectExpr(
        "count(*)", "coalesce(max(size), 0)"
    ).first()
    if max_size <= tile_size:
        pairs_df = _count_pairs(
            _pairs_within_tiles(_collect_item_lists(basket_items_df, basket_key))
        )
    else:
        oversized_df = checkpoint(sizes_df.filter(f"size > {tile_size}"))
        pairs_df = _count_pairs_with_oversized_baskets(
            basket_items_df, oversized_df, basket_key, tile_size
        )
    return pairs_df.filter("shared > 1"), basket_count


def _collect_item_lists(
    basket_items_df: DataFrame, tile_key: Sequence[str]
) -> DataFrame:
    return basket_items_df.groupBy(*tile_key).agg(collect_list("item").alias("items"))


def _pairs_within_tiles(tiles_df: DataFrame) -> DataFrame:
    return (
        tiles_df.filter("size(items) > 1")
        .selectExpr("items", "posexplode(items) AS (index, one)")
        .selectExpr("one", "explode(slice(items, 1, index)) AS other")
    )


def _pairs_across_tiles(tiles_df: DataFrame, basket_key: Sequence[str]) -> DataFrame:
    """Pair items from different tiles of a basket. Each tile pair has its own join key."""
    join_key = [*basket_key, "low", "high"]
    num_partitions = shuffle_partitions(tiles_df)
    lower_df = tiles_df.filter("tile < tile_count - 1").selectExpr(
        *basket_key,
        "tile AS low",
        "explode(sequence(tile + 1, tile_count - 1)) AS high",
        "items",
    )
    higher_df = tiles_df.filter("tile > 0").selectExpr(
        *basket_key,
        "explode(sequence(0, tile - 1)) AS low",
        "tile AS high",
        "items AS others",
    )
    # Set the partition count explicitly, or AQE would coalesce based on the small input size.
    return (
        lower_df.repartition(num_partitions, *join_key)
        .join(higher_df.repartition(num_partitions, *join_key), join_key)
        .selectExpr("explode(items) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
    )


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    ordered_df = pairs_df.selectExpr(
        "least(one, other) AS item_a", "greatest(one, other) AS item_b"
    )
    return ordered_df.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("shared"))


def _count_pairs_with_oversized_baskets(
    basket_items_df: DataFrame,
    oversized_df: DataFrame,
    basket_key: Sequence[str],
    tile_size: int,
) -> DataFrame:
    with_size_df = lookup(basket_items_df, oversized_df, basket_key, spread_by="item")
    in_oversized_df = checkpoint(with_size_df.filter("size IS NOT NULL"))
    skipped_df = in_oversized_df.groupBy("item").agg(
        F.max(struct("size", *basket_key)).alias("skipped")
    )

    tiled_items_df = (
        with_size_df.join(
            skipped_df.select("item", "skipped.*"), [*basket_key, "item"], "left_anti"
        )
        .withColumn("tile_count", expr(f"coalesce(ceil(size / {tile_size}), 1)"))
        .withColumn("tile", expr("pmod(xxhash64(item), tile_count)"))
    )
    tiles_df = _collect_item_lists(tiled_items_df, [*basket_key, "tile_count", "tile"])
    counts_df = checkpoint(
        _count_pairs(
            _pairs_within_tiles(tiles_df).union(
                _pairs_across_tiles(tiles_df, basket_key)
            )
        )
    )

    pairs_df = counts_df
    for item_col in _PAIR_COLUMNS:
        item_skipped_df = skipped_df.toDF(item_col, f"{item_col}_skipped")
        pairs_df = lookup(
            pairs_df,
            item_skipped_df,
            [item_col],
            spread_by="item_a ^ item_b",
            keys_from=counts_df,
        )
    # Only the smaller of the two skipped baskets can contain both items.
    candidates_df = pairs_df.selectExpr(
        *_PAIR_COLUMNS,
        "shared",
        "least(item_a_skipped, item_b_skipped) AS skipped",
        "if(item_a_skipped <=> skipped, item_b, item_a) AS item",
    ).select(*_PAIR_COLUMNS, "shared", "skipped.*", "item")
    membership_df = in_oversized_df.selectExpr(*basket_key, "item", "1 AS present")
    verified_df = lookup(
        candidates_df, membership_df, [*basket_key, "item"], spread_by="item_a ^ item_b"
    )
    return verified_df.selectExpr(
        *_PAIR_COLUMNS, "shared + coalesce(present, 0) AS shared"
    )
