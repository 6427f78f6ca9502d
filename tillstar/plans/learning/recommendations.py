"""Recommend items that each buyer has not purchased yet.

The model estimates the probability that an item is a buyer's next purchase. It weights the item's
popularity within its pet category by the buyer's affinity for that category, and smooths towards
global popularity for buyers with little purchase history:

    score = (owned items in the category * item's category share + PRIOR * item's global share)
            / (owned items + PRIOR)

Each item therefore belongs to two candidate pools (the ``shelf`` column): its category pool and the
global pool. A pool's ranking is the same for all buyers, so if a buyer owns n items in a pool,
their top k from it are among its first n + k. Scoring only those candidates gives the exact top k,
with work linear in the number of purchases.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from tillstar.model.star import BUYER, FACTS, ITEM
from tillstar.operators.joins import lookup, lookup_all
from tillstar.operators.numbering import number_rows
from tillstar.operators.ranking import top_per_group
from tillstar.operators.sizing import shuffle_partitions
from tillstar.runtime import checkpoint
from tillstar.sources.locations import Location, open_warehouse

RECOMMENDATION_COUNT = 5
# Weight of the global popularity prior, as a pseudo-count of owned items.
PRIOR = 1.0

_ALL_ITEMS_POOL = "'range'"
_RANKS_PER_CHUNK = 4096
_ROWS_PER_TASK = 500_000
_LANES_PER_BUYER = 256


def _rank_pool_items(owned: DataFrame) -> DataFrame:
    """Assign each sold item a rank (``place``) in both its pools, by descending ``buyers``."""
    pool_items = (
        owned.groupBy("item_id", "shelf")
        .agg(F.count("*").alias("buyers"))
        .withColumn("shelf", expr(f"explode(array(shelf, {_ALL_ITEMS_POOL}))"))
    )
    return number_rows(pool_items, ["shelf", desc("buyers"), "item_id"], "place")


def _get_buyer_affinities(buyers: DataFrame, owned: DataFrame) -> DataFrame:
    """Count each buyer's owned items in each of their candidate pools and in total."""
    per_category = owned.groupBy("buyer_id", "shelf").agg(
        F.count("*").alias("own_here")
    )
    totals = per_category.groupBy("buyer_id").agg(
        F.sum("own_here").alias("own_overall")
    )
    global_affinities = (
        buyers.join(totals, "buyer_id", "left")
        .fillna({"own_overall": 0})
        .selectExpr("*", f"{_ALL_ITEMS_POOL} AS shelf", "own_overall AS own_here")
    )
    return per_category.join(totals, "buyer_id").unionByName(global_affinities)


def _generate_candidate_ranks(
    affinities: DataFrame, pools: DataFrame, count: int
) -> DataFrame:
    """Generate candidate ranks in chunks to avoid skew from buyers who own millions of items."""
    max_rank = f"least(first_place + own_here + {count - 1}, last_place)"
    return (
        lookup(affinities, pools, ["shelf"], spread_by="buyer_id", how="inner")
        .withColumn(
            "run",
            expr(f"explode(sequence(first_place, {max_rank}, {_RANKS_PER_CHUNK}))"),
        )
        .repartition("buyer_id", "run")
        .withColumn("run_end", expr(f"least(run + {_RANKS_PER_CHUNK - 1}, {max_rank})"))
        .withColumn("place", expr("explode(sequence(run, run_end))"))
    )


def _prune_candidates(
    ranked_items: DataFrame, pools: DataFrame, count: int
) -> DataFrame:
    """Drop items that rank too low in their pool to be scored for any buyer."""
    return (
        lookup(ranked_items, pools, ["shelf"], spread_by="place", how="inner")
        .filter(f"place < first_place + most_owned + {count}")
        .select("place", "item_id", "buyers")
    )


def _select_top_unowned(
    scored: DataFrame, owned: DataFrame, count: int, num_partitions: int
) -> DataFrame:
    """Return each buyer's top unowned items, using each item's highest score across pools.

    Buyers are salted by item hash (``lane``), so only the top items of each salt bucket are
    shuffled to a single task for the final ranking.
    """
    order = [desc("score"), "item_id"]
    unowned = (
        scored.withColumn("is_owned", lit(False))
        .union(
            owned.selectExpr("buyer_id", "item_id", "NULL AS score", "true AS is_owned")
        )
        .withColumn("lane", expr(f"pmod(hash(item_id), {_LANES_PER_BUYER})"))
        .repartition(num_partitions, "buyer_id", "lane")
        .groupBy("buyer_id", "lane", "item_id")
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .filter("NOT is_owned")
    )
    top_per_bucket = top_per_group(unowned, ["buyer_id", "lane"], count, order).select(
        *scored.columns
    )
    return top_per_group(
        top_per_bucket.repartition(num_partitions, "buyer_id"),
        ["buyer_id"],
        count,
        order,
    )


def recommend(
    facts: DataFrame,
    buyers: DataFrame,
    items: DataFrame,
    count: int = RECOMMENDATION_COUNT,
) -> DataFrame:
    """Return each buyer's top recommendations among sold items, breaking ties by lowest item id."""
    buyers = buyers.select("buyer_id")
    items = items.selectExpr(
        "item_id", "concat('for ', coalesce(pet_category, '')) AS shelf"
    )
    purchases = lookup_all(
        facts, [items, buyers], spread_by="trans_id", how="inner", by_hash=True
    )
    owned = checkpoint(purchases.select("buyer_id", "item_id", "shelf").distinct())

    ranked_items = _rank_pool_items(owned)
    pools = ranked_items.groupBy("shelf").agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        F.sum("buyers").alias("shelf_buyers"),
    )
    affinities = checkpoint(_get_buyer_affinities(buyers, owned))
    max_owned_per_pool = affinities.groupBy("shelf").agg(
        F.max("own_here").alias("most_owned")
    )
    pools = checkpoint(pools.join(max_owned_per_pool, "shelf"))
    candidate_ranks = _generate_candidate_ranks(affinities, pools, count)
    candidate_items = checkpoint(_prune_candidates(ranked_items, pools, count))

    num_owned = owned.count()
    affinity_weight = f"if(shelf = {_ALL_ITEMS_POOL}, 0, own_here / shelf_buyers)"
    prior_weight = PRIOR / max(num_owned, 1)
    score = expr(
        f"buyers * ({affinity_weight} + {prior_weight}D) / (own_overall + {PRIOR}D)"
    )
    scored = lookup(
        candidate_ranks,
        candidate_items,
        ["place"],
        spread_by="buyer_id",
        how="inner",
        by_hash=True,
    )
    scored = scored.select("buyer_id", "item_id", score.alias("score"))

    # Each owned item adds three rows: a candidate in each of its two pools and an exclusion row.
    num_rows = 3 * num_owned + count * affinities.count()
    num_partitions = max(
        math.ceil(num_rows / _ROWS_PER_TASK), shuffle_partitions(owned)
    )
    recommendations = _select_top_unowned(scored, owned, count, num_partitions)
    return recommendations.select("buyer_id", "rank_no", "item_id", "score")


def item_recommendations(spark: SparkSession, source: Location) -> DataFrame:
    """Recommend five unowned items per buyer; cold-start buyers get the most popular items."""
    star = open_warehouse(spark, source)
    return recommend(star.read(FACTS), star.read(BUYER.table), star.read(ITEM.table))
