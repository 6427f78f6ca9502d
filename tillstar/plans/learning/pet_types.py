"""Predict a buyer's pet type from the pet categories of their purchases.

The model is a two-level decision tree trained on label counts. It splits on the buyer's most
purchased pet category, then on the runner-up and whether the two are tied. Each node predicts the
most frequent label among its buyers, and a leaf with too few labels falls back to its parent.
Unlike a dense feature vector, this scales to any number of categories and pet types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, max_by, min_by

from tillstar.model.star import BUYER, FACTS, ITEM
from tillstar.operators.joins import lookup
from tillstar.operators.ranking import top_per_group
from tillstar.runtime import checkpoint
from tillstar.sources.locations import Location, open_warehouse
from tillstar.sources.warehouse import Warehouse

MIN_LEAF_BUYERS = 10


def build_buyer_features(star: Warehouse) -> DataFrame:
    """Return each buyer's ``known_type`` label and purchase-based ``branch`` and ``leaf`` keys."""
    items = (
        star.read(ITEM.table)
        .filter("pet_category != ''")
        .select("item_id", "pet_category")
    )
    purchase_counts = (
        lookup(star.read(FACTS), items, ["item_id"], spread_by="trans_id", how="inner")
        .groupBy("buyer_id", "pet_category")
        .agg(count("*").alias("purchases"))
    )
    top_categories = (
        top_per_group(
            purchase_counts, ["buyer_id"], 2, [desc("purchases"), "pet_category"]
        )
        .groupBy("buyer_id")
        .agg(
            min_by("pet_category", "rank_no").alias("favourite"),
            max_by("pet_category", "rank_no").alias("runner_up"),
            (F.min("purchases") == F.max("purchases")).alias("is_level"),
        )
    )
    return top_categories.join(star.read(BUYER.table), "buyer_id").selectExpr(
        "buyer_id",
        "nullif(buyer_pet_type, '') AS known_type",
        "favourite AS branch",
        "struct(favourite, runner_up, is_level) AS leaf",
    )


def _commonest(
    label_counts: DataFrame,
    node_columns: Sequence[str],
    output_column: str,
    min_buyers: int = 1,
) -> DataFrame:
    return (
        label_counts.groupBy(*node_columns, "known_type")
        .agg(F.sum("count").alias("buyers"))
        .groupBy(*node_columns)
        .agg(
            expr(f"min(struct(-buyers, known_type)).known_type AS {output_column}"),
            F.sum("buyers"),
        )
        .filter(col("sum(buyers)") >= min_buyers)
        .select(*node_columns, output_column)
    )


def predict_pet_types(features: DataFrame) -> DataFrame:
    """Train on buyers with a ``known_type`` and return a ``predicted_type`` for every buyer."""
    features = checkpoint(features)
    labelled = features.filter("known_type IS NOT NULL")
    label_counts = checkpoint(labelled.groupBy("branch", "leaf", "known_type").count())
    scored = features
    for node_column, min_buyers in (("leaf", MIN_LEAF_BUYERS), ("branch", 1)):
        node_predictions = _commonest(
            label_counts, [node_column], f"by_{node_column}", min_buyers
        )
        scored = lookup(
            scored,
            node_predictions,
            [node_column],
            spread_by="buyer_id",
            keys_from=features,
        )
    prediction = coalesce(
        "by_leaf", "by_branch", _commonest(label_counts, [], "by_root").scalar()
    )
    return scored.select("buyer_id", "known_type", prediction.alias("predicted_type"))


def buyer_pet_type_prediction(spark: SparkSession, source: Location) -> DataFrame:
    """Predict the pet type of each buyer of pet products, using only purchases as features."""
    return predict_pet_types(build_buyer_features(open_warehouse(spark, source)))
