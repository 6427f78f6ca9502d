"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    expr,
    lit,
    unix_date,
)

from tillstar.model.star import BUYER
from tillstar.operators.measures import zero_if_null, sum_revenue
from tillstar.plans.analytics.trends import dated_sales
from tillstar.runtime import checkpoint
from tillstar.sources.locations import Location, open_warehouse
from tillstar.sources.warehouse import Warehouse

SEGMENT_COUNT = 5

_RFM_COLUMNS = ("recency_days", "order_count", "total_spent")


def compute_buyer_rfm(star: Warehouse) -> DataFrame:
    """Compute recency, order count and total spend for each buyer with a dated purchase.

    Recency is the number of days from the buyer's last purchase to the latest one by any buyer.
    """
    buyer_metrics = checkpoint(
        dated_sales(star)
        .groupBy("buyer_id")
        .agg(
            F.max("full_date").alias("last_day"),
            count("*").alias("order_count"),
            zero_if_null(sum_revenue()).alias("total_spent"),
        )
        .join(star.read(BUYER.table), "buyer_id", "left_semi")
    )
    (latest_day,) = buyer_metrics.agg(unix_date(F.max("last_day"))).first()
    recency = lit(latest_day).cast("int") - unix_date("last_day")
    return buyer_metrics.withColumn("recency_days", recency).select(
        "buyer_id", *_RFM_COLUMNS
    )


def assign_segments(rfm: DataFrame, num_segments: int = SEGMENT_COUNT) -> DataFrame:
    """Add a k-means ``segment`` column, numbered from 1 in descending order of spend.

    The metrics are heavy-tailed, so they are log-transformed and standardised before clustering.
    """
    log_exprs = [f"log1p(greatest(double({name}), 0))" for name in _RFM_COLUMNS]
    feature_stats = rfm.selectExpr(
        *(
            f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}) AS varies)"
            for x in log_exprs
        )
    ).first()
    if not any(stats.varies for stats in feature_stats):
        return rfm.withColumn("segment", lit(1))
    scaled = [
        (expr(x) - mean) / stddev if has_variance else lit(0.0)
        for x, (mean, stddev, has_variance) in zip(log_exprs, feature_stats)
    ]
    features = rfm.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=1, maxIter=100, tol=0.01).fit(features)

    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=lambda cluster: -centroid_spend[cluster]
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return model.transform(features).select(*rfm.columns, segment.alias("segment"))


def buyer_segments(spark: SparkSession, source: Location) -> DataFrame:
    """Assign each buyer to one of five RFM segments."""
    return assign_segments(compute_buyer_rfm(open_warehouse(spark, source)))
