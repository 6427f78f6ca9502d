"""Regression of units sold on item rating, review count and price."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstar.model.star import FACTS, ITEM
from tillstar.operators.measures import aggregate_sales
from tillstar.sources.locations import Location, open_warehouse

_FEATURE_EXPRESSIONS = {
    "rating": "double(item_rating)",
    "log_reviews": "log1p(item_reviews)",
    "log_price": "log1p(item_price)",
}
# Features count as collinear if their correlation matrix has a singular value below this.
_RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class RegressionResult:
    """``coefficients`` start with the intercept, and are None if there is no unique solution."""

    row_count: int
    coefficients: list[float] | None = None
    r_squared: float | None = None


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> RegressionResult:
    """Fit ordinary least squares from means and covariances computed in a single Spark pass.

    A singular problem returns no coefficients, whereas MLlib would pick one of its many solutions.
    """
    columns = [*features, target]
    covariance_exprs = (f"covar_pop({x}, {y})" for x, y in product(columns, repeat=2))
    count, has_variance, means, flat_covariance = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'min({name}) < max({name})' for name in columns)})",
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({', '.join(covariance_exprs)})",
    ).first()
    if count < len(columns) or not all(has_variance[:-1]):
        return RegressionResult(count)
    covariance = np.reshape(flat_covariance, (len(columns), len(columns)))
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    correlation = cov_xx / np.outer(stddevs, stddevs)
    if np.linalg.matrix_rank(correlation, tol=_RANK_TOLERANCE) < len(features):
        return RegressionResult(count)
    slopes = np.linalg.solve(cov_xx, cov_xy)
    intercept = float(means[-1] - slopes @ means[:-1])
    r_squared = (
        float(slopes @ cov_xy / covariance[-1, -1]) if has_variance[-1] else None
    )
    return RegressionResult(count, [intercept, *slopes.tolist()], r_squared)


def item_demand_regression(spark: SparkSession, source: Location) -> DataFrame:
    """Regress log units on rating, log reviews and log price, including unsold items."""
    star = open_warehouse(spark, source)
    items = (
        star.read(ITEM.table)
        .filter("item_rating IS NOT NULL AND item_reviews >= 0 AND item_price >= 0")
        .join(aggregate_sales(star.read(FACTS), "item_id"), "item_id", "left")
        .selectExpr(
            *(f"{expr} AS {term}" for term, expr in _FEATURE_EXPRESSIONS.items()),
            "log1p(greatest(total_quantity, 0)) AS log_units",
        )
    )
    fit = fit_least_squares(items, list(_FEATURE_EXPRESSIONS), "log_units")
    terms = ["intercept", *_FEATURE_EXPRESSIONS]
    return spark.range(len(terms), numPartitions=1).select(
        lit(terms)[col("id")].alias("term"),
        lit(fit.coefficients).cast("array<double>")[col("id")].alias("coefficient"),
        lit(fit.row_count).cast("bigint").alias("item_count"),
        lit(fit.r_squared).cast("double").alias("r_squared"),
    )
