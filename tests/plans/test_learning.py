from collections import Counter
from datetime import date
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from tests.support.rows import create_df
from tests.support.spark import largest_task_share, collect_rows
from tillstar.check_sql import build_statement
from tillstar.model.star import BUYER, FACTS, ITEM
from tillstar.plans.learning import (
    demand,
    forecast,
    pet_types,
    recommendations,
    segments,
)
from tillstar.sources.warehouse import ParquetWarehouse


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    schema = "buyer_id int, recency_days int, order_count int, total_spent int"
    rfm_df = create_df(spark, schema, [(1, 0, 1, -5), (2, 0, 1, 0), (3, 0, 1, 90)])
    segmented_df = segments.assign_segments(rfm_df)
    assert collect_rows(segmented_df, "buyer_id", "segment") == [(1, 2), (2, 2), (3, 1)]


def test_degenerate_regressions_leave_undefined_statistics_unset(spark):
    df = spark.range(9).selectExpr(
        "id / 3 AS x", "0.1D AS constant", "1 - id / 7 AS collinear"
    )
    assert demand.fit_least_squares(
        df, ["x", "constant"], "collinear"
    ) == demand.RegressionResult(9)
    assert demand.fit_least_squares(
        df, ["x", "collinear"], "constant"
    ) == demand.RegressionResult(9)
    constant_fit = demand.fit_least_squares(df, ["x"], "constant")
    assert (constant_fit.coefficients, constant_fit.r_squared) == (
        pytest.approx([0.1, 0]),
        None,
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_prior_year_baseline(spark, data_folder, scale):
    errors_df = forecast.category_revenue_forecast(
        spark, str(data_folder / scale)
    ).selectExpr(
        "sum(abs(forecast_revenue - actual_revenue))",
        "sum(abs(year_ago_revenue - actual_revenue))",
    )
    model_error, baseline_error = errors_df.first()
    assert model_error < baseline_error


MONTHLY_SCHEMA = "item_category string, month date, total_revenue decimal(22,2)"


def make_monthly_revenue(category, revenue_fn):
    months = (
        date(year, month, 1) for year in (2021, 2022, 2023) for month in range(1, 13)
    )
    return [(category, month, Decimal(revenue_fn(month))) for month in months]


def test_forecast_learns_trend_and_seasonality_without_data_leakage(spark):
    def compute_revenue(month):
        if month >= date(2023, 10, 1):
            return -777
        return round(
            1e6
            * 2 ** (month.year - 2021 + month.month / 12)
            * (1 + (month.month == 12))
        )

    backtest_df = forecast.backtest(
        create_df(spark, MONTHLY_SCHEMA, make_monthly_revenue(None, compute_revenue))
    )
    predicted = [
        revenue
        for _, revenue in collect_rows(backtest_df, "month_start", "forecast_revenue")
    ]
    assert predicted == pytest.approx(
        [8e6 * 2 ** (-2 / 12), 8e6 * 2 ** (-1 / 12), 16e6], rel=1e-3
    )


def test_forecast_preserves_per_category_seasonality(spark):
    coats = make_monthly_revenue(
        "coats", lambda month: 900 if month.month >= 10 else 100
    )
    pools = make_monthly_revenue(
        "pools", lambda month: 900 if month.month in (6, 7, 8) else 100
    )
    for row in forecast.backtest(
        create_df(spark, MONTHLY_SCHEMA, coats + pools)
    ).collect():
        assert row.forecast_revenue == pytest.approx(
            float(row.actual_revenue), rel=0.01
        )


def accuracy(pairs):
    return np.mean([label == prediction for label, prediction in pairs if label])


def test_pet_type_predictions_outperform_majority_class_on_held_out_buyers(
    spark, sample
):
    features_df = pet_types.build_buyer_features(ParquetWarehouse(spark, sample))
    labels = dict(
        collect_rows(features_df.filter("buyer_id % 3 = 0"), "buyer_id", "known_type")
    )
    masked_df = features_df.selectExpr(
        "* EXCEPT (known_type)", "if(buyer_id % 3 = 0, NULL, known_type) AS known_type"
    )
    predictions = dict(
        collect_rows(
            pet_types.predict_pet_types(masked_df), "buyer_id", "predicted_type"
        )
    )
    majority_class = Counter(filter(None, labels.values())).most_common(1)[0][0]
    baseline = accuracy((label, majority_class) for label in labels.values())
    assert (
        accuracy((label, predictions[buyer]) for buyer, label in labels.items())
        > baseline + 0.2
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(5)
    category_by_item = {item: rng.choice(["Cats", "Dogs", None]) for item in range(40)}
    purchases = [(rng.randrange(30), int(rng.expovariate(0.08))) for _ in range(300)]
    purchases += [(1, item) for item in range(2, 40)] + [(None, 1), (99, 1), (2, None)]
    buyers = range(32)
    interactions = {
        (buyer, item)
        for buyer, item in purchases
        if buyer in buyers and item in category_by_item
    }
    item_counts = Counter(item for _, item in interactions)
    category_counts = Counter(category_by_item[item] for _, item in interactions)

    def score(buyer, item):
        buyer_category_counts = Counter(
            category_by_item[i] for b, i in interactions if b == buyer
        )
        category = category_by_item[item]
        weight = buyer_category_counts[category] / category_counts[
            category
        ] + recommendations.PRIOR / len(interactions)
        return (
            item_counts[item]
            * weight
            / (buyer_category_counts.total() + recommendations.PRIOR)
        )

    def get_top_items(buyer):
        candidates = [
            item for item in sorted(item_counts) if (buyer, item) not in interactions
        ]
        return sorted(candidates, key=lambda item: -score(buyer, item))[:5]

    recommendations_df = recommendations.recommend(
        create_df(spark, "buyer_id bigint, item_id bigint", purchases).selectExpr(
            "*", "1 AS trans_id"
        ),
        create_df(spark, "buyer_id bigint", zip(buyers)),
        create_df(
            spark, "item_id bigint, pet_category string", category_by_item.items()
        ),
    )
    assert collect_rows(recommendations_df) == [
        (buyer, rank, item, pytest.approx(score(buyer, item)))
        for buyer in buyers
        for rank, item in enumerate(get_top_items(buyer), 1)
    ]


def test_recommendations_outperform_popularity_baseline_on_held_out_purchases(
    spark, sample
):
    warehouse = ParquetWarehouse(spark, sample)
    facts_df = warehouse.read(FACTS)
    items_df = warehouse.read(ITEM.table)
    held_out = set(
        collect_rows(facts_df.filter("trans_id % 5 = 0"), "buyer_id", "item_id")
    )

    def count_hits(items_df):
        train_df = facts_df.filter("trans_id % 5 != 0")
        recommendations_df = recommendations.recommend(
            train_df, warehouse.read(BUYER.table), items_df
        )
        return len(
            held_out.intersection(
                collect_rows(recommendations_df, "buyer_id", "item_id")
            )
        )

    assert count_hits(items_df) > 1.1 * count_hits(
        items_df.selectExpr("item_id", "'any' AS pet_category")
    )


def test_ranking_parallelism_scales_with_input_without_changing_results(
    spark, monkeypatch
):
    def build_recommendations(n_buyers):
        facts_df = spark.range(10 * n_buyers).selectExpr(
            "id AS trans_id",
            "id DIV 10 AS buyer_id",
            "bigint(pmod(hash(id), 2000)) AS item_id",
        )
        items_df = spark.range(2000).selectExpr(
            "id AS item_id", "string(id % 3) AS pet_category"
        )
        return recommendations.recommend(
            facts_df, spark.range(n_buyers).toDF("buyer_id"), items_df
        )

    expected = collect_rows(build_recommendations(2000))
    monkeypatch.setattr(recommendations, "_ROWS_PER_TASK", 2000, raising=False)
    monkeypatch.setattr(recommendations, "_LANES_PER_BUYER", 2, raising=False)
    small_df = build_recommendations(500)
    large_df = build_recommendations(2000)
    assert largest_task_share(large_df) < largest_task_share(small_df) / 2
    assert collect_rows(large_df) == expected
