import pytest
from pyspark.sql.functions import count, expr, hll_sketch_agg, lit
from tillstar.plans.analytics.estimates import (
    SKETCH_BITS,
    active_buyers,
    approx_active_buyers,
    approx_check_quantiles,
)


def test_large_hll_sketches_deduplicate_buyers_across_months(spark):
    sketches = (
        spark.range(300_000)
        .groupBy(
            lit("x").alias("country"), expr("make_date(2024, id % 3 + 1, 1) AS month")
        )
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg(expr("id DIV 2"), SKETCH_BITS).alias("buyers"),
        )
    )
    for row in active_buyers(sketches).collect():
        expected_buyers = 100_000 if row.grain == "month" else 150_000
        assert row.buyer_estimate == pytest.approx(expected_buyers, rel=0.03)
