"""Three-month revenue forecast per item category.

The forecast is top-down. Trend and seasonality are fitted on total revenue, which is less noisy,
and the forecast is allocated to categories by their recent revenue share. The share is seasonally
adjusted for categories whose deviations repeat from year to year, such as winter coats.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from statistics import median, median_high, median_low

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillstar.model.star import ITEM
from tillstar.operators.measures import zero_if_null, sum_revenue, aggregate_sales
from tillstar.plans.analytics.trends import dated_sales
from tillstar.runtime import checkpoint
from tillstar.sources.locations import Location, open_warehouse

HORIZON_MONTHS = 3
MONTHS_PER_YEAR = 12
SHARE_HALF_LIFE = 12
DEVIATION_WINDOW_MONTHS = 24


@dataclass(frozen=True)
class SeasonalTrend:
    """Model of log revenue as a linear trend plus monthly seasonality. Months are serial numbers.

    Every component is a median, which makes the forecast robust to outliers and missing months.
    """

    last_month: int
    level: float
    growth: float
    season: Mapping[int, float]

    @classmethod
    def fit(cls, totals: Mapping[int, float]) -> SeasonalTrend | None:
        """Fit the model to monthly totals, or return None if no month has positive revenue."""
        log_totals = {
            month: math.log(total)
            for month, total in sorted(totals.items())
            if total > 0
        }
        if not log_totals:
            return None
        last_month = max(log_totals)
        # Year-over-year differences cancel out seasonality.
        yoy_changes = [
            log_totals[month] - log_totals[month - MONTHS_PER_YEAR]
            for month in log_totals
            if month - MONTHS_PER_YEAR in log_totals
        ]
        growth = (
            median(yoy_changes[-MONTHS_PER_YEAR:]) / MONTHS_PER_YEAR
            if yoy_changes
            else 0.0
        )
        detrended = {
            month: value - growth * (month - last_month)
            for month, value in log_totals.items()
        }

        baseline = median(detrended.values())
        season = {}
        for month_of_year in {month % MONTHS_PER_YEAR for month in detrended}:
            effects = [
                value - baseline
                for month, value in detrended.items()
                if month % MONTHS_PER_YEAR == month_of_year
            ]
            season[month_of_year] = min(
                median_low(effects), median_high(effects), key=abs
            )
        deseasonalised = [
            value - season[month % MONTHS_PER_YEAR]
            for month, value in detrended.items()
        ]
        return cls(
            last_month, median(deseasonalised[-MONTHS_PER_YEAR:]), growth, season
        )

    def predict(self, month: int) -> float:
        """Predict a month's revenue, extrapolating the trend by at most one year."""
        months_ahead = min(month - self.last_month, MONTHS_PER_YEAR)
        return math.exp(
            self.level
            + self.growth * months_ahead
            + self.season.get(month % MONTHS_PER_YEAR, 0.0)
        )


def _baseline_share(history: Mapping[int, float]) -> Column:
    """Return an aggregate for a category's share of total revenue, weighted by recency."""
    latest_month = max(history, default=0)
    weighted_total = sum(
        total * 0.5 ** ((latest_month - month) / SHARE_HALF_LIFE)
        for month, total in history.items()
    )
    weighted_revenue = col("total_revenue") * F.pow(
        0.5, (latest_month - col("month")) / SHARE_HALF_LIFE
    )
    category_total = F.sum(when(col("month").isin(list(history)), weighted_revenue))
    return zeroifnull(try_divide(category_total, lit(weighted_total)))


def _share_deviation(month: int, history: Mapping[int, float]) -> str:
    """Return SQL for a category's revenue share in a month minus its baseline share."""
    if month not in history:
        return "0D"
    return f"coalesce(double(revenue[{month}]), 0) / {history[month]}D - usual_share"


def _seasonality_strength(history: Mapping[int, float]) -> Column:
    """Score how well share deviations repeat year over year: 1 if identical, near 0 for noise."""
    months = [month for month in sorted(history) if month - MONTHS_PER_YEAR in history][
        -DEVIATION_WINDOW_MONTHS:
    ]
    if not months:
        return lit(0.0)
    deviation_pairs = ", ".join(
        f"struct({_share_deviation(month, history)} AS now, {_share_deviation(month - MONTHS_PER_YEAR, history)} AS before)"
        for month in months
    )
    cross_term, sum_of_squares = (
        f"aggregate(array({deviation_pairs}), 0D, (total, swing) -> total + {term})"
        for term in (
            "2 * swing.now * swing.before",
            "pow(swing.now, 2) + pow(swing.before, 2)",
        )
    )
    return expr(f"pow(greatest(try_divide({cross_term}, {sum_of_squares}), 0), 2)")


def backtest(monthly: DataFrame) -> DataFrame:
    """Forecast the latest three months from earlier data, alongside actual and year-ago revenue.

    ``monthly`` has ``total_revenue`` per ``item_category`` and ``month``. Only one total per month
    is collected to the driver; the category data stays distributed.
    """
    monthly = checkpoint(
        monthly.withColumn("month", expr("year(month) * 12 + month(month) - 1"))
    )
    totals = dict(
        monthly.groupBy("month")
        .agg(zero_if_null(sum_revenue("total_revenue")))
        .collect()
    )
    holdout_start = max(totals, default=0) - HORIZON_MONTHS + 1
    training_totals = {
        month: float(total) for month, total in totals.items() if month < holdout_start
    }
    history = {month: total for month, total in training_totals.items() if total > 0}
    model = SeasonalTrend.fit(history)

    def build_forecast_row(month: int) -> Column:
        share = expr(
            f"usual_share + repetition * ({_share_deviation(month - MONTHS_PER_YEAR, history)})"
        )
        return struct(
            lit(month).alias("month"),
            zero_if_null(col("revenue")[month]).alias("actual_revenue"),
            zero_if_null(col("revenue")[month - MONTHS_PER_YEAR]).alias(
                "year_ago_revenue"
            ),
            F.round(share * (model.predict(month) if model else 0.0), 2).alias(
                "forecast_revenue"
            ),
        )

    return (
        monthly.groupBy("item_category")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(month, total_revenue))) AS revenue"
            ),
            _baseline_share(history).alias("usual_share"),
        )
        .withColumn("repetition", _seasonality_strength(history))
        .select(
            "item_category",
            inline(
                array(
                    *map(
                        build_forecast_row,
                        range(holdout_start, holdout_start + HORIZON_MONTHS),
                    )
                )
            ),
        )
        .withColumn("month", expr("make_date(month DIV 12, month % 12 + 1, 1)"))
        .withColumnRenamed("month", "month_start")
    )


def category_revenue_forecast(spark: SparkSession, source: Location) -> DataFrame:
    """Forecast each category's revenue for the latest three months, held out from training."""
    star = open_warehouse(spark, source)
    sales = dated_sales(star, star.read(ITEM.table).select("item_id", "item_category"))
    monthly = aggregate_sales(sales, "item_category", "month")
    return backtest(monthly.select("item_category", "month", "total_revenue"))
