"""Weekly demand forecasting by product category."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    lit,
    posexplode,
    when,
)

from ordermart.models.domain import TRAINING_CUTOFF
from ordermart.models.mart import MartSource, open_mart
from ordermart.reports.star import join_dimensions_in_calendar
from ordermart.storage import materialize

# Exponential smoothing factor: the weight of the latest week in a category's level. Earlier weeks decay geometrically.
SMOOTHING = 0.2
# Growth is estimated by comparing the last two windows of this many weeks.
GROWTH_WEEKS = 13
# Candidate damping factors for growth. The one with the lowest backtest error over the last window is selected.
DAMPINGS = (0.0, 0.25, 0.5, 0.75, 1.0)


def category_demand_forecast(
    spark: SparkSession,
    source: MartSource,
    cutoff: date = TRAINING_CUTOFF,
    weeks: int = 8,
) -> DataFrame:
    """Return forecast and actual order lines per category for `weeks` weeks from the first Monday on or after `cutoff`.

    A category's level is its exponentially smoothed weekly sales, counting weeks without sales as zero. Growth is
    pooled across all categories, because a single category's trend is mostly noise, and is damped by a factor
    selected by backtesting.
    """
    forecast_start = cutoff + timedelta(days=-cutoff.weekday() % 7)
    sales_df = join_dimensions_in_calendar(
        open_mart(spark, source), "category", "iso_week_start_date"
    )
    week_offset = (
        (datediff("iso_week_start_date", lit(forecast_start)) / 7)
        .cast("int")
        .alias("week")
    )
    weekly_df = materialize(
        sales_df.groupBy("category", week_offset).agg(count("*").alias("items"))
    )

    # Safe to collect: at most one row per calendar week.
    weekly_totals = dict(
        weekly_df.filter("week < 0").groupBy("week").agg(F.sum("items")).collect()
    )
    history = np.array(
        [
            weekly_totals.get(week, 0)
            for week in range(-1, min(weekly_totals, default=-1) - 1, -1)
        ],
        float,
    )
    damping = min(
        DAMPINGS, key=lambda candidate: _backtest_error(history, candidate, weeks)
    )
    growth, scale = _estimate_trend(history, damping)

    lag = -1 - col("week")
    weight = scale * F.pow(1 - SMOOTHING, lag)
    categories_df = weekly_df.groupBy("category").agg(
        F.sum(when(lag >= 0, col("items") * weight)).alias("level"),
        array(
            *(F.sum(when(col("week") == step, col("items"))) for step in range(weeks))
        ).alias("actuals"),
    )
    horizon_df = categories_df.dropna(subset="level").select(
        "*", posexplode("actuals").alias("ahead", "actual")
    )
    return horizon_df.select(
        "category",
        date_add(lit(forecast_start), 7 * col("ahead")).alias("iso_week_start_date"),
        coalesce("actual", lit(0)).alias("actual_items"),
        (col("level") * F.pow(growth, col("ahead") + 1)).alias("forecast_items"),
    )


def _estimate_trend(history: np.ndarray, damping: float) -> tuple[float, float]:
    """Return the weekly growth of `history` (newest first) and the factor scaling its decayed sum to the current level."""
    recent_total = history[:GROWTH_WEEKS].sum()
    previous_total = history[GROWTH_WEEKS : 2 * GROWTH_WEEKS].sum()
    has_enough_data = (
        recent_total and previous_total and len(history) >= 2 * GROWTH_WEEKS
    )
    growth = (
        (recent_total / previous_total) ** (damping / GROWTH_WEEKS)
        if has_enough_data
        else 1.0
    )
    # Normalise by the decayed sum expected for a level of 1, so that the level does not lag behind the trend.
    lags = np.arange(len(history))
    normalizer = (1 - SMOOTHING) ** lags @ growth ** -np.minimum(lags, 2 * GROWTH_WEEKS)
    return float(growth), float(1 / normalizer)


def _backtest_error(history: np.ndarray, damping: float, weeks: int) -> float:
    total_error = 0.0
    for holdout_weeks in range(1, min(GROWTH_WEEKS + 1, len(history))):
        train = history[holdout_weeks:]
        actuals = history[:holdout_weeks][::-1][:weeks]
        growth, scale = _estimate_trend(train, damping)
        level = scale * (1 - SMOOTHING) ** np.arange(len(train)) @ train
        total_error += np.abs(
            actuals - level * growth ** np.arange(1, len(actuals) + 1)
        ).sum()
    return total_error
