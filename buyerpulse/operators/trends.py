"""Build weekly sentiment time series and detect spikes and trend reversals.

Rows are partially aggregated by series and week before any shuffle. Downstream window functions process one
row per week, regardless of how many reviews a category has.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bround,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lag,
    lit,
    signum,
    try_divide,
    when,
)

from buyerpulse.functions.columns import ColumnOrName
from buyerpulse.functions.dates import week_start
from buyerpulse.operators.relational import compute_once, drop_nulls

NEGATIVE_SPIKE = "NEGATIVE SPIKE"
POSITIVE_SPIKE = "POSITIVE SPIKE"
TREND_SHIFT = "TREND SHIFT"
ROLLING_WEEKS = 2
RECENT_DAYS = 7
TOTAL_COLUMNS = ("row_count", "scored_count", "score_sum")


@dataclass(frozen=True)
class TrendSettings:
    """Rolling window size in observed weeks, and the trend shift threshold (defaults to the spike threshold)."""

    rolling_weeks: int = ROLLING_WEEKS
    shift_threshold: float | None = None


def score_aggregates(score: ColumnOrName) -> list[Column]:
    """Return aggregates for row count, scored row count and score sum. They are exactly additive across batches."""
    return [
        count("*").alias("row_count"),
        count(score).alias("scored_count"),
        coalesce(F.sum(score), lit(0)).alias("score_sum"),
    ]


def aggregate_weekly_totals(
    table: DataFrame, series_key: Sequence[str], event_date: Column, score: Column
) -> DataFrame:
    """Compute `score_aggregates` per series and `week_start`, excluding undated rows. Supports streaming input."""
    with_week = compute_once(
        drop_nulls(table, *series_key), "week_start", week_start(event_date)
    )
    return (
        drop_nulls(with_week, "week_start")
        .groupBy(*series_key, "week_start")
        .agg(*score_aggregates(score))
    )


def mean_score() -> Column:
    """Compute the mean score from aggregated totals, or null if no rows were scored."""
    return try_divide("score_sum", "scored_count")


def build_sentiment_series(
    totals: DataFrame, series_key: Sequence[str], rolling_weeks: int = ROLLING_WEEKS
) -> DataFrame:
    """Add the weekly mean, its rolling average and that average's deltas. Weeks without rows are skipped."""
    series_window = Window.partitionBy(*series_key).orderBy("week_start")
    return (
        totals.withColumn("weekly_sentiment", mean_score())
        .withColumn(
            "rolling_avg",
            avg("weekly_sentiment").over(
                series_window.rowsBetween(1 - rolling_weeks, 0)
            ),
        )
        .withColumn("prev_rolling_avg", lag("rolling_avg").over(series_window))
        .withColumn("delta", col("rolling_avg") - col("prev_rolling_avg"))
        .withColumn("prev_delta", lag("delta").over(series_window))
    )


def alert_rules(
    threshold: float | Column, shift_threshold: float | None = None
) -> dict[str, Column]:
    """Map each alert type to its condition. A trend shift requires `delta` to change sign from the previous week."""
    delta = col("delta")
    is_reversal = signum(delta) * signum("prev_delta") < 0
    return {
        NEGATIVE_SPIKE: delta <= -threshold,
        POSITIVE_SPIKE: delta >= threshold,
        TREND_SHIFT: (
            F.abs(delta) >= (threshold if shift_threshold is None else shift_threshold)
        )
        & is_reversal,
    }


def detect_alerts(
    totals: DataFrame,
    series_key: Sequence[str],
    threshold: float | Column,
    extra_columns: Sequence[str] = (),
    trend: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Return one row per week, series and triggered `alert_type`, with its `change` and any `extra_columns`."""
    alert_types = [
        when(condition, name)
        for name, condition in alert_rules(threshold, trend.shift_threshold).items()
    ]
    return build_sentiment_series(totals, series_key, trend.rolling_weeks).select(
        "week_start",
        *series_key,
        explode(array_compact(array(*alert_types))).alias("alert_type"),
        bround("delta", 3).alias("change"),
        *extra_columns,
    )


def latest_week(table: DataFrame) -> Column:
    """Return the table's latest `week_start` as a scalar subquery."""
    return table.agg(F.max("week_start")).scalar()


def is_recent(reference_week: Column, days: int = RECENT_DAYS) -> Column:
    """Check whether `week_start` is at most `days` days before `reference_week`."""
    return col("week_start") >= date_sub(reference_week, days)
