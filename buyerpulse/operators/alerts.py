"""Sentiment alerts for the review archive, and weekly aggregates for each source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from buyerpulse.functions.dates import parse_day, published_day, utc_day, week_start
from buyerpulse.functions.sentiment import LABELS, NEGATIVE, label_score
from buyerpulse.operators import trends
from buyerpulse.operators.relational import compute_once, drop_blank_rows, drop_nulls
from buyerpulse.operators.trends import TrendSettings
from buyerpulse.sinks.scratch import materialize

# The change in rolling mean sentiment, on a scale from -1 to 1, that raises an alert.
REVIEW_THRESHOLD = 0.3
FEED_THRESHOLDS = {"news": 0.2, "product": 0.2, "post": 0.3}

ALERT_ORDER = ("week_start", "category", "alert_type")


def review_totals(reviews: DataFrame, group_col: str = "category") -> DataFrame:
    """Aggregate labelled reviews by week. Unrecognized labels are not scored, but their weeks are still included."""
    labelled = drop_nulls(reviews, "sentiment_label")
    return trends.aggregate_weekly_totals(
        labelled, [group_col], parse_day("review_date"), label_score("sentiment_label")
    )


def news_totals(articles: DataFrame) -> DataFrame:
    """Aggregate articles by week, excluding those without a parseable publication time."""
    return trends.aggregate_weekly_totals(
        articles,
        ["category"],
        published_day("published_at"),
        label_score("sentiment_label"),
    )


def post_totals(posts: DataFrame) -> DataFrame:
    """Aggregate scored posts by week."""
    return trends.aggregate_weekly_totals(
        posts, ["category"], utc_day("created_date"), col("sentiment_numeric")
    )


def _current_alerts(
    reviews: DataFrame,
    group_col: str,
    threshold: float,
    trend: TrendSettings,
    keep: Sequence[str] = (),
) -> DataFrame:
    totals = materialize(review_totals(reviews, group_col))
    alerts = trends.detect_alerts(totals, [group_col], threshold, keep, trend)
    return alerts.filter(trends.is_recent(trends.latest_week(totals)))


def category_alerts(
    reviews: DataFrame,
    threshold: float = REVIEW_THRESHOLD,
    trend: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Return alerts for categories whose sentiment spiked or reversed in the last two weeks of the data."""
    return _current_alerts(reviews, "category", threshold, trend)


def product_alerts(
    reviews: DataFrame,
    threshold: float = REVIEW_THRESHOLD,
    trend: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Apply the `category_alerts` rules per product and include each week's `review_count`."""
    alerts = _current_alerts(
        drop_blank_rows(reviews, "product"),
        "product",
        threshold,
        trend,
        keep=["scored_count"],
    )
    return alerts.withColumnRenamed("scored_count", "review_count")


def explain_spikes(reviews: DataFrame, alerts: DataFrame) -> DataFrame:
    """Break down each spike's weekly mean sentiment into the `contribution` of each review topic."""
    join_keys = ["week_start", "category"]
    topic_totals = (
        reviews.filter(col("sentiment_label").isin(*LABELS))
        .transform(compute_once, "week_start", week_start(parse_day("review_date")))
        .groupBy(*join_keys, "topic_label")
        .agg(
            count("*").alias("review_count"),
            count_if(col("sentiment_label") == NEGATIVE).alias("negative_count"),
            F.sum(label_score("sentiment_label")).alias("score_sum"),
        )
    )
    contribution = col("score_sum") / F.sum("review_count").over(
        Window.partitionBy(*join_keys)
    )
    return topic_totals.join(
        alerts.filter(col("alert_type") != trends.TREND_SHIFT), join_keys
    ).select(
        *join_keys,
        "topic_label",
        "alert_type",
        "review_count",
        "negative_count",
        contribution.alias("contribution")
    )


def backtest_thresholds(
    reviews: DataFrame, threshold_tenths: Sequence[int] = (2, 3, 4, 5)
) -> DataFrame:
    """Count the alerts each category would have raised over its full history at each threshold."""
    rules = trends.alert_rules(col("threshold_tenths") / 10)
    return (
        trends.build_sentiment_series(review_totals(reviews), ["category"])
        .withColumn("threshold_tenths", explode(lit(list(threshold_tenths))))
        .groupBy("category", "threshold_tenths")
        .agg(
            count("delta").alias("weeks_judged"),
            count_if(rules[trends.NEGATIVE_SPIKE]).alias("negative_spikes"),
            count_if(rules[trends.POSITIVE_SPIKE]).alias("positive_spikes"),
            count_if(rules[trends.TREND_SHIFT]).alias("trend_shifts"),
        )
    )
