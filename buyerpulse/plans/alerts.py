"""Jobs that monitor weekly sentiment for spikes and trend reversals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from buyerpulse.operators import alerts, feed_runs, trends
from buyerpulse.operators.alerts import ALERT_ORDER, FEED_THRESHOLDS, REVIEW_THRESHOLD
from buyerpulse.operators.relational import union_all
from buyerpulse.operators.trends import ROLLING_WEEKS, TrendSettings
from buyerpulse.plans.inputs import Inputs
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sinks.scratch import materialize
from buyerpulse.sources.responses import NEWS, POSTS, PRODUCTS, Feed


def _run_totals(inputs: Inputs, feed: Feed) -> DataFrame:
    return feed_runs.aggregate_run_totals(feed, inputs.ingested(feed))


def weekly_sentiment_series(
    spark: SparkSession, data_dir: str, *, rolling_weeks: int = ROLLING_WEEKS
) -> DataFrame:
    """Compute each category's weekly mean sentiment, its rolling mean and the deltas used for alerting."""
    totals = alerts.review_totals(Inputs(spark, data_dir).archive())
    return trends.build_sentiment_series(totals, ["category"], rolling_weeks).drop(
        *trends.TOTAL_COLUMNS
    )


def review_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = REVIEW_THRESHOLD,
    trend: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Report categories whose review sentiment spiked or reversed in the last two weeks, or an all-clear message."""
    outputs = Outputs(spark, out_dir)
    detected_alerts = alerts.category_alerts(
        Inputs(spark, data_dir).archive(), threshold, trend
    )
    report = outputs.save("review_alerts", detected_alerts.orderBy(*ALERT_ORDER))
    alert_count = report.count()
    message = (
        f"{alert_count} sentiment alerts"
        if alert_count
        else "All clear: no sentiment spike or trend shift"
    )
    outputs.report(
        "review_alerts",
        alert_count=alert_count,
        message=f"{message} in the last two weeks.",
    )
    return report.orderBy(*ALERT_ORDER)


def product_sentiment_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = REVIEW_THRESHOLD,
    trend: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Find individual products whose review sentiment spiked or reversed in the last two weeks of the data."""
    return alerts.product_alerts(Inputs(spark, data_dir).archive(), threshold, trend)


def alert_topic_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = REVIEW_THRESHOLD,
    trend: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Break down each current spike by each topic's contribution to the sentiment of that category and week."""
    archive = Inputs(spark, data_dir).archive()
    return alerts.explain_spikes(
        archive, alerts.category_alerts(archive, threshold, trend)
    )


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each category would have alerted at thresholds from 0.2 to 0.5, for threshold tuning."""
    return alerts.backtest_thresholds(Inputs(spark, data_dir).archive())


def news_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = FEED_THRESHOLDS[NEWS.name],
    trend: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Return the alerts for each news run. A run with a malformed publication time is reported as failed instead."""
    totals = materialize(_run_totals(Inputs(spark, data_dir), NEWS))
    Outputs(spark, out_dir).save("failed_news_runs", feed_runs.find_failed_runs(totals))
    return feed_runs.run_alerts(totals, {NEWS.name: threshold}, trend).drop("feed")


def api_review_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = FEED_THRESHOLDS[PRODUCTS.name],
    trend: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Return the alerts for each run of product API reviews, based on text sentiment."""
    totals = _run_totals(Inputs(spark, data_dir), PRODUCTS)
    return feed_runs.run_alerts(totals, {PRODUCTS.name: threshold}, trend).drop("feed")


def post_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = FEED_THRESHOLDS[POSTS.name],
    trend: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Return the most recent alerts for each forum run."""
    totals = _run_totals(Inputs(spark, data_dir), POSTS)
    return feed_runs.run_alerts(totals, {POSTS.name: threshold}, trend).drop("feed")


def feed_run_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    thresholds: Mapping[str, float] = FEED_THRESHOLDS,
    trend: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Idempotently queue one notification per feed run: alerts, all clear, no data or failure.

    Stored notifications include their alert rows as an attachment.
    """
    inputs = Inputs(spark, data_dir)
    feeds = (NEWS, POSTS, PRODUCTS)
    totals = materialize(union_all(*[_run_totals(inputs, feed) for feed in feeds]))
    runs = union_all(
        *[feed_runs.find_polled_runs(feed, inputs.responses(feed)) for feed in feeds]
    )
    notifications = feed_runs.build_run_notifications(
        runs, totals, feed_runs.run_alerts(totals, thresholds, trend)
    )
    return (
        Outputs(spark, out_dir)
        .append("outbox", notifications, feed_runs.RUN_KEY)
        .drop("alerts")
    )
