"""Streaming review aggregations. Spark's state store keeps the running totals, so no review is read twice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, date_add, lit, when
from pyspark.sql.streaming import DataStreamWriter

from buyerpulse.functions.dates import utc_day
from buyerpulse.functions.sentiment import label_score
from buyerpulse.operators import trends
from buyerpulse.operators.alerts import REVIEW_THRESHOLD, review_totals
from buyerpulse.operators.dashboard import with_calendar_columns
from buyerpulse.operators.relational import drop_nulls, null_safe_anti_join
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.streaming.landing import foreach_aggregate_batch

COUNTS_TABLE = "review_counts"
ALERTS_TABLE = "live_review_alerts"
CLOSED_WEEKS_TABLE = "closed_weeks"
COUNTS_KEY = ("source", "category", "sentiment_label", "month_end")
# Grace period for late-arriving reviews after a week ends.
GRACE_DAYS = 8


def dashboard_counts(reviews: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Maintain review counts per source, category, label and month. Each batch upserts only the changed counts."""
    counts = (
        with_calendar_columns(reviews)
        .groupBy(*COUNTS_KEY)
        .agg(count("*").alias("review_count"))
    )
    return foreach_aggregate_batch(
        counts,
        outputs.versioned(COUNTS_TABLE, COUNTS_KEY).update,
        outputs,
        COUNTS_TABLE,
        "update",
    )


def live_alerts(
    reviews: DataFrame,
    outputs: Outputs,
    threshold: float = REVIEW_THRESHOLD,
    trend: trends.TrendSettings = trends.TrendSettings(),
) -> DataStreamWriter:
    """Recompute alerts for all weeks after each batch. Late reviews update their week, and stale alerts are removed."""
    table = outputs.versioned(ALERTS_TABLE)

    def refresh_alerts(totals: DataFrame, batch_id: int) -> None:
        (latest_week,) = totals.agg(F.max("week_start")).first()
        alerts = trends.detect_alerts(totals, ["category"], threshold, trend=trend)
        table.replace(
            alerts.withColumn("is_recent", trends.is_recent(lit(latest_week))), batch_id
        )

    return foreach_aggregate_batch(
        review_totals(reviews), refresh_alerts, outputs, ALERTS_TABLE, "complete"
    )


def closed_weeks(
    reviews: DataFrame, outputs: Outputs, grace_days: int = GRACE_DAYS
) -> DataStreamWriter:
    """Publish each category's weekly sentiment once, when the week closes, and report the number of late reviews.

    Weeks close based on arrival time. A watermark on the review date is unsafe: a single date misparsed as a
    future date would close every earlier week.
    """
    table = outputs.versioned(CLOSED_WEEKS_TABLE)
    week_key = ["category", "week_start"]
    cutoff_date = date_add("week_start", 7 + grace_days)
    is_on_time = utc_day("loaded_at") < cutoff_date
    weekly_stats = (
        drop_nulls(with_calendar_columns(reviews), *week_key, "sentiment_label")
        .groupBy(*week_key)
        .agg(
            count_if(is_on_time).alias("review_count"),
            avg(when(is_on_time, label_score("sentiment_label"))).alias(
                "weekly_sentiment"
            ),
            count_if(~is_on_time).alias("late_rows"),
            F.max(utc_day("loaded_at")).alias("last_arrival"),
        )
    )

    def publish_closed_weeks(totals: DataFrame, batch_id: int) -> None:
        last_arrival, late_rows = totals.agg(
            F.max("last_arrival"), F.sum("late_rows")
        ).first()
        closed = totals.filter(
            (cutoff_date <= lit(last_arrival)) & (col("review_count") > 0)
        )
        if table.exists():
            closed = null_safe_anti_join(closed, table.read(), week_key)
        table.update(closed.drop("late_rows", "last_arrival"), batch_id)
        outputs.report(
            CLOSED_WEEKS_TABLE, late_rows=late_rows or 0, last_arrival=last_arrival
        )

    return foreach_aggregate_batch(
        weekly_stats, publish_closed_weeks, outputs, CLOSED_WEEKS_TABLE, "complete"
    )
