"""Compute alerts and a status notification for each feed polling run, using only that run's rows.

`aggregate_run_totals` produces one row per run, category and week in a single pass over the scored rows.
Downstream steps read that small table and support any mix of feeds. A mailer or chat webhook delivers the
notifications from the outbox.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)

from buyerpulse.functions.columns import collection_literal
from buyerpulse.functions.dates import parse_day, published_day, utc_day, week_start
from buyerpulse.functions.sentiment import label_score
from buyerpulse.functions.text import is_blank
from buyerpulse.operators import trends
from buyerpulse.operators.alerts import ALERT_ORDER, FEED_THRESHOLDS
from buyerpulse.operators.relational import drop_nulls, union_all
from buyerpulse.operators.trends import TrendSettings
from buyerpulse.sources.responses import NEWS, POSTS, PRODUCTS, Feed

RUN_KEY = ("feed", "run_id")
RUN_ALERT_KEY = (*RUN_KEY, *ALERT_ORDER)

# Default subject line per feed, with outcome-specific overrides for the forum feed.
_SUBJECTS = {
    "news": "News Data Alert",
    "product": "RapidAPI Review Alert",
    "post": "Reddit Data Extracted",
}
_POST_SUBJECTS = {
    "alerts": "Reddit Sentiment Spike Detected",
    "failed": "Reddit Data Extraction Failed",
}

_FEED_DATE_PARSERS = {
    NEWS: (published_day, "published_at"),
    PRODUCTS: (parse_day, "review_date"),
    POSTS: (utc_day, "created_date"),
}


def aggregate_run_totals(feed: Feed, scored_df: DataFrame) -> DataFrame:
    """Aggregate a feed's scored rows by run, category and week. Rows without a valid date have a null week.

    News timestamps are validated strictly: a non-blank value that fails to parse is reported as `offending_value`.
    """
    parse_date, time_col = _FEED_DATE_PARSERS[feed]
    invalid_time = (
        when(col("week_start").isNull() & ~is_blank(time_col), col(time_col))
        if feed == NEWS
        else lit(None)
    )
    return (
        scored_df.withColumns(
            {"feed": lit(feed.name), "week_start": week_start(parse_date(time_col))}
        )
        .withColumn("_score", label_score("sentiment_label", any_case=True))
        .groupBy(*RUN_KEY, "category", "week_start")
        .agg(
            *trends.score_aggregates("_score"),
            F.min(invalid_time.cast("string")).alias("offending_value"),
        )
    )


def find_failed_runs(totals: DataFrame) -> DataFrame:
    """Return the runs that failed timestamp validation, each with one example `offending_value`."""
    invalid_totals = drop_nulls(totals, "offending_value")
    return invalid_totals.groupBy(*RUN_KEY).agg(
        F.min("offending_value").alias("offending_value")
    )


def run_alerts(
    totals: DataFrame,
    thresholds: Mapping[str, float] = FEED_THRESHOLDS,
    trend: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Detect alerts within each run that passed validation. Feeds missing from `thresholds` use their default.

    Forum searches return years of history, so only their latest alerting week and the week before are reported.
    """
    run_window = Window.partitionBy(*RUN_KEY)
    valid_totals = totals.withColumn(
        "offences", count("offending_value").over(run_window)
    ).filter("offences = 0")
    threshold = collection_literal(
        {**FEED_THRESHOLDS, **thresholds}, "map<string, double>"
    )[col("feed")]
    return (
        trends.detect_alerts(
            drop_nulls(valid_totals, "week_start"),
            [*RUN_KEY, "category"],
            threshold,
            trend=trend,
        )
        .withColumn("latest", F.max("week_start").over(run_window))
        .filter((col("feed") != POSTS.name) | trends.is_recent(col("latest")))
        .select(*RUN_ALERT_KEY, "change")
    )


def find_polled_runs(feed: Feed, responses: DataFrame) -> DataFrame:
    """Return the distinct runs that made at least one request, whether or not it succeeded."""
    return responses.select(lit(feed.name).alias("feed"), "run_id").distinct()


def _outcome() -> Column:
    # An empty result is valid for a product search, but news and forum runs are always expected to return rows.
    empty_outcome = when(col("feed") == PRODUCTS.name, "no_data").otherwise("failed")
    return (
        when(col("row_count") == 0, empty_outcome)
        .when(col("offending_value").isNotNull(), "failed")
        .when(col("alert_count") > 0, "alerts")
        .otherwise("all_clear")
    )


def _subject() -> Column:
    feed = col("feed")
    map_type = "map<string, string>"
    subject_override = when(
        feed == POSTS.name, collection_literal(_POST_SUBJECTS, map_type)[col("outcome")]
    )
    return coalesce(subject_override, collection_literal(_SUBJECTS, map_type)[feed])


def _message() -> Column:
    outcome = col("outcome")
    detail = (
        when(outcome == "no_data", lit("found no data."))
        .when(col("row_count") == 0, lit("failed: no request gave any usable rows."))
        .when(
            outcome == "failed",
            format_string("failed: '%s' is not a publication time.", "offending_value"),
        )
        .when(
            outcome == "alerts",
            format_string("raised %d alerts in %d rows.", "alert_count", "row_count"),
        )
        .otherwise(
            format_string(
                "is all clear: no spike or trend shift in %d rows.", "row_count"
            )
        )
    )
    return format_string("Run %d of the %s feed %s", "run_id", "feed", detail)


def build_run_notifications(
    runs: DataFrame, totals: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Build one notification per run, with a sorted array of its `alerts` (at most two per category and week)."""
    combined_df = union_all(
        runs.select(*RUN_KEY, lit(0).cast("bigint").alias("row_count")),
        totals.select(*RUN_KEY, "row_count", "offending_value"),
        alerts.select(*RUN_KEY, struct(*ALERT_ORDER, "change").alias("alert")),
    )
    summaries = combined_df.groupBy(*RUN_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.min("offending_value").alias("offending_value"),
        count("alert").alias("alert_count"),
        sort_array(collect_list("alert")).alias("alerts"),
    )
    return summaries.withColumn("outcome", _outcome()).select(
        *RUN_KEY,
        "outcome",
        "row_count",
        "alert_count",
        _subject().alias("subject"),
        _message().alias("message"),
        "alerts",
    )
