"""Weekly news sentiment across all polls, updated incrementally as responses arrive."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from buyerpulse.functions.dates import (
    published_day,
    parse_iso_timestamp,
    utc_day,
    week_start,
)
from buyerpulse.functions.sentiment import label_score
from buyerpulse.models.sentiment import SentimentScorer
from buyerpulse.operators import trends
from buyerpulse.operators.alerts import FEED_THRESHOLDS
from buyerpulse.operators.feeds import ARTICLE_KEY, MODEL_WINDOW, label_articles
from buyerpulse.operators.relational import drop_nulls, rows_in, union_all
from buyerpulse.session import run_concurrently
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sinks.run_log import RunLog
from buyerpulse.sinks.versioned import VersionedTable
from buyerpulse.sources.responses import ENTRY_KEY, NEWS, parse_news_articles
from buyerpulse.streaming.feeds import foreach_feed_batch, store_articles
from buyerpulse.streaming.landing import parquet_stream_writer

ALERTS_TABLE = "live_news_alerts"
COVERAGE_TABLE = "weekly_news_coverage"
_WEEK_KEY = ["category", "week_start"]


def _compute_weekly_deltas(articles: VersionedTable, batch_id: int) -> DataFrame:
    """Compute a batch's deltas to the weekly totals.

    Only the first occurrence of a URL counts. For each URL in the batch, retract the previous first occurrence
    and add the current one.
    """
    record = struct(
        "collected_at", "request_seq", "category", "published_at", "sentiment_label"
    )
    df = articles.changes(batch_id).withColumn("is_old", lit(False))
    if articles.exists(before=batch_id):
        existing = rows_in(
            articles.scan(before=batch_id), df.select("url").distinct(), ["url"]
        )
        df = union_all(df, existing.withColumn("is_old", lit(True)))
    sort_key = struct(*ENTRY_KEY)
    per_run = df.groupBy(*ARTICLE_KEY).agg(
        min_by(record, when(col("is_old"), sort_key)).alias("before"),
        min_by(record, sort_key).alias("now"),
    )
    changes = create_map(lit(-1), F.min("before"), lit(1), F.min("now"))
    deltas = (
        per_run.groupBy("url")
        .agg(changes.alias("moves"))
        .select(explode("moves").alias("sign", "first"))
    )
    return deltas.select(
        "first.category",
        week_start(published_day("first.published_at")).alias("week_start"),
        col("sign").alias("scored_count"),
        (col("sign") * label_score("first.sentiment_label")).alias("score_sum"),
    )


def live_alerts(
    responses: DataFrame,
    outputs: Outputs,
    scorer: SentimentScorer,
    threshold: float = FEED_THRESHOLDS[NEWS.name],
    trend: trends.TrendSettings = trends.TrendSettings(),
    window: int | None = MODEL_WINDOW,
) -> DataStreamWriter:
    """Recompute alerts after each batch over the full history, deduplicated by URL. Quarantine undated articles."""
    articles = outputs.versioned("alerting_news", ARTICLE_KEY)
    totals = outputs.versioned("news_totals")
    alerts = outputs.versioned(ALERTS_TABLE)

    def refresh_alerts(batch_id: int) -> None:
        deltas = drop_nulls(_compute_weekly_deltas(articles, batch_id), *_WEEK_KEY)
        combined = deltas.unionByName(totals.read()) if totals.exists() else deltas
        summed = combined.groupBy(*_WEEK_KEY).agg(
            *[F.sum(name).alias(name) for name in ("scored_count", "score_sum")]
        )
        totals.replace(summed.filter(col("scored_count") > 0), batch_id)
        alerts.replace(
            trends.detect_alerts(totals.read(), ["category"], threshold, trend=trend),
            batch_id,
        )

    def quarantine_undated(batch: DataFrame, folders: list[int], batch_id: int) -> None:
        undated = articles.changes(batch_id).filter(
            published_day("published_at").isNull()
        )
        undated = rows_in(undated, batch, ["request_seq"]).select(
            *ENTRY_KEY, *ARTICLE_KEY, "published_at"
        )
        RunLog(outputs.path("undated_articles")).append_missing(
            undated, ENTRY_KEY, folders
        )

    def process_batch(batch: DataFrame, folders: list[int], batch_id: int) -> None:
        store_articles(
            articles,
            partial(label_articles, scorer=scorer, window=window),
            batch,
            folders,
            batch_id,
        )
        run_concurrently(
            outputs.spark,
            lambda: refresh_alerts(batch_id),
            lambda: quarantine_undated(batch, folders, batch_id),
        )

    return foreach_feed_batch({NEWS: responses}, process_batch, outputs, ALERTS_TABLE)


def weekly_coverage(
    responses: DataFrame,
    outputs: Outputs,
    scorer: SentimentScorer,
    delay: str = "8 days",
) -> DataStreamWriter:
    """Append the mention count and mean sentiment per category and publication week, once the week is final.

    Every fetch counts as a mention, so frequently returned articles carry more weight. A week is finalized and its
    state evicted once an article published `delay` after its end arrives; later mentions are dropped. Articles dated
    after their collection time are also dropped, as they could advance the watermark and close weeks prematurely.
    """
    articles = label_articles(
        parse_news_articles(responses, drop_copies=False), scorer, window=None
    )
    timestamped = articles.withColumn("published", parse_iso_timestamp("published_at"))
    valid_articles = timestamped.filter(
        _is_valid_publish_time(col("published"))
    ).withWatermark("published", delay)
    mentions = valid_articles.dropDuplicates([*ENTRY_KEY, "published"])
    # Windows align to 1970-01-01, a Thursday, so a 4-day offset starts them on Monday.
    weekly_window = F.window("published", "7 days", startTime="4 days")
    totals = mentions.groupBy("category", weekly_window).agg(
        *trends.score_aggregates(label_score("sentiment_label"))
    )
    weekly_stats = totals.select(
        "category",
        utc_day("window.start").alias("week_start"),
        col("row_count").alias("mentions"),
        trends.mean_score().alias("weekly_sentiment"),
    )
    return parquet_stream_writer(weekly_stats, outputs, COVERAGE_TABLE)


def coverage_rejects(responses: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Quarantine the records `weekly_coverage` rejects: failed responses and undated or future-dated articles."""

    def quarantine_misdated(batch: DataFrame, folders: list[int], _: int) -> None:
        articles = parse_news_articles(batch).filter(
            ~_is_valid_publish_time(parse_iso_timestamp("published_at"))
        )
        misdated = articles.select(
            *ENTRY_KEY, *ARTICLE_KEY, "published_at", "collected_at"
        )
        RunLog(outputs.path("misdated_articles")).append_missing(
            misdated, ENTRY_KEY, folders
        )

    return foreach_feed_batch(
        {NEWS: responses}, quarantine_misdated, outputs, "coverage_rejects"
    )


def _is_valid_publish_time(published: Column) -> Column:
    return coalesce(published <= col("collected_at"), lit(False))
