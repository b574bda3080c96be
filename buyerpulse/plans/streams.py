"""Streaming jobs that run until all available input is processed. Each returns the table it maintains.

Each input table is also its landing directory: a rerun with the same `out_dir` processes only new files.
Jobs that finalise weekly windows need their input in arrival order, so new rows are replayed to them instead.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import DataStreamWriter

from buyerpulse import files
from buyerpulse.models.sentiment import SentimentScorer
from buyerpulse.operators.alerts import FEED_THRESHOLDS, REVIEW_THRESHOLD
from buyerpulse.operators.feeds import (
    API_REVIEW_KEY,
    API_REVIEW_WINDOW,
    ARTICLE_KEY,
    MODEL_WINDOW,
    POST_TEXT_CHARS,
)
from buyerpulse.operators.relational import split_into_loads, null_safe_anti_join
from buyerpulse.operators.trends import TrendSettings
from buyerpulse.plans.inputs import Inputs
from buyerpulse.plans.search import get_or_create_vector_store
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sinks.scratch import materialize
from buyerpulse.sources.responses import NEWS, POSTS, PRODUCT_REVIEWS, PRODUCTS
from buyerpulse.streaming import feeds, news_trends, questions, reviews
from buyerpulse.streaming.landing import (
    run_available_now,
    read_landing,
    replay,
    list_replayed_loads,
    parquet_stream_writer,
)

# Minimum number of micro-batches for a backlog, so that an interruption does not lose all progress.
BACKLOG_BATCHES = 3
MAX_BATCH_BYTES = 64 << 30

# The key column and arrival timestamp column of each replayed table.
_ARRIVAL_COLUMNS = {
    "labelled_reviews": ("review_id", "loaded_at"),
    NEWS.table: ("request_seq", "collected_at"),
}


def _read_input_stream(inputs: Inputs, outputs: Outputs, name: str) -> DataFrame:
    """Read an input table as a stream, staging it as smaller files if it starts with too few for multiple batches."""
    spark = inputs.spark
    table = inputs.table(name)
    path = inputs.path(name)
    staging_name = f"relayed/{name}"
    if outputs.has(staging_name) or files.count(spark, path) < BACKLOG_BATCHES:
        # A streaming source can point to a single file only through a glob pattern.
        source = read_landing(spark, f"{inputs.data_dir}/{{{name}.parquet}}", name)
        run_available_now(
            parquet_stream_writer(source, outputs, staging_name).option(
                "maxRecordsPerFile", math.ceil(table.count() / BACKLOG_BATCHES)
            )
        )
        path = outputs.path(staging_name)
    return read_landing(
        spark,
        path,
        name,
        min(files.size(spark, path) // BACKLOG_BATCHES + 1, MAX_BATCH_BYTES),
    )


def _replay_by_arrival(
    inputs: Inputs, outputs: Outputs, name: str, job: Callable[..., DataStreamWriter]
) -> int:
    """Replay a table's unprocessed rows through a streaming job in arrival order."""
    (key, arrival_col), new_rows, replayed_paths = (
        _ARRIVAL_COLUMNS[name],
        inputs.table(name),
        list_replayed_loads(outputs, name),
    )
    backlog_bytes = files.size(inputs.spark, inputs.path(name))
    if replayed_paths:
        new_rows = materialize(
            null_safe_anti_join(
                new_rows, inputs.spark.read.parquet(*replayed_paths), [key]
            )
        )
        backlog_bytes *= new_rows.count() / max(inputs.table(name).count(), 1)
    num_batches = max(
        1 if replayed_paths else BACKLOG_BATCHES,
        math.ceil(backlog_bytes / MAX_BATCH_BYTES),
    )
    loads = split_into_loads(new_rows, unix_micros(arrival_col), num_batches)
    return replay(
        {name: loads}, outputs, partial(job, outputs=outputs), first=len(replayed_paths)
    )


def _stream_new_archive_rows(
    inputs: Inputs, outputs: Outputs, job: Callable[..., DataStreamWriter]
) -> None:
    """Stream new archive rows. A published archive is tracked by row, as republishing puts old reviews in new files."""
    if inputs.is_published("labelled_reviews"):
        _replay_by_arrival(inputs, outputs, "labelled_reviews", job)
    else:
        run_available_now(
            job(_read_input_stream(inputs, outputs, "labelled_reviews"), outputs)
        )


def stream_dashboard_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the dashboard's review counts as reviews arrive, with no cutoff for late data."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    _stream_new_archive_rows(inputs, outputs, reviews.dashboard_counts)
    return outputs.versioned(reviews.COUNTS_TABLE, reviews.COUNTS_KEY).read()


def stream_review_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = REVIEW_THRESHOLD,
    trend: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Recompute review alerts for all weeks after each micro-batch, so that late reviews update their week."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    _stream_new_archive_rows(
        inputs, outputs, partial(reviews.live_alerts, threshold=threshold, trend=trend)
    )
    return outputs.versioned(reviews.ALERTS_TABLE).read()


def stream_closed_week_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the archive, publishing each category's weekly sentiment once, eight days after the week ends."""
    outputs = Outputs(spark, out_dir)
    _replay_by_arrival(
        Inputs(spark, data_dir), outputs, "labelled_reviews", reviews.closed_weeks
    )
    return outputs.versioned(reviews.CLOSED_WEEKS_TABLE).read()


def stream_news_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scorer: SentimentScorer | None = None,
    window: int | None = MODEL_WINDOW,
) -> DataFrame:
    """Parse, deduplicate, score and store news responses as they arrive."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    run_available_now(
        feeds.news_history(
            _read_input_stream(inputs, outputs, NEWS.table),
            outputs,
            scorer or inputs.sentiment_scorer,
            window,
        )
    )
    return outputs.versioned(feeds.NEWS_TABLE, ARTICLE_KEY).read()


def stream_news_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate articles across all polls, regardless of the time between duplicates."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    run_available_now(
        feeds.first_sightings(_read_input_stream(inputs, outputs, NEWS.table), outputs)
    )
    return outputs.read(feeds.FIRST_SEEN_TABLE)


def stream_news_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scorer: SentimentScorer | None = None,
    window: int | None = MODEL_WINDOW,
    threshold: float = FEED_THRESHOLDS[NEWS.name],
    trend: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Recompute news alerts after each micro-batch, using the deduplicated history of all runs."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    responses = _read_input_stream(inputs, outputs, NEWS.table)
    run_available_now(
        news_trends.live_alerts(
            responses,
            outputs,
            scorer or inputs.sentiment_scorer,
            threshold,
            trend,
            window,
        )
    )
    return outputs.versioned(news_trends.ALERTS_TABLE).read()


def stream_news_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the news, publishing mentions and sentiment per category as each weekly window is finalised.

    Quarantine failed responses, write `misdated_articles` to a table and report the late mentions in this run.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    job = partial(news_trends.weekly_coverage, scorer=inputs.sentiment_scorer)
    outputs.report(
        news_trends.COVERAGE_TABLE,
        late_mentions=_replay_by_arrival(inputs, outputs, NEWS.table, job),
    )
    replayed = read_landing(
        spark, outputs.path(f"replayed/{NEWS.table}"), NEWS.table, MAX_BATCH_BYTES
    )
    run_available_now(news_trends.coverage_rejects(replayed, outputs))
    return outputs.read(news_trends.COVERAGE_TABLE)


def stream_post_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scorer: SentimentScorer | None = None,
    text_chars: int | None = POST_TEXT_CHARS,
) -> DataFrame:
    """Maintain the post table as a snapshot of the latest forum poll as responses arrive."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    responses = _read_input_stream(inputs, outputs, POSTS.table)
    run_available_now(
        feeds.post_snapshot(
            responses, outputs, scorer or inputs.sentiment_scorer, text_chars
        )
    )
    return outputs.versioned(feeds.POSTS_TABLE).read()


def stream_api_review_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scorer: SentimentScorer | None = None,
    window: int | None = API_REVIEW_WINDOW,
) -> DataFrame:
    """Join the product search and review page streams, and store the labelled reviews."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    searches, pages = (
        _read_input_stream(inputs, outputs, feed.table)
        for feed in (PRODUCTS, PRODUCT_REVIEWS)
    )
    run_available_now(
        feeds.api_review_history(
            searches, pages, outputs, scorer or inputs.sentiment_scorer, window
        )
    )
    return outputs.versioned(feeds.API_REVIEWS_TABLE, API_REVIEW_KEY).read()


def stream_question_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrieve the ten nearest documents from the saved store for questions as they arrive."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    store = get_or_create_vector_store(inputs, outputs)
    run_available_now(
        questions.search_questions(
            _read_input_stream(inputs, outputs, "analyst_questions"), outputs, store
        )
    )
    return outputs.versioned(questions.HITS_TABLE).read()
