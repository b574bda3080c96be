"""Streaming jobs for raw feed responses.

A run's responses may arrive out of order, more than once and arbitrarily late. These jobs therefore compare
each batch with the stored rows of the same runs instead of using streaming state that would have to expire.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.streaming import DataStreamWriter

from buyerpulse.models.sentiment import SentimentScorer
from buyerpulse.operators import feeds
from buyerpulse.operators.feeds import API_REVIEW_KEY, ARTICLE_KEY, LISTING_KEY
from buyerpulse.operators.relational import keep_first, rows_in, union_all
from buyerpulse.session import run_concurrently
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sinks.run_log import RunLog, get_run_partitions
from buyerpulse.sinks.versioned import VersionedTable
from buyerpulse.sources import responses as unpack
from buyerpulse.sources.responses import (
    ENTRY_KEY,
    NEWS,
    POSTS,
    PRODUCT_REVIEWS,
    PRODUCTS,
    Feed,
)
from buyerpulse.streaming.landing import foreach_batch, parquet_stream_writer

NEWS_TABLE = "live_news"
POSTS_TABLE = "live_posts"
API_REVIEWS_TABLE = "live_api_reviews"
FIRST_SEEN_TABLE = "first_sightings"


def foreach_feed_batch(
    streams: dict[Feed, DataFrame],
    handler: Callable[..., None],
    outputs: Outputs,
    name: str,
) -> DataStreamWriter:
    """Return a writer that calls `handler` with each feed's new responses, their run partitions and the batch id,
    while concurrently quarantining failed responses."""
    quarantine = RunLog(outputs.path(f"quarantine/{name}"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        feed_dfs = {
            feed: batch.filter(col("feed") == feed.name).select(*stream.columns)
            for feed, stream in streams.items()
        }
        folders = get_run_partitions(batch)
        run_concurrently(
            batch.sparkSession,
            lambda: handler(*feed_dfs.values(), folders, batch_id),
            lambda: quarantine.append_missing(
                unpack.failed_responses(feed_dfs), ["feed", "request_seq"], folders
            ),
        )

    tagged_streams = [
        stream.withColumn("feed", lit(feed.name)) for feed, stream in streams.items()
    ]
    return foreach_batch(union_all(*tagged_streams), process_batch, outputs, name)


def store_articles(
    table: VersionedTable,
    label: Callable[[DataFrame], DataFrame],
    responses: DataFrame,
    folders: list[int],
    batch_id: int,
) -> None:
    """Label and upsert articles that are new to their run or were fetched earlier than the stored record."""
    incoming = unpack.parse_news_articles(responses, drop_copies=False)
    columns = [*ARTICLE_KEY, *ENTRY_KEY]
    entry_log = RunLog(f"{table.path}/entries")
    existing = entry_log.read(incoming.select(*columns), folders).withColumn(
        "is_new", lit(False)
    )
    candidates = union_all(incoming.withColumn("is_new", lit(True)), existing)
    deduplicated = keep_first(candidates, ARTICLE_KEY, [*ENTRY_KEY, "is_new"])
    table.update(label(deduplicated.filter("is_new").drop("is_new")), batch_id)
    entry_log.append(table.changes(batch_id).select(*columns))


def news_history(
    responses: DataFrame,
    outputs: Outputs,
    scorer: SentimentScorer,
    window: int | None = feeds.MODEL_WINDOW,
) -> DataStreamWriter:
    """Maintain one labelled article per run and URL, keeping the earliest fetched regardless of arrival order."""
    label = partial(feeds.label_articles, scorer=scorer, window=window)
    upsert_articles = partial(
        store_articles, outputs.versioned(NEWS_TABLE, ARTICLE_KEY), label
    )
    return foreach_feed_batch({NEWS: responses}, upsert_articles, outputs, NEWS_TABLE)


def post_snapshot(
    responses: DataFrame,
    outputs: Outputs,
    scorer: SentimentScorer,
    text_chars: int | None = feeds.POST_TEXT_CHARS,
) -> DataStreamWriter:
    """Maintain a snapshot of the scored posts from the most recently collected run.

    Runs overlap, so an earlier one may still become the latest. All posts are logged; only the latest run is scored.
    """
    log = RunLog(outputs.path("landed_posts"))
    table = outputs.versioned(POSTS_TABLE)

    def refresh_snapshot(batch: DataFrame, folders: list[int], batch_id: int) -> None:
        incoming = feeds.posts_with_text(batch, drop_copies=False)
        log.append(incoming)
        run_posts = log.read(incoming, folders)
        candidates = union_all(run_posts, table.read()) if table.exists() else run_posts
        latest_run_id = candidates.agg(
            F.max(struct("collected_at", "run_id")).run_id
        ).first()[0]
        posts = run_posts.filter(col("run_id") == latest_run_id)
        if not table.exists() or not posts.isEmpty():
            table.replace(
                feeds.score_posts(
                    posts.dropDuplicates(list(ENTRY_KEY)), scorer, text_chars
                ),
                batch_id,
            )

    return foreach_feed_batch(
        {POSTS: responses}, refresh_snapshot, outputs, POSTS_TABLE
    )


def api_review_history(
    searches: DataFrame,
    pages: DataFrame,
    outputs: Outputs,
    scorer: SentimentScorer,
    window: int | None = feeds.API_REVIEW_WINDOW,
) -> DataStreamWriter:
    """Join search results to review pages in any arrival order. Each batch rejoins only the affected products."""
    logs = [
        RunLog(outputs.path(name)) for name in ("landed_listings", "landed_reviews")
    ]
    table = outputs.versioned(API_REVIEWS_TABLE, API_REVIEW_KEY)

    def upsert_reviews(
        new_searches: DataFrame, new_pages: DataFrame, folders: list[int], batch_id: int
    ) -> None:
        incoming = feeds.select_top_listings(
            new_searches
        ), unpack.parse_product_reviews(new_pages, drop_copies=False)
        run_concurrently(
            outputs.spark, *[partial(log.append, df) for log, df in zip(logs, incoming)]
        )
        affected_keys = union_all(
            incoming[0].select(*LISTING_KEY), new_pages.select(*LISTING_KEY)
        ).distinct()
        join_inputs = [
            rows_in(log.read(df, folders), affected_keys, LISTING_KEY)
            for log, df in zip(logs, incoming)
        ]
        table.update(
            feeds.label_api_reviews(
                feeds.join_reviews_to_listings(*join_inputs), scorer, window
            ),
            batch_id,
        )

    return foreach_feed_batch(
        {PRODUCTS: searches, PRODUCT_REVIEWS: pages},
        upsert_reviews,
        outputs,
        API_REVIEWS_TABLE,
    )


def deduplicate_stream(
    stream: DataFrame, key_cols: Sequence[str], forget_after: str | None = None
) -> DataFrame:
    """Deduplicate a stream, keeping the first row per key.

    State is kept indefinitely unless `forget_after` sets a watermark delay on `collected_at`, e.g. '8 days'. Each
    Arrow batch is deduplicated before the shuffle, so a hot key does not overload the task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["_key"]), batch["_key"])
            ).drop_columns("_key")

    prefiltered = stream.withColumn("_key", to_json(struct(*key_cols))).mapInArrow(
        deduplicate_batches, stream.schema
    )
    if forget_after is None:
        return prefiltered.dropDuplicates(list(key_cols))
    return prefiltered.withWatermark(
        "collected_at", forget_after
    ).dropDuplicatesWithinWatermark(list(key_cols))


def first_sightings(
    responses: DataFrame, outputs: Outputs, forget_after: str | None = None
) -> DataStreamWriter:
    """Append each article once, deduplicating by URL because every poll refetches the past week."""
    articles = unpack.parse_news_articles(responses, drop_copies=False)
    occurrences = articles.select(
        "url", *ENTRY_KEY, "category", "title", "collected_at"
    )
    return parquet_stream_writer(
        deduplicate_stream(occurrences, ["url"], forget_after),
        outputs,
        FIRST_SEEN_TABLE,
    )
