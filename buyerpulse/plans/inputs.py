"""Access to the input tables in a data directory and to intermediate results shared by several jobs."""

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from buyerpulse import files
from buyerpulse.models.categories import CategoryScorer, WordOverlapScorer
from buyerpulse.models.encoders import Encoder, WordVectorEncoder
from buyerpulse.models.sentiment import LexiconScorer, SentimentScorer
from buyerpulse.operators import feeds, reviews
from buyerpulse.operators.categories import count_reviews_by_name
from buyerpulse.operators.relational import (
    count_by,
    min_max_filter,
    rows_in,
    null_safe_anti_join,
    union_all,
)
from buyerpulse.search.documents import build_documents
from buyerpulse.session import apply_default_settings
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sinks.scratch import materialize
from buyerpulse.sinks.versioned import VersionedTable
from buyerpulse.sources.responses import (
    ENTRY_KEY,
    NEWS,
    POSTS,
    PRODUCT_REVIEWS,
    PRODUCTS,
    Feed,
)
from buyerpulse.sources.stop_lists import StopLists
from buyerpulse.sources.tables import read_table, repartition_if_small

# Output table of each feed's ingest job.
INGESTED_TABLES = {NEWS: "news", POSTS: "posts", PRODUCTS: "api_reviews"}
# Scoring function and deduplication key for each feed.
_SCORING_BY_FEED = {
    NEWS: (feeds.label_articles, feeds.ARTICLE_KEY),
    POSTS: (feeds.score_posts, ENTRY_KEY),
    PRODUCTS: (feeds.label_api_reviews, feeds.API_REVIEW_KEY),
}


def ingested_runs(outputs: Outputs, feed: Feed) -> VersionedTable:
    """Return the checkpoint table of a feed's ingested runs, with each run's `requests` count at ingestion time."""
    return outputs.versioned(f"ingested_runs/{feed.name}")


class Inputs:
    """Reads input tables by name and builds the default models from them. Job callers can supply their own models."""

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_default_settings(spark)
        self.spark = spark
        self.data_dir = str(data_dir)
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the path to a table's files, resolving a versioned table to its latest version."""
        return (
            self._published(name).latest_folder()
            if self.is_published(name)
            else self._published(name).path
        )

    def is_published(self, name: str) -> bool:
        return self._published(name).exists()

    def _published(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.data_dir}/{name}.parquet")

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table with its declared schema. Set `spread` to repartition a small one before costly per-row work."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.path(name), name)
        return (
            repartition_if_small(self._tables[name], self.path(name))
            if spread
            else self._tables[name]
        )

    def review_fingerprint(self, scorer: CategoryScorer | None) -> str:
        """Return a short hash that changes with the scorer or any write to the categorised reviews' source tables."""
        components = [scorer and scorer.fingerprint]
        for path in map(
            self.path,
            ("shop_reviews", "sheet_reviews", "stop_words", "category_keywords"),
        ):
            mtime_path = (
                marker
                if files.exists(self.spark, marker := f"{path}/_SUCCESS")
                else path
            )
            components += [
                path,
                files.get_modification_time(self.spark, mtime_path),
                files.size(self.spark, path),
            ]
        return hashlib.sha256(repr(components).encode()).hexdigest()[:16]

    def archive(self, spread: bool = False) -> DataFrame:
        """Read the curated, labelled reviews used by alerts, dashboards and search."""
        return self.table("labelled_reviews", spread)

    def responses(self, feed: Feed) -> DataFrame:
        return self.table(feed.table)

    @cached_property
    def stop_lists(self) -> StopLists:
        return StopLists.from_table(self.table("stop_words"))

    @cached_property
    def sentiment_scorer(self) -> SentimentScorer:
        return LexiconScorer.from_table(self.table("word_model"))

    @cached_property
    def category_scorer(self) -> CategoryScorer:
        return WordOverlapScorer.from_table(self.table("category_keywords"))

    @cached_property
    def encoder(self) -> Encoder:
        return WordVectorEncoder.from_table(self.table("word_model"))

    def shop_names(self) -> DataFrame:
        """Return the shop's distinct normalised product names, each with its `review_count`."""
        return count_reviews_by_name(
            reviews.count_shop_reviews_by_product(
                self.table("shop_reviews"), self.stop_lists.general
            )
        )

    def exports(self) -> DataFrame:
        """Return both marketplace exports conformed to the common review schema."""
        shop_df = self.table("shop_reviews", spread=True)
        sheet_df = self.table("sheet_reviews", spread=True)
        return reviews.conform_exports(shop_df, sheet_df)

    def merged_reviews(self) -> DataFrame:
        """Return the cleaned reviews from `exports`."""
        return reviews.clean_reviews(self.exports(), self.stop_lists.general)

    def requests_per_run(self, feed: Feed) -> DataFrame:
        """Count the landed `requests` per run. Ingest jobs checkpoint this count to detect late-arriving responses."""
        sources = (PRODUCTS, PRODUCT_REVIEWS) if feed == PRODUCTS else (feed,)
        requests = union_all(
            *[
                self.responses(source).select("run_id", "request_seq").distinct()
                for source in sources
            ]
        )
        return count_by(requests, ["run_id"], "requests")

    def fetched(self, feed: Feed, runs: DataFrame | None = None) -> DataFrame:
        """Parse a feed's responses into unscored articles, posts or product reviews, optionally limited to `runs`."""

        def read_responses(source: Feed) -> DataFrame:
            df = self.responses(source)
            return (
                df
                if runs is None
                else rows_in(
                    df.filter(min_max_filter(runs, "run_id")), runs, ["run_id"]
                )
            )

        if feed == PRODUCTS:
            return feeds.api_reviews(
                read_responses(PRODUCTS), read_responses(PRODUCT_REVIEWS)
            )
        return (feeds.distinct_articles if feed == NEWS else feeds.posts_with_text)(
            read_responses(feed)
        )

    def ingested(self, feed: Feed, needs_sentiment: bool = True) -> DataFrame:
        """Return the feed's ingested rows in the data directory, plus rows from responses not yet ingested."""
        (score, key), outputs, name = (
            _SCORING_BY_FEED[feed],
            Outputs(self.spark, self.data_dir),
            INGESTED_TABLES[feed],
        )

        def score_if_needed(df: DataFrame) -> DataFrame:
            return score(df, self.sentiment_scorer) if needs_sentiment else df

        if not (
            outputs.versioned(name).exists() if feed == POSTS else outputs.has(name)
        ):
            return score_if_needed(self.fetched(feed))
        stored_df = (
            outputs.versioned(name).read() if feed == POSTS else outputs.read(name)
        )
        if not files.exists(self.spark, self.path(feed.table)):
            return stored_df
        checkpoint = ingested_runs(outputs, feed)
        pending_runs = self.requests_per_run(feed)
        pending_runs = materialize(
            null_safe_anti_join(pending_runs, checkpoint.read(), pending_runs.columns)
            if checkpoint.exists()
            else pending_runs
        )
        if pending_runs.isEmpty():
            return stored_df
        new_df = null_safe_anti_join(
            self.fetched(feed, pending_runs),
            stored_df.filter(min_max_filter(pending_runs, "run_id")),
            key,
        )
        return union_all(stored_df, score_if_needed(new_df))

    def documents(self) -> DataFrame:
        """Build search documents from archived reviews, articles and posts."""
        return build_documents(
            self.archive(spread=True),
            self.ingested(NEWS),
            self.ingested(POSTS, needs_sentiment=False),
        )
