"""Jobs that process the landed responses of the news, forum and product feeds.

Pass the data directory as `out_dir` to the ingest jobs. Alerts, dashboards and search then reuse the stored rows,
with the labels assigned at ingestion, and only parse and score runs that have received new responses since.
"""

from pyspark.sql import DataFrame, SparkSession

from buyerpulse.models.sentiment import SentimentScorer
from buyerpulse.operators import feeds, keywords
from buyerpulse.operators.feeds import API_REVIEW_KEY, ARTICLE_KEY
from buyerpulse.operators.relational import min_max_filter, union_all
from buyerpulse.plans.inputs import INGESTED_TABLES, Inputs, ingested_runs
from buyerpulse.session import run_concurrently
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sources import responses
from buyerpulse.sources.responses import (
    FEEDS,
    NEWS,
    POSTS,
    PRODUCT_REVIEWS,
    PRODUCTS,
    Feed,
)


def _quarantine_failed_responses(
    inputs: Inputs, outputs: Outputs, name: str, *feeds: Feed
) -> DataFrame:
    return outputs.quarantine(
        name,
        responses.failed_responses({feed: inputs.responses(feed) for feed in feeds}),
    )


def quarantine_failed_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine failed and malformed responses from all feeds, including their bodies, for investigation."""
    return _quarantine_failed_responses(
        Inputs(spark, data_dir), Outputs(spark, out_dir), "all_feeds", *FEEDS
    )


def flatten_news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid news responses into one row per article."""
    return responses.parse_news_articles(Inputs(spark, data_dir).responses(NEWS))


def flatten_forum_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid forum responses into one row per post, with defaults for missing fields."""
    return responses.parse_forum_posts(Inputs(spark, data_dir).responses(POSTS))


def flatten_product_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid search responses into one row per product, with its position in the results."""
    return responses.parse_product_results(Inputs(spark, data_dir).responses(PRODUCTS))


def flatten_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid product page responses into one row per review."""
    return responses.parse_product_reviews(
        Inputs(spark, data_dir).responses(PRODUCT_REVIEWS)
    )


def ingest_news(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scorer: SentimentScorer | None = None,
    window: int | None = feeds.MODEL_WINDOW,
) -> DataFrame:
    """Idempotently append labelled articles to the news history, deduplicated by run and URL.

    Scorer input is truncated to the first `window` words or tokens of each article. None disables truncation.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    articles = feeds.label_articles(
        inputs.fetched(NEWS), scorer or inputs.sentiment_scorer, window
    )
    run_filter = min_max_filter(inputs.responses(NEWS), "run_id")
    history, _ = run_concurrently(
        spark,
        lambda: outputs.append(
            INGESTED_TABLES[NEWS], articles, ARTICLE_KEY, within=run_filter
        ),
        lambda: _quarantine_failed_responses(
            inputs, outputs, INGESTED_TABLES[NEWS], NEWS
        ),
    )
    ingested_runs(outputs, NEWS).replace(inputs.requests_per_run(NEWS))
    return history


def ingest_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scorer: SentimentScorer | None = None,
    text_chars: int | None = feeds.POST_TEXT_CHARS,
) -> DataFrame:
    """Overwrite the posts table with this load's scored posts. A failed write leaves the previous version intact.

    Scorer input is truncated to the first `text_chars` characters of each post. None disables truncation.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    scored_posts = feeds.score_posts(
        inputs.fetched(POSTS), scorer or inputs.sentiment_scorer, text_chars
    )
    posts_table = outputs.versioned(INGESTED_TABLES[POSTS])
    run_concurrently(
        spark,
        lambda: posts_table.replace(scored_posts),
        lambda: _quarantine_failed_responses(
            inputs, outputs, INGESTED_TABLES[POSTS], POSTS
        ),
    )
    ingested_runs(outputs, POSTS).replace(inputs.requests_per_run(POSTS))
    return posts_table.read()


def ingest_api_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scorer: SentimentScorer | None = None,
    window: int | None = feeds.API_REVIEW_WINDOW,
) -> DataFrame:
    """Append labelled reviews of each search's top products to the review history, deduplicated within each run.

    Scorer input is truncated to the first `window` words or tokens of each review. None disables truncation.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    reviews = feeds.label_api_reviews(
        inputs.fetched(PRODUCTS), scorer or inputs.sentiment_scorer, window
    )
    run_filter = min_max_filter(inputs.responses(PRODUCTS), "run_id")
    history, _ = run_concurrently(
        spark,
        lambda: outputs.append(
            INGESTED_TABLES[PRODUCTS], reviews, API_REVIEW_KEY, within=run_filter
        ),
        lambda: _quarantine_failed_responses(
            inputs, outputs, INGESTED_TABLES[PRODUCTS], PRODUCTS, PRODUCT_REVIEWS
        ),
    )
    ingested_runs(outputs, PRODUCTS).replace(inputs.requests_per_run(PRODUCTS))
    return history


def match_news_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag articles published in the week before their collection with every matching category keyword."""
    inputs = Inputs(spark, data_dir)
    articles = responses.parse_news_articles(inputs.responses(NEWS), drop_copies=False)
    return keywords.tag_recent_articles(articles, inputs.table("category_keywords"))


def search_posts_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-scoring landed posts that match each category's OR query."""
    inputs = Inputs(spark, data_dir)
    posts = responses.parse_forum_posts(inputs.responses(POSTS), drop_copies=False)
    return keywords.select_top_posts(posts, inputs.table("category_keywords"))


def search_products_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most reviewed products for each product keyword across both marketplaces."""
    inputs = Inputs(spark, data_dir)
    names = union_all(
        *[
            inputs.table(export).select("product_name")
            for export in ("shop_reviews", "sheet_reviews")
        ]
    )
    return keywords.select_top_products(names, inputs.table("category_keywords"))
