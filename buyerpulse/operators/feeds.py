"""Transform ingested responses into sentiment-scored articles, posts and product reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from buyerpulse.functions.text import combine_text
from buyerpulse.models.sentiment import SentimentScorer
from buyerpulse.operators.relational import drop_blank_rows, join_aggregate, keep_first
from buyerpulse.operators.sentiment import label_fields, score_sentiment
from buyerpulse.sources import responses as unpack
from buyerpulse.sources.responses import ENTRY_KEY

# Input length limits that are part of each feed's sentiment definition. Pass None to disable truncation.
MODEL_WINDOW = 512
API_REVIEW_WINDOW = 256
POST_TEXT_CHARS = 500

PRODUCTS_PER_SEARCH = 5

ARTICLE_KEY = ("run_id", "url")
LISTING_KEY = ("run_id", "asin")
API_REVIEW_KEY = ("run_id", "asin", "review_text")


def distinct_articles(responses: DataFrame) -> DataFrame:
    """Deduplicate articles by run and URL, keeping the first fetched and therefore the first category queried."""
    return keep_first(
        unpack.parse_news_articles(responses, drop_copies=False), ARTICLE_KEY, ENTRY_KEY
    )


def label_articles(
    articles: DataFrame, scorer: SentimentScorer, window: int | None = MODEL_WINDOW
) -> DataFrame:
    """Add `sentiment_label` based on each article's title, description and content."""
    return label_fields(articles, ["title", "description", "content"], scorer, window)


def posts_with_text(responses: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Return posts with a non-blank body. Posts are not deduplicated across queries or runs."""
    return drop_blank_rows(unpack.parse_forum_posts(responses, drop_copies), "selftext")


def score_posts(
    posts: DataFrame, scorer: SentimentScorer, text_chars: int | None = POST_TEXT_CHARS
) -> DataFrame:
    """Concatenate title and body into `combined_text`, score its sentiment and lowercase the label."""
    text = combine_text(" ", "title", "selftext")
    posts = posts.withColumn(
        "combined_text", text.substr(1, text_chars) if text_chars else text
    )
    return score_sentiment(posts, "combined_text", scorer).withColumn(
        "sentiment_label", lower("sentiment_label")
    )


def select_top_listings(
    search_responses: DataFrame, limit: int = PRODUCTS_PER_SEARCH
) -> DataFrame:
    """Return the top listings per search. Listings without an ASIN count toward the limit but are dropped."""
    listings = unpack.parse_product_results(search_responses, drop_copies=False)
    return listings.filter((col("entry_no") <= limit) & (col("asin") != ""))


def join_reviews_to_listings(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews by run, product and text, then join each to its product's first listing in that run."""
    product_columns = ["category", "keyword_used", "product_title", "brand", "price"]
    review_columns = [
        "rating",
        "review_title",
        "review_date",
        "reviewer",
        "verified_purchase",
        "collected_at",
    ]
    first_listings = keep_first(listings, LISTING_KEY, ENTRY_KEY).select(
        *LISTING_KEY, *product_columns
    )
    joined = join_aggregate(
        keep_first(reviews, API_REVIEW_KEY, ENTRY_KEY), first_listings, LISTING_KEY
    )
    return joined.select(
        *API_REVIEW_KEY,
        lit("Amazon_RapidAPI").alias("source"),
        *product_columns,
        *review_columns
    )


def api_reviews(search_responses: DataFrame, review_pages: DataFrame) -> DataFrame:
    """Return the reviews of each run's top products from the fetched review pages."""
    return join_reviews_to_listings(
        select_top_listings(search_responses),
        unpack.parse_product_reviews(review_pages, drop_copies=False),
    )


def label_api_reviews(
    reviews: DataFrame, scorer: SentimentScorer, window: int | None = API_REVIEW_WINDOW
) -> DataFrame:
    """Add `sentiment_label` based on each review's title and text."""
    return label_fields(reviews, ["review_title", "review_text"], scorer, window)
