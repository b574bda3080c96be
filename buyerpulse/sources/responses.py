"""Parse raw collector responses, stored as one row per request with the original JSON body.

A response is valid if its status is 200 and its body is one complete JSON object that matches the feed's
schema. Valid responses are exploded into one row per entry; all others are quarantined with a reason.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    when,
)

from buyerpulse.functions.dates import from_epoch_seconds
from buyerpulse.functions.text import or_empty, trimmed
from buyerpulse.operators.relational import compute_once, union_all


@dataclass(frozen=True)
class Feed:
    """A feed's response body schema and the path to its array of entries."""

    name: str
    entries: str
    body_schema: str

    @property
    def table(self) -> str:
        return f"{self.name}_responses"


NEWS = Feed(
    "news",
    "articles",
    "articles array<struct<source struct<name string>, author string, title string, description string, "
    "content string, url string, urlToImage string, publishedAt string>>",
)
POSTS = Feed(
    "post",
    "data.children",
    "data struct<children array<struct<data struct<title string, selftext string, subreddit string, "
    "score bigint, num_comments bigint, created_utc double>>>>",
)
PRODUCTS = Feed(
    "product",
    "data.products",
    "data struct<products array<struct<asin string, title string, brand string, price string>>>",
)
PRODUCT_REVIEWS = Feed(
    "review",
    "data.reviews",
    "data struct<reviews array<struct<review_title string, review_text string, rating string, "
    "review_date string, reviewer_name string, verified_purchase boolean>>>",
)
FEEDS = (NEWS, POSTS, PRODUCTS, PRODUCT_REVIEWS)

# Uniquely identifies an entry and sorts a run's entries in fetch order.
ENTRY_KEY = ("request_seq", "entry_no")

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "misfit",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _is_status_ok() -> Column:
    return col("status").eqNullSafe(200)


def _with_parsed_body(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse the JSON body and add the `entries` column and the `is_sound` validity flag.

    from_json stops after the first value and would accept '{} junk'. To reject trailing content, the body is wrapped
    in an array ending with a sentinel, which is the second element only if the body is exactly one complete value.
    """
    envelope = when(
        _is_status_ok(),
        concat(lit('{"items":['), "body", lit(',{"__end_of_body":true}]}')),
    )
    schema = (
        f"items array<struct<{feed.body_schema}, __end_of_body boolean>>, misfit string"
    )
    body = get("parsed.items", 0)
    sentinel = get("parsed.items", 1)
    is_valid = (
        col("parsed.misfit").isNull() & body.isNotNull() & sentinel["__end_of_body"]
    )
    return (
        compute_once(
            responses, "parsed", from_json(envelope, schema, _STRICT_JSON_OPTIONS)
        )
        .withColumns({"is_sound": coalesce(is_valid, lit(False)), "parsed": body})
        .withColumn("entries", col(f"parsed.{feed.entries}"))
    )


def response_outcomes(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per request with its `entry_count`. Failed requests include a `reason` and the raw body."""
    is_valid = col("is_sound")
    outcomes = _with_parsed_body(responses, feed).select(
        lit(feed.name).alias("feed"),
        "request_seq",
        "run_id",
        "status",
        "collected_at",
        when(~is_valid, col("body")).alias("body"),
        when(~_is_status_ok(), "bad_status")
        .when(~is_valid, "bad_body")
        .alias("reason"),
        coalesce(when(is_valid, array_size("entries")), lit(0)).alias("entry_count"),
    )
    return outcomes.distinct()


def select_failures(outcomes: DataFrame) -> DataFrame:
    """Return the failed requests from `response_outcomes`, in the quarantine table's schema."""
    return outcomes.filter(col("reason").isNotNull()).drop("entry_count")


def failed_responses(responses: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the given feeds' invalid responses, deduplicated, with reason 'bad_status' or 'bad_body'."""
    return union_all(
        *[
            select_failures(response_outcomes(df, feed))
            for feed, df in responses.items()
        ]
    )


def _explode_entries(responses: DataFrame, feed: Feed, drop_copies: bool) -> DataFrame:
    """Explode valid responses into one row per entry, with its 1-based position as `entry_no`.

    Deduplicating responses requires a shuffle. Callers that deduplicate the entries downstream
    skip it with `drop_copies=False`.
    """
    ok_responses = responses.filter(_is_status_ok())
    if drop_copies:
        ok_responses = ok_responses.dropDuplicates(["request_seq"])
    return (
        _with_parsed_body(ok_responses, feed)
        .filter("is_sound")
        .select(
            *responses.drop("body").columns,
            posexplode("entries").alias("entry_no", "entry"),
        )
        .withColumn("entry_no", col("entry_no") + 1)
    )


def parse_news_articles(responses: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Return one row per article, keeping duplicate articles."""
    return _explode_entries(responses, NEWS, drop_copies).select(
        *ENTRY_KEY,
        "run_id",
        col("entry.source.name").alias("source"),
        "entry.author",
        "entry.title",
        "entry.description",
        "entry.content",
        "entry.url",
        col("entry.urlToImage").alias("image_url"),
        col("entry.publishedAt").alias("published_at"),
        "category",
        col("search_query").alias("query_used"),
        "collected_at",
    )


def parse_forum_posts(responses: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Return one row per post. Null text defaults to '', and null counts and epoch times to 0."""
    post = col("entry.data")
    return _explode_entries(responses, POSTS, drop_copies).select(
        *ENTRY_KEY,
        "run_id",
        lit("Reddit").alias("source"),
        "category",
        "search_query",
        *[
            or_empty(post[name]).alias(name)
            for name in ("title", "selftext", "subreddit")
        ],
        *[
            coalesce(post[name], lit(0)).alias(name)
            for name in ("score", "num_comments")
        ],
        from_epoch_seconds(coalesce(post.created_utc, lit(0.0))).alias("created_date"),
        "collected_at",
    )


def parse_product_results(responses: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Return one row per product search result, with its position as `entry_no`."""
    return _explode_entries(responses, PRODUCTS, drop_copies).select(
        *ENTRY_KEY,
        "run_id",
        "category",
        col("search_query").alias("keyword_used"),
        "entry.asin",
        col("entry.title").alias("product_title"),
        "entry.brand",
        "entry.price",
        "collected_at",
    )


def parse_product_reviews(responses: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Return one row per review on a product page. Title and text are trimmed and default to '' if null."""
    return _explode_entries(responses, PRODUCT_REVIEWS, drop_copies).select(
        *ENTRY_KEY,
        "run_id",
        "asin",
        *[
            trimmed(or_empty(f"entry.{name}")).alias(name)
            for name in ("review_title", "review_text")
        ],
        "entry.rating",
        "entry.review_date",
        col("entry.reviewer_name").alias("reviewer"),
        "entry.verified_purchase",
        "collected_at",
    )
