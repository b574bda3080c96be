"""Match category keywords against ingested articles, posts and products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    date_sub,
    desc,
    exists,
    explode,
    lit,
    posexplode,
    split,
    substring_index,
    transform,
    trim,
)

from buyerpulse.functions.columns import ColumnOrName
from buyerpulse.functions.dates import published_day, utc_day
from buyerpulse.functions.text import only, words
from buyerpulse.models.categories import MAX_KEYWORDS
from buyerpulse.operators.feeds import PRODUCTS_PER_SEARCH
from buyerpulse.operators.relational import count_by, drop_nulls, keep_first, top_k
from buyerpulse.sources.responses import ENTRY_KEY
from buyerpulse.sources.tables import collect_bounded

LOOK_BACK_DAYS = 7
POSTS_PER_QUERY = 100


def _space_delimited_words(text: ColumnOrName) -> Column:
    """Normalize and space-pad words so that `contains` matches whole words only: 'Smart-TV!' -> ' smart tv '."""
    return concat(lit(" "), array_join(words(text), " "), lit(" "))


def match_keywords(
    corpus: DataFrame, fields: Sequence[str], keywords: DataFrame
) -> DataFrame:
    """Return one row per corpus row and keyword where any field contains one of the keyword's `phrases`.

    Candidates come from an equi-join on each phrase's first word; rows containing none of those words are dropped
    before the join. Only a keyword's first matching phrase is kept, so the result needs no deduplication.
    """
    non_empty_phrases = array_remove(transform("phrases", _space_delimited_words), "  ")
    phrases = (
        keywords.withColumn("phrases", non_empty_phrases)
        .select("*", posexplode("phrases").alias("_place", "_phrase"))
        .withColumn("_word", substring_index(trim("_phrase"), " ", 1))
    )
    first_words = {
        word
        for (word,) in collect_bounded(
            phrases.select("_word"), MAX_KEYWORDS, "The taxonomy"
        )
    }
    candidates = corpus.withColumn(
        "_text", concat_ws("|", *map(_space_delimited_words, fields))
    ).withColumn(
        "_word", explode(array_distinct(only(split("_text", " "), first_words)))
    )
    text = col("_text")
    has_earlier_match = exists(
        F.slice("phrases", 1, col("_place")), lambda phrase: text.contains(phrase)
    )
    return (
        candidates.join(phrases, "_word")
        .filter(text.contains(col("_phrase")) & ~has_earlier_match)
        .select(*corpus.columns, *keywords.drop("phrases").columns)
    )


def get_feed_keywords(category_keywords: DataFrame, feed: str) -> DataFrame:
    """Return a feed's keywords with their `phrases`. Forum queries are split into phrases on ' OR '."""
    phrases = split("keyword", " OR ") if feed == "post" else array("keyword")
    return category_keywords.filter(col("feed") == feed).select(
        "keyword_id", "category", "keyword", phrases.alias("phrases")
    )


def tag_recent_articles(
    articles: DataFrame,
    category_keywords: DataFrame,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Return all news keyword matches for articles published at most `look_back_days` before their first fetch."""
    fields = ["title", "description", "content"]
    projected = drop_nulls(articles, "url").select(
        "url", *ENTRY_KEY, *fields, "published_at", "collected_at"
    )
    recent_articles = keep_first(projected, ["url"], ENTRY_KEY).filter(
        published_day("published_at")
        >= date_sub(utc_day("collected_at"), look_back_days)
    )
    matches = match_keywords(
        recent_articles, fields, get_feed_keywords(category_keywords, "news")
    )
    return matches.select("url", "keyword_id", "category", "keyword")


def select_top_posts(
    posts: DataFrame, category_keywords: DataFrame, limit: int = POSTS_PER_QUERY
) -> DataFrame:
    """Return the highest-scoring distinct posts that match each forum query."""
    dedup_key = ["title", "selftext", "subreddit", "created_date"]
    deduplicated = keep_first(
        posts.select(*dedup_key, *ENTRY_KEY, "score"), dedup_key, ENTRY_KEY
    )
    matches = match_keywords(
        deduplicated,
        ["title", "selftext"],
        get_feed_keywords(category_keywords, "post"),
    )
    ranked = top_k(matches, ["keyword_id"], [desc("score"), *ENTRY_KEY], limit)
    return ranked.select(
        "keyword_id", "hit_rank", "category", *ENTRY_KEY, "title", "score"
    )


def select_top_products(
    reviews: DataFrame, category_keywords: DataFrame, limit: int = PRODUCTS_PER_SEARCH
) -> DataFrame:
    """Return the most reviewed products whose `product_name` matches each product keyword."""
    products = count_by(reviews, ["product_name"], "review_count")
    matches = match_keywords(
        products, ["product_name"], get_feed_keywords(category_keywords, "product")
    )
    ranked = top_k(
        matches, ["keyword_id"], [desc("review_count"), "product_name"], limit
    )
    return ranked.select(
        "keyword_id", "hit_rank", "category", "keyword", "product_name", "review_count"
    )
