"""Render reviews, articles and posts as labelled text blocks for embedding and use as prompt context."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    map_from_arrays,
    timestamp_micros,
    unix_micros,
)

from buyerpulse.functions.dates import subtract_days
from buyerpulse.operators.relational import union_all
from buyerpulse.sources.responses import ENTRY_KEY

DOCUMENT_COLUMNS = ("doc_id", "source", "text", "metadata")
REVIEW, NEWS, POST = "review", "news", "post"

# Per document kind, the input column for each text label and for each metadata key other than `source`.
_TEXT_FIELDS = {
    REVIEW: {
        "Product": "product",
        "Review": "review_text",
        "Sentiment": "sentiment_label",
        "Category": "category",
        "Topic": "topic_label",
    },
    NEWS: {
        "News Title": "title",
        "Description": "description",
        "Content": "content",
        "Category": "category",
        "Sentiment": "sentiment_label",
    },
    POST: {"Reddit Post": "title", "Discussion": "selftext", "Category": "category"},
}
_METADATA_FIELDS = {
    REVIEW: {
        "product": "product",
        "category": "category",
        "sentiment": "sentiment_label",
    },
    NEWS: {"category": "category", "sentiment": "sentiment_label"},
    POST: {"subreddit": "subreddit", "category": "category"},
}


def _to_documents(
    df: DataFrame, kind: str, key_cols: Sequence[str], arrival_col: str
) -> DataFrame:
    lines = [
        concat_ws("", lit(f"{label}: "), column)
        for label, column in _TEXT_FIELDS[kind].items()
    ]
    metadata = {"source": "source", **_METADATA_FIELDS[kind]}
    return df.select(
        concat_ws(":", lit(kind), *key_cols).alias("doc_id"),
        "source",
        concat_ws("\n", *lines).alias("text"),
        map_from_arrays(lit(list(metadata)), array(*metadata.values())).alias(
            "metadata"
        ),
        lit(kind).alias("kind"),
        col(arrival_col).alias("arrived_at"),
    )


def build_documents(
    reviews: DataFrame, articles: DataFrame, posts: DataFrame
) -> DataFrame:
    """Build one document per input row, with `DOCUMENT_COLUMNS` plus `kind` and `arrived_at`."""
    return union_all(
        _to_documents(reviews, REVIEW, ["review_id"], "loaded_at"),
        _to_documents(
            articles.withColumn("source", lit("news")), NEWS, ENTRY_KEY, "collected_at"
        ),
        _to_documents(
            posts.withColumn("source", lit("reddit")), POST, ENTRY_KEY, "collected_at"
        ),
    )


def is_recent_arrival(documents: DataFrame, days: int) -> Column:
    """Return a pushdown-friendly predicate for documents that arrived within `days` of the latest of their kind."""
    cutoffs = documents.groupBy("kind").agg(
        unix_micros(subtract_days(F.max("arrived_at"), days))
    )
    is_recent = lit(False)
    for kind, cutoff_micros in cutoffs.take(len(_TEXT_FIELDS)):
        is_recent |= (col("kind") == kind) & (
            col("arrived_at") >= timestamp_micros(lit(cutoff_micros))
        )
    return is_recent
