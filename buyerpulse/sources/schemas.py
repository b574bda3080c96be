"""Input table schemas and required-column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_SEARCH_RESPONSE_SCHEMA = (
    "request_seq bigint, run_id bigint, category string, search_query string, "
    "status int, collected_at timestamp, body string"
)

SCHEMAS = {
    "shop_reviews": (
        "review_id bigint, product_name string, price string, rate string, review string, summary string"
    ),
    "sheet_reviews": (
        "review_id bigint, product_name string, user_review string, star_rating string, "
        "date_of_review string, category string, sentiment string"
    ),
    "labelled_reviews": (
        "review_id bigint, source string, product string, review_text string, rating string, "
        "category string, review_date string, sentiment_label string, topic_label string, loaded_at timestamp"
    ),
    "review_files": (
        "file_id bigint, file_name string, file_charset string, landed_at timestamp, file_bytes binary"
    ),
    "news_responses": _SEARCH_RESPONSE_SCHEMA,
    "post_responses": _SEARCH_RESPONSE_SCHEMA,
    "product_responses": _SEARCH_RESPONSE_SCHEMA,
    "review_responses": (
        "request_seq bigint, run_id bigint, asin string, status int, collected_at timestamp, body string"
    ),
    "category_keywords": "keyword_id bigint, feed string, category string, keyword string",
    "stop_words": "word string, list_name string",
    "word_model": (
        "word string, negative_weight int, neutral_weight int, positive_weight int, word_vector array<float>"
    ),
    "analyst_questions": "question_id bigint, asked_at timestamp, question string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def check_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise `MissingColumnsError` if any required columns are missing, listing all of them."""
    present = df.columns
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the required columns {missing}; it has {present}"
        )


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Conform a DataFrame to the named input table's schema, filling missing columns with nulls."""
    return df.to(StructType.fromDDL(SCHEMAS[table_name]))
