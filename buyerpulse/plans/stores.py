"""Jobs that load stored tables incrementally. Each is idempotent and safe to resume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buyerpulse.models.categories import CategoryScorer
from buyerpulse.operators import feeds
from buyerpulse.operators.categories import NAME, upsert_categories
from buyerpulse.operators.history import API_REVIEW_HISTORY, ARTICLE_HISTORY
from buyerpulse.operators.relational import split_into_loads, min_max_filter
from buyerpulse.plans.inputs import Inputs
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sinks.review_store import (
    append_reviews,
    split_history_and_recent,
    read_store,
    summarize_store,
)
from buyerpulse.sources import uploads
from buyerpulse.sources.responses import NEWS, PRODUCT_REVIEWS, PRODUCTS


def append_review_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, days: int = 28
) -> DataFrame:
    """Load the archive into the review store, first its history and then its last `days`, and summarise the store."""
    path = Outputs(spark, out_dir).path("review_store")
    history, recent = split_history_and_recent(Inputs(spark, data_dir).archive(), days)
    append_reviews(history, path, load_no=1)
    append_reviews(recent, path, load_no=2)
    return summarize_store(read_store(spark, path))


def upsert_news_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, loads: int = 2
) -> DataFrame:
    """Upsert the news runs, in `loads` batches, into a history table with one row per article."""
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, out_dir).versioned("article_history", ARTICLE_HISTORY.key)
    for responses in split_into_loads(inputs.responses(NEWS), col("run_id"), loads):
        ARTICLE_HISTORY.merge(
            table,
            feeds.label_articles(
                feeds.distinct_articles(responses), inputs.sentiment_scorer
            ),
        )
    return ARTICLE_HISTORY.read(table)


def upsert_api_review_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, loads: int = 2
) -> DataFrame:
    """Upsert the product runs, in `loads` batches, into a history table with one current row per review."""
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, out_dir).versioned(
        "api_review_history", API_REVIEW_HISTORY.key
    )
    for searches in split_into_loads(inputs.responses(PRODUCTS), col("run_id"), loads):
        reviews = feeds.api_reviews(
            searches,
            inputs.responses(PRODUCT_REVIEWS).filter(
                min_max_filter(searches, "run_id")
            ),
        )
        API_REVIEW_HISTORY.merge(
            table, feeds.label_api_reviews(reviews, inputs.sentiment_scorer)
        )
    return API_REVIEW_HISTORY.read(table)


def upsert_product_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scorer: CategoryScorer | None = None
) -> DataFrame:
    """Upsert product categories from the shop export and then the uploads, classifying only new product names.

    Subsequent runs count only the reviews and files added since the previous run.
    """
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, out_dir).versioned("product_categories", [NAME])
    exported = inputs.table("shop_reviews").withColumnRenamed("review_id", "origin")
    uploaded = uploads.csv_reviews(
        uploads.decode_csv_uploads(inputs.table("review_files", spread=True))
    )
    for load_no, reviews in enumerate(
        [exported, uploaded.withColumnRenamed("file_id", "origin")], start=1
    ):
        upsert_categories(
            table,
            reviews,
            inputs.stop_lists.general,
            scorer or inputs.category_scorer,
            load_no,
        )
    return table.read()
