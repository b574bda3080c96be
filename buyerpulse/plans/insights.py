"""Exact and approximate analyst reports on products, brands, topics and sources."""

from pyspark.sql import DataFrame, SparkSession

from buyerpulse.operators import estimates, insights, reviews
from buyerpulse.operators.history import API_REVIEW_HISTORY, ARTICLE_HISTORY
from buyerpulse.plans.inputs import Inputs
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sources.responses import NEWS, POSTS, PRODUCTS


def brand_sentiment_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise review volume and sentiment by brand and month, deduplicating reviews fetched more than once."""
    return insights.summarize_brands_by_month(
        API_REVIEW_HISTORY.of(Inputs(spark, data_dir).ingested(PRODUCTS))
    )


def product_feedback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each product's review volume, rating, sentiment, latest review and top complaint topic."""
    return insights.summarize_products(Inputs(spark, data_dir).archive())


def topic_sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise positive and negative sentiment by category and topic."""
    return insights.summarize_topic_sentiment(Inputs(spark, data_dir).archive())


def cross_source_weekly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's weekly sentiment across reviews, deduplicated news articles and forum posts."""
    inputs = Inputs(spark, data_dir)
    articles = ARTICLE_HISTORY.of(inputs.ingested(NEWS))
    return insights.weekly_sentiment_by_source(
        inputs.archive(), articles, inputs.ingested(POSTS)
    )


def rating_text_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between star ratings and text sentiment per category to validate the scorer."""
    return insights.compute_rating_agreement(Inputs(spark, data_dir).ingested(PRODUCTS))


def approx_products_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reviewed products per category and month to measure breadth of demand."""
    return estimates.estimate_distinct_products(Inputs(spark, data_dir).archive())


def approx_post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of forum post scores and comment counts by category and sentiment."""
    return estimates.estimate_engagement_quantiles(
        Inputs(spark, data_dir).ingested(POSTS)
    )


def approx_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms with a frequency of at least 1% in a category's negative reviews, with approximate counts."""
    inputs = Inputs(spark, data_dir)
    return estimates.find_frequent_complaint_terms(
        inputs.archive(spread=True), inputs.stop_lists
    )


def sampled_sentiment_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a weighted 30% sample of the archive and estimate each category's sentiment shares from it."""
    archive = Inputs(spark, data_dir).archive()
    sample = Outputs(spark, out_dir).save(
        "weighted_sample", reviews.sample_reviews(archive, ["review_id"])
    )
    return estimates.estimate_sentiment_shares(
        reviews.filter_rated_product_reviews(archive), sample
    )
