"""Dashboard queries and the job that publishes them.

Review panels accept the dashboard filters as `sources` and `categories`: None selects all values and an empty
list selects none. News and forum panels are never filtered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from buyerpulse.operators import dashboard
from buyerpulse.operators.relational import count_by
from buyerpulse.plans.inputs import Inputs
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sources.responses import NEWS, POSTS

FacetSelection = Sequence[str] | None


def _read_filtered_reviews(
    spark: SparkSession,
    data_dir: str,
    sources: FacetSelection,
    categories: FacetSelection,
) -> DataFrame:
    return dashboard.filter_facets(
        Inputs(spark, data_dir).archive(), sources, categories
    )


def _read_posts_and_articles(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.ingested(POSTS, needs_sentiment=False), inputs.ingested(
        NEWS, needs_sentiment=False
    )


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available source and category filter values with their display names."""
    return dashboard.get_facet_values(Inputs(spark, data_dir).archive())


def filter_reviews_by_facets(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: FacetSelection = ("flipkart", "amazon"),
    categories: FacetSelection = ("Wearables", "Kitchen_Appliances", "Electronics"),
) -> DataFrame:
    """Return the reviews that match the selected sources and categories."""
    return _read_filtered_reviews(spark, data_dir, sources, categories).select(
        "review_id",
        "source",
        "category",
        "product",
        "review_text",
        "review_date",
        "sentiment_label",
        "topic_label",
    )


def sentiment_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: FacetSelection = None,
    categories: FacetSelection = None,
) -> DataFrame:
    """Compute the KPIs: the review count and the positive, negative and neutral percentages."""
    return dashboard.headline_figures(
        _read_filtered_reviews(spark, data_dir, sources, categories)
    )


def sentiment_kpis_by_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute KPIs by source and category, with subtotals and a grand total, so filtering needs no new query."""
    return dashboard.compute_kpis_by_facet(Inputs(spark, data_dir).archive())


def sentiment_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: FacetSelection = None,
    categories: FacetSelection = None,
) -> DataFrame:
    """Count reviews and news articles by sentiment label."""
    inputs = Inputs(spark, data_dir)
    corpora = {
        "reviews": dashboard.filter_facets(inputs.archive(), sources, categories),
        "news": inputs.ingested(NEWS),
    }
    return dashboard.count_by_source(corpora, "corpus", "sentiment_label", "row_count")


def category_sentiment_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: FacetSelection = None,
    categories: FacetSelection = None,
) -> DataFrame:
    """Count reviews by category and sentiment label."""
    reviews = _read_filtered_reviews(spark, data_dir, sources, categories)
    return count_by(reviews, ["category", "sentiment_label"], "review_count")


def weekly_sentiment_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: FacetSelection = None,
    categories: FacetSelection = None,
) -> DataFrame:
    """Count reviews by week-ending date (Sunday) and sentiment label for the trend chart."""
    reviews = dashboard.with_calendar_columns(
        _read_filtered_reviews(spark, data_dir, sources, categories)
    )
    return count_by(reviews, ["week_end", "sentiment_label"], "review_count")


def monthly_category_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: FacetSelection = None,
    categories: FacetSelection = None,
) -> DataFrame:
    """Count reviews by month-end date and category as a proxy for demand."""
    reviews = dashboard.with_calendar_columns(
        _read_filtered_reviews(spark, data_dir, sources, categories)
    )
    return count_by(reviews, ["month_end", "category"], "review_count")


def topic_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: FacetSelection = None,
    categories: FacetSelection = None,
) -> DataFrame:
    """Rank topic labels by review count."""
    return dashboard.rank_topics(
        _read_filtered_reviews(spark, data_dir, sources, categories)
    )


def feed_category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by forum mentions and by news coverage."""
    return dashboard.rank_feed_categories(
        *_read_posts_and_articles(Inputs(spark, data_dir))
    )


def cross_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's occurrences in reviews, forum posts and news."""
    inputs = Inputs(spark, data_dir)
    return dashboard.compare_sources(
        inputs.archive(), *_read_posts_and_articles(inputs)
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate all panels in one pass over each source, publish a table per panel and return all cells."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    posts = inputs.ingested(POSTS, needs_sentiment=False)
    cells = dashboard.build_dashboard_cells(
        inputs.archive(), inputs.ingested(NEWS), posts
    )
    cells = outputs.save("dashboard/cells", cells)
    outputs.save_all(
        {
            f"dashboard/{name}": table
            for name, table in dashboard.build_dashboard_tables(cells).items()
        }
    )
    return cells
