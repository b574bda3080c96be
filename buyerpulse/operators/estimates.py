"""Approximate reports with bounded error and fixed-size state: tasks shuffle sketches instead of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    when,
)

from buyerpulse.functions.sentiment import NEGATIVE, POSITIVE
from buyerpulse.functions.text import clean_text, topic_tokens
from buyerpulse.operators.dashboard import with_calendar_columns
from buyerpulse.operators.relational import count_by, drop_blank_rows, drop_nulls
from buyerpulse.sources.stop_lists import StopLists

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile within its group is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def estimate_distinct_products(reviews: DataFrame) -> DataFrame:
    """Estimate the number of distinct products per category and month. A null month marks the all-months rollup."""
    monthly_sketches = (
        drop_nulls(
            with_calendar_columns(drop_blank_rows(reviews, "product")),
            "category",
            "month_end",
        )
        .groupBy("category", "month_end")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("product", _HLL_PRECISION).alias("products"),
        )
    )
    return monthly_sketches.groupingSets(
        [["category", "month_end"], ["category"]], "category", "month_end"
    ).agg(
        F.sum("rows").alias("review_count"),
        hll_sketch_estimate(hll_union_agg("products")).alias("approx_products"),
    )


def estimate_engagement_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate percentiles of post scores and comment counts per category and sentiment."""

    def compute_percentiles(
        column: str, prefix: str, percentiles: list[int]
    ) -> list[Column]:
        values = percentile_approx(
            column, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
        )
        return [
            values[i].alias(f"{prefix}_p{percentile}")
            for i, percentile in enumerate(percentiles)
        ]

    return posts.groupBy("category", "sentiment_label").agg(
        count("*").alias("post_count"),
        *compute_percentiles("score", "score", [50, 90, 99]),
        *compute_percentiles("num_comments", "comments", [50, 90]),
    )


def find_frequent_complaint_terms(
    reviews: DataFrame, stop_lists: StopLists, min_share: float = 0.01
) -> DataFrame:
    """Find frequent terms in each category's negative reviews using a frequent-items sketch.

    Every term with at least `min_share` of the tokens is reported, and none with less than half of that.
    The sketch is sized to keep its error under `min_share / 4`, and the cutoff is midway between the two bounds.
    """
    negative_reviews = drop_nulls(reviews, "category").filter(
        col("sentiment_label") == NEGATIVE
    )
    tokens = topic_tokens(
        clean_text("review_text", stop_lists.general), stop_lists.topic
    )
    sketch = expr(f"approx_top_k(term, {int(2 / min_share)}, {int(20 / min_share)})")
    return (
        negative_reviews.select("category", explode(tokens).alias("term"))
        .groupBy("category")
        .agg(sketch.alias("frequent"), count("*").alias("total_tokens"))
        .select(
            "category", inline("frequent").alias("term", "approx_count"), "total_tokens"
        )
        .filter(col("approx_count") >= 0.75 * min_share * col("total_tokens"))
    )


def estimate_sentiment_shares(
    population: DataFrame, sample: DataFrame, min_reviews: int = 50
) -> DataFrame:
    """Estimate positive and negative shares per category from a sample weighted by `sample_weight`.

    Categories with fewer than `min_reviews` reviews in the population are excluded.
    """

    def compute_weighted_share(label: str) -> Column:
        label_weight = when(
            col("sentiment_label") == label, col("sample_weight")
        ).otherwise(0.0)
        return (F.sum(label_weight) / F.sum("sample_weight")).alias(
            f"{label.lower()}_share"
        )

    counts = count_by(population, ["category"], "review_count").filter(
        col("review_count") >= min_reviews
    )
    return counts.join(
        sample.groupBy("category").agg(
            compute_weighted_share(POSITIVE), compute_weighted_share(NEGATIVE)
        ),
        "category",
        "left",
    )
