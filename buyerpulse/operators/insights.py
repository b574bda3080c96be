"""Exact aggregate reports by product, brand, topic and source."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    lower,
    row_number,
    struct,
    try_divide,
    when,
)

from buyerpulse.functions.dates import extract_date, month_end, parse_day
from buyerpulse.functions.sentiment import (
    LABELS,
    NEGATIVE,
    POSITIVE,
    label_score,
    rating_sentiment,
    rating_stars,
)
from buyerpulse.functions.text import trimmed
from buyerpulse.operators import trends
from buyerpulse.operators.alerts import news_totals, post_totals, review_totals
from buyerpulse.operators.relational import (
    compute_once,
    count_by,
    drop_blank_rows,
    drop_nulls,
    union_all,
)


def _count_labelled(label: str) -> Column:
    return count_if(col("sentiment_label") == label).alias(f"{label.lower()}_count")


def summarize_brands_by_month(reviews: DataFrame) -> DataFrame:
    """Aggregate review volume and sentiment by brand and month. Brand names are trimmed and lowercased."""
    with_month = compute_once(
        drop_blank_rows(reviews, "brand"),
        "month_end",
        month_end(extract_date("review_date")),
    )
    return (
        drop_nulls(with_month, "month_end")
        .groupBy(lower(trimmed("brand")).alias("brand"), "month_end")
        .agg(
            count("*").alias("review_count"),
            count_distinct("asin").alias("product_count"),
            _count_labelled(NEGATIVE),
            avg(label_score("sentiment_label")).alias("mean_sentiment"),
        )
    )


def summarize_products(reviews: DataFrame) -> DataFrame:
    """Return review and sentiment counts, mean rating, latest review date and top complaint topic per product."""
    complaint = when(col("sentiment_label") == NEGATIVE, col("topic_label"))
    complaint_totals = (
        drop_blank_rows(reviews, "product")
        .withColumns({"stars": rating_stars("rating"), "day": parse_day("review_date")})
        .groupBy("product", complaint.alias("complaint"))
        .agg(
            count("*").alias("review_count"),
            _count_labelled(POSITIVE),
            _count_labelled(NEGATIVE),
            F.sum("stars").alias("star_sum"),
            count("stars").alias("rated_count"),
            F.max("day").alias("last_day"),
        )
    )
    sort_key = when(
        col("complaint").isNotNull(), struct(-col("review_count"), "complaint")
    )
    return complaint_totals.groupBy("product").agg(
        *[
            F.sum(name).alias(name)
            for name in ("review_count", "positive_count", "negative_count")
        ],
        try_divide(F.sum("star_sum"), F.sum("rated_count")).alias("mean_rating"),
        F.max("last_day").alias("last_review_day"),
        F.min(sort_key)["complaint"].alias("top_complaint"),
    )


def summarize_topic_sentiment(reviews: DataFrame) -> DataFrame:
    """Compute each topic's mean sentiment, complaint share and complaint rank within its category."""
    topic_stats = (
        drop_nulls(reviews, "category", "topic_label")
        .filter(col("sentiment_label").isin(*LABELS))
        .groupBy("category", "topic_label")
        .agg(
            count("*").alias("review_count"),
            _count_labelled(NEGATIVE),
            avg(label_score("sentiment_label")).alias("mean_sentiment"),
        )
    )
    category_window = Window.partitionBy("category")
    return topic_stats.withColumns(
        {
            "complaint_share": try_divide(
                "negative_count", F.sum("negative_count").over(category_window)
            ),
            "complaint_rank": row_number().over(
                category_window.orderBy(desc("negative_count"), "topic_label")
            ),
        }
    )


def weekly_sentiment_by_source(
    reviews: DataFrame, articles: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return the scored row count and mean sentiment per category and week, pivoted by source."""
    totals_by_source = {
        "review": review_totals(reviews),
        "news": news_totals(articles),
        "post": post_totals(posts),
    }
    weekly_totals = union_all(
        *[
            totals.filter(col("scored_count") > 0).withColumns(
                {
                    f"{name}_count": col("scored_count"),
                    f"{name}_sentiment": trends.mean_score(),
                }
            )
            for name, totals in totals_by_source.items()
        ]
    )
    return weekly_totals.groupBy("category", "week_start").agg(
        *[
            coalesce(F.max(f"{name}_count"), lit(0)).alias(f"{name}_count")
            for name in totals_by_source
        ],
        *[
            F.max(f"{name}_sentiment").alias(f"{name}_sentiment")
            for name in totals_by_source
        ],
    )


def compute_rating_agreement(reviews: DataFrame) -> DataFrame:
    """Compute the distribution of text sentiment labels for each category and rating-derived label."""
    labels = reviews.select(
        "category",
        rating_sentiment("rating", whole_stars_only=True).alias("rating_label"),
        col("sentiment_label").alias("text_label"),
    )
    counts = count_by(labels, labels.columns, "review_count")
    rating_window = Window.partitionBy("category", "rating_label")
    return counts.withColumn(
        "label_share", col("review_count") / F.sum("review_count").over(rating_window)
    )
