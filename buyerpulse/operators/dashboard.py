"""Aggregate tables for the dashboard. Values are compared as exact strings, and rows are not deduplicated."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count,
    desc,
    expr,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from buyerpulse.functions.dates import month_end, parse_day, week_end, week_start
from buyerpulse.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from buyerpulse.functions.text import display_name
from buyerpulse.operators.relational import compute_once, count_by, union_all

# Maps each panel name to {cell key field: source column}.
Panels = Mapping[str, Mapping[str, str]]
REVIEW_PANELS: Panels = {
    "sentiment": {"label": "sentiment_label"},
    "topic": {"label": "topic_label"},
    "review_category": {"category": "category"},
    "category_sentiment": {"category": "category", "label": "sentiment_label"},
    "weekly_sentiment": {"period_end": "week_end", "label": "sentiment_label"},
    "monthly_demand": {"period_end": "month_end", "category": "category"},
}
NEWS_PANELS: Panels = {
    "news_sentiment": {"label": "sentiment_label"},
    "news_category": {"category": "category"},
}
POST_PANELS: Panels = {"post_category": {"category": "category"}}
PANELS: Panels = {"total": {}, **REVIEW_PANELS, **NEWS_PANELS, **POST_PANELS}

_CELL_KEY = {"category": "string", "label": "string", "period_end": "date"}
_PCT_COLUMN_LABELS = {
    "positive_pct": POSITIVE,
    "negative_pct": NEGATIVE,
    "neutral_pct": NEUTRAL,
}


def with_calendar_columns(reviews: DataFrame) -> DataFrame:
    """Add `review_day`, `week_start`, `week_end` and `month_end`; all are null if the date cannot be parsed."""
    parsed_df = compute_once(reviews, "review_day", parse_day("review_date"))
    return parsed_df.withColumns(
        {
            bucket.__name__: bucket("review_day")
            for bucket in (week_start, week_end, month_end)
        }
    )


def get_facet_values(
    reviews: DataFrame, facets: Sequence[str] = ("source", "category")
) -> DataFrame:
    """Return the distinct values of each filter facet, including null."""
    facet_values = reviews.unpivot([], list(facets), "facet", "facet_value").distinct()
    return facet_values.withColumn("display_name", display_name("facet_value"))


def filter_facets(
    reviews: DataFrame,
    sources: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Filter reviews by source and category. None disables a filter; an empty list matches no rows."""
    for facet, selected_values in (("source", sources), ("category", categories)):
        if selected_values is not None:
            reviews = reviews.filter(col(facet).isin(list(selected_values)))
    return reviews


def _kpis() -> list[Column]:
    """Build KPI aggregates over (sentiment_label, row_count). Unlabelled reviews count toward the total only."""
    total = coalesce(F.sum("row_count"), lit(0))

    def compute_pct(label: str) -> Column:
        label_count = F.sum(
            when(col("sentiment_label") == label, col("row_count")).otherwise(0)
        )
        return bround(try_divide(100 * label_count, total), 1)

    return [
        total.alias("total_reviews"),
        *[compute_pct(label).alias(name) for name, label in _PCT_COLUMN_LABELS.items()],
    ]


def headline_figures(reviews: DataFrame) -> DataFrame:
    """Return a single row with the review count and the percentage of reviews with each sentiment."""
    return reviews.withColumn("row_count", lit(1)).agg(*_kpis())


def compute_kpis_by_facet(reviews: DataFrame) -> DataFrame:
    """Compute `headline_figures` by source and category, with subtotals for each and a grand total."""
    counts = reviews.groupBy("source", "category", "sentiment_label").agg(
        count("*").alias("row_count")
    )
    flags = {"all_sources": "source", "all_categories": "category"}
    facet_kpis = counts.groupingSets(
        [["source", "category"], ["source"], ["category"]], "source", "category"
    ).agg(
        *[(grouping(facet) == 1).alias(flag) for flag, facet in flags.items()], *_kpis()
    )
    # Unlike an empty grouping set, a global aggregate returns a row even if there are no reviews.
    overall_kpis = counts.agg(*_kpis()).withColumns({flag: lit(True) for flag in flags})
    return union_all(facet_kpis, overall_kpis).select(
        *flags, *flags.values(), "total_reviews", *_PCT_COLUMN_LABELS
    )


def count_by_source(
    sources: Mapping[str, DataFrame], source_col: str, group_col: str, count_col: str
) -> DataFrame:
    """Count rows by `group_col` in each source, storing the source name in `source_col`."""
    tagged_dfs = [
        df.select(lit(name).alias(source_col), group_col)
        for name, df in sources.items()
    ]
    return count_by(union_all(*tagged_dfs), [source_col, group_col], count_col)


def rank_topics(reviews: DataFrame) -> DataFrame:
    """Rank topic labels by review count. The unpartitioned window processes only one row per label."""
    window = Window.orderBy(desc("review_count"), "topic_label")
    return count_by(reviews, ["topic_label"], "review_count").withColumn(
        "topic_rank", row_number().over(window)
    )


def rank_feed_categories(posts: DataFrame, articles: DataFrame) -> DataFrame:
    """Rank categories by mention count, separately for forum posts and news."""
    counts = count_by_source(
        {"post": posts, "news": articles}, "feed", "category", "mentions"
    )
    window = Window.partitionBy("feed").orderBy(desc("mentions"), "category")
    return counts.withColumn("category_rank", row_number().over(window))


def _pivot_counts(
    counts: DataFrame, pivot_col: str, value_aliases: Mapping[str, str]
) -> DataFrame:
    """Pivot `row_count` on `pivot_col` to one row per category, filling missing counts with 0."""
    count_exprs = [
        F.sum(when(col(pivot_col) == value, col("row_count")).otherwise(0)).alias(name)
        for value, name in value_aliases.items()
    ]
    return (
        counts.filter(col(pivot_col).isin(*value_aliases))
        .groupBy("category")
        .agg(*count_exprs)
    )


def compare_sources(
    reviews: DataFrame, posts: DataFrame, articles: DataFrame
) -> DataFrame:
    """Count each category's mentions in reviews, posts and news."""
    sources = {"review": reviews, "post": posts, "news": articles}
    counts = count_by_source(sources, "source", "category", "row_count")
    return _pivot_counts(
        counts, "source", {name: f"{name}_mentions" for name in sources}
    )


def _count_panel_cells(df: DataFrame, panels: Panels) -> DataFrame:
    """Count rows per cell for several panels in a single pass over `df`."""

    def build_cell(panel: str, column_map: Mapping[str, str]) -> Column:
        key_cols = [
            (col(column_map[name]) if name in column_map else lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in _CELL_KEY.items()
        ]
        is_complete = expr(
            " AND ".join(f"{column} IS NOT NULL" for column in column_map.values())
        )
        return struct(
            lit(panel).alias("panel"), *key_cols, is_complete.alias("complete")
        )

    cells = df.select(
        inline(
            array(
                *[build_cell(panel, column_map) for panel, column_map in panels.items()]
            )
        )
    )
    return (
        cells.filter("complete")
        .groupBy("panel", *_CELL_KEY)
        .agg(count("*").alias("row_count"))
    )


def build_dashboard_cells(
    reviews: DataFrame, articles: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return one row per panel cell. Each panel excludes rows with a null in any of its grouping columns."""
    return union_all(
        _count_panel_cells(with_calendar_columns(reviews), REVIEW_PANELS),
        _count_panel_cells(articles, NEWS_PANELS),
        _count_panel_cells(posts, POST_PANELS),
        reviews.agg(lit("total").alias("panel"), count("*").alias("row_count")),
    )


def build_dashboard_tables(cells: DataFrame) -> dict[str, DataFrame]:
    """Build the per-panel tables, headline KPIs and source comparison from materialized cells."""
    tables = {
        panel: cells.filter(col("panel") == panel).select(
            *[col(key_field).alias(column) for key_field, column in column_map.items()],
            "row_count",
        )
        for panel, column_map in PANELS.items()
    }
    # The sentiment panel excludes unlabelled reviews, so derive their count as total minus labelled.
    unlabelled = tables["total"].union(tables["sentiment"].select(-col("row_count")))
    mention_aliases = {
        f"{source}_category": f"{source}_mentions"
        for source in ("review", "post", "news")
    }
    return {
        **tables,
        "headline_figures": union_all(tables["sentiment"], unlabelled).agg(*_kpis()),
        "source_comparison": _pivot_counts(cells, "panel", mention_aliases),
    }
