"""Clean, merge, sample, label and export marketplace reviews."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    date_format,
    lit,
    lower,
    shiftleft,
    transform,
    when,
)

from buyerpulse.functions.dates import export_date, random_date
from buyerpulse.functions.sentiment import rating_sentiment
from buyerpulse.functions.text import clean_text, or_empty, scrub_non_ascii
from buyerpulse.operators.relational import compute_once, count_by, union_all
from buyerpulse.operators.sampling import stratified_sample
from buyerpulse.sources.schemas import conform_to_schema, check_columns

# The shop's CSV export has no dates, categories or labels. The workbook export has them, but no titles.
SHOP_SOURCE, SHEET_SOURCE = "flipkart", "amazon"
REVIEW_KEY = ("source", "review_id")
REVIEW_COLUMNS = (
    "product",
    "review_text",
    "review_title",
    "rating",
    "category",
    "review_date",
    "sentiment_label",
)

# Map the common review columns to each export's source columns.
SHOP_COLUMN_MAPPING = {
    "product": "product_name",
    "review_text": "summary",
    "review_title": "review",
    "rating": "rate",
}
SHEET_COLUMN_MAPPING = {
    "product": "product_name",
    "review_text": "user_review",
    "rating": "star_rating",
    "category": "category",
    "review_date": "date_of_review",
    "sentiment_label": "sentiment",
}

# Date range used to impute missing review dates.
FIRST_IMPUTED_DAY = date(2021, 1, 1)
LAST_IMPUTED_DAY = date(2024, 12, 31)


def is_from_source(source: str) -> Column:
    """Return a case-insensitive predicate on the `source` column. A null source evaluates to false, never null."""
    return lower("source").eqNullSafe(source.lower())


def clean_table(
    table: DataFrame, stop_words: Iterable[str], row_id: str = "review_id"
) -> DataFrame:
    """Deduplicate rows, keeping the lowest `row_id`, then clean all other string columns."""
    deduplicated = table.groupBy(*table.drop(row_id).columns).agg(
        F.min(row_id).alias(row_id)
    )
    text_columns = [
        name
        for name, data_type in table.dtypes
        if data_type == "string" and name != row_id
    ]
    cleaned = transform(array(*text_columns), lambda text: clean_text(text, stop_words))
    return (
        deduplicated.withColumn("_cleaned", cleaned)
        .withColumns({name: col("_cleaned")[i] for i, name in enumerate(text_columns)})
        .select(*table.columns)
    )


def conform_reviews(
    export: DataFrame,
    column_mapping: Mapping[str, str],
    source: str,
    row_id: Sequence[str],
) -> DataFrame:
    """Map an export to the common review schema and tag it with its source. Unmapped review columns are null."""
    check_columns(export, [*row_id, *column_mapping.values()], f"The {source} export")
    exprs = {
        name: col(column_mapping[name]) if name in column_mapping else lit(None)
        for name in REVIEW_COLUMNS
    }
    return export.select(
        lit(source).alias("source"),
        *row_id,
        *[expr.cast("string").alias(name) for name, expr in exprs.items()],
    )


def conform_shop_reviews(
    shop_export: DataFrame, row_id: Sequence[str] = ()
) -> DataFrame:
    """Map the shop export to the common review schema and scrub non-ASCII characters, which it often garbles."""
    conformed = conform_reviews(shop_export, SHOP_COLUMN_MAPPING, SHOP_SOURCE, row_id)
    return conformed.withColumns(
        {name: scrub_non_ascii(name) for name in SHOP_COLUMN_MAPPING}
    )


def conform_exports(
    shop_export: DataFrame,
    sheet_export: DataFrame,
    row_id: Sequence[str] = ("review_id",),
) -> DataFrame:
    """Conform and union both marketplace exports ahead of text cleaning. Duplicates are kept."""
    return union_all(
        conform_shop_reviews(shop_export, row_id),
        conform_reviews(sheet_export, SHEET_COLUMN_MAPPING, SHEET_SOURCE, row_id),
    )


def clean_products(reviews: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Replace `product` with its cleaned value."""
    return compute_once(reviews, "product", clean_text("product", stop_words))


def with_cleaned_text(
    reviews: DataFrame, stop_words: Iterable[str], text_column: str = "review_text"
) -> DataFrame:
    return compute_once(reviews, "cleaned_text", clean_text(text_column, stop_words))


def clean_reviews(reviews: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Replace `product` with its cleaned value and add `cleaned_text`."""
    return with_cleaned_text(clean_products(reviews, stop_words), stop_words)


def count_shop_reviews_by_product(
    shop_export: DataFrame, stop_words: Iterable[str]
) -> DataFrame:
    """Return the cleaned `product` and `review_count` per raw product name, cleaning each name only once."""
    name_counts = count_by(
        shop_export, [SHOP_COLUMN_MAPPING["product"]], "review_count"
    )
    product = clean_text(scrub_non_ascii(SHOP_COLUMN_MAPPING["product"]), stop_words)
    return name_counts.select(product.alias("product"), "review_count")


def filter_rated_product_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews that have both a product and a rating."""
    return reviews.filter((or_empty("rating") != "") & (or_empty("product") != ""))


def sample_reviews(
    reviews: DataFrame,
    row_id: Sequence[str] = REVIEW_KEY,
    ratio: float = 0.3,
    seed: int = 42,
) -> DataFrame:
    """Return a sample stratified by product and rating, with at least one review per stratum."""
    return stratified_sample(
        filter_rated_product_reviews(reviews),
        ["product", "rating"],
        row_id,
        ratio,
        seed,
    )


def label_from_ratings(reviews: DataFrame) -> DataFrame:
    """Label shop reviews from their star ratings, defaulting to 'unknown'. Other sources keep their labels."""
    rating_label = coalesce(rating_sentiment("rating"), lit("unknown"))
    label = when(is_from_source(SHOP_SOURCE), rating_label).otherwise(
        col("sentiment_label")
    )
    return reviews.withColumn("sentiment_label", label)


def impute_dates(
    reviews: DataFrame,
    row_id: Sequence[str] = REVIEW_KEY,
    start_date: date = FIRST_IMPUTED_DAY,
    end_date: date = LAST_IMPUTED_DAY,
    seed: int = 42,
) -> DataFrame:
    """Fill missing review dates with random dates. Trends over these dates are noise, so `date_imputed` flags them."""
    is_missing = or_empty("review_date") == ""
    imputed_date = date_format(
        random_date(start_date, end_date, seed, *row_id), "MM/dd/yyyy"
    )
    return reviews.withColumn("date_imputed", is_missing).withColumn(
        "review_date", when(is_missing, imputed_date).otherwise(col("review_date"))
    )


def to_archive_schema(
    tagged_reviews: DataFrame, existing_archive: DataFrame | None = None
) -> DataFrame:
    """Conform tagged reviews to the archive schema, assigning even IDs to shop reviews and odd IDs to the rest.

    `loaded_at` is preserved for reviews in `existing_archive` and set to the current timestamp otherwise.
    """
    review_id = shiftleft("review_id", 1) + (~is_from_source(SHOP_SOURCE)).cast("int")
    archived = tagged_reviews.withColumn("review_id", review_id)
    loaded_at = current_timestamp()
    if existing_archive is not None:
        archived = archived.join(
            existing_archive.select("review_id", "loaded_at"), "review_id", "left"
        )
        loaded_at = coalesce("loaded_at", loaded_at)
    return conform_to_schema(
        archived.withColumn("loaded_at", loaded_at), "labelled_reviews"
    )


def build_export_table(archive: DataFrame, api_reviews: DataFrame) -> DataFrame:
    """Union archive and product API reviews into a five-column export. API sentiment comes from whole-star ratings."""
    common_columns = ["source", "category", "review_text"]
    rating_label = or_empty(rating_sentiment("rating", whole_stars_only=True))
    return union_all(
        archive.select(
            *common_columns, col("sentiment_label").alias("sentiment"), "review_date"
        ),
        api_reviews.select(
            *common_columns, rating_label.alias("sentiment"), "review_date"
        ),
    ).withColumn("review_date", export_date("review_date"))
