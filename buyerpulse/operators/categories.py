"""Infer product categories for the marketplace that does not provide them."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    bround,
    coalesce,
    col,
    get,
    lit,
    try_divide,
    when,
)

from buyerpulse.functions.columns import (
    ColumnOrName,
    arg_max,
    as_column,
    collection_literal,
)
from buyerpulse.functions.text import normalize_product
from buyerpulse.models.categories import CategoryScorer
from buyerpulse.operators.relational import (
    compute_once,
    count_by,
    drop_nulls,
    null_safe_anti_join,
    repartition_for_parallelism,
)
from buyerpulse.operators.reviews import (
    SHOP_SOURCE,
    is_from_source,
    count_shop_reviews_by_product,
)
from buyerpulse.sinks.ledger import Ledger
from buyerpulse.sinks.scratch import materialize
from buyerpulse.sinks.versioned import VersionedTable

NAME = "cleaned_product"

# Substrings that determine a product's category, in order of precedence.
KEYWORD_RULES = {
    "Kitchen_Appliances": ("juicer", "mixer", "grinder"),
    "Mobile_Accessories": ("charger", "cable", "cover"),
    "Toys_Kids": ("toy", "kids", "puzzle"),
}


def keyword_category(
    name: Column, rules: Mapping[str, Sequence[str]] = KEYWORD_RULES
) -> Column:
    """Return the category of the first rule with a keyword contained in the name, or null if none matches."""
    matches = [
        when(reduce(or_, map(name.contains, keywords)), category)
        for category, keywords in rules.items()
    ]
    return coalesce(*matches, lit(None).cast("string"))


def count_reviews_by_name(product_counts: DataFrame) -> DataFrame:
    """Sum `review_count` by normalized name, given a table of (product, review_count)."""
    names = drop_nulls(
        compute_once(product_counts, NAME, normalize_product("product")), NAME
    )
    return names.groupBy(NAME).agg(F.sum("review_count").alias("review_count"))


def classify_names(
    names: DataFrame, scorer: CategoryScorer, name_col: ColumnOrName = NAME
) -> DataFrame:
    """Add the top-scoring `category` and its share of the total score as `confidence`; null if all scores are zero."""
    total_score = aggregate("_scores", lit(0.0), lambda acc, score: acc + score)
    top_label = get(
        collection_literal(list(scorer.labels), "array<string>"), arg_max("_scores")
    )
    return (
        repartition_for_parallelism(names, NAME)
        .withColumn("_scores", scorer.scores(as_column(name_col)))
        .withColumn("category", when(array_max("_scores") > 0, top_label))
        .withColumn(
            "confidence", bround(try_divide(array_max("_scores"), total_score), 3)
        )
        .drop("_scores")
    )


def categorize_names(
    names: DataFrame,
    scorer: CategoryScorer,
    rules: Mapping[str, Sequence[str]] = KEYWORD_RULES,
) -> DataFrame:
    """Add `category` and `confidence` using keyword rules, falling back to the scorer.

    Names that match a rule get confidence 1.0 and are passed to the scorer as empty strings.
    """
    rule_category = keyword_category(col(NAME), rules)
    is_unmatched = rule_category.isNull()
    return classify_names(
        names, scorer, when(is_unmatched, col(NAME)).otherwise("")
    ).withColumns(
        {
            "category": coalesce(rule_category, "category"),
            "confidence": when(is_unmatched, col("confidence")).otherwise(1),
        }
    )


def attach_categories(reviews: DataFrame, categories: DataFrame) -> DataFrame:
    """Join categories to shop reviews on normalized name. Other reviews keep their category, with null confidence.

    Pass a materialized `categories` table so that Spark can broadcast it if it is small, and otherwise split
    skewed join keys (best-selling products) across several tasks.
    """
    is_shop = is_from_source(SHOP_SOURCE)
    lookup = categories.select(
        col(NAME).alias("_name"), col("category").alias("_found"), "confidence"
    )
    return (
        reviews.withColumn(NAME, normalize_product("product"))
        .join(lookup, is_shop & (col(NAME) == col("_name")), "left")
        .withColumn("category", when(is_shop, col("_found")).otherwise(col("category")))
        .drop("_name", "_found")
    )


def categorize_reviews(reviews: DataFrame, scorer: CategoryScorer) -> DataFrame:
    """Categorize each distinct shop product name once and join the results back to the reviews."""
    product_counts = count_by(
        reviews.filter(is_from_source(SHOP_SOURCE)), ["product"], "review_count"
    )
    return attach_categories(
        reviews,
        materialize(categorize_names(count_reviews_by_name(product_counts), scorer)),
    )


def upsert_categories(
    table: VersionedTable,
    reviews: DataFrame,
    stop_words: Iterable[str],
    scorer: CategoryScorer,
    load_no: int,
) -> None:
    """Upsert shop review counts into the category table, classifying only new product names.

    Each review has a `product_name` and an `origin`, such as a review or file ID. Origins already processed under
    the same `load_no` are skipped, so a load can safely be rerun after more data is added to it.
    """
    ledger = Ledger(table)
    ledger_keys = ["load_no", "origin"]
    reviews = reviews.select(lit(load_no).alias("load_no"), "origin", "product_name")
    reviews = materialize(
        null_safe_anti_join(
            reviews, ledger.read(reviews.select(*ledger_keys)), ledger_keys
        )
    )
    if (
        ledger.write(reviews.select(*ledger_keys).distinct()).isEmpty()
        and table.exists()
    ):
        return
    incoming_df = materialize(
        count_reviews_by_name(count_shop_reviews_by_product(reviews, stop_words))
    )
    existing_df = table.read() if table.exists() else None
    new_names = (
        incoming_df
        if existing_df is None
        else null_safe_anti_join(incoming_df, existing_df, [NAME])
    )
    changes = categorize_names(new_names, scorer).select(
        NAME, "category", "confidence", lit(load_no).alias("first_load"), "review_count"
    )
    if existing_df is not None:
        matched_df = existing_df.join(
            incoming_df.withColumnRenamed("review_count", "added"), NAME
        )
        changes = changes.unionByName(
            matched_df.withColumn(
                "review_count", col("review_count") + col("added")
            ).drop("added")
        )
    table.update(changes)
