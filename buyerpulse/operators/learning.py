"""Feature extraction, training, prediction and evaluation for the Naive Bayes classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    struct,
    when,
)

from buyerpulse.functions.sentiment import LABELS, NEUTRAL
from buyerpulse.functions.text import is_blank, normalize_product, words
from buyerpulse.models.naive_bayes import Features, NaiveBayes, count_features
from buyerpulse.operators.categories import NAME
from buyerpulse.operators.relational import compute_once, drop_blank_rows, drop_nulls


def _unigram_bigram_features(text_column: str) -> Features:
    """Build unigram and bigram features.

    Bigrams distinguish 'not good' from 'good', and 'air fryer' from 'air cooler'.
    """
    return Features(words(text_column), pairs=True)


def _word_category_features() -> Features:
    return Features(
        array_append(words("review_text"), concat_ws("=", lit("#category"), "category"))
    )


def train_sentiment(archive: DataFrame) -> DataFrame:
    """Train a sentiment classifier on reviews with text and a valid label, and return its model table."""
    examples = drop_blank_rows(archive, "review_text").filter(
        col("sentiment_label").isin(*LABELS)
    )
    return count_features(
        examples, _unigram_bigram_features("review_text"), "sentiment_label"
    )


def predict_sentiment(
    reviews: DataFrame, text_column: str, model: NaiveBayes
) -> DataFrame:
    """Add `predicted_label` and its `probability`. Blank text is Neutral with probability 0."""
    is_blank_text = is_blank(text_column)
    return model.predict(reviews, _unigram_bigram_features(text_column)).select(
        *reviews.columns,
        coalesce(when(~is_blank_text, col("predicted")), lit(NEUTRAL)).alias(
            "predicted_label"
        ),
        when(is_blank_text, 0.0)
        .otherwise(coalesce("probability", lit(1 / len(LABELS))))
        .alias("probability"),
    )


def get_known_categories(archive: DataFrame, category_keywords: DataFrame) -> DataFrame:
    """Map each distinct normalized product name to its most frequent taxonomy category, or null if it has none."""
    taxonomy = category_keywords.select(col("category").alias("listed")).distinct()
    counts = (
        compute_once(
            archive.groupBy("product", "category").count(),
            NAME,
            normalize_product("product"),
        )
        .groupBy(NAME, "category")
        .agg(F.sum("count").alias("count"))
        .join(taxonomy, col("category") == col("listed"), "left")
    )
    sort_key = when(col("listed").isNotNull(), struct(-col("count"), "listed"))
    return (
        counts.groupBy(NAME)
        .agg(F.min(sort_key)["listed"].alias("known_category"))
        .filter(col(NAME) != "")
    )


def train_categories(product_names: DataFrame) -> DataFrame:
    """Train a category classifier on product names with a `known_category`, and return its model table."""
    return count_features(
        drop_nulls(product_names, "known_category"),
        _unigram_bigram_features(NAME),
        "known_category",
    )


def predict_categories(
    product_names: DataFrame, model: NaiveBayes, held_out: bool = False
) -> DataFrame:
    """Add `predicted_category` and `confidence`. Set `held_out` when predicting on the model's training data."""
    predictions = model.predict(
        product_names,
        _unigram_bigram_features(NAME),
        col("known_category") if held_out else None,
    )
    return predictions.withColumnsRenamed(
        {"predicted": "predicted_category", "probability": "confidence"}
    )


def train_topic_labels(reviews: DataFrame) -> DataFrame:
    """Train a topic classifier on reviews with text and a manual topic label, and return its model table."""
    examples = drop_blank_rows(drop_blank_rows(reviews, "review_text"), "topic_label")
    return count_features(examples, _word_category_features(), "topic_label")


def fill_topic_labels(
    reviews: DataFrame, model: NaiveBayes, held_out: bool = False
) -> DataFrame:
    """Add `predicted_topic` and use it to fill blank `topic_label` values. Reviews without text are dropped.

    Set `held_out` when predicting on the model's training data.
    """
    is_missing = is_blank("topic_label")
    label = col("topic_label")
    training_label = when(~is_missing, label) if held_out else None
    return model.predict(
        drop_blank_rows(reviews, "review_text"),
        _word_category_features(),
        training_label,
    ).select(
        *reviews.drop("topic_label").columns,
        col("predicted").alias("predicted_topic"),
        is_missing.alias("was_filled"),
        when(is_missing, col("predicted")).otherwise(label).alias("topic_label"),
    )


def confusion_counts(
    predictions: DataFrame, label_column: str, prediction_column: str
) -> DataFrame:
    """Build a confusion matrix with a `rows` count for each pair of `actual` and `predicted` labels."""
    label_pairs = predictions.select(
        col(label_column).alias("actual"), col(prediction_column).alias("predicted")
    )
    return (
        drop_nulls(label_pairs, "actual")
        .groupBy("actual", "predicted")
        .agg(count("*").alias("rows"))
    )


def accuracy(confusion_matrix: DataFrame, *by: str) -> DataFrame:
    """Compute accuracy from the output of `confusion_counts`, overall or by `actual` label."""
    correct = when(col("actual") == col("predicted"), col("rows")).otherwise(0)
    return confusion_matrix.groupBy(*by).agg(
        F.sum("rows").alias("rows"), (F.sum(correct) / F.sum("rows")).alias("accuracy")
    )
