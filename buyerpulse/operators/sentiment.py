"""Label text with a sentiment model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from buyerpulse.functions.columns import ColumnOrName, as_column
from buyerpulse.functions.sentiment import (
    NEUTRAL,
    label_score,
    top_label,
    top_probability,
)
from buyerpulse.functions.text import combine_text, is_blank
from buyerpulse.models.sentiment import SentimentScorer


def score_sentiment(
    table: DataFrame,
    text: ColumnOrName,
    scorer: SentimentScorer,
    window: int | None = None,
    blank: Column | None = None,
) -> DataFrame:
    """Add `sentiment_label`, its probability as `sentiment_score`, and `sentiment_numeric` (-1, 0 or 1).

    If `window` is set, the model input is truncated to that many tokens. Rows matching the `blank` predicate
    (by default, rows with blank text) are labelled Neutral with probability 0.
    """
    blank = is_blank(text) if blank is None else blank
    return (
        table.withColumn("_logits", scorer.logits(as_column(text), window))
        .withColumn(
            "sentiment_label",
            when(blank, NEUTRAL).otherwise(top_label("_logits", scorer.labels)),
        )
        .withColumn(
            "sentiment_score", when(blank, 0.0).otherwise(top_probability("_logits"))
        )
        .withColumn("sentiment_numeric", label_score("sentiment_label"))
        .drop("_logits")
    )


def label_fields(
    table: DataFrame, fields: list[str], scorer: SentimentScorer, window: int | None
) -> DataFrame:
    """Add `sentiment_label` for the fields concatenated as sentences. Rows where all fields are blank are Neutral."""
    scored = score_sentiment(
        table,
        combine_text(". ", *fields),
        scorer,
        window,
        is_blank(combine_text("", *fields)),
    )
    return scored.drop("sentiment_score", "sentiment_numeric")
