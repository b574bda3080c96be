"""Derive sentiment labels from star ratings or model logits, and map labels to numeric scores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_remove,
    coalesce,
    exp,
    get,
    initcap,
    lit,
    size,
    when,
)

from buyerpulse.functions.columns import ColumnOrName, arg_max, as_column
from buyerpulse.functions.text import trimmed

NEGATIVE, NEUTRAL, POSITIVE = LABELS = ("Negative", "Neutral", "Positive")


def label_score(label: ColumnOrName, any_case: bool = False) -> Column:
    """Map 'Positive', 'Neutral' and 'Negative' to 1, 0 and -1, and any other label to null.

    Matching is exact unless `any_case` is set, which ignores case and surrounding whitespace.
    """
    label = initcap(trimmed(label)) if any_case else as_column(label)
    return (
        when(label == POSITIVE, 1).when(label == NEUTRAL, 0).when(label == NEGATIVE, -1)
    )


def rating_sentiment(rating: ColumnOrName, whole_stars_only: bool = False) -> Column:
    """Map 1 or 2 stars to Negative, 3 to Neutral, 4 or 5 to Positive, and anything else to null.

    A rating of 4.5 is truncated to 4 stars, or maps to null if `whole_stars_only` is set.
    """
    value = trimmed(rating)
    fraction_pattern = r"(\.0+)?" if whole_stars_only else r"(\.\d+)?"
    return (
        when(value.rlike(rf"^0*[45]{fraction_pattern}\z"), POSITIVE)
        .when(value.rlike(rf"^0*[12]{fraction_pattern}\z"), NEGATIVE)
        .when(value.rlike(rf"^0*3{fraction_pattern}\z"), NEUTRAL)
    )


def rating_stars(rating: ColumnOrName) -> Column:
    """Cast the rating to a double if it is a plain decimal from 1 to 5; otherwise return null."""
    value = trimmed(rating)
    return when(value.rlike(r"^0*([1-4](\.\d+)?|5(\.0+)?)\z"), value.cast("double"))


def top_label(logits: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the label with the highest logit, or Neutral on ties. The column is non-nullable in the schema."""
    has_unique_max = size(array_remove(logits, array_max(logits))) == len(labels) - 1
    return coalesce(
        when(has_unique_max, get(lit(list(labels)), arg_max(logits))), lit(NEUTRAL)
    )


def top_probability(logits: ColumnOrName) -> Column:
    """Return the highest softmax probability. Numerically stable for large logits."""
    max_logit = array_max(logits)
    return 1 / aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
