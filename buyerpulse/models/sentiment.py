"""Three-class sentiment scorers."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_join, zip_with

from buyerpulse.functions.columns import collection_literal
from buyerpulse.functions.sentiment import LABELS
from buyerpulse.functions.text import only, words
from buyerpulse.models.word_table import MAX_WORDS, make_word_vector_aggregator
from buyerpulse.sources.tables import collect_bounded

# Spark scans map literals linearly. Above this size, a hash lookup in Python is faster.
_MAX_INLINE_WORDS = 1_000


class SentimentScorer(Protocol):
    """Interface for models that score a text with one logit per sentiment label."""

    labels: Sequence[str]
    """'Negative', 'Neutral' and 'Positive', in the order of the logits."""

    def logits(self, text: Column, window: int | None) -> Column:
        """Return an array of three logits for the first `window` tokens, or for the full text if None."""


@dataclass(frozen=True)
class LexiconScorer:
    """Scores text by summing word weights for each label. Out-of-vocabulary words are ignored."""

    weights: Mapping[str, Sequence[float]]
    labels: Sequence[str] = LABELS

    @classmethod
    def from_table(cls, lexicon_df: DataFrame) -> "LexiconScorer":
        """Build a scorer from a table of (word, negative_weight, neutral_weight, positive_weight)."""
        nonzero_df = lexicon_df.select(
            "word", "negative_weight", "neutral_weight", "positive_weight"
        ).filter("negative_weight != 0 OR neutral_weight != 0 OR positive_weight != 0")
        return cls(
            {
                word: weights
                for word, *weights in collect_bounded(
                    nonzero_df, MAX_WORDS, "The lexicon"
                )
            }
        )

    def logits(self, text: Column, window: int | None) -> Column:
        tokens = words(text) if window is None else F.slice(words(text), 1, window)
        if len(self.weights) > _MAX_INLINE_WORDS:
            return self._sum_weights(array_join(tokens, " "))
        weights = collection_literal(dict(self.weights), "map<string, array<double>>")
        return aggregate(
            only(tokens, self.weights),
            collection_literal([0.0] * len(self.labels), "array<double>"),
            lambda acc, word: zip_with(
                acc, weights[word], lambda left, right: left + right
            ),
        )

    @cached_property
    def _sum_weights(self) -> Callable[[Column], Column]:
        return make_word_vector_aggregator(
            list(self.weights),
            np.array(list(self.weights.values()), float),
            unit_length=False,
        )
