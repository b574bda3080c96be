"""Encoders that embed text as vectors for similarity search."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame

from buyerpulse.models.word_table import MAX_WORDS, make_word_vector_aggregator
from buyerpulse.sources.tables import collect_bounded

DIMENSIONS = 32


class Encoder(Protocol):
    """Embeds each text as a float vector, using the zero vector for text with no usable features."""

    fingerprint: str
    """Differs between encoders whose embeddings are not comparable."""

    def embed(self, text: Column) -> Column:
        """An array<float> of the same length for every text, null included."""


@dataclass(frozen=True, eq=False)
class WordVectorEncoder:
    """Embeds text as the L2-normalized sum of its word vectors, ignoring case and word order."""

    vocabulary: Sequence[str]
    vectors: np.ndarray

    @classmethod
    def from_table(cls, word_vectors: DataFrame) -> "WordVectorEncoder":
        """Load a table of (word, word_vector)."""
        rows = sorted(
            collect_bounded(
                word_vectors.select("word", "word_vector"), MAX_WORDS, "The word model"
            )
        )
        vectors = (
            np.array([row.word_vector for row in rows], float)
            if rows
            else np.empty((0, DIMENSIONS))
        )
        return cls([row.word for row in rows], vectors)

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256(
            " ".join(self.vocabulary).encode() + self.vectors.tobytes()
        ).hexdigest()[:16]

    def embed(self, text: Column) -> Column:
        return self._sum_vectors(text)

    @cached_property
    def _sum_vectors(self) -> Callable[[Column], Column]:
        return make_word_vector_aggregator(
            self.vocabulary, self.vectors, unit_length=True
        )
