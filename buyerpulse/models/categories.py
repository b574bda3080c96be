"""Zero-shot scorers that match product names against category labels."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    concat_ws,
    size,
    transform,
)

from buyerpulse.functions.columns import bind, collection_literal
from buyerpulse.functions.text import words
from buyerpulse.sources.tables import collect_bounded

MAX_KEYWORDS = 50_000


class CategoryScorer(Protocol):
    """Scores each product name against every label."""

    labels: Sequence[str]
    """Category labels, in the same order as the scores. Ties go to the earlier label."""

    fingerprint: str
    """Differs between scorers that may produce different scores."""

    def scores(self, name: Column) -> Column:
        """Return an array of non-negative scores, all zero if no label matches."""


@dataclass(frozen=True)
class WordOverlapScorer:
    """Counts the distinct words that a product name shares with each category's name and keywords."""

    label_words: Mapping[str, frozenset[str]]

    @classmethod
    def from_table(cls, category_keywords: DataFrame) -> "WordOverlapScorer":
        """Load a table of (keyword_id, category, keyword). Categories are ordered by their lowest `keyword_id`."""
        terms = array_remove(words(concat_ws(" ", "category", "keyword")), "or")
        rows = collect_bounded(
            category_keywords.select("keyword_id", "category", terms),
            MAX_KEYWORDS,
            "The taxonomy",
        )
        label_words: dict[str, frozenset[str]] = {}
        for _, category, keyword_terms in sorted(rows):
            label_words[category] = label_words.get(category, frozenset()).union(
                keyword_terms
            )
        return cls(label_words)

    @property
    def labels(self) -> Sequence[str]:
        return list(self.label_words)

    @property
    def fingerprint(self) -> str:
        label_terms = [
            (label, sorted(terms)) for label, terms in self.label_words.items()
        ]
        return hashlib.sha256(repr(label_terms).encode()).hexdigest()[:16]

    def scores(self, name: Column) -> Column:
        word_sets = collection_literal(
            [sorted(terms) for terms in self.label_words.values()],
            "array<array<string>>",
        )
        return bind(
            words(name),
            lambda name_words: transform(
                word_sets, lambda terms: size(array_intersect(terms, name_words))
            ),
        )
