"""Stop-word lists loaded from a settings table."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from buyerpulse.sources.tables import collect_bounded

MAX_STOP_WORDS = 50_000


@dataclass(frozen=True)
class StopLists:
    """Stop words to remove: `general` during text cleaning, `topic` and `term` only before topic modelling."""

    general: frozenset[str] = frozenset()
    topic: frozenset[str] = frozenset()
    term: frozenset[str] = frozenset()

    @classmethod
    def from_table(cls, stop_words: DataFrame) -> "StopLists":
        """Load the lists from a DataFrame of (word, list_name)."""
        rows = collect_bounded(stop_words, MAX_STOP_WORDS, "The stop-word table")
        names = [field.name for field in fields(cls)]
        return cls(
            **{
                name: frozenset(row.word for row in rows if row.list_name == name)
                for name in names
            }
        )
