"""Aggregate repeatedly polled articles and reviews into one history row per item."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from buyerpulse.operators.relational import keep_last, rows_in, null_safe_anti_join
from buyerpulse.sinks.ledger import Ledger
from buyerpulse.sinks.scratch import materialize
from buyerpulse.sinks.versioned import VersionedTable

# Spark underestimates the size of long string keys and would otherwise broadcast millions of rows.
MAX_BROADCAST_OBSERVATIONS = 10_000


@dataclass(frozen=True)
class HistorySpec:
    """Rules for aggregating an item's observations (at most one per run) into a single row.

    Observations are ordered by `collected_at`, then by `tie_break`. The `original` columns come from the
    earliest one. The `tracked` column may change between polls, so its latest value is also recorded.
    """

    key: tuple[str, ...]
    tie_break: str
    original: tuple[str, ...]
    tracked: str

    def of(self, observations: DataFrame) -> DataFrame:
        """Compute the full history from the observations in a single batch."""
        return self._published(self._fold(self._start(observations)))

    def read(self, table: VersionedTable) -> DataFrame:
        """Read the history built incrementally by `merge`."""
        return self._published(table.read())

    def merge(self, table: VersionedTable, observations: DataFrame) -> None:
        """Upsert complete or partial runs into the stored history. Runs may arrive in any order.

        Previously merged observations are skipped. Reprocessing a run with late-arriving responses inserts or updates
        observations, and only the affected items are reaggregated and written.
        """
        ledger = Ledger(table)
        incoming = materialize(self._start(observations))
        with_hint = _choose_broadcast_hint(incoming)
        stored = rows_in(
            ledger.read(incoming),
            with_hint(incoming.select(*self.key).distinct()),
            self.key,
        )
        stored = materialize(
            keep_last(stored, [*self.key, "run_id"], ["version"]).drop("version")
        )
        changes = ledger.write(
            null_safe_anti_join(
                incoming, _choose_broadcast_hint(stored)(stored), incoming.columns
            )
        )
        if not table.exists() or not changes.isEmpty():
            affected = rows_in(
                stored, with_hint(changes.select(*self.key).distinct()), self.key
            )
            table.update(
                self._fold(
                    changes.unionByName(
                        null_safe_anti_join(
                            affected, with_hint(changes), [*self.key, "run_id"]
                        )
                    )
                )
            )

    def _start(self, observations: DataFrame) -> DataFrame:
        return observations.select(
            *self.key,
            "run_id",
            struct("collected_at", self.tie_break, *self.original).alias("first"),
            struct("collected_at", self.tie_break, self.tracked).alias("last"),
        )

    def _fold(self, observations: DataFrame) -> DataFrame:
        return observations.groupBy(*self.key).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            count("*").alias("run_count"),
        )

    def _published(self, aggregated: DataFrame) -> DataFrame:
        return aggregated.select(
            *self.key,
            *[f"first.{name}" for name in self.original],
            col(f"last.{self.tracked}").alias(f"latest_{self.tracked}"),
            col("first.collected_at").alias("first_seen"),
            col("last.collected_at").alias("last_seen"),
            "run_count",
        )


def _choose_broadcast_hint(observations: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds a sort-merge join hint if materialized `observations` is too large to broadcast."""
    can_broadcast = observations.count() <= MAX_BROADCAST_OBSERVATIONS
    return lambda df: df if can_broadcast else df.hint("merge")


ARTICLE_HISTORY = HistorySpec(
    ("url",),
    "request_seq",
    ("category", "title", "published_at", "sentiment_label"),
    "title",
)
API_REVIEW_HISTORY = HistorySpec(
    ("asin", "review_text"),
    "run_id",
    ("category", "brand", "review_date", "sentiment_label"),
    "rating",
)
