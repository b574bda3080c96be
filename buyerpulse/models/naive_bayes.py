"""Multinomial naive Bayes text classifier over binary hashed features, trained in a single aggregation.

The model is a sparse table of counts. Subtracting a row's own counts gives exactly the model trained on all other
rows, so leave-one-out predictions need no folds or refitting.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    transform,
)

from buyerpulse.functions.columns import bind
from buyerpulse.models.arrays import find_known_items
from buyerpulse.models.tables import BatchTransform, apply_model, extend_schema
from buyerpulse.sources.tables import collect_bounded

BUCKETS = 2**20
# Bounded because each label's name and two totals are sent to every task.
MAX_LABELS = 1_000_000

_SMOOTHING = 0.1


@dataclass(frozen=True, eq=False)
class Features:
    """Classifier input: an array of tokens, plus their bigrams if `pairs` is set."""

    tokens: Column
    pairs: bool = False

    def buckets(self) -> Column:
        """Return the distinct hash buckets of each row's features."""

        def hash_features(tokens: Column) -> Column:
            unigrams = transform(tokens, lambda token: pmod(F.hash(token), BUCKETS))
            bigrams = transform(
                tokens,
                lambda token, i: pmod(F.hash(token, get(tokens, i + 1)), BUCKETS),
            )
            return concat(unigrams, bigrams) if self.pairs else unigrams

        return array_distinct(bind(self.tokens, hash_features))


def count_features(
    examples: DataFrame, features: Features, label_col: str
) -> DataFrame:
    """Count training `examples` per `label` and feature `bucket`. The null bucket holds each label's example count."""
    buckets_with_total = array_append(features.buckets(), lit(None).cast("int"))
    exploded = examples.select(
        col(label_col).alias("label"), explode(buckets_with_total).alias("bucket")
    )
    return exploded.groupBy("label", "bucket").agg(count("*").alias("examples"))


@dataclass(frozen=True, eq=False)
class NaiveBayes:
    """Trained model. `labels` holds (label, training rows, feature occurrences); `buckets` is the vocabulary size."""

    counts: DataFrame
    labels: list[tuple[str, int, int]]
    buckets: int

    @classmethod
    def from_table(cls, feature_counts: DataFrame) -> "NaiveBayes":
        """Load a model from the stored output of `count_features`."""
        sums = [
            expr(f"sum(if(bucket {predicate}, examples, 0))")
            for predicate in ("IS NULL", "IS NOT NULL")
        ]
        labels = collect_bounded(
            feature_counts.groupBy("label").agg(*sums), MAX_LABELS, "The list of labels"
        )
        counts = feature_counts.filter("bucket IS NOT NULL").select(
            "bucket", "label", "examples"
        )
        return cls(
            counts,
            sorted(map(tuple, labels)),
            counts.select("bucket").distinct().count(),
        )

    def predict(
        self, df: DataFrame, features: Features, training_label: Column | None = None
    ) -> DataFrame:
        """Add the most likely label as `predicted` and its `probability`; both are null without training data.

        For rows in the training set, pass their label as `training_label` to get leave-one-out predictions.
        """
        featurized = df.withColumns(
            {"_buckets": features.buckets(), "_own": lit(training_label).cast("string")}
        )
        schema = extend_schema(df, "predicted string, probability double")
        predictor_factory = partial(_build_predictor, self.labels, self.buckets)
        return apply_model(
            featurized,
            col("_buckets"),
            self.counts,
            len(self.counts.columns),
            predictor_factory,
            schema,
        )


def _build_predictor(
    labels: list[tuple[str, int, int]], all_buckets: int, counts: pa.Table
) -> BatchTransform:
    """Build a batch predictor. Features seen in no other training row are ignored; ties go to the first label."""
    label_names = pa.array([name for name, *_ in labels], pa.string())
    buckets = pc.unique(counts["bucket"])
    entry_labels = pc.index_in(counts["label"], label_names).to_numpy()
    entry_buckets = pc.index_in(counts["bucket"], buckets).to_numpy()
    entry_counts = counts["examples"].to_numpy()
    entries_by_label = np.split(
        entry_labels.argsort(),
        np.bincount(entry_labels, minlength=len(labels)).cumsum(),
    )
    bucket_totals = np.bincount(entry_buckets, entry_counts, len(buckets))

    def predict(batch: pa.Table) -> pa.Table:
        n_rows = len(batch)
        training_labels = (
            pc.index_in(batch["_own"], label_names).fill_null(-1).to_numpy()
        )
        row_indices, bucket_indices = find_known_items(batch["_buckets"], buckets)
        n_features = np.bincount(row_indices, minlength=n_rows)
        in_other_rows = bucket_totals[bucket_indices] > (
            training_labels[row_indices] >= 0
        )
        row_indices = row_indices[in_other_rows]
        bucket_indices = bucket_indices[in_other_rows]
        n_known_features = np.bincount(row_indices, minlength=n_rows)
        vocab_size = np.maximum(all_buckets - (n_features - n_known_features), 1)
        best_label, (best_score, log_total) = np.zeros(n_rows, int), np.full(
            (2, n_rows), -np.inf
        )
        for label_index, (_, n_examples, n_occurrences) in enumerate(labels):
            is_held_out = training_labels == label_index
            bucket_counts = np.bincount(
                entry_buckets[entries_by_label[label_index]],
                entry_counts[entries_by_label[label_index]],
                len(buckets),
            )
            log_counts = np.bincount(
                row_indices,
                np.log(
                    bucket_counts[bucket_indices]
                    - is_held_out[row_indices]
                    + _SMOOTHING
                ),
                n_rows,
            )
            log_norm = n_known_features * np.log(
                n_occurrences - is_held_out * n_features + _SMOOTHING * vocab_size
            )
            score = np.where(
                n_examples > is_held_out,
                np.log(np.maximum(n_examples - is_held_out, 1)) + log_counts - log_norm,
                -np.inf,
            )
            best_label[score > best_score] = label_index
            best_score = np.maximum(best_score, score)
            log_total = np.logaddexp(log_total, score)
        is_untrained = np.isinf(log_total)
        probability = pa.array(
            np.exp(best_score - np.where(is_untrained, 0, log_total)), mask=is_untrained
        )
        predictions = batch.append_column(
            "predicted", label_names.take(pa.array(best_label, mask=is_untrained))
        )
        return predictions.append_column("probability", probability).drop_columns(
            ["_buckets", "_own"]
        )

    return predict
