"""Word vectors learned from unlabelled text by latent semantic analysis of word co-occurrence.

The co-occurrence matrix is never materialized. Each pass multiplies it by a low-dimensional basis, text by text,
so a random basis approximates its leading singular vectors after a few passes (Halko, Martinsson and Tropp, 2011).
The basis is a DataFrame with one row per word, so there is no limit on vocabulary size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    explode,
    lit,
    lower,
    sqrt,
    transform,
)

from buyerpulse.functions.columns import elementwise_sum, seeded_hash
from buyerpulse.functions.text import words
from buyerpulse.models.arrays import (
    scatter_add_rows,
    from_matrix,
    find_known_items,
    split_words,
    to_matrix,
    normalize_rows,
)
from buyerpulse.models.encoders import DIMENSIONS
from buyerpulse.models.tables import BatchTransform, apply_model, extend_schema
from buyerpulse.sinks.scratch import materialize

MIN_DOC_FREQUENCY = 3

# Words are weighted by the inverse square root of their document frequency. This fraction of the document count
# is added to every frequency as smoothing, so that a few rare words cannot dominate a dimension.
_RARE_WORD_DAMPING = 0.002


def learn_word_vectors(
    df: DataFrame,
    text_col: str,
    dimensions: int = DIMENSIONS,
    num_passes: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Return (word, word_vector) for every word that occurs in at least `MIN_DOC_FREQUENCY` texts."""
    texts = df.select(lower(text_col).alias("_text"))
    doc_words = texts.select(explode(array_distinct(words("_text"))).alias("word"))
    doc_frequencies = (
        doc_words.groupBy("word").count().filter(col("count") >= MIN_DOC_FREQUENCY)
    )
    weight = 1 / sqrt(col("count") + _RARE_WORD_DAMPING * texts.count())
    random_vector = transform(
        lit(list(range(dimensions))),
        lambda i: weight * seeded_hash(seed, i, "word") / 2.0**63,
    )
    vectors = doc_frequencies.select(
        "word", weight.alias("weight"), random_vector.alias("word_vector")
    )
    for _ in range(num_passes):
        build_transform = partial(_build_cooccurrence_transform, dimensions)
        schema = "word string, weight double, sums array<double>"
        partial_sums = apply_model(
            texts,
            words("_text"),
            materialize(vectors),
            dimensions,
            build_transform,
            schema,
        )
        matrix_product = partial_sums.groupBy("word", "weight").agg(
            elementwise_sum("sums", dimensions).alias("sums")
        )
        vectors = _weighted_basis(materialize(matrix_product), dimensions)
    return vectors.select("word", col("word_vector").cast("array<float>"))


def embed_texts(
    df: DataFrame, text_col: str, vectors: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Replace `text_col` with its `WordVectorEncoder`-equivalent `embedding`, from a materialized table of any size."""

    def build_transform(model: pa.Table) -> BatchTransform:
        matrix = _matrix(model, dimensions)

        def embed(batch: pa.Table) -> pa.Table:
            text_idx, word_idx = find_known_items(
                split_words(batch["_text"].chunk(0)), model["word"]
            )
            embeddings = normalize_rows(
                scatter_add_rows(matrix, word_idx, text_idx, len(batch))
            ).astype(np.float32)
            return batch.drop_columns("_text").append_column(
                "embedding", from_matrix(embeddings)
            )

        return embed

    lowercased_df = df.withColumn("_text", lower(text_col)).drop(text_col)
    schema = extend_schema(df.drop(text_col), "embedding array<float>")
    return apply_model(
        lowercased_df, words("_text"), vectors, dimensions, build_transform, schema
    )


def _matrix(model: pa.Table, dimensions: int) -> np.ndarray:
    return np.asfortranarray(to_matrix(model["word_vector"]).reshape(-1, dimensions))


def _build_cooccurrence_transform(dimensions: int, model: pa.Table) -> BatchTransform:
    """Build a transform that computes the weighted sum of mean text vectors over each word's occurrences."""
    matrix = _matrix(model, dimensions)
    weights = model["weight"].to_numpy()

    def multiply(batch: pa.Table) -> pa.Table:
        text_idx, word_idx = find_known_items(
            split_words(batch["_text"].chunk(0)), model["word"]
        )
        lengths = np.maximum(np.bincount(text_idx, minlength=len(batch)), 1)
        unique_idx, inverse_idx = np.unique(word_idx, return_inverse=True)
        sums = scatter_add_rows(
            scatter_add_rows(matrix, word_idx, text_idx, len(batch)) / lengths[:, None],
            text_idx,
            inverse_idx,
            len(unique_idx),
        )
        return (
            model.select(["word", "weight"])
            .take(unique_idx)
            .append_column("sums", from_matrix(weights[unique_idx, None] * sums))
        )

    return multiply


def _weighted_basis(matrix_product: DataFrame, dimensions: int) -> DataFrame:
    """Compute the left singular vectors of the `sums` matrix via its small Gram matrix and scale rows by `weight`."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for matrix in (to_matrix(batch["sums"]) for batch in batches):
            yield pa.record_batch(
                {
                    "place": np.arange(dimensions**2),
                    "value": (matrix.T @ matrix).ravel(),
                }
            )

    partial_grams = matrix_product.select("sums").mapInArrow(
        compute_partial_grams, "place bigint, value double"
    )
    flat_idx, values = partial_grams.groupBy("place").sum("value").toArrow().columns
    gram = np.bincount(flat_idx.to_numpy(), values.to_numpy(), dimensions**2).reshape(
        dimensions, -1
    )
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram, hermitian=True)
    projection = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues[0], eigenvalues, np.inf)
    )

    @arrow_udf("array<double>")
    def project(sums: pa.Array, weight: pa.Array) -> pa.Array:
        return from_matrix(weight.to_numpy()[:, None] * (to_matrix(sums) @ projection))

    return matrix_product.select(
        "word", "weight", project("sums", "weight").alias("word_vector")
    )
