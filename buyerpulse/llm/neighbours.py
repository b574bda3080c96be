"""Nearest neighbour search by inner product, using 1-bit quantization (RaBitQ: Gao and Long, 2024).

Each vector is centred, randomly rotated and quantized to its sign bits. With three correction factors, these give an
unbiased estimate of any inner product and an error bound that holds with high probability. A vector is rescored
exactly only if its estimate plus that bound reaches the k-th best known exact score.

Queries and vectors are cogrouped into tiles of bounded size, so neither side is broadcast and each tile returns at
most k rows per query.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
)

from buyerpulse.llm.arrays import build_binary_column, flatten_binary_column
from buyerpulse.llm.documents import deduplicate_by_key
from buyerpulse.models.arrays import to_matrix
from buyerpulse.sinks.scratch import materialize

_QUERY_BATCH_SIZE = 64
_CODES_SCHEMA = (
    "vec_id long, bits binary, scale double, error double, centre_product double"
)
_HITS_SCHEMA = "query_id long, vec_id long, score double"


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a non-null, non-zero, finite vector.

    Rows are deduplicated by id, keeping the valid vector that sorts highest.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )
    return deduplicate_by_key(
        valid_vectors.select(col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )


@dataclass(frozen=True)
class BitIndex:
    """Binary-quantized vector index.

    `codes` holds each vector's packed sign bits, correction factors and original embedding. `frame` is a broadcast
    of the centroid and rotation matrix.
    """

    codes: DataFrame
    frame: Broadcast
    size: int
    dimensions: int

    @classmethod
    def build(cls, vectors: DataFrame, seed: int = 42) -> "BitIndex":
        """Index all valid vectors of the most common dimension, breaking ties in favour of the larger dimension."""
        vectors = filter_valid_vectors(vectors)
        length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
        size, dimensions = length_counts.agg(F.max(struct("count", "length"))).first()[
            0
        ] or (0, 1)
        vectors = vectors.filter(F.size("embedding") == dimensions)
        means = dict(
            vectors.select(posexplode("embedding")).groupBy("pos").avg("col").collect()
        )
        centroid = np.array([means.get(dim, 0.0) for dim in range(dimensions)])
        # Rotating into a multiple of 64 dimensions also gives low-dimensional vectors enough bits for a useful bound.
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(
                size=(-(-dimensions // 64) * 64, dimensions)
            )
        )[0].T
        transform = vectors.sparkSession.sparkContext.broadcast((centroid, rotation))
        schema = f"{_CODES_SCHEMA}, embedding {vectors.schema['embedding'].dataType.simpleString()}"
        codes = vectors.mapInArrow(
            lambda batches: _quantize_vectors(batches, *transform.value), schema
        )
        return cls(materialize(codes), transform, size, dimensions)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        confidence: float = 1.9,
        tile_values: int = 1 << 20,
    ) -> DataFrame:
        """Return `query_id`, 1-based `rank`, `vec_id` and exact `score` for the top k neighbours found for each query.

        Self-matches (same id) are excluded, and ties are broken by the smaller id. Queries that are invalid or have
        a different dimension return no rows. `confidence` is the width of the error bound in standard deviations: 1.9
        gives over 99% recall. Each side of a tile holds about `tile_values` vector components.
        """
        transform = self.frame
        block_size = max(tile_values // self.dimensions, 1)
        queries = materialize(
            filter_valid_vectors(queries).filter(F.size("embedding") == self.dimensions)
        )
        num_blocks = {
            "query_block": math.ceil(queries.count() / block_size) or 1,
            "code_block": math.ceil(self.size / block_size) or 1,
        }
        num_partitions = min(2 * math.prod(num_blocks.values()), 1 << 16)

        def group_by_tile(df: DataFrame, hashed_col: str, replicated_col: str):
            df = df.withColumn(
                hashed_col, pmod(F.hash("vec_id"), lit(num_blocks[hashed_col]))
            )
            df = df.withColumn(
                replicated_col,
                explode(sequence(lit(0), lit(num_blocks[replicated_col] - 1))),
            )
            return df.repartition(num_partitions, *num_blocks).groupBy(*num_blocks)

        def search_tile(query_table: pa.Table, codes: pa.Table) -> pa.Table:
            results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            if len(query_table) and len(codes):
                results += _search_codes(
                    query_table, codes, *transform.value, k, confidence
                )
            return pa.table(
                [np.concatenate(column) for column in zip(*results)],
                ["query_id", "vec_id", "score"],
            )

        tiles = group_by_tile(queries, "query_block", "code_block").cogroup(
            group_by_tile(self.codes, "code_block", "query_block")
        )
        rank = expr(
            "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
        ).alias("rank")
        hits = tiles.applyInArrow(search_tile, _HITS_SCHEMA).select(
            "query_id", rank, "vec_id", "score"
        )
        return hits.filter(col("rank") <= k)


def _quantize_vectors(
    batches: Iterable[pa.RecordBatch], centroid: np.ndarray, rotation: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Encode each vector as sign bits and correction factors.

    For a residual r with signs s, <r, q> is estimated as `scale` * <s, q>, with standard deviation `error` * |q|.
    """
    for batch in batches:
        residuals = to_matrix(batch["embedding"]) - centroid
        rotated = residuals @ rotation
        num_bits = rotation.shape[1]
        squared_norm = np.square(rotated).sum(axis=1)
        l1_norm = np.abs(rotated).sum(axis=1)
        scale = squared_norm / np.where(l1_norm > 0, l1_norm, 1)
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "bits": build_binary_column(
                    np.packbits(rotated > 0),
                    np.arange(len(batch) + 1) * (num_bits // 8),
                ),
                "scale": scale,
                "error": np.sqrt(
                    np.maximum(num_bits * np.square(scale) - squared_norm, 0)
                    / (num_bits - 1)
                ),
                "centre_product": residuals @ centroid,
                "embedding": batch["embedding"],
            }
        )


def _search_codes(
    query_table: pa.Table,
    codes: pa.Table,
    centroid: np.ndarray,
    rotation: np.ndarray,
    k: int,
    confidence: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    codes = codes.sort_by("vec_id")
    ids, scale, error, centroid_product = (
        codes[name].to_numpy()
        for name in ("vec_id", "scale", "error", "centre_product")
    )
    signs = (
        np.unpackbits(flatten_binary_column(codes["bits"])[0]).reshape(len(codes), -1).T
        * 2.0
        - 1
    )
    embeddings = to_matrix(codes["embedding"])
    for batch in query_table.to_batches(_QUERY_BATCH_SIZE):
        queries = to_matrix(batch["embedding"])
        estimates = (
            (queries - centroid) @ rotation @ signs * scale
            + centroid_product
            + (queries @ centroid)[:, None]
        )
        for query_id, query, estimate in zip(
            batch["vec_id"].to_numpy(), queries, estimates
        ):
            is_eligible = ids != query_id
            effective_k = min(k, np.count_nonzero(is_eligible))
            if effective_k < 1:
                continue
            estimate[~is_eligible] = -np.inf
            is_top_estimate = (
                estimate >= np.partition(estimate, -effective_k)[-effective_k]
            )
            threshold = np.partition(embeddings[is_top_estimate] @ query, -effective_k)[
                -effective_k
            ]
            is_within_bound = (
                estimate + confidence * np.linalg.norm(query - centroid) * error
                >= threshold
            )
            candidates = np.flatnonzero(is_top_estimate | is_within_bound)
            # Sum row by row so that identical vectors get exactly equal scores.
            scores = (embeddings[candidates] * query).sum(axis=1)
            top_k = np.flatnonzero(
                scores >= np.partition(scores, -effective_k)[-effective_k]
            )
            top_k = top_k[np.argsort(-scores[top_k], stable=True)[:effective_k]]
            yield np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k]
