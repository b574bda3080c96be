"""Nearest neighbour search by Euclidean distance.

Queries have the columns (query_id, embedding) and vectors have (id, embedding). Hits are (query_id, hit_rank,
id, distance), with ties broken by the lower id. Distances are computed by matrix multiplication within each task,
so there is no cross join and only a few candidates per query and task are shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, ceil, col, count, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buyerpulse.functions.columns import seeded_choice
from buyerpulse.models.arrays import to_matrix
from buyerpulse.operators.relational import deal, top_k
from buyerpulse.session import get_task_slots
from buyerpulse.sinks.scratch import materialize

DEFAULT_TOP_K = 10
# Limits on the number of queries to broadcast, and on the number of queries and vectors per tile.
MAX_BROADCAST_QUERIES = 20_000
TILE_ROWS = 50_000

_DISTANCES_PER_CHUNK = 2**18
_GROUPS_PER_HIT = 16
_TILE_KEY = ["cell", "query_part", "vector_part"]


def as_queries(vectors: DataFrame) -> DataFrame:
    return vectors.select(col("id").alias("query_id"), "embedding")


def top_k_indices_per_query(
    query_ids: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's `k` smallest distances, ordered by query. Ties keep their input order."""
    order = np.lexsort((distances, query_ids))
    return order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]


def _iter_candidates(
    queries: pa.Table, batches: Iterable[pa.RecordBatch | pa.Table], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the vectors in each batch that could be among a query's `k` nearest neighbours.

    One matrix product gives scores that rank like the distances, up to rounding error. The `k` smallest per-group
    minima give an upper bound on the `k`-th best score. Exact distances are then computed for all vectors within
    that bound, plus a small tolerance.
    """
    points = to_matrix(queries["embedding"])
    augmented = np.column_stack([-points, np.ones(len(points))])
    best_scores = np.full((len(points), k), np.inf)
    for batch in filter(len, batches):
        batch = batch.sort_by("id")
        vectors = to_matrix(batch["embedding"])
        half_sq_norms = (vectors**2).sum(axis=1) / 2
        vector_matrix = np.vstack([vectors.T, half_sq_norms])
        num_groups = min(len(batch), _GROUPS_PER_HIT * k)
        step = max(_DISTANCES_PER_CHUNK // len(batch), 8)
        for start in range(0, len(points), step):
            chunk = slice(start, start + step)
            scores = augmented[chunk] @ vector_matrix
            minima = (
                scores[:, len(batch) % num_groups :]
                .reshape(len(scores), -1, num_groups)
                .min(axis=1)
            )
            best_scores[chunk] = np.partition(
                np.hstack([best_scores[chunk], minima]), k - 1
            )[:, :k]
            upper_bound = best_scores[chunk, -1] + 1e-12 * (
                half_sq_norms.max() + (points[chunk] ** 2).sum(axis=1)
            )
            query_idx, vector_idx = np.divmod(
                np.flatnonzero(scores <= upper_bound[:, None]), len(batch)
            )
            distances = np.linalg.norm(
                vectors[vector_idx] - points[start + query_idx], axis=1
            )
            top_idx = top_k_indices_per_query(query_idx, distances, k)
            columns = [
                queries["query_id"].take(start + query_idx[top_idx]),
                batch["id"].take(vector_idx[top_idx]),
                distances[top_idx],
            ]
            yield from pa.table(
                columns, names=["query_id", "id", "distance"]
            ).to_batches()


def _candidate_schema(queries: DataFrame, vectors: DataFrame) -> StructType:
    query_id_type = queries.schema["query_id"].dataType
    vector_id_type = vectors.schema["id"].dataType
    return (
        StructType()
        .add("query_id", query_id_type)
        .add("id", vector_id_type)
        .add("distance", "double")
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    return top_k(candidates, ["query_id"], ["distance", "id"], k).select(
        "query_id", "hit_rank", "id", "distance"
    )


def search_cells(
    queries: DataFrame, vectors: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each query's `k` nearest vectors among those whose `cell` is in its `cells`. Pass materialized inputs.

    A cell with many vectors or many queries is split into tiles with at most about `tile_rows` of each.
    """
    schema = _candidate_schema(queries, vectors)
    arrow_schema = to_arrow_schema(schema)
    num_tasks = get_task_slots(vectors.sparkSession)
    query_cells = queries.select(
        "query_id", "embedding", explode("cells").alias("cell")
    )

    def count_splits(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / tile_rows).cast("int").alias(output_col)
        )

    splits = materialize(
        count_splits(query_cells, "query_part").join(
            count_splits(vectors, "vector_part"), "cell"
        )
    )

    def group_by_tile(df: DataFrame, id_col: str, salt_col: str, replica_col: str):
        salted = df.join(splits, "cell").select(
            id_col,
            "embedding",
            "cell",
            seeded_choice(col(salt_col), 0, id_col).alias(salt_col),
            explode(sequence(lit(0), col(replica_col) - 1)).alias(replica_col),
        )
        return deal(salted, ["query_part", "vector_part"], "cell", num_tasks).groupBy(
            "task", *_TILE_KEY
        )

    def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _iter_candidates(tile_queries, [tile_vectors], k), arrow_schema
        ).combine_chunks()

    grouped_queries = group_by_tile(
        query_cells, "query_id", "query_part", "vector_part"
    )
    grouped_vectors = group_by_tile(vectors, "id", "vector_part", "query_part")
    return _rank_candidates(
        grouped_queries.cogroup(grouped_vectors).applyInArrow(search_tile, schema), k
    )


def exact_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_TOP_K,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return each query's exact `k` nearest neighbours by brute-force search.

    Up to `max_broadcast` queries are broadcast for a single scan of the vectors. Larger sets are shuffled into tiles.
    """
    local_queries = (
        queries.select("query_id", "embedding").limit(max_broadcast + 1).toArrow()
    )
    if len(local_queries) > max_broadcast:
        routed = materialize(queries.withColumn("cells", array(lit(0))))
        return search_cells(routed, materialize(vectors.withColumn("cell", lit(0))), k)
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(local_queries)
    candidates = vectors.select("id", "embedding").mapInArrow(
        lambda batches: _iter_candidates(broadcast_queries.value, batches, k),
        _candidate_schema(queries, vectors),
    )
    return _rank_candidates(candidates, k)
