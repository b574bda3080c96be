"""Approximate k-nearest-neighbour graph over all vectors in a table.

Each vector probes its nearest cells, with the probe count calibrated on a sample to reach the target recall.
Unclustered data requires probing a large fraction of the cells, so cells are grouped into shards. Each query is
shuffled to a shard once and produces one list of hits, regardless of how many cells it probes there.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    first,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from buyerpulse.functions.columns import seeded_choice
from buyerpulse.models.arrays import to_matrix
from buyerpulse.models.tables import extend_schema
from buyerpulse.operators.relational import deal, top_k
from buyerpulse.search.index import CellIndex
from buyerpulse.search.nearest import DEFAULT_TOP_K, as_queries, top_k_indices_per_query
from buyerpulse.sinks.scratch import materialize, new_scratch_path

# Approximate limit on both the vectors per shard and the queries searched against them in one task.
SHARD_ROWS = 100_000

_CELL_SIZE = 500
_RECALL_SAMPLE_QUERIES = 400
_QUERIES_PER_CHUNK = 1024
_ROUNDING_TOLERANCE = 1e-12
_CONTENT_HASH_COLUMNS = ["upper_hash", "lower_hash"]


def find_all_neighbors(
    vectors: DataFrame, k: int = DEFAULT_TOP_K, recall: float = 0.93, seed: int = 42
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each (id, embedding) row, excluding the row itself.

    Duplicate vectors are searched once. Only their `k` + 1 lowest ids are kept, as no others can appear in the results.
    """
    # Key each vector by a 128-bit hash, which is much cheaper to sort and join on.
    vectors = vectors.withColumns(
        {
            hash_col: xxhash64(lit(hash_col), "embedding")
            for hash_col in _CONTENT_HASH_COLUMNS
        }
    )
    duplicate_groups = top_k(vectors, _CONTENT_HASH_COLUMNS, ["id"], k + 1).groupBy(
        *_CONTENT_HASH_COLUMNS
    )
    nodes = duplicate_groups.agg(
        first("embedding").alias("embedding"), collect_list("id").alias("ids")
    )
    nodes = materialize(nodes.withColumn("id", array_min("ids")))
    graph = _build_knn_graph(nodes.select("id", "embedding"), k + 1, recall, seed)
    hits = graph.join(nodes.select("id", "ids"), "id").select(
        "query_id", "distance", explode("ids").alias("id")
    )
    nearest = F.slice(
        sort_array(collect_list(struct("distance", "id"))), 1, k + 1
    ).alias("nearest")
    hits_by_hash = nodes.join(
        hits.groupBy("query_id").agg(nearest), col("id") == col("query_id")
    )
    neighbors = F.slice(F.filter("nearest", lambda hit: hit.id != col("id")), 1, k)
    return (
        vectors.join(
            hits_by_hash.select(*_CONTENT_HASH_COLUMNS, "nearest"),
            _CONTENT_HASH_COLUMNS,
        )
        .select(
            col("id").alias("query_id"), posexplode(neighbors).alias("place", "hit")
        )
        .select(
            "query_id", (col("place") + 1).alias("hit_rank"), "hit.id", "hit.distance"
        )
    )


def _build_knn_graph(nodes: DataFrame, k: int, recall: float, seed: int) -> DataFrame:
    """Build an approximate k-NN graph over distinct vectors, including self-matches."""
    num_nodes = nodes.count()
    cell_size = min(_CELL_SIZE, 2 * math.isqrt(num_nodes))
    index = CellIndex.build(
        nodes, new_scratch_path(nodes.sparkSession), cell_size, recall=0, seed=seed
    )
    probes = max(index.calibrated(recall, seed, _RECALL_SAMPLE_QUERIES).probes, k)
    shard_hits = _search_shards(
        index, k, probes, max(math.ceil(num_nodes / SHARD_ROWS), 1)
    )
    return materialize(top_k(shard_hits, ["query_id"], ["distance", "id"], k))


def _search_shards(index: CellIndex, k: int, probes: int, shards: int) -> DataFrame:
    """Find each indexed vector's `k` nearest neighbours in every shard containing any of its `probes` nearest cells.

    Instead of a cell list, each query carries `reach`, the squared distance to its farthest probed centroid.
    """

    def get_shard_id(cell: Column) -> Column:
        return pmod(cell, shards).cast("int")

    leaves = index.centres.filter(col("level") == index.levels - 1).select(
        "cell", "centre"
    )
    routed = index.with_cells(as_queries(index.members), probes).withColumns(
        {
            "cell": element_at("cells", -1),
            "shards": array_distinct(transform("cells", get_shard_id)),
        }
    )
    diffs = zip_with("embedding", "centre", lambda x, y: x - y)
    sq_radius = aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff).alias(
        "reach"
    )
    shard_queries = materialize(
        routed.join(leaves, "cell").select("query_id", "embedding", sq_radius, "shards")
    )
    shard_queries = shard_queries.withColumn("shard", explode("shards")).drop("shards")

    # Split each shard's queries into partitions of bounded size, with enough partitions to use all cores.
    min_partitions = math.ceil(
        leaves.sparkSession.sparkContext.defaultParallelism / shards
    )
    num_partitions = greatest(ceil(count("*") / SHARD_ROWS), lit(min_partitions)).cast(
        "int"
    )
    partition_counts = materialize(
        shard_queries.groupBy("shard").agg(num_partitions.alias("parts"))
    )
    num_tasks = partition_counts.agg(F.sum("parts")).first()[0] or 1

    def group_by_tile(df: DataFrame, partition_id: Column):
        df = df.join(partition_counts, "shard").withColumn("part", partition_id)
        df = df.withColumn("tile", col("part") * shards + col("shard")).drop(
            "shard", "part", "parts"
        )
        return deal(df, [], "tile", num_tasks).groupBy("task", "tile")

    cells = index.members.groupBy("cell").agg(
        collect_list(struct("id", "embedding")).alias("members")
    )
    cells = cells.join(leaves, "cell").withColumn("shard", get_shard_id(col("cell")))
    query_groups = group_by_tile(
        shard_queries, seeded_choice(col("parts"), 0, "query_id")
    )
    cogrouped = query_groups.cogroup(
        group_by_tile(cells, explode(sequence(lit(0), col("parts") - 1)))
    )
    schema = extend_schema(
        index.members.select(col("id").alias("query_id"), "id"), "distance double"
    )
    return cogrouped.applyInArrow(
        lambda tile_queries, tile_cells: _search_tile(tile_queries, tile_cells, k),
        schema,
    )


def _search_tile(queries: pa.Table, cells: pa.Table, k: int) -> pa.Table:
    """Find each query's `k` nearest neighbours in the cells whose centroids are within its `reach`."""
    if not len(queries):
        return pa.table(
            {
                "query_id": queries["query_id"],
                "id": queries["query_id"],
                "distance": np.zeros(0),
            }
        )
    members = pc.list_flatten(cells["members"])
    centroids = to_matrix(cells["centre"])
    ids = pc.struct_field(members, "id").to_numpy()
    vectors = (
        pc.list_flatten(pc.struct_field(members, "embedding"))
        .to_numpy()
        .reshape(len(ids), -1)
    )
    cell_offsets = np.append(0, np.cumsum(pc.list_value_length(cells["members"])))
    hits = []
    for batch in queries.to_batches(_QUERIES_PER_CHUNK):
        query_vectors = to_matrix(batch["embedding"])
        sq_norm_sums = np.square(centroids).sum(axis=1)[:, None] + np.square(
            query_vectors
        ).sum(axis=1)
        is_probed = (
            1 - _ROUNDING_TOLERANCE
        ) * sq_norm_sums - 2 * centroids @ query_vectors.T <= batch["reach"].to_numpy()
        query_idx, vector_idx = _select_candidates(
            query_vectors, vectors, cell_offsets, is_probed, k
        )
        id_order = ids[vector_idx].argsort()
        query_idx, vector_idx = query_idx[id_order], vector_idx[id_order]
        distances = np.sqrt(
            sum(
                np.square(x[query_idx] - y[vector_idx])
                for x, y in zip(query_vectors.T, vectors.T)
            )
        )
        top_idx = top_k_indices_per_query(query_idx, distances, k)
        hits.append(
            (
                np.asarray(batch["query_id"])[query_idx[top_idx]],
                ids[vector_idx[top_idx]],
                distances[top_idx],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)],
        ["query_id", "id", "distance"],
    )


def _select_candidates(
    query_vectors: np.ndarray,
    vectors: np.ndarray,
    cell_offsets: np.ndarray,
    is_probed: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices of the top-`k` candidates in each query's probed cells.

    Scores preserve distance order up to rounding. The `k`-th smallest group minimum bounds the `k`-th best score.
    """
    augmented_queries = np.column_stack([-query_vectors, np.ones(len(query_vectors))])
    sq_norms = np.square(query_vectors).sum(axis=1)
    best_scores = np.full((len(query_vectors), k), np.inf)
    candidates = []

    def get_upper_bound(query_idx: np.ndarray) -> np.ndarray:
        return best_scores[query_idx, -1] + _ROUNDING_TOLERANCE * (
            np.abs(best_scores[query_idx, -1]) + sq_norms[query_idx]
        )

    for start, end, cell_queries in zip(
        cell_offsets, cell_offsets[1:], map(np.flatnonzero, is_probed)
    ):
        cell = vectors[start:end].astype(float)
        num_groups = min(end - start, 2 * k)
        scores = (
            np.column_stack([cell, np.square(cell).sum(axis=1) / 2])
            @ augmented_queries[cell_queries].T
        )
        minima = (
            scores[len(cell) % num_groups :]
            .reshape(len(cell) // num_groups, num_groups, len(cell_queries))
            .min(axis=0)
        )
        best_scores[cell_queries] = np.partition(
            np.hstack([best_scores[cell_queries], minima.T]), k - 1
        )[:, :k]
        row_idx, col_idx = np.divmod(
            np.flatnonzero(scores <= get_upper_bound(cell_queries)), len(cell_queries)
        )
        candidates.append(
            (cell_queries[col_idx], start + row_idx, scores[row_idx, col_idx])
        )
    query_idx, vector_idx, candidate_scores = map(np.concatenate, zip(*candidates))
    is_within_bound = candidate_scores <= get_upper_bound(query_idx)
    return query_idx[is_within_bound], vector_idx[is_within_bound]
