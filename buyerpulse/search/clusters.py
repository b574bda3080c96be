"""k-means over a table of (id, embedding).

Centroids are first fitted on a bounded sample. A table of any size then needs only a few iterations of
Lloyd's algorithm, in which each task emits one partial sum per cluster. If the sample yields too few centroids
or a cluster becomes empty, the missing centroids are seeded from the full table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, desc, lit, pmod

from buyerpulse.functions.columns import elementwise_sum, seeded_hash
from buyerpulse.models.arrays import scatter_add_rows, from_matrix, to_matrix

_SAMPLE_ROWS = 10_000
# Upper bound on the rounding error between a vector and the mean of its duplicates.
_DISTANCE_TOLERANCE = 1e-9
_DISTANCES_PER_CHUNK = 2**18


def iter_centroid_scores(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield chunks of scores, one row per point, that rank the centroids in the same order as Euclidean distance."""
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunk_size = max(_DISTANCES_PER_CHUNK // len(centroids), 16)
    return (
        half_sq_norms - points[start : start + chunk_size] @ centroids.T
        for start in range(0, len(points), chunk_size)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [scores.argmin(axis=1) for scores in iter_centroid_scores(points, centroids)]
    )


def _sum_by_cluster(
    points: np.ndarray, labels: np.ndarray, num_clusters: int
) -> np.ndarray:
    return scatter_add_rows(points, np.arange(len(points)), labels, num_clusters)


def sample_vectors(
    vectors: DataFrame, num_rows: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample about `sample_size` of the `num_rows` rows deterministically, regardless of partitioning."""
    return vectors.filter(
        pmod(seeded_hash(seed, "id"), lit(max(num_rows, 1))) < sample_size
    ).limit(2 * sample_size + 100)


def fit_local_centroids(
    points: np.ndarray, k: int, seed: int, steps: int = 6
) -> np.ndarray:
    """Run `steps` iterations of in-memory k-means and return up to `k` centroids, dropping empty clusters."""
    centroids = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[:k]
    for _ in range(steps):
        labels = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(
            sizes,
            _sum_by_cluster(points, labels, len(centroids)) / np.maximum(sizes, 1),
            centroids,
        )
    return centroids[np.unique(_find_nearest_centroids(points, centroids))]


def assign_clusters(
    vectors: DataFrame, centroids: np.ndarray, means: np.ndarray | None = None
) -> DataFrame:
    """Add the nearest centroid's `cluster_id` and the `distance` to it, or to the cluster mean if `means` is given."""
    broadcast = vectors.sparkSession.sparkContext.broadcast(
        (centroids, centroids if means is None else means)
    )

    @arrow_udf("struct<cluster_id int, distance double>")
    def assign_batch(embeddings: pa.Array) -> pa.Array:
        points = to_matrix(embeddings)
        labels = _find_nearest_centroids(points, broadcast.value[0])
        distances = np.linalg.norm(points - broadcast.value[1][labels], axis=1)
        return pa.StructArray.from_arrays(
            [labels.astype(np.int32), distances], ["cluster_id", "distance"]
        )

    return vectors.withColumn("_place", assign_batch("embedding")).select(
        *vectors.columns, "_place.*"
    )


def centroids_to_dataframe(
    spark: SparkSession, centroids: np.ndarray, sizes: np.ndarray
) -> DataFrame:
    """Convert centroids to a DataFrame of (cluster_id, centre, size)."""
    ids = np.arange(len(centroids), dtype=np.int32)
    table = pa.table(
        {
            "cluster_id": ids,
            "centre": from_matrix(centroids),
            "size": sizes.astype(np.int64),
        }
    )
    return spark.createDataFrame(table).coalesce(1)


@dataclass(frozen=True, eq=False)
class Clustering:
    """A k-means result. `centres` define the assignments; `means`, `sizes` and `cost` describe those clusters."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float
    passes: int


def _run_lloyd_iteration(
    vectors: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray, passes: int
) -> tuple[Clustering, int]:
    """Return the clustering for `centroids` and the number of vectors reassigned relative to `prev_centroids`."""
    broadcast = vectors.sparkSession.sparkContext.broadcast((centroids, prev_centroids))
    k, width = len(centroids), centroids.shape[1] + 3

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, width))
        for batch in batches:
            points = to_matrix(batch["embedding"])
            labels, prev_labels = (
                _find_nearest_centroids(points, centroid_set)
                for centroid_set in broadcast.value
            )
            sq_distances = ((points - broadcast.value[0][labels]) ** 2).sum(axis=1)
            totals += _sum_by_cluster(
                np.column_stack(
                    [np.ones(len(points)), labels != prev_labels, sq_distances, points]
                ),
                labels,
                k,
            )
        yield pa.record_batch({"cluster": np.arange(k), "sums": from_matrix(totals)})

    partial_sums = vectors.select("embedding").mapInArrow(
        compute_partial_sums, "cluster bigint, sums array<double>"
    )
    cluster_totals = (
        partial_sums.groupBy("cluster")
        .agg(elementwise_sum("sums", width).alias("sums"))
        .toArrow()
    )
    sizes, reassigned, sq_errors, sums = np.split(
        to_matrix(cluster_totals.sort_by("cluster")["sums"]), [1, 2, 3], axis=1
    )
    means = np.where(sizes, sums / np.maximum(sizes, 1), centroids)
    cost = max(sq_errors.sum() - (sizes * (means - centroids) ** 2).sum(), 0)
    return Clustering(centroids, means, sizes.ravel(), float(cost), passes), int(
        reassigned.sum()
    )


def _fill_missing_centroids(
    vectors: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Extend `centroids` up to `k` with the distinct vectors farthest from their nearest centroid."""
    if len(centroids) == k:
        return centroids
    candidates = (
        assign_clusters(vectors.select("embedding"), centroids)
        .filter(col("distance") > _DISTANCE_TOLERANCE)
        .distinct()
    )
    farthest = candidates.orderBy(desc("distance"), "embedding").take(
        k - len(centroids)
    )
    return np.vstack([centroids, *(row.embedding for row in farthest)])


def k_means(
    vectors: DataFrame, k: int, seed: int = 42, tolerance: float = 0.02
) -> Clustering:
    """Run k-means until at most a `tolerance` fraction of vectors would change cluster, or the cost stops decreasing.

    No cluster is empty, and there are fewer than `k` clusters only if there are fewer than `k` distinct vectors.
    """
    num_rows = vectors.count()
    if not num_rows:
        return Clustering(
            np.empty((0, 0)), np.empty((0, 0)), np.empty(0), cost=0.0, passes=0
        )
    sample = sample_vectors(
        vectors.select("id", "embedding"), num_rows, _SAMPLE_ROWS, seed
    ).toArrow()
    initial_centroids = _fill_missing_centroids(
        vectors,
        fit_local_centroids(
            to_matrix(sample.sort_by("id")["embedding"]), k, seed, steps=40
        ),
        k,
    )
    current, _ = _run_lloyd_iteration(
        vectors, initial_centroids, initial_centroids, passes=1
    )
    while True:
        all_nonempty = current.sizes.all()
        centroids = current.means[current.sizes > 0]
        centroids = (
            centroids
            if all_nonempty
            else _fill_missing_centroids(vectors, centroids, k)
        )
        updated, num_reassigned = _run_lloyd_iteration(
            vectors, centroids, current.centres, current.passes + 1
        )
        if all_nonempty and (
            num_reassigned <= tolerance * num_rows or updated.cost >= current.cost
        ):
            return current
        current = updated
