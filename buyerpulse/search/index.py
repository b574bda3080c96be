"""Approximate nearest neighbour search: vectors are stored by k-means cell, and a query probes only its nearest cells.

Cells form a tree. At each level, every oversized cell is split in a separate task, so neither the number of cells
nor the total size of the training sample is capped. The centroids of each level are stored as a table.
"""

import json
import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    avg,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    xxhash64,
)

from buyerpulse.functions.columns import seeded_hash
from buyerpulse.models.arrays import from_matrix, to_matrix
from buyerpulse.models.tables import BatchTransform, apply_model, extend_schema
from buyerpulse.operators.relational import union_all
from buyerpulse.search.clusters import (
    iter_centroid_scores,
    sample_vectors,
    fit_local_centroids,
)
from buyerpulse.search.nearest import (
    DEFAULT_TOP_K,
    as_queries,
    exact_search,
    top_k_indices_per_query,
    search_cells,
)
from buyerpulse.sinks.scratch import materialize
from buyerpulse.sinks.versioned import VersionedTable
from buyerpulse.sinks.writers import write_table

# Maximum number of subcells per split.
BRANCHING = 1024
MIN_PROBES = 16

_SAMPLES_PER_CENTROID = 24
# Cells are split until none has more than this multiple of the target number of distinct vectors.
_OVERSIZE_FACTOR = 8
_CALIBRATION_QUERIES = 200
# Beyond this many probed cells, an IN filter would prune too few files to justify its size.
_MAX_LISTED_CELLS = 10_000
_PROBES_PER_CHUNK = 2**18


@dataclass(frozen=True, eq=False)
class CellIndex:
    """A k-means tree index, stored as `centres` (parent, cell, centre, level) and `members` (id, embedding, cell)."""

    centres: DataFrame
    members: DataFrame
    levels: int
    dimensions: int
    probes: int = MIN_PROBES

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str,
        cell_size: int | None = None,
        recall: float = 0.97,
        seed: int = 42,
    ) -> "CellIndex":
        """Index a materialized table of (id, embedding) at `path`. `cell_size` defaults to about sqrt(n) for n vectors.

        Each level scans the vectors in place. They are shuffled and written once, when the tree is complete.
        The probe count is doubled until a sample of the vectors reaches the target `recall`, and is then saved.
        The centroids are written last and commit the build, so a failed build leaves the previous index usable.
        """
        centroid_table = VersionedTable(vectors.sparkSession, f"{path}/centres")
        levels = []
        assigned = vectors.select(
            "id", "embedding", lit(0).cast("bigint").alias("cell")
        )
        sizes, max_size, dimensions = _estimate_cell_sizes(assigned)
        cell_size = cell_size or max(math.isqrt(max_size), 1)
        while not levels or max_size > _OVERSIZE_FACTOR * cell_size:
            levels.append(
                materialize(_split_cells(assigned, sizes, cell_size, seed, len(levels)))
            )
            routed = _descend_one_level(
                assigned.withColumn("cells", array("cell")),
                levels[-1],
                dimensions,
                probes=1,
            )
            assigned = routed.select("id", "embedding", col("cells")[0].alias("cell"))
            sizes, max_size, _ = _estimate_cell_sizes(assigned)
        # Sorting by cell lets Parquet skip the cells that no query probes. Rebalancing splits skewed cells.
        members_path = f"{path}/members/{centroid_table.next_version()}/{len(levels)}"
        assigned = write_table(
            assigned.hint("rebalance", "cell").sortWithinPartitions("cell"),
            members_path,
        )
        index = cls(union_all(*levels), assigned, len(levels), dimensions)
        index = index.calibrated(recall, seed) if recall else index
        centroid_table.replace(
            index.centres, note=json.dumps([index.levels, dimensions, index.probes])
        )
        return index

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CellIndex":
        centroid_table = VersionedTable(spark, f"{path}/centres")
        levels, dimensions, probes = json.loads(centroid_table.note())
        members = spark.read.parquet(
            f"{path}/members/{centroid_table.next_version() - 1}/{levels}"
        )
        return cls(centroid_table.read(), members, levels, dimensions, probes)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return VersionedTable(spark, f"{path}/centres").exists()

    def with_cells(self, queries: DataFrame, probes: int) -> DataFrame:
        """Add a `cells` column by beam search, keeping each query's `probes` nearest subcells at every level."""
        routed = queries.withColumn("cells", array(lit(0).cast("bigint")))
        for level in range(self.levels):
            routed = _descend_one_level(
                routed,
                self.centres.filter(col("level") == level),
                self.dimensions,
                probes,
            )
        return routed

    def search(
        self, queries: DataFrame, k: int = DEFAULT_TOP_K, probes: int | None = None
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours. Probes at least ten cells to ensure ten hits."""
        routed = materialize(
            self.with_cells(queries, max(probes or self.probes, DEFAULT_TOP_K))
        )
        probed_cells = [
            str(row[0])
            for row in routed.select(explode("cells"))
            .distinct()
            .take(_MAX_LISTED_CELLS)
        ]
        cell_filter = (
            f"cell IN ({', '.join(probed_cells)})"
            if 0 < len(probed_cells) < _MAX_LISTED_CELLS
            else "true"
        )
        return search_cells(routed, self.members.filter(cell_filter), k)

    def calibrated(
        self, recall: float, seed: int, sample_size: int = _CALIBRATION_QUERIES
    ) -> "CellIndex":
        """Return a copy of the index with enough probes to reach `recall` on about `sample_size` indexed vectors."""
        sample = sample_vectors(self.members, self.members.count(), sample_size, seed)
        queries = materialize(as_queries(sample))
        probes = self.probes
        exact_hits = materialize(
            exact_search(queries, self.members, DEFAULT_TOP_K + 1).filter(
                col("distance") > 0
            )
        )
        hit_cells = materialize(
            exact_hits.join(self.members.select("id", "cell"), "id")
        )
        measured_recall = coalesce(
            avg(array_contains("cells", col("cell")).cast("int")), lit(1)
        )
        while (
            hit_cells.join(self.with_cells(queries, probes), "query_id")
            .agg(measured_recall)
            .first()[0]
            < recall
        ):
            probes *= 2
        return replace(self, probes=probes)


def _estimate_cell_sizes(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the approximate distinct vector count per cell, the maximum count, and the embedding dimension."""
    size = approx_count_distinct(xxhash64("embedding"))
    length = F.max(F.size("embedding"))
    sizes = materialize(
        vectors.groupBy("cell").agg(size.alias("size"), length.alias("length"))
    )
    max_size, dimensions = sizes.agg(F.max("size"), F.max("length")).first()
    return sizes, max_size or 0, dimensions or 0


def _split_cells(
    vectors: DataFrame, sizes: DataFrame, cell_size: int, seed: int, level: int
) -> DataFrame:
    """Fit subcell centroids on a sample of each cell's distinct vectors. A small cell gets a single subcell."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        centroids = fit_local_centroids(
            to_matrix(sample.sort_by("lot")["embedding"]),
            sample["parts"][0].as_py(),
            seed,
        )
        return pa.table(
            {
                "parent": sample["cell"][: len(centroids)],
                "centre": from_matrix(centroids),
            }
        )

    num_subcells = least(ceil(col("size") / cell_size), lit(BRANCHING))
    sample_hash = seeded_hash(seed + level, "embedding")
    sample = vectors.join(sizes, "cell").filter(
        pmod(sample_hash, "size") < num_subcells * _SAMPLES_PER_CENTROID
    )
    sample = sample.select(
        "cell", "embedding", num_subcells.alias("parts"), sample_hash.alias("lot")
    ).distinct()
    centroids = sample.groupBy("cell").applyInArrow(
        fit_centroids, "parent bigint, centre array<double>"
    )
    return centroids.select(
        "parent",
        xxhash64("parent", "centre").alias("cell"),
        "centre",
        lit(level).alias("level"),
    )


def _descend_one_level(
    df: DataFrame, centroids: DataFrame, dimensions: int, probes: int
) -> DataFrame:
    schema = extend_schema(df.drop("cells"), "cells array<bigint>")
    return apply_model(
        df,
        col("cells"),
        centroids,
        dimensions,
        partial(_find_nearest_subcells, probes),
        schema,
    )


def _find_nearest_subcells(probes: int, level: pa.Table) -> BatchTransform:
    """Return a batch transform that replaces each row's `cells` with the `probes` nearest of their subcells."""
    level = level.sort_by([("parent", "ascending"), ("cell", "ascending")])
    parents = level["parent"].to_numpy()
    cells = level["cell"].to_numpy()
    centroids = to_matrix(level["centre"])

    def descend(batch: pa.Table) -> pa.Table:
        points = to_matrix(batch["embedding"])
        probed_cells = pc.list_flatten(batch["cells"]).to_numpy()
        rows_by_cell = pc.list_parent_indices(batch["cells"]).to_numpy()[
            probed_cells.argsort()
        ]
        candidates, (unique_cells, counts) = [
            (rows_by_cell[:0], cells[:0], np.zeros(0))
        ], np.unique(probed_cells, return_counts=True)
        for parent, pending_rows in zip(
            unique_cells, np.split(rows_by_cell, counts.cumsum())
        ):
            children = slice(*np.searchsorted(parents, [parent, parent + 1]))
            for scores in (
                iter_centroid_scores(points[pending_rows], centroids[children])
                if len(cells[children])
                else ()
            ):
                kth = min(probes, scores.shape[1]) - 1
                nearest = (
                    scores.argpartition(kth)[:, :probes]
                    if kth
                    else scores.argmin(axis=1, keepdims=True)
                )
                row_idx = pending_rows[: len(scores)].repeat(nearest.shape[1])
                pending_rows = pending_rows[len(scores) :]
                candidates.append(
                    (
                        row_idx,
                        cells[children][nearest].ravel(),
                        np.take_along_axis(scores, nearest, 1).ravel(),
                    )
                )
        row_idx, cell_ids, candidate_scores = map(np.concatenate, zip(*candidates))
        top_idx = top_k_indices_per_query(row_idx, candidate_scores, probes)
        offsets = np.searchsorted(row_idx[top_idx], np.arange(len(batch) + 1)).astype(
            np.int32
        )
        return batch.drop_columns("cells").append_column(
            "cells", pa.ListArray.from_arrays(offsets, cell_ids[top_idx])
        )

    def descend_in_chunks(batch: pa.Table) -> pa.Table:
        step = max(_PROBES_PER_CHUNK // probes, 1)
        return pa.concat_tables(
            descend(batch.slice(start, step))
            for start in range(0, max(len(batch), 1), step)
        )

    return descend_in_chunks
