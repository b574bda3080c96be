"""Connected components of an edge list, with in-memory and distributed implementations."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from buyerpulse.llm.storage import store


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (left, right) node pair and return the updated roots. A root is the smallest node in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(edges: DataFrame, num_nodes: int) -> DataFrame:
    """Return each non-root node with the smallest node in its component as `component_id`. Each edge must link a
    `node` to a smaller `other`. `num_nodes` is an estimate, used only to size the intermediate tables.

    Alternates large-star and small-star steps until every component is a star, which takes about log n iterations
    even for a chain (Kiveris et al., 2014). Neighbors are aggregated and joined, never collected into a list.
    """
    while True:
        edges = store(edges.distinct(), num_nodes)
        symmetric_edges = edges.union(edges.select("other", "node"))
        node_stats = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("least"), count("*").alias("degree")
        )
        if node_stats.filter("least < node AND degree > 1").isEmpty():
            return edges.withColumnRenamed("other", "component_id")
        large_star = symmetric_edges.filter("other > node").join(node_stats, "node")
        large_star = large_star.select(
            col("other").alias("node"), least("node", "least").alias("other")
        )
        min_neighbors = large_star.groupBy("node").agg(F.min("other").alias("least"))
        neighbor_edges = (
            large_star.join(min_neighbors, "node")
            .filter("other > least")
            .select("other", "least")
        )
        edges = min_neighbors.union(neighbor_edges).toDF("node", "other")
