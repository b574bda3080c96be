import numpy as np
import pytest
from pyspark.sql.functions import lit

from buyerpulse.llm import jobs
from buyerpulse.llm.neighbours import BitIndex
from tests.support import table, to_sorted_tuples

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 24,
    [None] + [1.0] * 23,
    [float("nan")] * 24,
    [float("inf")] * 24,
    [1.0] * 5,
]


def vectors(spark, embeddings: list):
    return table(
        spark,
        "embeddings",
        [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(embeddings)
        ],
    )


def check_hits_and_get_recall(hits: list[tuple], matrix: np.ndarray, k: int) -> float:
    """Check the order and scores of the hits, and return recall@k against exact search."""
    true_positives = 0
    for query_id in range(0, len(matrix), 20):
        query_hits, scores = [hit for hit in hits if hit[0] == query_id], (
            matrix * matrix[query_id]
        ).sum(axis=1)
        nearest_ids = [
            vec_id for vec_id in np.argsort(-scores, stable=True) if vec_id != query_id
        ][:k]
        assert [hit[1] for hit in query_hits] == list(range(1, len(nearest_ids) + 1))
        assert query_hits == sorted(query_hits, key=lambda hit: (-hit[3], hit[2]))
        assert [hit[3] for hit in query_hits] == pytest.approx(
            scores[[hit[2] for hit in query_hits]], rel=1e-12
        )
        true_positives += len({hit[2] for hit in query_hits}.intersection(nearest_ids))
    return true_positives / len(hits) if hits else 1


@pytest.mark.parametrize(
    ("size", "tile_values"), [(1, 1 << 20), (7, 1 << 20), (2000, 1 << 20), (400, 400)]
)
def test_search_against_brute_force(spark, size, tile_values):
    rng = np.random.default_rng(1)
    matrix = np.float32(
        (rng.normal(size=(size, 24)) + 0.5) * rng.uniform(0.5, 2, (size, 1))
    ).astype(float)
    matrix[::3] = matrix[0]
    df = vectors(spark, matrix.tolist() + INVALID_EMBEDDINGS)
    df = (
        df.union(df)
        .union(df.withColumn("vec_id", lit(None)))
        .withColumn("score", lit("extra"))
    )
    queries = df.filter(f"vec_id % 20 = 0 OR vec_id >= {size}")
    hits = to_sorted_tuples(BitIndex.build(df).search(queries, tile_values=tile_values))
    assert all(
        query_id < size and neighbour_id < size for query_id, _, neighbour_id, _ in hits
    )
    assert check_hits_and_get_recall(hits, matrix, 20) >= 0.95


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = to_sorted_tuples(
        spark.read.parquet(f"{large_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    assert (
        check_hits_and_get_recall(
            to_sorted_tuples(jobs.nearest_embeddings(spark, large_dir)),
            np.array([row[1] for row in rows]),
            20,
        )
        >= 0.98
    )


def test_empty_index_returns_no_hits(spark):
    assert (
        to_sorted_tuples(
            BitIndex.build(vectors(spark, [])).search(vectors(spark, [[1.0]]))
        )
        == []
    )
