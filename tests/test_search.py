import io
import json
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, raise_error

from buyerpulse.models.chat import ChatEndpoint
from buyerpulse.models.encoders import WordVectorEncoder
from buyerpulse.plans import search
from buyerpulse.search import graph
from buyerpulse.search.clusters import assign_clusters, k_means
from buyerpulse.search.index import CellIndex
from buyerpulse.search.nearest import exact_search, search_cells
from buyerpulse.search.store import VectorStore
from tests.support import (
    assert_same_rows,
    at,
    to_records,
    report,
    settings,
    run_reference_sql,
    table,
    to_sorted_tuples,
    write_inputs,
)

ENCODER = WordVectorEncoder(["bad", "good"], np.array([[0.0, 1.0], [1.0, 0.0]]))
DOCUMENTS = "doc_id string, source string, text string, metadata map<string,string>, kind string"


def vectors(spark, matrix, id_col="id"):
    rows = [{id_col: i, "embedding": row} for i, row in enumerate(matrix.tolist())]
    return table(spark, f"{id_col} bigint, embedding array<float>", rows)


def pairwise_distances(queries, candidates):
    return np.linalg.norm(
        np.float32(queries).astype(float)[:, None]
        - np.float32(candidates).astype(float),
        axis=2,
    )


def brute_force_knn(queries, candidates, k):
    return [
        {
            "query_id": query_id,
            "hit_rank": rank + 1,
            "id": int(hit_id),
            "distance": float(distances[hit_id]),
        }
        for query_id, distances in enumerate(pairwise_distances(queries, candidates))
        for rank, hit_id in enumerate(distances.argsort(kind="stable")[:k])
    ]


@pytest.fixture(scope="module")
def crowd():
    """Return skewed vectors (a third identical, some zero) and a mix of exact-match and random queries."""
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 8))
    matrix[::3], matrix[1::100] = matrix[0], 0
    return matrix, np.vstack([matrix[:10], rng.normal(size=(30, 8))])


@pytest.mark.parametrize("max_broadcast", [1000, 5], ids=["broadcast", "shuffled"])
def test_exact_search_matches_brute_force(spark, crowd, max_broadcast):
    matrix, queries = crowd
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 170}):
        queries_df = vectors(spark, queries, "query_id")
        vectors_df = vectors(spark, matrix).repartition(3)
        hits_df = exact_search(queries_df, vectors_df, 10, max_broadcast)
        assert_same_rows(hits_df, brute_force_knn(queries, matrix, 10))


def test_tiled_search_of_large_cell_matches_brute_force(spark, crowd):
    matrix, queries = crowd
    probes_df = vectors(spark, queries, "query_id").withColumn(
        "cells", array(lit(7), lit(8))
    )
    hits_df = search_cells(
        probes_df, vectors(spark, matrix).withColumn("cell", lit(7)), 10, tile_rows=30
    )
    assert_same_rows(hits_df, brute_force_knn(queries, matrix, 10))


def test_index_probes_enough_cells_to_return_k_hits(spark, tmp_path):
    matrix = np.random.default_rng(1).normal(size=(12, 4))
    CellIndex.build(vectors(spark, matrix), str(tmp_path), cell_size=1)
    hits_df = CellIndex.load(spark, str(tmp_path)).search(
        vectors(spark, matrix[:2], "query_id"), probes=1
    )
    assert_same_rows(hits_df, brute_force_knn(matrix[:2], matrix, 10))


@pytest.mark.parametrize("max_broadcast", [10**6, 0], ids=["broadcast", "joined"])
def test_index_splits_large_cells_and_calibrates_probes(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr("buyerpulse.search.index.BRANCHING", 14)
    monkeypatch.setattr("buyerpulse.models.tables.MAX_BROADCAST_VALUES", max_broadcast)
    queries, matrix = np.split(np.random.default_rng(1).normal(size=(2040, 16)), [40])
    CellIndex.build(vectors(spark, matrix), str(tmp_path), cell_size=10)
    index = CellIndex.load(spark, str(tmp_path))
    assert (
        index.levels == 2
        and 16 < index.probes < index.members.select("cell").distinct().count()
    )
    hits = set(
        to_sorted_tuples(
            index.search(vectors(spark, queries, "query_id")), "query_id", "id"
        )
    )
    assert (
        np.mean(
            [
                (hit["query_id"], hit["id"]) in hits
                for hit in brute_force_knn(queries, matrix, 10)
            ]
        )
        >= 0.9
    )


def test_approximate_search_meets_recall_target_and_reuses_index(
    spark, data_dir, tmp_path
):
    exact_hits = run_reference_sql(data_dir, "similarity_search")
    kth_distances = {
        row["question_id"]: row["distance"]
        for row in sorted(exact_hits, key=lambda row: row["hit_rank"])
    }
    hits = to_sorted_tuples(search.approx_similarity_search(spark, data_dir, tmp_path))
    assert [hit[:2] for hit in hits] == sorted(
        (row["question_id"], row["hit_rank"]) for row in exact_hits
    )
    assert (
        np.mean(
            [
                distance <= kth_distances[question_id] + 1e-6
                for question_id, _, _, distance in hits
            ]
        )
        >= 0.9
    )
    files_before = sorted(tmp_path.rglob("*"))
    assert (
        to_sorted_tuples(search.approx_similarity_search(spark, data_dir, tmp_path))
        == hits
    )
    assert sorted(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("size", [1, 4, 1500])
def test_bulk_search_against_brute_force(spark, tmp_path, size):
    matrix = np.random.default_rng(1).normal(size=(size, 64))
    matrix[::3] = matrix[0]
    invalid_embeddings = [
        None,
        [],
        [1.0] * 63,
        [None] + [1.0] * 63,
        [float("nan")] * 64,
        [float("-inf")] * 64,
    ]
    rows = [
        {"vec_id": i, "embedding": row}
        for i, row in enumerate(matrix.tolist() + invalid_embeddings)
    ]
    hits = to_sorted_tuples(
        search.bulk_similarity_search(spark, write_inputs(tmp_path, embeddings=rows))
    )
    exact_distances = pairwise_distances(matrix, matrix)
    k = min(10, size - 1)
    assert [hit[:2] for hit in hits] == [
        (query_id, rank + 1) for query_id in range(size) for rank in range(k)
    ]
    assert len(
        {(query_id, hit_id) for query_id, _, hit_id, _ in hits if query_id != hit_id}
    ) == len(hits)
    assert [hit[3] for hit in hits] == pytest.approx(
        [exact_distances[query_id, hit_id] for query_id, _, hit_id, _ in hits]
    )
    kth_distances = np.sort(exact_distances)[:, k]
    assert sum(
        distance <= kth_distances[query_id] + 1e-6 for query_id, _, _, distance in hits
    ) >= 0.9 * len(hits)


def test_document_clustering_converges(spark, data_dir, tmp_path):
    assignments = to_sorted_tuples(
        search.cluster_document_vectors(spark, data_dir, tmp_path)
    )
    embeddings = sorted(
        (row["doc_id"], row["embedding"])
        for row in run_reference_sql(data_dir, "build_vector_index")
    )
    assert [row[0] for row in assignments] == [row[0] for row in embeddings]
    points = np.array([row[1] for row in embeddings])
    labels = np.array([row[1] for row in assignments])
    centroid_distances = np.linalg.norm(
        points[:, None] - [points[labels == n].mean(axis=0) for n in range(20)], axis=2
    )
    assigned_distances = centroid_distances[np.arange(len(points)), labels]
    assert [row[2] for row in assignments] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances == centroid_distances.min(axis=1)) >= 0.98
    assert (assigned_distances**2).sum() <= 0.65 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert report(tmp_path, "cluster_document_vectors")["cost"] == pytest.approx(
        (assigned_distances**2).sum()
    )


def test_fewer_distinct_vectors_than_clusters(spark):
    vectors_df = vectors(spark, np.repeat(np.eye(3), 50, axis=0))
    model = k_means(vectors_df, 20)
    assert (
        len(
            set(
                to_sorted_tuples(
                    assign_clusters(vectors_df, model.centres), "cluster_id", "distance"
                )
            )
        )
        == 3
    )
    assert model.cost == 0


def test_k_means_has_no_empty_clusters_on_skewed_data(spark):
    embedding_expr = "if(id < 100, array(float(sin(id)), float(cos(id))), array(0f, 0f)) AS embedding"
    model = k_means(spark.range(300_000).selectExpr("id", embedding_expr), 20)
    assert np.count_nonzero(model.sizes) == 20


def test_update_backfills_all_reviews_into_stale_store(spark, tmp_path):
    for days in (10, 40):
        reviews = [{"review_id": day, "loaded_at": at(day)} for day in range(days)]
        data_dir = write_inputs(tmp_path, labelled_reviews=reviews)
        load_numbers = to_sorted_tuples(
            search.update_vector_index(spark, data_dir, tmp_path, encoder=ENCODER),
            "load_no",
        )
    assert load_numbers == [(1,)] * 2 + [(2,)] * 8 + [(3,)] * 30


def test_update_embeds_only_new_documents_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def make_documents_df(text, *doc_ids):
        return table(
            spark,
            DOCUMENTS,
            [
                {"doc_id": doc_id, "text": text, "kind": doc_id.split(":")[0]}
                for doc_id in doc_ids
            ],
        )

    store = VectorStore(spark, str(tmp_path), ENCODER)
    store.build(make_documents_df("Good", "review:1", "post:1", "post:2"))
    updates_df = make_documents_df("bad", "review:1", "news:1", "post:2", "post:3")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="no encoder"):
        patch.setattr(
            WordVectorEncoder,
            "embed",
            lambda *_: raise_error("no encoder").cast("array<float>"),
        )
        store.update(updates_df)
    question_df = table(
        spark, "analyst_questions", [{"question_id": 1, "question": "good?"}]
    )
    assert to_sorted_tuples(store.search(question_df), "hit_rank", "doc_id") == [
        (1, "post:1"),
        (2, "post:2"),
        (3, "review:1"),
    ]
    for _ in range(2):
        store.update(updates_df)
        assert to_sorted_tuples(store.read(), "doc_id", "load_no", "embedding") == [
            ("news:1", 2, [0, 1]),
            ("post:2", 1, [1, 0]),
            ("post:3", 2, [0, 1]),
            ("review:1", 1, [1, 0]),
        ]
    assert store.loads() == 2
    with pytest.raises(ValueError, match="another encoder"):
        VectorStore(
            spark, str(tmp_path), WordVectorEncoder(["good"], np.ones((1, 2)))
        ).read()


def test_prompts_include_full_context_and_question(spark, data_dir):
    prompts_df = search.question_prompts(spark, data_dir)
    assert_same_rows(
        prompts_df.drop("prompt"), run_reference_sql(data_dir, "question_contexts")
    )
    for row in to_records(prompts_df):
        assert row["prompt"].endswith(
            f"Context:\n{row['context']}\n\nQuestion:\n{row['question']}\n\nAnswer:"
        )


def test_answer_questions_uses_fallback_model_and_retries_only_unanswered(
    spark, tmp_path
):
    @dataclass
    class FakeChatModel:
        """Fake language model that raises TimeoutError unless the prompt contains `word`."""

        name: str
        word: str

        def complete(self, prompt):
            if self.word not in prompt:
                raise TimeoutError("busy")
            return f"about {self.word}"

    questions = [
        {"question_id": i, "question": f"good {word}", "asked_at": at()}
        for i, word in enumerate("XYZ")
    ]
    data_dir = write_inputs(
        tmp_path, analyst_questions=questions, labelled_reviews=[{"review_id": 1}]
    )
    models = [FakeChatModel("one", "X"), FakeChatModel("two", "Y")]
    answers_df = search.answer_questions(
        spark, data_dir, tmp_path, models=models, encoder=ENCODER
    )
    assert to_sorted_tuples(answers_df, "question_id", "answer", "errors") == [
        (0, "about X", []),
        (1, "about Y", ["one: TimeoutError: busy"]),
        (2, None, ["one: TimeoutError: busy", "two: TimeoutError: busy"]),
    ]
    answers_df = search.answer_questions(
        spark,
        data_dir,
        tmp_path,
        models=[FakeChatModel("later", "good")],
        encoder=ENCODER,
    )
    assert to_sorted_tuples(answers_df, "question_id", "model") == [
        (0, "one"),
        (1, "two"),
        (2, "later"),
    ]


def test_chat_endpoint_sends_prompt_with_api_key(monkeypatch):
    # The URL, API key and response are fake; no network request is made.
    captured_requests = []

    def fake_urlopen(request, timeout):
        captured_requests.append(request)
        return io.StringIO('{"choices": [{"message": {"content": "Fine."}}]}')

    monkeypatch.setenv("CHAT_KEY", "not-a-real-key")
    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert (
        ChatEndpoint(
            "small", "https://models.example/chat/completions", "CHAT_KEY"
        ).complete("How?")
        == "Fine."
    )
    assert captured_requests[0].get_header("Authorization") == "Bearer not-a-real-key"
    assert json.loads(captured_requests[0].data)["messages"] == [
        {"role": "user", "content": "How?"}
    ]


@pytest.mark.parametrize("probes", [5, 1000])
def test_search_shards_returns_top_k_per_shard_regardless_of_probe_count(
    spark, tmp_path, probes
):
    matrix = np.random.default_rng(1).normal(size=(600, 16))
    index = CellIndex.build(
        vectors(spark, matrix), str(tmp_path), cell_size=20, recall=0
    )
    assigned_cells = np.array(
        [cell for _, cell in to_sorted_tuples(index.members, "id", "cell")]
    )
    probed_cells = to_sorted_tuples(
        index.with_cells(vectors(spark, matrix), probes), "id", "cells"
    )
    expected = [
        {"query_id": query_id, "id": int(hit_id), "distance": float(distances[hit_id])}
        for (query_id, cells), distances in zip(
            probed_cells, pairwise_distances(matrix, matrix), strict=True
        )
        for shard in range(3)
        for hit_id in sorted(
            np.flatnonzero(
                np.isin(assigned_cells, cells) & (assigned_cells % 3 == shard)
            ),
            key=distances.item,
        )[:4]
    ]
    assert_same_rows(graph._search_shards(index, 4, probes, shards=3), expected)


def test_multilevel_index_writes_members_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("buyerpulse.search.index.BRANCHING", 6)
    index = CellIndex.build(
        vectors(spark, np.random.default_rng(1).normal(size=(600, 4))),
        str(tmp_path),
        10,
        recall=0,
    )
    members_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{tmp_path}/members"
    )
    assert index.levels > 1 and to_sorted_tuples(members_df, "id") == [
        (i,) for i in range(600)
    ]
