"""Jobs that build the vector store and answer analysts' questions from it.

Search-only jobs use the store saved in `out_dir`, building it first if it does not exist.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from buyerpulse.models.chat import LanguageModel
from buyerpulse.models.encoders import Encoder
from buyerpulse.operators.relational import drop_nulls, null_safe_anti_join
from buyerpulse.plans.inputs import Inputs
from buyerpulse.search import clusters
from buyerpulse.search.answers import answer_prompts, build_prompts
from buyerpulse.search.documents import DOCUMENT_COLUMNS, POST, is_recent_arrival
from buyerpulse.search.graph import find_all_neighbors
from buyerpulse.search.index import CellIndex
from buyerpulse.search.store import VectorStore, question_hits
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sinks.scratch import materialize

_VECTOR_STORE_NAME = "vector_store"


def get_or_create_vector_store(
    inputs: Inputs, outputs: Outputs, encoder: Encoder | None = None
) -> VectorStore:
    """Return the vector store in the output directory, building it from all documents if it does not exist."""
    store = VectorStore(
        inputs.spark, outputs.path(_VECTOR_STORE_NAME), encoder or inputs.encoder
    )
    if not store.exists():
        store.build(inputs.documents())
    return store


def _retrieve_and_build_prompts(store: VectorStore, questions: DataFrame) -> DataFrame:
    return build_prompts(questions, materialize(store.search(questions)), store.read())


def render_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all reviews, articles and posts as labelled text blocks with metadata."""
    return Inputs(spark, data_dir).documents().select(*DOCUMENT_COLUMNS)


def build_vector_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Embed all documents, overwrite the vector store and return its saved contents."""
    inputs = Inputs(spark, data_dir)
    store = VectorStore(
        spark,
        Outputs(spark, out_dir).path(_VECTOR_STORE_NAME),
        encoder or inputs.encoder,
    )
    store.build(inputs.documents())
    return store.read().select(*DOCUMENT_COLUMNS, "embedding")


def update_vector_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: int = 7,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Embed and append missing reviews and articles, and replace the stored posts with those from the last `days`.

    If the store does not exist, it is first built from each source's documents, excluding that source's last `days`.
    """
    inputs = Inputs(spark, data_dir)
    documents = inputs.documents()
    is_recent = is_recent_arrival(documents, days)
    store = VectorStore(
        spark,
        Outputs(spark, out_dir).path(_VECTOR_STORE_NAME),
        encoder or inputs.encoder,
    )
    if not store.exists():
        store.build(documents.filter(~is_recent))
    store.update(documents.filter(is_recent | (col("kind") != POST)))
    return store.read().select("doc_id", "source", "load_no", "embedding")


def similarity_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Return the ten nearest documents for each analyst question using exact search."""
    inputs = Inputs(spark, data_dir)
    return get_or_create_vector_store(inputs, Outputs(spark, out_dir), encoder).search(
        inputs.table("analyst_questions")
    )


def approx_similarity_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    probes: int | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Return the approximate ten nearest documents per question, using an index saved once per store version.

    `probes` is the number of cells searched per question and defaults to the value calibrated at index build time.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    store = get_or_create_vector_store(inputs, outputs, encoder)
    path = outputs.path(f"vector_index/load={store.loads()}")
    if not CellIndex.exists(spark, path):
        CellIndex.build(store.vectors(), path)
    questions = store.embed_questions(inputs.table("analyst_questions"))
    return question_hits(CellIndex.load(spark, path).search(questions, probes=probes))


def bulk_similarity_search(
    spark: SparkSession, data_dir: str, *, dimensions: int = 64
) -> DataFrame:
    """Find ten approximate nearest neighbours per precomputed embedding, excluding malformed or non-finite vectors."""
    finite_count = size(
        F.filter("embedding", lambda value: F.abs(value) < float("inf"))
    )
    embeddings = Inputs(spark, data_dir).table("embeddings")
    valid_embeddings = embeddings.filter(
        (size("embedding") == dimensions) & (finite_count == dimensions)
    )
    hits = find_all_neighbors(valid_embeddings.withColumnRenamed("vec_id", "id"))
    return hits.withColumnsRenamed({"query_id": "vec_id", "id": "neighbor_id"})


def cluster_document_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Group the stored documents from all sources into `k` clusters with k-means, and save the centroids."""
    outputs = Outputs(spark, out_dir)
    vectors = get_or_create_vector_store(Inputs(spark, data_dir), outputs).vectors()
    clustering = clusters.k_means(vectors, k, seed)
    outputs.save(
        "cluster_centres",
        clusters.centroids_to_dataframe(spark, clustering.means, clustering.sizes),
    )
    outputs.report(
        "cluster_document_vectors", passes=clustering.passes, cost=clustering.cost
    )
    assignments = clusters.assign_clusters(
        vectors, clustering.centres, clustering.means
    )
    return assignments.select(col("id").alias("doc_id"), "cluster_id", "distance")


def question_prompts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Build and save a prompt for each question, with its ten nearest documents as context."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    return outputs.save(
        "prompts",
        _retrieve_and_build_prompts(
            get_or_create_vector_store(inputs, outputs, encoder),
            inputs.table("analyst_questions"),
        ),
    )


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: Sequence[LanguageModel],
    encoder: Encoder | None = None,
) -> DataFrame:
    """Answer each question, trying `models` in order until one succeeds, and store the answers.

    Reruns skip answered questions and retry those for which every model failed.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    questions = inputs.table("analyst_questions")
    answers = outputs.versioned("answers", ["question_id"])
    if answers.exists():
        questions = null_safe_anti_join(
            questions, drop_nulls(answers.read(), "answer"), answers.key
        )
    answers.update(
        answer_prompts(
            _retrieve_and_build_prompts(
                get_or_create_vector_store(inputs, outputs, encoder), questions
            ),
            models,
        )
    )
    return answers.read()
