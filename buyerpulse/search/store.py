"""The vector store: a table of documents with their embeddings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, col, lit

from buyerpulse.models.encoders import Encoder
from buyerpulse.operators.relational import compute_once, rows_in, null_safe_anti_join
from buyerpulse.search.documents import DOCUMENT_COLUMNS, POST
from buyerpulse.search.nearest import DEFAULT_TOP_K, exact_search
from buyerpulse.sinks.scratch import materialize
from buyerpulse.sinks.versioned import VersionedTable
from buyerpulse.sinks.writers import read_with_schema_of, write_table


def _is_post() -> Column:
    return col("kind") == POST


class VectorStore:
    """Stores reviews and articles incrementally in a versioned table, and posts as a full snapshot per version.

    A load becomes visible only once its table version is committed, so a failed load leaves the previous version
    searchable. The store records its encoder's fingerprint and rejects reads and updates with a different encoder.
    """

    def __init__(self, spark: SparkSession, path: str, encoder: Encoder):
        self.encoder = encoder
        self.table = VersionedTable(spark, path)

    def exists(self) -> bool:
        return self.table.exists()

    def loads(self) -> int:
        """Return the number of loads that have changed the store."""
        return self.table.next_version()

    def read(self) -> DataFrame:
        """Return the current documents with their `embedding`, `kind` and the `load_no` that embedded them."""
        non_posts = self.table.read()
        if self.table.note() != self.encoder.fingerprint:
            raise ValueError(
                f"The store at {self.table.path} was built with another encoder"
            )
        return non_posts.unionByName(
            read_with_schema_of(non_posts, self._posts_path(self.loads() - 1))
        )

    def build(self, documents: DataFrame) -> None:
        """Embed the documents and overwrite the store with them."""
        self.table.replace(
            self._set_posts_aside(self._embed(documents)), note=self.encoder.fingerprint
        )

    def update(self, documents: DataFrame) -> None:
        """Append new reviews and articles, and replace the posts snapshot with the given posts.

        Only new documents are embedded, and the write is skipped if nothing has changed.
        """
        existing = self.read()
        new_docs = materialize(null_safe_anti_join(documents, existing, ["doc_id"]))
        old_posts = existing.filter(_is_post())
        post_ids = materialize(documents.filter(_is_post()).select("doc_id"))
        if not (
            new_docs.isEmpty()
            and null_safe_anti_join(old_posts, post_ids, ["doc_id"]).isEmpty()
        ):
            updates = self._embed(new_docs).unionByName(
                rows_in(old_posts, post_ids, ["doc_id"])
            )
            self.table.update(
                self._set_posts_aside(updates), note=self.encoder.fingerprint
            )

    def embed_questions(self, questions: DataFrame) -> DataFrame:
        """Embed questions as (query_id, embedding), dropping those whose embedding is null or all zeros."""
        return (
            compute_once(questions, "embedding", self.encoder.embed(col("question")))
            .filter((array_min("embedding") != 0) | (array_max("embedding") != 0))
            .select(col("question_id").alias("query_id"), "embedding")
        )

    def vectors(self) -> DataFrame:
        return self.read().select(col("doc_id").alias("id"), "embedding")

    def search(self, questions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the exact `k` nearest documents for each question."""
        return question_hits(
            exact_search(self.embed_questions(questions), self.vectors(), k)
        )

    def _embed(self, documents: DataFrame) -> DataFrame:
        embedding = self.encoder.embed(col("text"))
        load_no = lit(self.loads() + 1)
        return documents.select(
            *DOCUMENT_COLUMNS,
            embedding.alias("embedding"),
            "kind",
            load_no.alias("load_no"),
        )

    def _set_posts_aside(self, documents: DataFrame) -> DataFrame:
        """Write the posts snapshot for the next version and return the remaining documents."""
        write_table(documents.filter(_is_post()), self._posts_path(self.loads()))
        return documents.filter(~_is_post())

    def _posts_path(self, version: int) -> str:
        return f"{self.table.path}/posts/{version}"


def question_hits(hits: DataFrame) -> DataFrame:
    """Rename the id columns of search results to `question_id` and `doc_id`."""
    return hits.withColumnsRenamed({"query_id": "question_id", "id": "doc_id"})
