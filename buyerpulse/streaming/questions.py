"""Streaming vector search for analyst questions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from buyerpulse.search.store import VectorStore
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.streaming.landing import foreach_batch

HITS_TABLE = "question_hits"


def search_questions(
    questions: DataFrame, outputs: Outputs, store: VectorStore
) -> DataStreamWriter:
    """Append the nearest documents for each incoming question, scanning the vector store once per batch."""
    table = outputs.versioned(HITS_TABLE)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.update(
            store.search(batch).join(
                batch.select("question_id", "asked_at"), "question_id"
            ),
            batch_id,
        )

    return foreach_batch(questions, process_batch, outputs, HITS_TABLE)
