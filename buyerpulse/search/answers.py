"""Retrieval-augmented generation: build prompts from search hits and answer them with a language model."""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    format_string,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buyerpulse.models.chat import PROMPT_FORMAT, LanguageModel
from buyerpulse.session import get_task_slots

INSTRUCTIONS = (
    "Act as a market intelligence analyst. Answer the question from the context below and nothing else: "
    "bring in no outside knowledge. Write plain prose, without bullet points, headings or sections."
)

_ANSWER_SCHEMA = "question_id bigint, question string, answer string, model string, errors array<string>"


def build_prompts(
    questions: DataFrame,
    hits: DataFrame,
    documents: DataFrame,
    instructions: str = INSTRUCTIONS,
) -> DataFrame:
    """Build a `prompt` for each question with hits, along with their `doc_ids` and full texts as `context`.

    Pass materialized `hits`, so that Spark knows they are small and can broadcast them to avoid a shuffle join.
    """
    sorted_hits = sort_array(collect_list(struct("hit_rank", "doc_id", "text")))
    contexts = (
        hits.join(documents.select("doc_id", "text"), "doc_id")
        .groupBy("question_id")
        .agg(
            sorted_hits["doc_id"].alias("doc_ids"),
            array_join(sorted_hits["text"], "\n\n").alias("context"),
        )
    )
    prompt = format_string(PROMPT_FORMAT, lit(instructions), "context", "question")
    return (
        questions.select("question_id", "question")
        .join(contexts, "question_id")
        .withColumn("prompt", prompt)
    )


def _answer_with_fallback(models: Sequence[LanguageModel], row: dict) -> dict:
    errors = []
    for model in models:
        try:
            return {
                **row,
                "answer": model.complete(row["prompt"]),
                "model": model.name,
                "errors": errors,
            }
        except Exception as error:
            errors.append(f"{model.name}: {type(error).__name__}: {error}")
    return {**row, "errors": errors}


def answer_prompts(
    prompts: DataFrame,
    models: Sequence[LanguageModel],
    num_tasks: int | None = None,
    threads_per_task: int = 4,
) -> DataFrame:
    """Answer each prompt, trying `models` in order until one succeeds and recording failures in `errors`.

    `answer` is null if every model fails. At most `num_tasks * threads_per_task` requests run concurrently.
    Persist the result, because recomputing it repeats the requests.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ANSWER_SCHEMA))

    def answer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads_per_task) as pool:
            for batch in batches:
                answers = pool.map(
                    lambda row: _answer_with_fallback(models, row), batch.to_pylist()
                )
                yield pa.RecordBatch.from_pylist(list(answers), schema)

    num_tasks = num_tasks or get_task_slots(prompts.sparkSession)
    repartitioned = prompts.select("question_id", "question", "prompt").repartition(
        num_tasks, xxhash64("question_id")
    )
    return repartitioned.mapInArrow(answer_batches, _ANSWER_SCHEMA)
