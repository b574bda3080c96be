"""Partition each category's documents into blocks of bounded size and process them block by block."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode
from pyspark.sql.types import StructType

from buyerpulse.functions.columns import seeded_choice
from buyerpulse.operators.relational import deal
from buyerpulse.session import get_task_slots
from buyerpulse.topics.corpus import document_terms

BLOCK_KEY = ["category", "block"]

# Term lookup uses about 20 times the text's size in memory.
_TEXT_BYTES_PER_CHUNK = 2**19


@dataclass(frozen=True)
class Blocks:
    """Rows grouped into blocks. `rows` has `block` and `task` columns, and `tasks` partitions keyed by `task`."""

    rows: DataFrame
    tasks: int

    @classmethod
    def of(cls, df: DataFrame, num_tasks: int) -> "Blocks":
        return cls(deal(df, ["category"], "block", num_tasks), num_tasks)

    @classmethod
    def cut(
        cls,
        documents: DataFrame,
        id_cols: Sequence[str],
        sizes: DataFrame,
        block_terms: int,
        task_terms: int = 8_000_000,
    ) -> "Blocks":
        """Split the documents of each category in `sizes` into blocks of up to roughly `block_terms` term occurrences.

        The task count targets `task_terms` per task, rounded up to full waves and capped at the number of blocks.
        """
        counts = sizes.select(
            "category",
            "term_total",
            ceil(col("term_total") / block_terms).alias("block"),
        )
        slots, (num_terms, num_blocks) = (
            get_task_slots(sizes.sparkSession),
            counts.agg(F.sum("term_total"), F.sum("block")).first(),
        )
        df = documents.join(counts.drop("term_total"), "category")
        df = df.withColumn("block", seeded_choice(col("block"), 0, *id_cols))
        return cls.of(
            df,
            min(
                slots * math.ceil((num_terms or 1) / (task_terms * slots)),
                num_blocks or 1,
            ),
        )

    def terms(self) -> DataFrame:
        """Return the distinct terms of each block, computed within the block's partition."""
        return (
            self.rows.select(
                "task", *BLOCK_KEY, explode(document_terms()).alias("term")
            )
            .distinct()
            .drop("task")
        )

    def apply(
        self, func: Callable[..., pa.Table], other: DataFrame, schema: StructType | str
    ) -> DataFrame:
        """Cogroup each block with the matching rows of `other` and apply `func` to the two Arrow tables."""
        # Re-alias the columns to avoid self-join ambiguity when one side derives from the other.
        partitioned_other = Blocks.of(other.toDF(*other.columns), self.tasks).rows
        cogrouped = self.rows.groupBy("task", *BLOCK_KEY).cogroup(
            partitioned_other.groupBy("task", *BLOCK_KEY)
        )
        return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)


def sort_rows(table: pa.Table, columns: Sequence[str]) -> pa.Table:
    """Sort by `columns` so that floating-point rounding does not depend on shuffle order."""
    return table.sort_by([(name, "ascending") for name in columns])


def term_index_dtype(vocab_size: int) -> np.dtype:
    """Return the smallest dtype for indexing a vocabulary of `vocab_size` terms."""
    return np.min_scalar_type(vocab_size)


def encode(
    documents: pa.Table, vocab: pa.ChunkedArray, order_by: Sequence[str] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's count of `document_terms` found in `vocab`, and their indices concatenated by document.

    Documents are processed in chunks, sorted by the `order_by` columns if given and otherwise in input order.
    """
    sort_keys = [(name, "ascending") for name in order_by]
    row_order = (
        pc.sort_indices(documents, sort_keys).to_numpy()
        if sort_keys
        else np.arange(len(documents))
    )
    texts = documents["tokens"].combine_chunks()
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()[row_order] + 1)
        // _TEXT_BYTES_PER_CHUNK
    )
    encoded = [
        _encode_texts(texts.take(rows), vocab)
        for rows in np.split(row_order, np.flatnonzero(np.diff(chunk_ids)) + 1)
    ]
    return tuple(map(np.concatenate, zip(*encoded)))


def _encode_texts(
    texts: pa.Array, vocab: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    token_lists = pc.split_pattern(texts, " ")
    tokens = pc.list_flatten(token_lists)
    parent_ids = np.asarray(pc.list_parent_indices(token_lists))
    has_next = parent_ids[:-1] == parent_ids[1:]
    bigrams = pc.binary_join_element_wise(tokens[:-1], tokens[1:], " ").filter(has_next)
    term_ids = (
        pc.index_in(pa.concat_arrays([tokens, bigrams]), vocab).fill_null(-1).to_numpy()
    )
    doc_ids = np.concatenate([parent_ids, parent_ids[1:][has_next]])[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    term_ids = term_ids[doc_ids.argsort(kind="stable")].astype(
        term_index_dtype(len(vocab))
    )
    return np.bincount(doc_ids, minlength=len(texts)), term_ids
