"""Sum the word vectors of each text using a broadcast lookup table."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lower

from buyerpulse.models.arrays import (
    scatter_add_rows,
    from_matrix,
    find_known_items,
    split_words,
    normalize_rows,
)

# Limits a table of 32-dimensional vectors to about 150 MB, which fits in memory on every executor.
MAX_WORDS = 500_000


def make_word_vector_aggregator(
    vocabulary: Sequence[str], vectors: np.ndarray, unit_length: bool
) -> Callable[[Column], Column]:
    """Broadcast the vectors and return a function that sums them over a text's in-vocabulary words (zeros if none).

    If `unit_length` is set, the sum is L2-normalized and returned as float32.
    """
    if len(vocabulary) > MAX_WORDS:
        raise ValueError(
            f"A word model may have {MAX_WORDS} words, not {len(vocabulary)}"
        )
    lookup = (pa.array(vocabulary, pa.string()), np.asfortranarray(vectors))
    broadcast_lookup = SparkSession.active().sparkContext.broadcast(lookup)

    @arrow_udf("array<float>" if unit_length else "array<double>")
    def sum_word_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known_words, word_vectors = broadcast_lookup.value
        for texts in batches:
            text_idx, word_idx = find_known_items(split_words(texts), known_words)
            sums = scatter_add_rows(word_vectors, word_idx, text_idx, len(texts))
            yield from_matrix(
                normalize_rows(sums).astype(np.float32) if unit_length else sums
            )

    return lambda text: sum_word_vectors(lower(text))
