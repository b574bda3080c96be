"""Pack tokenized documents into training sequences, splitting only those longer than a sequence (Ding et al., 2024).

Pieces of equal length are interchangeable, so planning needs only the length histogram, which is small at any scale.
The plan allocates numbered slots for each length, and the k-th piece of that length is assigned to the k-th slot.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from buyerpulse.llm.arrays import build_binary_column, concat_ranges
from buyerpulse.llm.documents import text_bytes
from buyerpulse.llm.packing_plan import plan_sequences
from buyerpulse.llm.storage import store
from buyerpulse.llm.tokenizing import broadcast_tokenizer, tokenize
from buyerpulse.session import get_shuffle_partitions
from buyerpulse.sinks.scratch import materialize

SEQUENCE_TOKENS = 1024


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split it into pieces of `capacity` tokens; the first may be shorter.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids` (little-endian
    32-bit integers). A null or empty text yields a single piece containing only `eos_id`.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_lengths in tokenize(batches, tokenizer, eos_id):
            piece_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_index = concat_ranges(0, piece_counts)
            end = (
                doc_lengths[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            length = np.minimum(end, capacity)
            encoded_ids = build_binary_column(
                token_ids.astype("<u4", copy=False), 4 * np.append(0, length.cumsum())
            )
            columns = [
                doc_ids[doc_index],
                piece_index.astype(np.int32),
                end - length,
                length,
                encoded_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    return text_bytes(docs).mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack the output of `split_into_pieces`, adding `sequence_id` (0-based) and `offset` (contiguous from 0).

    Only `doc_id`, `piece` and `length` are required; other columns are passed through. Pieces of equal length are
    ordered by a hash of their key, so documents that are adjacent in the corpus are spread out in training.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    # Full-length pieces dominate a corpus of long documents, so rank each length in hash bands to avoid skew.
    key_hash = shiftrightunsigned(xxhash64("doc_id", "piece"), 32)
    band = shiftright(key_hash * get_shuffle_partitions(spark), 32)
    banded = pieces.select(
        "length", band.alias("band"), key_hash.alias("draw"), struct("*").alias("row")
    )
    length_window = Window.partitionBy("length").orderBy("band")
    band_counts = (
        banded.groupBy("length", "band")
        .count()
        .withColumn("before", F.sum("count").over(length_window) - col("count"))
    )
    band_counts = store(band_counts, capacity * get_shuffle_partitions(spark))

    demand = np.zeros(capacity + 1, np.int64)
    for length, count in (
        band_counts.groupBy("length").sum("count").limit(capacity + 1).collect()
    ):
        if length not in range(1, capacity + 1):
            raise ValueError(
                f"A piece of length {length} does not fit a sequence of {capacity}"
            )
        demand[length] = count
    slot_table = spark.sparkContext.broadcast(_build_slot_table(plan_sequences(demand)))
    slot_starts = demand.cumsum() - demand

    @arrow_udf("sequence_id long, offset long")
    def assign_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        slot = slot_starts[length] + rank
        first_slot, first_sequence, slots_per_sequence, offset = slot_table.value[
            :, np.searchsorted(slot_table.value[0], slot, "right") - 1
        ]
        sequence_index, slot_in_sequence = np.divmod(
            slot - first_slot, slots_per_sequence
        )
        assignments = [
            first_sequence + sequence_index,
            offset + slot_in_sequence * length,
        ]
        return pa.StructArray.from_arrays(assignments, ["sequence_id", "offset"])

    rank_in_band = row_number().over(
        Window.partitionBy("length", "band").orderBy("draw", "row.doc_id", "row.piece")
    )
    ranked = banded.withColumn("number", rank_in_band).join(
        band_counts, ["length", "band"]
    )
    return ranked.withColumn(
        "place", assign_slot("length", expr("before + number - 1"))
    ).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, token `ids`, and the ordered `doc_ids` and `lengths` of its pieces."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), "pieces.doc_id", "pieces.length"
    ).toDF("sequence_id", "ids", "doc_ids", "lengths")


def _build_slot_table(plan: Counter) -> np.ndarray:
    """Build a lookup of first slot, first sequence, slots per sequence and token offset for each (length, pattern)."""
    slot_ranges, first_sequence = [], 0
    for pattern, count in sorted(plan.items()):
        for length, slots_per_sequence in Counter(pattern).items():
            slot_ranges.append(
                (
                    length,
                    count * slots_per_sequence,
                    first_sequence,
                    slots_per_sequence,
                    sum(pattern[: pattern.index(length)]),
                )
            )
        first_sequence += count
    _, slot_counts, *other_fields = (
        np.array(sorted(slot_ranges), np.int64).reshape(-1, 5).T
    )
    return np.array([slot_counts.cumsum() - slot_counts, *other_fields])
