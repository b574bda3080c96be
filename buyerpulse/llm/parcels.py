"""Block-compressed shuffle for large numbers of short text spans, which would take twice the space as separate rows.

Spans with the same destination are compressed into one block. To keep blocks large, each sender's fan-out is limited
to a few hundred destinations; a large corpus is shuffled in several stages, one per digit of the bucket number.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buyerpulse.llm.arrays import (
    build_binary_column,
    flatten_binary_column,
    pack_columns,
    unpack_columns,
)

SHUFFLE_BLOCK_SCHEMA = "sender long, address long, numbers binary, text binary"
_NUMERIC_COLUMNS = ["bucket", "doc_id", "start", "length"]
_BUCKETS_PER_DESTINATION = 16


@dataclass(frozen=True)
class MultiLevelShuffle:
    """Shuffles rows of `bucket`, `doc_id`, `start`, `length` and `text` from up to `fan` ** `levels` senders."""

    fan: int
    levels: int

    @property
    def buckets(self) -> int:
        return _BUCKETS_PER_DESTINATION * self.fan**self.levels

    def wrap(self, sender: int, spans: pa.Table) -> pa.Table:
        """Serialize a sender's spans into compressed blocks matching `SHUFFLE_BLOCK_SCHEMA`."""
        blocks = []
        compressor = zstandard.ZstdCompressor(level=1)
        for destination, partition in _partition_by_bucket(
            spans, self.buckets // self.fan
        ):
            text_buffer, offsets = flatten_binary_column(partition["text"])
            metadata = pack_columns(
                np.diff(offsets) > 0,
                *(
                    partition[name].to_numpy().view(np.uint64)
                    for name in _NUMERIC_COLUMNS
                ),
            )
            blocks.append(
                dict(
                    sender=sender,
                    address=destination,
                    numbers=metadata,
                    text=compressor.compress(text_buffer),
                )
            )
        column_types = {
            "sender": pa.int64(),
            "address": pa.int64(),
            "numbers": pa.binary(),
            "text": pa.binary(),
        }
        return pa.Table.from_pylist(blocks, pa.schema(column_types))

    def deliver(
        self,
        blocks: DataFrame,
        process_bucket: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks and call `process_bucket` once per bucket with all of its spans."""
        next_level = MultiLevelShuffle(self.fan, self.levels - 1)

        def process_blocks(received: pa.Table) -> pa.Table:
            return pa.concat_tables(
                process_bucket(bucket)
                for _, bucket in _partition_by_bucket(
                    _unpack_shuffle_blocks(received), 1
                )
            )

        def forward_blocks(received: pa.Table) -> pa.Table:
            return next_level.wrap(
                received["team"][0].as_py(), _unpack_shuffle_blocks(received)
            )

        if self.levels == 1:
            return blocks.groupBy("address").applyInArrow(process_blocks, schema)
        sender_groups = blocks.withColumn(
            "team", expr(f"sender div {self.fan}")
        ).groupBy("team", "address")
        return next_level.deliver(
            sender_groups.applyInArrow(forward_blocks, SHUFFLE_BLOCK_SCHEMA),
            process_bucket,
            schema,
        )


def _partition_by_bucket(
    spans: pa.Table, buckets_per_partition: int
) -> Iterator[tuple[int, pa.Table]]:
    partition_ids = spans["bucket"].to_numpy() // buckets_per_partition
    spans = spans.take(
        np.lexsort((spans["doc_id"].to_numpy(), partition_ids))
    ).combine_chunks()
    unique_ids, sizes = np.unique(partition_ids, return_counts=True)
    return zip(unique_ids.tolist(), map(spans.slice, sizes.cumsum() - sizes, sizes))


def _unpack_shuffle_blocks(blocks: pa.Table) -> pa.Table:
    """Deserialize shuffle blocks into spans. Each span's text must be either complete or empty."""
    has_text, *numeric_columns = np.hstack(
        [unpack_columns(packed) for packed in blocks["numbers"].to_pylist()]
    )
    text_buffer = b"".join(
        map(zstandard.ZstdDecompressor().decompress, blocks["text"].to_pylist())
    )
    text = build_binary_column(
        np.frombuffer(text_buffer, np.uint8),
        np.append(0, (has_text * numeric_columns[-1]).cumsum()),
    )
    return pa.table([*numeric_columns, text], [*_NUMERIC_COLUMNS, "text"])
