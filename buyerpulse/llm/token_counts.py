"""Per-document token counts for flat token files, which store concatenated token ids without an index.

Files are split into blocks and scanned in parallel. Each block reports only the positions of its end-of-document
ids. A prefix scan over the blocks then gives each one the number of documents that ended before it and the start of
its first document, which may be any number of blocks earlier.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from buyerpulse.session import get_shuffle_partitions
from buyerpulse.sinks.scratch import materialize


def read_token_blocks(
    spark: SparkSession, path: str, block_bytes: int = 4 << 20
) -> DataFrame:
    """Split the files under `path` into blocks: `file`, `byte_offset`, `n_bytes`, and the file's `uri` or `content`.

    If Arrow can open the filesystem, content is read lazily: each task reads only its block's byte range, so files
    may be any size. Otherwise Spark reads each file in full, which limits files to 2 GB.
    """
    if block_bytes <= 0 or block_bytes % 8:
        raise ValueError(
            "A block must be a positive multiple of 8 bytes, so that it divides no id"
        )
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .filter("length > 0")
    )
    blocks = files.select(
        col("path").alias("file"),
        explode(sequence(lit(0), col("length") - 1, lit(block_bytes))).alias(
            "byte_offset"
        ),
        lit(block_bytes).alias("n_bytes"),
        col("_metadata.file_path").alias("uri"),
        "content",
    )
    if all(_arrow_can_open(row.uri) for row in blocks.select("uri").take(1)):
        lazy_blocks = blocks.withColumn("content", lit(None).cast("binary"))
        return lazy_blocks.repartition(
            get_shuffle_partitions(spark), "file", "byte_offset"
        )
    return blocks.withColumn(
        "content", expr("substr(content, int(byte_offset) + 1, n_bytes)")
    )


def _arrow_can_open(uri: str) -> bool:
    try:
        fs.FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def _read_block(
    byte_offset: int, n_bytes: int, uri: str, content: bytes | None
) -> bytes:
    if content is not None:
        return content
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as source:
        return source.read_at(n_bytes, byte_offset)


def count_tokens(blocks: DataFrame, end_id: int, id_type: str = "<u2") -> DataFrame:
    """Count tokens per document in the output of `read_token_blocks`, reading ids as NumPy dtype `id_type`.

    Returns `file`, `document` (zero-based index in the file), `start` (token offset in the file), `n_tokens`
    (excluding the end id) and `terminated`. Two consecutive end ids delimit an empty document. Ids after a file's last
    end id form an unterminated document, and trailing bytes shorter than an id are ignored. Duplicate blocks are
    counted once, and blocks with no position or no source are dropped. An empty file has no documents.
    """
    id_bytes = np.dtype(id_type).itemsize

    def find_document_ends(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            file = block.pop("file")
            token_offset = block["byte_offset"] // id_bytes
            content = _read_block(**block)
            ids = np.frombuffer(content, id_type, len(content) // id_bytes)
            ends = pa.array(
                [token_offset + np.flatnonzero(ids == end_id)], pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {
                    "file": [file],
                    "first": [token_offset],
                    "stop": [token_offset + len(ids)],
                    "ends": ends,
                }
            )

    blocks = blocks.select("file", "byte_offset", "n_bytes", "uri", "content")
    blocks = blocks.dropna(subset=["file", "byte_offset", "n_bytes"]).dropna(
        "all", subset=["uri", "content"]
    )
    scanned = materialize(
        blocks.mapInArrow(
            find_document_ends, "file string, first long, stop long, ends array<long>"
        )
    )
    scanned = (
        scanned.groupBy("file", "first")
        .agg(F.max(struct("stop", "ends")).alias("b"))
        .select("*", "b.*")
        .drop("b")
    )

    file_window = Window.partitionBy("file").orderBy("first")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_stats = scanned.select(
        "file",
        "first",
        coalesce(F.sum(size("ends")).over(preceding_window), lit(0)).alias(
            "ended_before"
        ),
        coalesce(F.max(array_max("ends")).over(preceding_window), lit(-1)).alias(
            "previous_end"
        ),
        lead("first").over(file_window).isNull().alias("is_last"),
    )
    # End of file closes a final document, unless the last token is already an end id.
    ends = when(col("is_last"), array_append("ends", col("stop"))).otherwise(
        col("ends")
    )
    documents = scanned.join(prefix_stats, ["file", "first"]).select(
        "*", posexplode(ends).alias("number", "end")
    )
    start = coalesce(get("ends", col("number") - 1), "previous_end") + 1
    return documents.select(
        "file",
        (col("ended_before") + col("number")).alias("document"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        (col("end") < col("stop")).alias("terminated"),
    ).filter("terminated OR n_tokens > 0")
