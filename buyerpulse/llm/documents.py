"""Shared input handling for corpus operators: deduplication by ID, UTF-8 encoding and size-bounded batching."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
)

from buyerpulse.session import apply_default_settings


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `<name>.parquet` from a data directory."""
    apply_default_settings(spark)
    # Spark's default Arrow batch of 10,000 rows holds far more documents than a task needs at once.
    apply_default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"})
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest `order_by` value for each key.

    The duplicate check reads only the key column, so full rows are not shuffled when keys are already unique.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    nested = df.select(key, order_by, struct("*").alias("row"))
    return (
        nested.groupBy(key)
        .agg(max_by("row", struct(order_by, to_json("row"))).alias("row"))
        .select("row.*")
    )


def texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one row per document with non-null `doc_id` and `text`, plus any extra columns."""
    text = coalesce(make_valid_utf8("text"), lit("")).alias("text")
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), text, *extra_columns)
    )


def text_bytes(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Like `texts`, but with `text` encoded as UTF-8 bytes."""
    return texts(docs, *extra_columns).withColumn("text", col("text").cast("binary"))


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices, each with at most `max_bytes` of text plus one document."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch["text"]), np.int64) + 1
        total = int(sizes.sum())
        num_slices = -(-total // max_bytes)
        _, starts, lengths = np.unique(
            (sizes.cumsum() - sizes) * num_slices // max(total, 1), True, False, True
        )
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)
            # Python workers are reused across tasks, and Arrow's memory pool would otherwise hold its peak allocation.
            pa.default_memory_pool().release_unused()
