"""Materialize intermediate results for multi-stage operators."""

import math

from pyspark.sql import DataFrame

from buyerpulse.sinks.scratch import materialize

_ROWS_PER_FILE = 250_000


def store(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Coalesce and `materialize` a shuffle output of about `estimated_rows` narrow rows.

    The session's shuffle partition count is tuned for full document text, so without coalescing every stage would
    write many small files.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return materialize(
        df.coalesce(max(math.ceil(estimated_rows / _ROWS_PER_FILE), min_partitions))
    )
