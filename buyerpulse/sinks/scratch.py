"""Storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from buyerpulse import files
from buyerpulse.session import is_local
from buyerpulse.sinks.writers import write_table

_CHECKPOINT_DIR = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession) -> str:
    """A new folder name under the shared folder that the cluster gives in `spark.checkpoint.dir`.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="buyerpulse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/buyerpulse-{sc.applicationId}/{uuid.uuid4().hex}"


def materialize(table: DataFrame, codec: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch path that is deleted on exit.

    This also gives Spark accurate size statistics, so it broadcasts the table in a join only if it is small, and can
    otherwise split skewed partitions on the other side.
    """
    path = new_scratch_path(table.sparkSession)
    materialized = write_table(table, path, codec)
    files.remove_at_exit(table.sparkSession, path)
    return materialized


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the `with` block. Lost partitions are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()
