"""Read landing folders as streams and run streaming queries over the available data."""

from collections.abc import Callable, Mapping
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sinks.scratch import cached
from buyerpulse.sources.schemas import SCHEMAS

BatchHandler = Callable[[DataFrame, int], None]


def read_landing(
    spark: SparkSession,
    folder: str,
    table_name: str,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the declared schema of `table_name`."""
    limits = {} if bytes_per_batch is None else {"maxBytesPerTrigger": bytes_per_batch}
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(recursiveFileLookup=True, **limits)
        .parquet(folder)
    )


def _checkpointed_writer(
    stream: DataFrame, outputs: Outputs, name: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", outputs.path(f"checkpoints/{name}")
    )


def parquet_stream_writer(
    stream: DataFrame, outputs: Outputs, name: str
) -> DataStreamWriter:
    """Return a writer that appends every row exactly once to a Parquet table in the output folder."""
    return (
        _checkpointed_writer(stream, outputs, name)
        .format("parquet")
        .option("path", outputs.path(name))
    )


def foreach_batch(
    stream: DataFrame, handler: BatchHandler, outputs: Outputs, name: str
) -> DataStreamWriter:
    """Return a writer that calls `handler` on each micro-batch and checkpoints to the output folder."""
    return _checkpointed_writer(stream, outputs, name).foreachBatch(handler)


def foreach_aggregate_batch(
    totals: DataFrame, handler: BatchHandler, outputs: Outputs, name: str, mode: str
) -> DataStreamWriter:
    """Apply `foreach_batch` to a streaming aggregation, passing changed rows ('update') or all rows ('complete')."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Force evaluation: Spark commits state only as the batch is computed, and `handler` may skip a replayed batch.
        with cached(batch):
            batch.count()
            handler(batch, batch_id)

    return foreach_batch(totals, process_batch, outputs, name).outputMode(mode)


def run_available_now(writer: DataStreamWriter) -> int:
    """Process all new data since the last checkpoint, then stop. Return the number of rows dropped by watermarks."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return sum(
        state.numRowsDroppedByWatermark
        for batch in query.recentProgress
        for state in batch.stateOperators
    )


def list_replayed_loads(outputs: Outputs, name: str) -> list[str]:
    """Return the paths of the completed loads that `replay` has written for a table."""
    folders = (f"replayed/{name}/{load_no}" for load_no in count())
    return list(
        map(
            outputs.path,
            takewhile(lambda folder: outputs.has(f"{folder}/_SUCCESS"), folders),
        )
    )


def replay(
    loads: Mapping[str, list[DataFrame]],
    outputs: Outputs,
    job: Callable[..., DataStreamWriter],
    first: int = 0,
) -> int:
    """Replay loads through a streaming job in order: write one load per table, call `run_available_now`, and repeat.

    `job` is called with one stream per table. Loads are numbered from `first`; completed loads are not rewritten.
    """
    dropped_count = 0
    for load_no, dfs in enumerate(zip(*loads.values(), strict=True), first):
        dfs_by_folder = {
            f"replayed/{name}/{load_no}": df
            for name, df in zip(loads, dfs, strict=True)
        }
        outputs.save_all(
            {
                folder: df
                for folder, df in dfs_by_folder.items()
                if not outputs.has(f"{folder}/_SUCCESS")
            }
        )
        if load_no == first:
            writer = job(
                *[
                    read_landing(outputs.spark, outputs.path(f"replayed/{name}"), name)
                    for name in loads
                ]
            )
        dropped_count += run_available_now(writer)
    return dropped_count
