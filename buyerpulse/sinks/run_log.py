"""Streaming state for feed runs, partitioned by run id so that a micro-batch reads only the partitions it needs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buyerpulse import files
from buyerpulse.operators.relational import null_safe_anti_join
from buyerpulse.sources.tables import empty_like

RUNS_PER_PARTITION = 32


def get_run_partitions(df: DataFrame) -> list[int]:
    """Return the distinct partition values for the runs in a batch."""
    return [
        partition
        for (partition,) in df.select(expr(f"run_id div {RUNS_PER_PARTITION}"))
        .distinct()
        .collect()
    ]


class RunLog:
    """An append-only Parquet table partitioned by ranges of `run_id`."""

    def __init__(self, path: str):
        self.path = path

    def append(self, df: DataFrame) -> None:
        """Append rows. A replayed batch appends them again, so readers must tolerate duplicates."""
        partitioned = df.withColumn(
            "runs", expr(f"run_id div {RUNS_PER_PARTITION}")
        ).hint("rebalance", "runs")
        partitioned.write.parquet(self.path, mode="append", partitionBy="runs")

    def append_missing(
        self, df: DataFrame, key_cols: Sequence[str], partitions: Iterable[int]
    ) -> None:
        """Append the rows whose key is not in the log yet. All rows must belong to `partitions`."""
        self.append(null_safe_anti_join(df, self.read(df, partitions), key_cols))

    def read(self, template_df: DataFrame, partitions: Iterable[int]) -> DataFrame:
        """Read the given partitions using the schema of `template_df`."""
        spark = template_df.sparkSession
        paths = [
            path
            for partition in partitions
            if files.exists(spark, path := f"{self.path}/runs={partition}")
        ]
        return (
            spark.read.schema(template_df.schema).parquet(*paths)
            if paths
            else empty_like(template_df)
        )
