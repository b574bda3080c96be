"""Access to a job's output directory."""

import json
import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from buyerpulse import files
from buyerpulse.session import run_concurrently
from buyerpulse.sinks.scratch import new_scratch_path
from buyerpulse.sinks.versioned import VersionedTable
from buyerpulse.sinks.writers import append_missing, read_with_schema_of, write_table

log = logging.getLogger("buyerpulse")


class Outputs:
    """Manages a job's tables and reports by name. `output_dir` defaults to a new directory in shared scratch space."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = str(output_dir) if output_dir else new_scratch_path(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and return it."""
        return write_table(df, self.path(name))

    def save_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Save several tables concurrently; see `save`."""
        return run_concurrently(
            self.spark, *[partial(self.save, name, df) for name, df in tables.items()]
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        within: Column | None = None,
    ) -> DataFrame:
        """Append rows with new keys to a Parquet table and return the full table; see `append_missing`."""
        append_missing(df, self.path(name), key_cols, within=within)
        return read_with_schema_of(df, self.path(name))

    def quarantine(self, name: str, failed_responses: DataFrame) -> DataFrame:
        """Idempotently append failed responses to the table `quarantine/<name>` and return it."""
        return self.append(
            f"quarantine/{name}", failed_responses, ["feed", "request_seq"]
        )

    def versioned(
        self, name: str, key: Sequence[str] = (), codec: str | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), key, codec=codec)

    def report(self, name: str, **metrics) -> None:
        """Log run metrics and write them to `reports/<name>.json`."""
        metrics_json = json.dumps(metrics, default=str)
        log.info("%s: %s", name, metrics_json)
        files.write_text(
            self.spark, self.path(f"reports/{name}.json"), metrics_json + "\n"
        )
