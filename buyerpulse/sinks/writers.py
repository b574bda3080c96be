"""Writers for plain Parquet and CSV outputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from buyerpulse import files
from buyerpulse.operators.relational import null_safe_anti_join
from buyerpulse.sources.csv_tables import read_csv

# For tables that are mostly free text, which Spark's default codec compresses poorly.
TEXT_CODEC = "zstd"


def read_with_schema_of(template_df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at `path` using the schema of `template_df`."""
    return template_df.sparkSession.read.schema(template_df.schema).parquet(path)


def write_table(df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Overwrite `path` with `df` as Parquet and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite", compression=codec)
    return read_with_schema_of(df, path)


def append_missing(
    df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    partition_by: Sequence[str] = (),
    within: Column | None = None,
) -> None:
    """Append the rows whose key is not yet in a Parquet table, creating the table if needed.

    The append is idempotent: a repeated load adds nothing, and rerunning a partial load completes it.
    `within` limits the scan of existing rows, and must match every row whose key could also be in `df`.
    """
    if files.exists(df.sparkSession, path):
        existing = read_with_schema_of(df, path)
        df = null_safe_anti_join(
            df, existing if within is None else existing.filter(within), key_cols
        )
    if partition_by:
        # Rebalance to avoid small files and to spread skewed partitions across tasks.
        df = df.hint("rebalance", *partition_by)
    df.write.parquet(path, mode="append", partitionBy=list(partition_by))


def write_csv(df: DataFrame, path: str, keep_empty_text: bool = True) -> DataFrame:
    """Overwrite `path` with `df` as UTF-8 CSV with a header, and read it back. Values round-trip unchanged."""
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )
    return read_csv(
        df.sparkSession, path, df.schema, line_end="\n", keep_empty_text=keep_empty_text
    )
