"""Read Parquet inputs and safely convert between small DataFrames and Python rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buyerpulse import files
from buyerpulse.sources.schemas import SCHEMAS, check_columns

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet using the named input table's declared schema."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    # Validate the file schema too: an explicit schema silently reads missing columns as nulls.
    check_columns(spark.read.parquet(path), df.columns, table_name)
    return df


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if the input is too small to use most of them. Large inputs are never shuffled."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if files.size(spark, path) < cores / 2 * _MIN_SPLIT_BYTES
        else df
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small settings or model table to the driver, raising `ValueError` if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"{description} has more than {max_rows} rows, too many to hand to every task"
        )
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow so that reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the schema of `df` but none of its lineage."""
    return df.sparkSession.createDataFrame(
        to_arrow_schema(df.schema).empty_table(), df.schema
    )
