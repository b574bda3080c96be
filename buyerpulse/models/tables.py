"""Apply models stored as tables of any size, such as word vector lookup tables."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr
from pyspark.sql.types import StructType

from buyerpulse.sinks.scratch import materialize

# Maximum number of values in a broadcast model, and input rows per block when joining to a larger model.
MAX_BROADCAST_VALUES = 2**23
BLOCK_ROWS = 20_000

BatchTransform = Callable[[pa.Table], pa.Table]


def apply_model(
    df: DataFrame,
    lookup_keys: Column,
    model: DataFrame,
    values_per_row: int,
    build_transform: Callable[[pa.Table], BatchTransform],
    schema: StructType | str,
) -> DataFrame:
    """Transform `df` in batches, using the model rows whose first column is in the `lookup_keys` array.

    `build_transform` takes model rows, possibly more than a batch needs, and returns the batch transform. Pass a
    materialized model; `values_per_row` may be approximate. Small models are broadcast; large ones are joined to
    blocks of input rows.
    """
    if model.count() * values_per_row <= MAX_BROADCAST_VALUES:
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            model.toArrow().combine_chunks()
        )

        def apply_to_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            transform = build_transform(broadcast_model.value)
            for batch in batches:
                yield from transform(pa.table(batch)).to_batches()

        return df.mapInArrow(apply_to_batches, schema)

    def apply_to_block(block: pa.Table, model_rows: pa.Table) -> pa.Table:
        return build_transform(model_rows.combine_chunks())(
            block.drop_columns("_block").combine_chunks()
        )

    key = model.columns[0]
    blocks = materialize(
        df.withColumn("_block", expr(f"monotonically_increasing_id() div {BLOCK_ROWS}"))
    )
    lookup = (
        blocks.select(col("_block").alias("_for"), explode(lookup_keys).alias(key))
        .distinct()
        .join(model, key)
    )
    return (
        blocks.groupBy("_block")
        .cogroup(lookup.groupBy("_for"))
        .applyInArrow(apply_to_block, schema)
    )


def extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    """Return the schema of `df` with the fields in `fields_ddl` appended."""
    return StructType([*df.schema, *StructType.fromDDL(fields_ddl)])
