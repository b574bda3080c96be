"""Exact stratified sampling."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    row_number,
    shiftright,
)

from buyerpulse.functions.columns import seeded_hash
from buyerpulse.operators.relational import drop_nulls, add_row_numbers
from buyerpulse.session import get_shuffle_partitions
from buyerpulse.sinks.scratch import materialize

# Split a stratum into buckets only above this many rows per bucket, to keep the bucket offset table small.
_ROWS_PER_BAND = 200


def stratified_sample(
    table: DataFrame,
    strata: Sequence[str],
    row_id: Sequence[str],
    ratio: float = 0.3,
    seed: int = 42,
) -> DataFrame:
    """Sample exactly max(1, floor(n * ratio)) rows from each stratum of size n, without replacement.

    Adds `draw_no`, `group_size` and `sample_weight`, the number of input rows each sampled row represents.
    Rows with a null stratum are excluded. Rows are ranked by a seeded hash of `row_id`, so the sample is
    independent of input partitioning. The input is materialized once, and the high bits of the hash split
    each large stratum into roughly one bucket per task.
    """
    if not 0 < ratio <= 1:
        raise ValueError(
            f"The sampling ratio must be above 0 and at most 1, not {ratio}"
        )
    rows = drop_nulls(materialize(table), *strata)
    bucket_bits = get_shuffle_partitions(table.sparkSession).bit_length()
    large_strata = materialize(
        rows.groupBy(*strata)
        .count()
        .filter(col("count") > _ROWS_PER_BAND << bucket_bits)
    )
    row_hash = seeded_hash(seed, *row_id)
    stratum_window = Window.partitionBy(*strata)
    small_strata_rows = rows.join(large_strata, list(strata), "anti").withColumns(
        {
            "draw_no": row_number().over(stratum_window.orderBy(row_hash, *row_id)),
            "group_size": count("*").over(stratum_window),
        }
    )
    large_strata_rows = rows.join(large_strata, list(strata), "semi").select(
        *table.columns
    )
    large_strata_rows = add_row_numbers(
        large_strata_rows,
        strata,
        [row_hash, *row_id],
        shiftright(row_hash, 64 - bucket_bits),
        "draw_no",
    )
    sample_size = greatest(
        lit(1), floor(col("group_size") * lit(Decimal(str(ratio))))
    ).cast("bigint")
    sampled = large_strata_rows.unionByName(small_strata_rows).filter(
        col("draw_no") <= sample_size
    )
    return sampled.withColumn("sample_weight", col("group_size") / sample_size)
