"""Generic, skew-tolerant DataFrame operators. None shuffles an entire group to a single task, even for hot keys."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    percentile_approx,
    pmod,
    struct,
    xxhash64,
)

from buyerpulse.functions.columns import ColumnOrName, seeded_choice
from buyerpulse.functions.text import is_blank
from buyerpulse.session import get_task_slots


def union_all(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def drop_nulls(table: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any listed column. Unlike `dropna`, this supports Parquet predicate pushdown."""
    return reduce(lambda df, name: df.filter(col(name).isNotNull()), columns, table)


def drop_blank_rows(table: DataFrame, column: str) -> DataFrame:
    """Drop rows where `column` is null, empty or only whitespace."""
    return table.filter(~is_blank(column))


def compute_once(table: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column for an expensive expression without reevaluating it in downstream filters or joins.

    With plain `withColumn`, Spark would inline the expression into the predicate and evaluate it again.
    Generator output is not inlined, so `explode` acts as an optimization barrier.
    """
    return table.withColumn(name, value).withColumn(name, explode(array(name)))


def repartition_for_parallelism(table: DataFrame, *key: str) -> DataFrame:
    """Repartition small, compute-heavy data across all task slots. Size-based partitioning would use too few tasks."""
    # Hash the key, or Spark would eliminate the shuffle as redundant after an aggregation on the same key.
    return table.repartition(get_task_slots(table.sparkSession), xxhash64(*key))


def deal(
    table: DataFrame, key: Sequence[str], part_column: str, num_partitions: int
) -> DataFrame:
    """Add a `task` partition ID and repartition by it, assigning each key's numbered parts round-robin for balance."""
    partition_id = pmod(
        seeded_choice(num_partitions, 0, *key) + col(part_column) % num_partitions,
        num_partitions,
    ).cast("int")
    return table.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )


def join_aggregate(
    table: DataFrame, aggregated: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join a potentially skewed table to one that was just aggregated by the join key.

    Spark's skew join optimization applies only when both sides come directly from a shuffle. Adding a hash of the
    key to the join forces that shuffle on the aggregated side. A small aggregate is still broadcast instead.
    """
    left, right = (df.withColumn("_hash", xxhash64(*key)) for df in (table, aggregated))
    return left.join(right, ["_hash", *key]).drop("_hash")


def _null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*[col(name).alias(f"_other_{name}") for name in key])
    return left.join(
        right_keys, [col(name).eqNullSafe(col(f"_other_{name}")) for name in key], how
    )


def rows_in(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows of `left` with a matching key in `right`, using a null-safe semi join."""
    return _null_safe_join(left, right, key, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows of `left` with no matching key in `right`, treating nulls as equal."""
    return _null_safe_join(left, right, key, "left_anti")


def min_max_filter(batch: DataFrame, column: str) -> Column:
    """Build a range predicate from the batch's min and max of `column` to enable Parquet data skipping."""
    return col(column).between(
        batch.agg(F.min(column)).scalar(), batch.agg(F.max(column)).scalar()
    )


def _deduplicate_by_key(
    table: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    columns = table.columns
    payload = struct(*[name for name in columns if name not in key])
    deduplicated = table.groupBy(*key).agg(
        agg_func(payload, struct(*order_by)).alias("kept")
    )
    return deduplicated.select(
        *[name if name in key else f"kept.{name}" for name in columns]
    )


def keep_first(
    table: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, treating null keys as equal. Each task shuffles only one row per key."""
    return _deduplicate_by_key(table, key, order_by, min_by)


def keep_last(
    table: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, treating null keys as equal. Each task shuffles only one row per key."""
    return _deduplicate_by_key(table, key, order_by, max_by)


def top_k(
    table: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_column: str = "hit_rank",
) -> DataFrame:
    """Return the first `k` rows per key, ranked from 1.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark limits each task to `k` rows per
    key before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return table.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def add_row_numbers(
    table: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    bucket: Column,
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number and `group_size` for each non-null key, for groups too large for one task.

    Rows are sorted by `bucket`, a coarse sort key such as a string prefix, then by `order_by`.
    Each bucket is numbered independently and offset by the row count of the preceding buckets in its group.
    """
    # Sort by a hash of the key first, since hashes are much faster to compare than strings.
    bucketed = table.withColumn("_band", bucket).withColumn(
        "_hash", xxhash64(*key, "_band")
    )
    bucket_key = ["_hash", *key, "_band"]
    group_window = Window.partitionBy(*key)
    offsets = (
        bucketed.groupBy(*bucket_key)
        .count()
        .select(
            *bucket_key,
            (F.sum("count").over(group_window.orderBy("_band")) - col("count")).alias(
                "_rows_before"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy(*order_by)
    )
    return bucketed.join(offsets, bucket_key).select(
        *table.columns,
        (col("_rows_before") + bucket_row_number).alias(output_column),
        "group_size",
    )


def count_by(table: DataFrame, key: Sequence[str], count_column: str) -> DataFrame:
    """Count rows per key, excluding rows with a null in any key column."""
    return drop_nulls(table, *key).groupBy(*key).agg(count("*").alias(count_column))


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table using a single query."""
    counts = [
        table.agg(lit(name).alias("name"), count("*").alias("rows"))
        for name, table in tables.items()
    ]
    counts_by_name = dict(union_all(*counts).take(len(tables)))
    return {name: counts_by_name[name] for name in tables}


def split_into_loads(
    table: DataFrame, split_key: Column, num_loads: int
) -> list[DataFrame]:
    """Split a table into similarly sized loads by quantiles of a non-null integer, such as a run ID or epoch time."""
    if num_loads == 1:
        return [table]
    bounds = table.agg(
        percentile_approx(split_key, [i / num_loads for i in range(1, num_loads)])
    ).first()[0]
    above_bounds = [
        lit(True),
        *[split_key > bound for bound in bounds or [0] * (num_loads - 1)],
        lit(False),
    ]
    return [
        table.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(above_bounds)
    ]
