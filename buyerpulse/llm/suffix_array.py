"""Suffix array and longest common prefix (LCP) array over line id sequences, built by distributed prefix doubling.

A unique line cannot be part of a repeat, so it terminates a suffix just like the end of a document, and only
suffixes of repeated lines are sorted. A suffix's rank is the array offset at which its group of tied suffixes starts
(Larsson and Sadakane, 2007). Splitting one group therefore leaves all other ranks unchanged, and a document is
excluded from further iterations as soon as its own ranks are final.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    get,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from buyerpulse.llm.storage import store
from buyerpulse.sinks.scratch import materialize

# Subgroup offsets within a group are computed in this many bands, so that a very common line causes no task skew.
_BANDS = 4096


def sort_suffixes(lines: DataFrame) -> DataFrame:
    """Rank the suffixes that start with a repeated line, given `doc_id`, `line` (the line number) and `line_id`.

    Returns one row per suffix: `doc_id`, `line`, `length`, `rank` (shared by identical suffixes) and `ranks`, whose
    entry k is the rank by the first 2**k lines. Entries past the end of the array would equal `rank`.
    """
    lines = materialize(lines)
    n_rows = lines.count()
    repeated = lines.groupBy("line_id").agg(count("*").alias("size")).filter("size > 1")
    repeated = _add_group_offsets(
        repeated, [], pmod(xxhash64("line_id"), lit(_BANDS)), "line_id", n_rows
    )
    run_id = col("line") - row_number().over(
        Window.partitionBy("doc_id").orderBy("line")
    )
    suffixes = lines.join(repeated, "line_id").withColumn("stretch", run_id)
    suffixes = suffixes.withColumns(
        {
            "length": F.max("line").over(Window.partitionBy("doc_id", "stretch"))
            - col("line")
            + 1,
            "rank": col("place"),
            "ranks": array("place"),
            "tied": lit(True),
        }
    )
    suffixes = store(_add_lookahead_rank(suffixes, 1), n_rows)
    prefix_len = 1
    n_suffixes, resolved_dfs = suffixes.count(), []
    while True:
        resolved_dfs.append(
            suffixes.filter("NOT busy").select(
                "doc_id", "line", "length", "rank", "ranks"
            )
        )
        suffixes = suffixes.filter("busy")
        if not (n_rows := suffixes.count()):
            return store(reduce(DataFrame.union, resolved_dfs), n_suffixes)
        prefix_len *= 2
        suffixes = store(
            _add_lookahead_rank(
                _refine_ranks(suffixes, prefix_len, n_suffixes // _BANDS + 1, n_rows),
                prefix_len,
            ),
            n_rows,
        )


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Build the LCP array from the output of `sort_suffixes`, with one entry per distinct suffix.

    Each entry has `rank`, `length`, the `doc_id` and `line` of its first occurrence, and `lcp`, the number of leading
    lines shared with the previous entry. The doubling step at which two adjacent suffixes diverged gives the highest
    bit of `lcp`, and the ranks from each earlier step give one more bit.
    """
    first_occurrence = F.min(struct("doc_id", "line", "length", "ranks")).alias("first")
    entries = (
        suffixes.groupBy("rank")
        .agg(count("*").alias("size"), first_occurrence)
        .select("rank", "size", "first.*")
    )
    previous = entries.selectExpr(
        "rank + size AS rank",
        "doc_id AS other_doc",
        "line AS other_line",
        "ranks AS others",
    )
    pairs = entries.join(previous, "rank", "left").withColumn(
        "steps",
        expr(
            "coalesce(array_size(filter(zip_with(ranks, others, (a, b) -> a = b), same -> same)), 0)"
        ),
    )
    pairs = pairs.withColumn("lcp", expr("shiftright(shiftleft(1, steps), 1)")).drop(
        "ranks", "others", "size"
    )
    n_rows = suffixes.count()
    pairs = store(pairs, n_rows)

    pending_pairs = pairs.limit(0)
    for level in reversed(range((pairs.agg(F.max("steps")).first()[0] or 0) - 1)):
        rank = coalesce(get("ranks", level), "rank")
        ranked = suffixes.filter(col("length") >= 1 << level).select(
            "doc_id", "line", rank
        )
        pending_pairs = (
            pending_pairs.union(pairs.filter(col("steps") == level + 2))
            .withColumns(
                {"next": expr("line + lcp"), "other_next": expr("other_line + lcp")}
            )
            .join(ranked.toDF("doc_id", "next", "ahead"), ["doc_id", "next"], "left")
            .join(
                ranked.toDF("other_doc", "other_next", "other_ahead"),
                ["other_doc", "other_next"],
                "left",
            )
            .withColumn(
                "lcp", expr(f"if(ahead = other_ahead, lcp + {1 << level}, lcp)")
            )
            .select(pairs.columns)
        )
    return store(
        pending_pairs.union(pairs.filter("steps < 2")).select(
            "rank", "length", "doc_id", "line", "lcp"
        ),
        n_rows,
    )


def _add_group_offsets(
    groups: DataFrame, parent_keys: list[str], band: Column, order_col: str, n_rows: int
) -> DataFrame:
    """Add `place`, the exclusive prefix sum of `size` within each parent, ordered by band and then `order_col`."""

    def sum_preceding_sizes(partition_by: list[str], order_by: str) -> Column:
        running_window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(running_window) - col("size")

    keys = [*parent_keys, "band"]
    groups = store(groups.withColumn("band", band), n_rows)
    bands = groups.groupBy(keys).agg(F.sum("size").alias("size"))
    bands = bands.select(*keys, sum_preceding_sizes(parent_keys, "band").alias("place"))
    return (
        groups.join(bands, keys)
        .withColumn("place", col("place") + sum_preceding_sizes(keys, order_col))
        .drop("band")
    )


def _add_lookahead_rank(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Add the rank `prefix_len` lines ahead (-1 past the end) and a flag for documents that still have ties."""
    doc_window = Window.partitionBy("doc_id").orderBy("line")
    lookahead_rank = when(
        col("length") > prefix_len, lead("rank", prefix_len).over(doc_window)
    ).otherwise(-1)
    has_ties = bool_or("tied").over(
        doc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    columns = "doc_id", "line", "length", "rank", "ranks", "tied"
    return suffixes.select(
        *columns, lookahead_rank.alias("ahead"), has_ties.alias("busy")
    )


def _refine_ranks(
    suffixes: DataFrame, prefix_len: int, band_width: int, n_rows: int
) -> DataFrame:
    """Rank suffixes by their first `prefix_len` lines, using the ranks of the prefix's two halves."""
    is_tied = (count("*") > 1) & (F.max("length") > prefix_len)
    groups = (
        suffixes.filter("tied")
        .groupBy("rank", "ahead")
        .agg(count("*").alias("size"), is_tied.alias("still_tied"))
    )
    groups = _add_group_offsets(
        groups, ["rank"], expr(f"ahead div {band_width}"), "ahead", n_rows
    )
    rank = col("rank") + coalesce("place", lit(0))
    return suffixes.join(groups, ["rank", "ahead"], "left").select(
        "doc_id",
        "line",
        "length",
        rank.alias("rank"),
        array_append("ranks", rank).alias("ranks"),
        coalesce("still_tied", lit(False)).alias("tied"),
    )
