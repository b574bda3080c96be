"""Deduplicate runs of lines using the longest common prefix (LCP) intervals of a suffix array.

Suffixes that start with the same run of lines form an interval of the array. A sweep over the array maintains a stack
of open intervals, each with its earliest occurrence so far. For a given suffix, the deepest interval with an earlier
occurrence gives its longest duplicated run. The array is swept in blocks, once in each direction.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lit,
    make_valid_utf8,
    md5,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from buyerpulse.llm.documents import deduplicate_by_key, texts
from buyerpulse.llm.storage import store
from buyerpulse.llm.suffix_array import build_lcp_array, sort_suffixes
from buyerpulse.operators.relational import compute_once

_TRIM_CHARS = " \t\r\x0b\x0c"
_DIRECTIONS = (1, -1)
# An open LCP interval: its common prefix length in lines, and the document id and line of its earliest occurrence.
_Interval = tuple[int, int, int]
_STACKS_TYPE = pa.list_(pa.list_(pa.list_(pa.int64())))
_INITIAL_STACKS_SCHEMA = "block long, stacks array<array<array<long>>>"
_SUMMARY_SCHEMA = f"{_INITIAL_STACKS_SCHEMA}, least long"


def find_repeated_runs(
    docs: DataFrame, block_suffixes: int = 250_000, fan_in: int = 256
) -> DataFrame:
    """Find maximal runs of lines that also start earlier in the same document or in one with a smaller id.

    Returns `doc_id`, `line`, `n_lines`, and an earlier occurrence as `source_doc_id` and `source_line`. Lines are
    split on LF, trimmed of ASCII whitespace and compared by MD5. Blank lines are skipped: they are not numbered and
    do not interrupt a run. Each task holds one block of `block_suffixes` suffixes or the summaries of `fan_in`
    blocks; neither setting affects the result.
    """
    if block_suffixes < 1 or fan_in < 2:
        raise ValueError(
            "A block needs at least one suffix, and a team at least two blocks"
        )
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARS)))
    lines = texts(docs).select(
        "doc_id", posexplode(array_remove(trimmed, "")).alias("line", "content")
    )
    suffixes = sort_suffixes(
        lines.select("doc_id", "line", unhex(md5("content")).alias("line_id"))
    )
    entries = _longest_earlier_runs(
        build_lcp_array(suffixes), suffixes.count(), block_suffixes, fan_in
    )

    is_first = expr("doc_id = first_doc_id AND line = first_line")
    match = when(is_first, col("match")).otherwise(
        array("length", "first_doc_id", "first_line")
    )
    runs = suffixes.join(entries, "rank").select(
        "doc_id", "line", *(match[field] for field in range(3))
    )
    runs = runs.toDF(
        "doc_id", "line", "n_lines", "source_doc_id", "source_line"
    ).filter("n_lines > 0")
    end = col("line") + col("n_lines")
    is_maximal = end > lag(end, 1, 0).over(Window.partitionBy("doc_id").orderBy("line"))
    return (
        runs.withColumn("is_maximal", is_maximal)
        .filter("is_maximal")
        .drop("is_maximal")
    )


def delete_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 20
) -> DataFrame:
    """Delete later occurrences of each repeated run with at least `min_lines` lines and `min_chars` characters.

    A short line, such as a closing brace, is therefore only removed as part of a longer run. Blank lines inside a run
    are removed with it. Returns every document with all its columns, the updated `text` and `n_removed_lines`, which
    overwrites any existing column of that name. Texts without such runs, including nulls, are returned unchanged;
    fully duplicated texts become blank.
    """

    @arrow_udf("text string, n_removed_lines long")
    def delete_runs_udf(text: pa.Array, runs: pa.Array) -> pa.Array:
        results = [
            _delete_runs(*pair, min_chars)
            for pair in zip(text.to_pylist(), runs.to_pylist())
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "n_removed_lines": pa.int64()})
        )

    docs = deduplicate_by_key(docs).drop("n_removed_lines")
    runs = find_repeated_runs(docs).filter(col("n_lines") >= min_lines)
    runs = runs.groupBy("doc_id").agg(
        sort_array(collect_list(array("line", "n_lines"))).alias("runs")
    )
    joined_df = docs.select("doc_id", struct("*").alias("row")).join(
        runs, "doc_id", "left"
    )
    # Only pass texts that may change to the Python UDF.
    text = when(col("runs").isNotNull(), make_valid_utf8("row.text"))
    edited_df = compute_once(joined_df, "new", delete_runs_udf(text, "runs"))
    row = col("row").withField("text", coalesce("new.text", "row.text"))
    return edited_df.select(row.alias("row"), "new.n_removed_lines").select(
        "row.*", "n_removed_lines"
    )


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Apply `delete_repeated_lines` and drop the documents that become blank, preserving the input columns."""
    other_cols = struct("*").dropFields("text").alias("rest")
    deduped_df = delete_repeated_lines(
        docs.select("doc_id", "text", other_cols), **options
    )
    filtered_df = deduped_df.filter(
        (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.select(
        *(
            col("text") if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


def _delete_runs(
    text: str | None, runs: list[list[int]] | None, min_chars: int
) -> tuple[str | None, int]:
    if not runs:
        return None, 0
    lines = text.split("\n")
    nonblank_idx = []
    char_offsets = [0]
    for idx, line in enumerate(lines):
        if n_chars := len(line.strip(_TRIM_CHARS)):
            nonblank_idx.append(idx)
            char_offsets.append(char_offsets[-1] + n_chars)
    output_lines, cursor = [], 0
    for start, n_lines in runs:
        if char_offsets[start + n_lines] - char_offsets[start] >= min_chars:
            output_lines += lines[cursor : nonblank_idx[start]]
            cursor = nonblank_idx[start + n_lines - 1] + 1
    output_lines += lines[cursor:]
    return "\n".join(output_lines), len(lines) - len(output_lines)


def _longest_earlier_runs(
    entries: DataFrame, n_suffixes: int, block_suffixes: int, fan_in: int
) -> DataFrame:
    """For the first occurrence of each suffix array entry, find the deepest interval with an earlier occurrence.

    The first pass finds the few intervals that each block leaves open. These are propagated across blocks, so the
    second pass starts each block with the same stack as a sequential sweep over the whole array would.
    """
    blocks = entries.withColumn("block", expr(f"rank div {block_suffixes}")).groupBy(
        "block"
    )
    n_blocks = math.ceil(n_suffixes / block_suffixes)

    def build_summary(block: pa.Table) -> pa.Table:
        stacks = [[], []]
        for stack, direction in zip(stacks, _DIRECTIONS):
            _sweep_block(stack, block, direction)
        return _summarize_block(block["block"][0], block["lcp"], stacks)

    def find_matches(block: pa.Table, initial_stacks: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        candidates = [
            _sweep_block(stack, block, direction)
            for stack, direction in zip(_unpack_stacks(initial_stacks), _DIRECTIONS)
        ]
        matches = pa.array(map(max, *candidates), pa.list_(pa.int64()), size=len(block))
        columns = block["rank"], block["doc_id"], block["line"], matches
        return pa.table(columns, ["rank", "first_doc_id", "first_line", "match"])

    stacks_df = _compute_initial_stacks(
        store(blocks.applyInArrow(build_summary, _SUMMARY_SCHEMA), n_blocks),
        n_blocks,
        fan_in,
    )
    schema = "rank long, first_doc_id long, first_line int, match array<long>"
    return blocks.cogroup(stacks_df.groupBy("block")).applyInArrow(find_matches, schema)


def _compute_initial_stacks(
    summaries: DataFrame, n_blocks: int, fan_in: int
) -> DataFrame:
    """Return each `block` with its initial `stacks` of open intervals, one per sweep direction.

    This is a tree-based prefix scan: each group (`team`) of `fan_in` adjacent blocks is one block of the parent level.
    """
    groups = summaries.withColumn("team", expr(f"block div {fan_in}")).groupBy("team")

    def merge_summaries(children: pa.Table) -> pa.Table:
        stacks = [[], []]
        _propagate_stacks(stacks, children)
        return _summarize_block(children["team"][0], children["least"], stacks)

    if n_blocks <= fan_in:
        return groups.applyInArrow(
            lambda children: _propagate_stacks([[], []], children),
            _INITIAL_STACKS_SCHEMA,
        )
    n_groups = math.ceil(n_blocks / fan_in)
    parents = _compute_initial_stacks(
        store(groups.applyInArrow(merge_summaries, _SUMMARY_SCHEMA), n_groups),
        n_groups,
        fan_in,
    ).groupBy("block")
    return groups.cogroup(parents).applyInArrow(
        lambda children, parent: _propagate_stacks(_unpack_stacks(parent), children),
        _INITIAL_STACKS_SCHEMA,
    )


def _summarize_block(
    block_id: pa.Scalar, lcps: pa.ChunkedArray, stacks: list[list[_Interval]]
) -> pa.Table:
    return pa.table(
        {
            "block": [block_id],
            "stacks": pa.array([stacks], _STACKS_TYPE),
            "least": [min(lcps.to_pylist())],
        }
    )


def _unpack_stacks(initial_stacks: pa.Table) -> list[list[_Interval]]:
    return [list(map(tuple, stack)) for stack in initial_stacks["stacks"][0].as_py()]


def _propagate_stacks(stacks: list[list[_Interval]], summaries: pa.Table) -> pa.Table:
    """Apply the block summaries to each direction's stack in place, and return each block's initial stacks."""
    rows = summaries.sort_by("block").to_pylist()
    initial_stacks = {row["block"]: [] for row in rows}
    for direction_idx, (stack, direction) in enumerate(zip(stacks, _DIRECTIONS)):
        for row in rows[::direction]:
            initial_stacks[row["block"]].append(list(stack))
            _close_intervals(stack, row["least"])
            for interval in row["stacks"][direction_idx]:
                _push_suffix(stack, tuple(interval))
                _close_intervals(stack, interval[0])
    return pa.table(
        {
            "block": list(initial_stacks),
            "stacks": pa.array(list(initial_stacks.values()), _STACKS_TYPE),
        }
    )


def _sweep_block(
    stack: list[_Interval], block: pa.Table, direction: int
) -> list[_Interval]:
    """Sweep in one direction and return each entry's deepest interval with an earlier occurrence, in rank order."""
    block = block.sort_by("rank")
    columns = (
        block[name].to_pylist()[::direction]
        for name in ("lcp", "length", "doc_id", "line")
    )
    matches = []
    for lcp, *entry in zip(*columns):
        if direction > 0:
            _close_intervals(stack, lcp)
        matches.append(_push_suffix(stack, tuple(entry)))
        if direction < 0:
            _close_intervals(stack, lcp)
    return matches[::direction]


def _close_intervals(stack: list[_Interval], lcp: int) -> None:
    """Close intervals deeper than the `lcp` of two adjacent suffixes, propagating their earliest occurrence."""
    last_closed = None
    while stack and stack[-1][0] >= lcp:
        last_closed = stack.pop()
    if last_closed and lcp:
        stack.append((lcp, *last_closed[1:]))


def _push_suffix(stack: list[_Interval], entry: _Interval) -> _Interval:
    """Push a suffix and return the deepest open interval with an earlier occurrence (depth zero if there is none)."""
    while stack and stack[-1][1:] > entry[1:]:
        stack.pop()
    deepest = stack[-1] if stack else (0, 0, 0)
    stack.append(entry)
    return deepest
