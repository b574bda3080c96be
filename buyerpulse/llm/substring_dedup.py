"""Exact substring deduplication across documents, using a depth-limited radix sort of suffixes.

Whether a 50-byte window is a duplicate depends only on the first 50 bytes of the suffix at its position. Suffixes
are therefore MSD radix sorted to that depth only, and the groups that remain tied are exactly the duplicate windows.

Shuffling every suffix would move fifty times the corpus. Instead, windows are bucketed by their *anchor* (minimizer),
the smallest hash among their half-length substrings (Roberts et al., 2004). Equal windows have equal anchors, and
adjacent windows usually share one, so they are shuffled as a single span of text. A window whose anchor appears in
no other document cannot be a duplicate and is not shuffled. Hashes are only used for partitioning; the sort compares
bytes.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from buyerpulse.llm.arrays import (
    build_binary_column,
    extend_hashes,
    flatten_binary_column,
    concat_ranges,
    run_start_mask,
)
from buyerpulse.llm.documents import text_bytes
from buyerpulse.llm.parcels import SHUFFLE_BLOCK_SCHEMA, MultiLevelShuffle
from buyerpulse.llm.shards import Shards, ShardCounts, GlobalCounts, shard_of_document

# Windows hashed per batch, sized so that the arrays fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15
# Maximum number of windows that a single anchor may send to one sort bucket.
_HOT_ANCHOR_THRESHOLD = 1 << 19
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also occurs in a document with a smaller id.

    Returns one row per document: `doc_id`, `n_bytes`, `removed` (the maximal removed spans, as end-exclusive byte
    offsets) and `kept` (the remaining bytes, which may contain partial characters). Substrings are matched against
    the original input and never cross document boundaries. Repeats within a single document are preserved, as are
    null, empty and short texts.

    `shard_bytes` sets how much text a task holds at a time; it does not affect the result.
    """
    if window < 8:
        raise ValueError("The window must be at least 8 bytes long")
    shards = Shards.deal(text_bytes(docs), shard_bytes)
    # Anchors need just enough bits to make collisions rare; a collision only sends an extra span to the sort.
    key_bits = min(64, shards.text_bytes.bit_length() + 8)
    shuffle = MultiLevelShuffle(shards.fan, shards.levels)
    # Above a few hundred windows per shard, a local pre-sort saves more than shuffling them individually costs.
    hot_threshold = min(_HOT_ANCHOR_THRESHOLD, 256 * shards.count)

    def count_anchors(shard: pa.Table) -> list[ShardCounts]:
        runs = _find_anchor_runs(
            *flatten_binary_column(shard["text"]), window, key_bits
        )
        group_starts = np.flatnonzero(run_start_mask(runs.anchor))
        is_multi_doc = np.minimum.reduceat(
            runs.row, group_starts
        ) < np.maximum.reduceat(runs.row, group_starts)
        return [
            ShardCounts(
                runs.anchor[group_starts],
                [1 + is_multi_doc, np.add.reduceat(runs.windows, group_starts)],
            )
        ]

    def build_shuffle_blocks(shard: pa.Table, totals: list[GlobalCounts]) -> pa.Table:
        candidates = pa.concat_tables(
            _extract_candidate_spans(
                shard, totals[0], window, key_bits, shuffle.buckets, hot_threshold
            )
        )
        return shuffle.wrap(shard["shard"][0].as_py(), candidates)

    blocks = shards.with_totals(
        count_anchors, build_shuffle_blocks, SHUFFLE_BLOCK_SCHEMA
    )
    spans = shuffle.deliver(
        blocks,
        lambda bucket: _find_repeated_spans(bucket, window),
        "doc_id long, start long, end long",
    )
    spans = spans.withColumn("shard", shard_of_document(shards.count))
    return (
        shards.rows.groupBy("shard")
        .cogroup(spans.groupBy("shard"))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def flag_duplicate_suffixes(
    content: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Flag the suffixes at `starts` whose first `depth` bytes match a suffix with a smaller document id.

    Each pass sorts the groups of tied suffixes by their next radix digit, which is as many bytes as fit in 64 bits
    alongside the group id. Groups that contain only one document are dropped from later passes.
    """
    words = _sliding_uint64_view(np.pad(content, (0, 8)))
    digit_bytes = (64 - max(len(starts), 1).bit_length()) // 8
    suffixes = np.arange(len(starts))
    groups = np.zeros(len(starts), np.uint64)
    for offset in range(0, depth, digit_bytes):
        bits = 8 * min(digit_bytes, depth - offset)
        keys = groups << bits | words[starts[suffixes] + offset].byteswap() >> 64 - bits
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, stable=offset > 0)
        suffixes = suffixes[order]
        is_first = run_start_mask(keys[order])
        groups = is_first.cumsum() - 1
        is_multi_doc = np.zeros(len(groups), bool)
        is_multi_doc[groups[run_start_mask(doc_ids[suffixes]) & ~is_first]] = True
        is_active = is_multi_doc[groups]
        suffixes = suffixes[is_active]
        groups = groups[is_active].view(np.uint64)
    is_first = run_start_mask(groups)
    min_doc_ids = np.minimum.reduceat(doc_ids[suffixes], np.flatnonzero(is_first))
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[suffixes] = doc_ids[suffixes] > min_doc_ids[is_first.cumsum() - 1]
    return is_duplicate


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, sorted by anchor."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def _sliding_uint64_view(content: np.ndarray) -> np.ndarray:
    return np.ndarray(max(len(content) - 7, 0), "<u8", content, strides=(1,))


def _hash_strings(words_at: Callable[[int], np.ndarray], length: int) -> np.ndarray:
    """Hash equal-length strings, where `words_at(offset)` returns each string's eight bytes at that offset."""
    hashes = 0
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = extend_hashes(hashes, words_at(offset))
    return hashes


def _compute_anchors(content: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of the window at each byte position."""
    length = max(8, window // 2 + 1)
    words = _sliding_uint64_view(content).copy()
    n_positions = len(content) - length + 1
    min_hashes = _hash_strings(
        lambda offset: words[offset : offset + n_positions], length
    )
    covered = 1
    while step := min(covered, window - length + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _find_anchor_runs(
    content: np.ndarray, offsets: np.ndarray, window: int, key_bits: int
) -> _AnchorRuns:
    n_positions = max(len(content) - window + 1, 0)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets] = is_boundary[
        np.maximum(offsets[:-1], offsets[1:] - window + 1)
    ] = True
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for batch_start in range(0, n_positions, _HASH_BATCH_SIZE):
        batch_anchors = _compute_anchors(
            content[batch_start : batch_start + _HASH_BATCH_SIZE + window - 1], window
        )
        run_starts = np.flatnonzero(
            run_start_mask(batch_anchors)
            | is_boundary[batch_start : batch_start + len(batch_anchors)]
        )
        starts.append(batch_start + run_starts)
        anchors.append(batch_anchors[run_starts])
    start = np.concatenate(starts)
    # Minimum hashes are biased towards small values; rehash them for a uniform distribution.
    anchor = extend_hashes(0, np.concatenate(anchors)) >> 64 - key_bits << 64 - key_bits
    row = np.searchsorted(offsets, start, "right") - 1
    valid_runs = np.flatnonzero(start + window <= offsets[row + 1])
    order = valid_runs[np.argsort(anchor[valid_runs])]
    return _AnchorRuns(
        anchor[order],
        row[order],
        start[order],
        np.diff(start, append=n_positions)[order],
    )


def _extract_candidate_spans(
    shard: pa.Table,
    totals: GlobalCounts,
    window: int,
    key_bits: int,
    n_buckets: int,
    hot_threshold: int,
) -> Iterator[pa.Table]:
    """Yield the text spans around anchors shared by multiple documents, each tagged with its sort bucket.

    A hot anchor, with more than `hot_threshold` windows, would skew its bucket. Its windows are first deduplicated
    within the shard, and the first occurrences are bucketed individually by a hash of their full content. The rest
    are known duplicates and are emitted without their text.
    """
    content, offsets = flatten_binary_column(shard["text"])
    doc_ids = shard["doc_id"].to_numpy()
    words = _sliding_uint64_view(content)
    runs = _find_anchor_runs(content, offsets, window, key_bits)
    doc_counts, window_counts = totals.counts[
        :, run_start_mask(runs.anchor).cumsum() - 1
    ]

    def build_spans(
        keys: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        with_text: bool = True,
    ) -> pa.Table:
        row = np.searchsorted(offsets, starts, "right") - 1
        text_lengths = lengths * with_text
        text = build_binary_column(
            content[concat_ranges(starts, text_lengths)],
            np.append(0, text_lengths.cumsum()),
        )
        bucket = (extend_hashes(0, keys) >> 24).astype(np.int64) % n_buckets
        columns = bucket, doc_ids[row], starts - offsets[row], lengths, text
        return pa.table(columns, ["bucket", "doc_id", "start", "length", "text"])

    for batch in _batch_runs(
        np.flatnonzero((doc_counts > 1) & (window_counts <= hot_threshold)),
        runs.windows,
    ):
        yield build_spans(
            runs.anchor[batch], runs.start[batch], runs.windows[batch] + window - 1
        )
    for batch in _batch_runs(
        np.flatnonzero((doc_counts > 1) & (window_counts > hot_threshold)), runs.windows
    ):
        starts = np.sort(concat_ranges(runs.start[batch], runs.windows[batch]))
        is_duplicate = flag_duplicate_suffixes(
            content,
            starts,
            doc_ids[np.searchsorted(offsets, starts, "right") - 1],
            window,
        )
        span_starts, span_ends = _merge_overlapping_windows(
            starts[is_duplicate], window
        )
        yield build_spans(
            span_starts.astype(np.uint64),
            span_starts,
            span_ends - span_starts,
            with_text=False,
        )
        first_starts = starts[~is_duplicate]
        keys = _hash_strings(lambda offset: words[first_starts + offset], window)
        yield build_spans(keys, first_starts, np.full(len(first_starts), window))


def _batch_runs(run_indices: np.ndarray, window_counts: np.ndarray) -> list[np.ndarray]:
    """Split the selected runs into batches with a bounded number of windows."""
    return np.split(
        run_indices,
        np.flatnonzero(
            np.diff(window_counts[run_indices].cumsum() // _HOT_ANCHOR_THRESHOLD)
        )
        + 1,
    )


def _merge_overlapping_windows(
    starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping windows and return the spans' start and end offsets. `starts` must be ascending."""
    is_first = np.diff(starts, prepend=-window) >= window
    return starts[is_first], starts[np.roll(is_first, -1)] + window


def _find_repeated_spans(bucket: pa.Table, window: int) -> pa.Table:
    content, offsets = flatten_binary_column(bucket["text"])
    doc_id, start, length = (
        bucket[name].to_numpy() for name in ("doc_id", "start", "length")
    )
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    suffixes = concat_ranges(offsets[:-1], window_counts)
    span_starts, span_ends = _merge_overlapping_windows(
        suffixes[
            flag_duplicate_suffixes(
                content, suffixes, np.repeat(doc_id, window_counts), window
            )
        ],
        window,
    )
    row = np.searchsorted(offsets, span_starts, "right") - 1
    is_known_duplicate = window_counts == 0
    shift = start[row] - offsets[row]
    return pa.table(
        {
            "doc_id": np.append(doc_id[row], doc_id[is_known_duplicate]),
            "start": np.append(span_starts + shift, start[is_known_duplicate]),
            "end": np.append(span_ends + shift, (start + length)[is_known_duplicate]),
        }
    )


def _remove_spans(shard: pa.Table, spans: pa.Table) -> pa.Table:
    shard = shard.sort_by("doc_id")
    content, offsets = flatten_binary_column(shard["text"])
    row = np.searchsorted(shard["doc_id"].to_numpy(), spans["doc_id"].to_numpy())
    # Pad one byte between documents so that adjacent spans are never merged across a document boundary.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = (
        np.sort(padded_offsets[row] + spans[name].to_numpy())
        for name in ("start", "end")
    )
    is_first = starts > np.append(-1, ends)[:-1]
    starts = starts[is_first]
    ends = ends[np.roll(is_first, -1)]
    row, first_span = np.searchsorted(
        padded_offsets, starts, "right"
    ) - 1, np.searchsorted(starts, padded_offsets)

    boundaries = np.column_stack([starts - row, ends - row]).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(content)),
    )
    removed = pa.StructArray.from_arrays(
        [starts - padded_offsets[row], ends - padded_offsets[row]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(first_span.astype(np.int32), removed),
            "kept": build_binary_column(
                content[keep_mask],
                offsets - np.append(0, (ends - starts).cumsum())[first_span],
            ),
        }
    )
