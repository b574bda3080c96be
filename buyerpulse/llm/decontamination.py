"""Detect benchmark contamination in training documents.

SimHash fingerprints are computed for item-sized sliding windows at every word position in a document. A multi-index
hash of the item fingerprints, split into four blocks, returns all candidates within a Hamming radius (Norouzi,
Punjani and Fleet, 2012). Each candidate is then verified by weighted shingle similarity.

Window sizes are rounded down to a geometric series with a ratio of about 1.25, so the cost grows with the logarithm
of the longest item length rather than the number of distinct lengths. Each item is indexed by its first and last
window of the rounded size.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count_distinct,
    lit,
    ln,
    pmod,
    posexplode,
    sort_array,
    struct,
    udf,
    xxhash64,
)

from buyerpulse.llm.arrays import extend_hashes, hash_words
from buyerpulse.llm.documents import split_batches_by_bytes, deduplicate_by_key, texts
from buyerpulse.sinks.scratch import materialize

_BLOCKS, _BLOCK_BITS = 4, 16
_WINDOW_STEP = 8192
_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_OTHER_SEPARATORS = re.compile(r"[^\x00-\x7f\w]")
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "item_id", "start_word", "n_words"], pa.int64())
    | {"similarity": pa.float64()}
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 13,
    items_per_scan: int = 10_000,
) -> DataFrame:
    """Return the best match for each document and each benchmark item (`item_id`, `text`) it contains.

    Output columns are `doc_id`, `item_id`, `start_word`, `n_words` and `similarity`, the weighted Jaccard index
    between the shingles of the item and of an equal-length window. A shingle shared by k items, such as part of a
    question template, has weight 1 / (1 + ln k). Words are case-insensitive alphanumeric runs, so punctuation does not
    affect matching. Items shorter than a shingle must appear in full, and items with no words or a null ID never
    match. Ties are broken by earliest position.

    Exact copies are always detected; edited copies are detected if a fingerprint is within `radius` bits. To bound
    the broadcast size, the corpus is scanned once per `items_per_scan` items, with long items counting as several.
    """
    items = _build_weighted_shingles(benchmark, shingle_words)
    cost = items.agg(F.sum(ceil(F.size("shingles") / 200))).first()[0] or 1
    num_scans, docs = math.ceil(cost / items_per_scan), texts(docs)

    def scan_bucket(bucket: int) -> DataFrame:
        bucket_items = items.filter(
            pmod(xxhash64("item_id"), lit(num_scans)) == bucket
        ).collect()
        indexes = docs.sparkSession.sparkContext.broadcast(
            _index_items(bucket_items, radius)
        )
        schema = "doc_id long, item_id long, start_word long, n_words long, similarity double"
        return docs.mapInArrow(
            lambda batches: _scan(batches, indexes, min_similarity), schema
        )

    return reduce(DataFrame.union, map(scan_bucket, range(num_scans)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents containing a benchmark item, keeping all columns. Options are passed to `find_contamination`."""
    contaminated_ids = materialize(
        find_contamination(docs, benchmark, **options).select("doc_id")
    )
    return deduplicate_by_key(docs).join(contaminated_ids, "doc_id", "left_anti")


def split_words(text: str) -> list[bytes]:
    text = text.casefold()
    return (
        (text if text.isascii() else _OTHER_SEPARATORS.sub(" ", text))
        .encode()
        .translate(_ASCII_SEPARATORS)
        .split()
    )


class HammingIndex:
    """Multi-index hash for finding all 64-bit fingerprints within Hamming distance `radius` of a query.

    The radius is split across blocks so that a pair exceeding the threshold in every block differs in at least
    radius + 1 bits. Each block's table stores a fingerprint under every key within that block's threshold.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.prints = fingerprints
        self.radius = radius
        self.tables = []
        key_space = np.arange(1 << _BLOCK_BITS, dtype=np.uint16)
        for block, block_values in enumerate(
            fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
        ):
            masks = key_space[
                np.bitwise_count(key_space).astype(int) <= (radius - block) // _BLOCKS
            ]
            keys = (block_values[:, None] ^ masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=len(key_space))
            postings = np.repeat(
                np.arange(len(fingerprints), dtype=np.int32), len(masks)
            )[np.argsort(keys, stable=True)]
            self.tables.append(
                (
                    bucket_sizes > 0,
                    np.append(0, bucket_sizes.cumsum()).astype(np.int32),
                    postings,
                )
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, stored fingerprint index) pairs within the radius."""
        pairs = set()
        for (is_occupied, offsets, postings), keys in zip(
            self.tables, queries.view(np.uint16).reshape(-1, _BLOCKS).T
        ):
            query_idx = np.flatnonzero(is_occupied.take(keys))
            cursor = offsets.take(keys[query_idx])
            end = offsets[1:].take(keys[query_idx])
            while len(query_idx):
                stored_idx = postings.take(cursor)
                in_radius = (
                    np.bitwise_count(
                        queries.take(query_idx) ^ self.prints.take(stored_idx)
                    )
                    <= self.radius
                )
                if in_radius.any():
                    pairs.update(
                        zip(
                            query_idx[in_radius].tolist(),
                            stored_idx[in_radius].tolist(),
                        )
                    )
                remaining = np.flatnonzero(cursor + 1 < end)
                query_idx = query_idx[remaining]
                cursor = cursor[remaining] + 1
                end = end[remaining]
        return pairs


class _IndexedWindow(NamedTuple):
    """An indexed window of a benchmark item, with its offset in the item and the data needed to verify a match."""

    item_id: int
    offset: int
    length: int
    counts: Counter
    weights: dict[int, float]

    def similarity(self, window: list[int]) -> float:
        """Return the weighted Jaccard similarity of the item and `window`. Shingles not in the item have weight 1."""
        window_counts = Counter(window)
        intersection, union = (
            sum(
                count * self.weights.get(shingle, 1.0)
                for shingle, count in shingles.items()
            )
            for shingles in (self.counts & window_counts, self.counts | window_counts)
        )
        return intersection / union


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(word_hashes) - width + 1, 0)
    return reduce(
        extend_hashes, (word_hashes[shift : shift + count] for shift in range(width)), 0
    )


def _window_size(num_shingles: int) -> int:
    """Round down to a window size in the geometric series. Sizes are odd to avoid ties in the SimHash majority vote."""
    size = 1
    while (next_size := max(size + 2, size * 5 // 4 | 1)) <= num_shingles:
        size = next_size
    return size


def _window_fingerprints(
    shingles: np.ndarray, sizes: Iterable[int]
) -> Iterator[np.ndarray]:
    """Yield the SimHash fingerprints of all sliding windows for each size, using per-bit prefix sums."""
    dtype = np.min_scalar_type(max(sizes))
    bits = (
        np.unpackbits(np.append(np.uint64(0), shingles).view(np.uint8))
        .astype(dtype, copy=False)
        .reshape(-1, 64)
    )
    # Several counters are packed into each machine word. Carries between them cancel when the sums are subtracted.
    prefix_sums = bits.view(np.uint64).cumsum(axis=0)
    for size in sizes:
        yield np.packbits(
            (prefix_sums[size:] - prefix_sums[:-size]).view(dtype) > size // 2
        ).view(np.uint64)


def _build_weighted_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return `item_id`, `width` (words per shingle) and the ordered, weighted `shingles` of each item."""

    @udf("width int, shingles array<long>", useArrow=True)
    def shingle_text(text: str | None) -> tuple[int, list[int]]:
        word_hashes = hash_words(split_words(text or ""))
        width = max(1, min(shingle_words, len(word_hashes)))
        return width, _hash_shingles(word_hashes, width).view(np.int64).tolist()

    items = deduplicate_by_key(benchmark.select("item_id", "text"), "item_id")
    items = materialize(items.select("item_id", shingle_text("text").alias("cut")))
    exploded = items.select(
        "item_id", "cut.width", posexplode("cut.shingles").alias("place", "shingle")
    )
    weights = exploded.groupBy("shingle").agg(
        (1 / (1 + ln(count_distinct("item_id")))).alias("weight")
    )
    shingles = sort_array(collect_list(struct("place", "shingle", "weight"))).alias(
        "shingles"
    )
    return materialize(
        exploded.join(weights, "shingle").groupBy("item_id", "width").agg(shingles)
    )


def _index_items(
    items: list, radius: int
) -> dict[int, dict[int, tuple[HammingIndex, tuple[_IndexedWindow, ...]]]]:
    """Build a Hamming index and its indexed windows for each shingle width and window size."""
    entries = defaultdict(list)
    indexes = defaultdict(dict)
    for item_id, width, weighted_shingles in items:
        _, shingles, weights = zip(*weighted_shingles)
        size, stats = _window_size(len(shingles)), (
            len(shingles),
            Counter(shingles),
            dict(zip(shingles, weights)),
        )
        (fingerprints,) = _window_fingerprints(
            np.array(shingles, np.int64).view(np.uint64), [size]
        )
        entries[width, size] += [
            (fingerprints[i], _IndexedWindow(item_id, i, *stats))
            for i in {0, len(fingerprints) - 1}
        ]
    for (width, size), pairs in entries.items():
        fingerprints, windows = zip(*pairs)
        indexes[width][size] = (
            HammingIndex(np.array(fingerprints, np.uint64), radius),
            windows,
        )
    return dict(indexes)


def _find_candidates(
    shingles: np.ndarray, indexes: dict
) -> Iterator[tuple[int, int, _IndexedWindow]]:
    """Yield (window midpoint, implied item start, indexed window) for each match within the Hamming radius."""
    for chunk_start in range(0, len(shingles), _WINDOW_STEP):
        chunk = shingles[chunk_start : chunk_start + _WINDOW_STEP + max(indexes) - 1]
        for (size, (index, windows)), fingerprints in zip(
            indexes.items(), _window_fingerprints(chunk, indexes)
        ):
            for pos, window_idx in index.search(fingerprints[:_WINDOW_STEP]):
                yield chunk_start + pos + size // 2, chunk_start + pos - windows[
                    window_idx
                ].offset, windows[window_idx]


def _scan(
    batches: Iterable[pa.RecordBatch], indexes: Broadcast, min_similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, 1 << 20):
        hashes_by_doc = [
            hash_words(split_words(text)) for text in batch["text"].to_pylist()
        ]
        word_hashes, offsets, best_matches = (
            np.concatenate(hashes_by_doc),
            np.cumsum([0, *map(len, hashes_by_doc)]),
            {},
        )
        for width, indexes_by_size in indexes.value.items():
            shingles = _hash_shingles(word_hashes, width)
            verified = set()
            for midpoint, start, window in _find_candidates(shingles, indexes_by_size):
                row = np.searchsorted(offsets, midpoint, "right") - 1
                doc_end = max(offsets[row + 1] - width + 1, 0)
                start = max(min(start, doc_end - window.length), offsets[row])
                if (row, start, window.item_id) in verified:
                    continue
                verified.add((row, start, window.item_id))
                end = min(start + window.length, doc_end)
                similarity = window.similarity(
                    shingles[start:end].view(np.int64).tolist()
                )
                if similarity >= min_similarity:
                    match = (-similarity, start - offsets[row], end - start + width - 1)
                    best_matches[row, window.item_id] = min(
                        match, best_matches.get((row, window.item_id), match)
                    )
        doc_ids = batch["doc_id"].to_numpy()
        rows = [
            (doc_ids[row], item, start, size, -neg_sim)
            for (row, item), (neg_sim, start, size) in best_matches.items()
        ]
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_MATCH_SCHEMA)
