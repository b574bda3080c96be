"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) joined on Golay code keys.

Each fingerprint is split into three segments. Segments within Hamming distance 2 share a Golay key, and there are only
two ways to distribute up to 4 differing bits over three segments:

- One segment is identical. Then one of the other two differs in at most 2 bits: an exact match and a shared key.
- Every segment differs. Then none differs in more than 2 bits: a shared key in all three.

In both cases the pair matches on at least 33 bits, so there are few false candidates and no false negatives. Spark
shuffles on the identical segment or on the keys of the first two; the last key is added within the task to avoid
shuffling it.
"""

from collections.abc import Iterable, Iterator
from itertools import permutations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from buyerpulse.llm.arrays import run_start_mask
from buyerpulse.llm.components import connected_components, merge_roots
from buyerpulse.llm.documents import deduplicate_by_key, text_bytes
from buyerpulse.llm.golay import INDEX_BITS, find_nearby_codewords
from buyerpulse.llm.storage import store
from buyerpulse.sinks.scratch import materialize

_SEED = 42
_SEGMENT_STARTS = np.array([0, 22, 43])
_SEGMENT_MASKS = (1 << np.array([22, 21, 21])) - 1
# Average number of buckets per fingerprint.
_BUCKETS_PER_FINGERPRINT = 34
_VOTE_BATCH_SIZE = 255
_MAX_PENDING_EDGES = 1 << 20


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if more than half of the shingles' XXH64 hashes set it."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    # Sum eight one-byte counters per uint64, in batches small enough that no counter overflows.
    counters = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    votes = (
        np.add.reduceat(counters, np.arange(0, len(hashes), _VOTE_BATCH_SIZE))
        .view(np.uint8)
        .sum(axis=0)
    )
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `doc_id` and the SimHash `fingerprint` of each document.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms a
    single shingle, and a null or blank text has a fingerprint of zero.
    """

    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                [simhash(text.as_py(), shingle_words) for text in batch["text"]],
                pa.int64(),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return text_bytes(docs).mapInArrow(hash_texts, "doc_id long, fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.
    Fingerprints within Hamming distance `max_distance` are connected. Null and blank texts form one group.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    duplicates = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id != component_id"
    )
    return deduplicate_by_key(docs).join(
        duplicates.select("doc_id"), "doc_id", "left_anti"
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, bucket_rows: int = 50_000
) -> DataFrame:
    """Add `component_id` to a DataFrame of `doc_id` and `fingerprint`.

    Fingerprints are deduplicated before the search. Skewed buckets with more than `bucket_rows` rows are split into
    slices, and each pair of slices (a tile) is verified independently. A task emits at most one edge per row, which
    is enough to connect the components it found.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("The keys cover distances from 0 to 4 bits")
    fingerprints = materialize(fingerprints)
    n_docs = fingerprints.count()
    distinct_df = store(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), n_docs
    )
    keyed_df = distinct_df.mapInArrow(
        _bucket_keys, "bucket int, fingerprint long, node long"
    )
    skewed_buckets = (
        keyed_df.groupBy("bucket")
        .agg(ceil(count("*") / bucket_rows).alias("slices"))
        .filter("slices > 1")
    )

    n_slices = coalesce("slices", lit(1))
    slice_id = pmod(xxhash64("fingerprint"), n_slices)
    tiled_df = (
        keyed_df.join(
            store(skewed_buckets, _BUCKETS_PER_FINGERPRINT * n_docs), "bucket", "left"
        )
        .withColumn("partner", explode(sequence(lit(0), n_slices - 1)))
        .withColumn(
            "tile",
            least(slice_id, "partner") * n_slices + greatest(slice_id, "partner"),
        )
        .select("bucket", "tile", "fingerprint", "node")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
    )
    edges = tiled_df.mapInArrow(
        lambda batches: (
            _verify_candidates(rows, max_distance)
            for rows in _iter_complete_tiles(batches)
        ),
        "node long, other long",
    )
    labels = distinct_df.join(connected_components(edges, n_docs), "node", "left")
    labels = labels.select(
        "fingerprint", coalesce("component_id", "node").alias("component_id")
    )
    return fingerprints.join(labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _extract_segment(
    fingerprints: np.ndarray, segment_idx: int | np.ndarray
) -> np.ndarray:
    return fingerprints >> _SEGMENT_STARTS[segment_idx] & _SEGMENT_MASKS[segment_idx]


def _bucket_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the bucket keys of each fingerprint.

    The low four bits encode the exact-match segment (3 for none) and the segment whose Golay key is deferred until
    after the shuffle.
    """
    for batch in batches:
        fingerprints, nodes = batch["fingerprint"].to_numpy(), batch["node"].to_numpy()
        row_idx, first_key = find_nearby_codewords(_extract_segment(fingerprints, 0))
        entry_idx, second_key = find_nearby_codewords(
            _extract_segment(fingerprints[row_idx], 1)
        )
        keys = [
            (row_idx[entry_idx], first_key[entry_idx] << INDEX_BITS | second_key, 3, 2)
        ]
        keys += [
            (slice(None), _extract_segment(fingerprints, exact), exact, deferred)
            for exact, deferred in permutations(range(3), 2)
        ]
        for rows, value, exact, deferred in keys:
            bucket = (value << 4 | exact << 2 | deferred).astype(np.int32)
            yield pa.record_batch(
                {
                    "bucket": bucket,
                    "fingerprint": fingerprints[rows],
                    "node": nodes[rows],
                }
            )


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch the sorted rows into columnar arrays so that no tile is split across batches."""
    buffer = np.zeros((4, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.flatnonzero(
            run_start_mask(buffer[0]) | run_start_mask(buffer[1])
        ).max(initial=0)
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer


def _verify_candidates(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Compare rows sharing a tile and a deferred-segment key; link each node to the smallest node in its component."""
    bucket, tile, fingerprints, nodes = rows
    nodes, node_idx = np.unique(nodes, return_inverse=True)
    row_idx, codeword = find_nearby_codewords(
        _extract_segment(fingerprints, bucket & 3)
    )
    keys = (run_start_mask(bucket) | run_start_mask(tile)).cumsum()[
        row_idx
    ] << INDEX_BITS | codeword
    sort_idx = np.argsort(keys)
    keys = np.append(keys[sort_idx], -1)
    fingerprints = fingerprints[row_idx[sort_idx]]
    node_idx = node_idx[row_idx[sort_idx]]

    roots = np.arange(len(nodes))
    pending_edges = []
    n_pending = 0
    left, offset = np.arange(len(fingerprints)), 0
    while len(left):
        offset += 1
        left = left[keys[left] == keys[left + offset]]
        matched = left[
            np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        pending_edges.append((node_idx[matched], node_idx[matched + offset]))
        n_pending += len(matched)
        if n_pending > _MAX_PENDING_EDGES or not len(left):
            roots = merge_roots(roots, *np.hstack(pending_edges))
            pending_edges = []
            n_pending = 0
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )
