"""Partition documents into shards of bounded size and join each shard with the global counts of its keys.

Counting n-grams with one row per occurrence would shuffle many times the corpus size. Instead, each shard sends its
distinct keys once, packed by key range, and receives the totals in the same order, without the keys. Fan-in is
limited to 256 senders per group. Larger corpora use multi-level tree aggregation, so a group is never much larger
than a shard, regardless of key skew.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from buyerpulse.llm.arrays import pack_columns, run_start_mask, unpack_columns
from buyerpulse.llm.documents import total_bytes

FAN_IN = 256
_REQUEST_SCHEMA = "shard long, tally long, bucket long, counts binary"
_RESPONSE_SCHEMA = (
    "shard long, tally long, bucket long, counts binary, distinct long, total long"
)


class ShardCounts(NamedTuple):
    """Partial counts for one shard: distinct, uniformly distributed 64-bit keys sorted ascending, and count columns."""

    keys: np.ndarray
    counts: Sequence[np.ndarray]


class GlobalCounts(NamedTuple):
    """Corpus-wide counts for the keys of a `ShardCounts`. `total` is the sum of the first count column over all keys
    in the corpus, and `distinct` is the number of keys for which that count is positive.
    """

    counts: np.ndarray
    distinct: int
    total: int


@dataclass(frozen=True)
class Shards:
    """Documents hash-partitioned by id, so a retried task sees the same shard.

    All passes over `rows` within one query reuse the same shuffle files. Aggregation takes `levels` shuffles, each
    with a fan-in of `fan`.
    """

    rows: DataFrame
    count: int
    text_bytes: int
    fan: int
    levels: int

    @classmethod
    def deal(cls, docs: DataFrame, shard_bytes: int) -> "Shards":
        corpus_bytes = total_bytes(docs)
        min_shards = min(docs.sparkSession.sparkContext.defaultParallelism, FAN_IN)
        num_shards = max(math.ceil(corpus_bytes / shard_bytes), min_shards)
        levels = next(level for level in range(1, 64) if FAN_IN**level >= num_shards)
        sharded_docs = docs.withColumn(
            "shard", shard_of_document(num_shards)
        ).repartition("shard")
        return cls(
            sharded_docs,
            num_shards,
            corpus_bytes,
            math.ceil(num_shards ** (1 / levels)),
            levels,
        )

    def with_totals(
        self,
        count_fn: Callable[[pa.Table], list[ShardCounts]],
        apply_fn: Callable[[pa.Table, list[GlobalCounts]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run `count_fn` on every shard, then call `apply_fn` with each shard and the global counts of its keys.

        `apply_fn` receives the documents sorted by id, so a retried task produces identical rows.
        """
        fan_in, levels = self.fan, self.levels

        def count_shard(docs: pa.Table) -> pa.Table:
            shard_id = docs["shard"][0].as_py()
            return pa.concat_tables(
                _build_requests(shard_id, i, counts, range(fan_in), fan_in)
                for i, counts in enumerate(count_fn(docs))
            )

        def apply_totals(docs: pa.Table, responses: pa.Table) -> pa.Table:
            counter_ids = range(pc.max(responses["tally"]).as_py() + 1)
            return apply_fn(
                docs.sort_by("doc_id"),
                [
                    _unpack_global_counts(responses.filter(pc.field("tally") == i))
                    for i in counter_ids
                ],
            )

        responses = _tree_aggregate(
            self.rows.groupBy("shard").applyInArrow(count_shard, _REQUEST_SCHEMA),
            fan_in,
            fan_in,
            levels,
        )
        return (
            self.rows.groupBy("shard")
            .cogroup(responses.groupBy("shard"))
            .applyInArrow(apply_totals, schema)
        )


def shard_of_document(num_shards: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(num_shards))


def _tree_aggregate(
    requests: DataFrame, fan_in: int, num_buckets: int, levels: int
) -> DataFrame:
    """Return global counts for each request by recursively merging groups of `fan_in` senders until one remains."""
    group_keys = "team", "tally", "bucket"
    partitioned = requests.withColumn("team", expr(f"shard div {fan_in}")).repartition(
        *group_keys
    )

    def aggregate_root(group_requests: pa.Table) -> pa.Table:
        merged, key_indices = _merge_requests(group_requests)
        primary_counts = merged.counts[0]
        return _build_responses(
            group_requests,
            key_indices,
            GlobalCounts(
                merged.counts,
                int(np.count_nonzero(primary_counts)),
                int(primary_counts.sum()),
            ),
        )

    def forward_requests(group_requests: pa.Table) -> pa.Table:
        group_id, counter_id, bucket = (
            group_requests[name][0].as_py() for name in group_keys
        )
        return _build_requests(
            group_id,
            counter_id,
            _merge_requests(group_requests)[0],
            range(bucket * fan_in, (bucket + 1) * fan_in),
            num_buckets * fan_in,
        )

    def distribute_responses(group_requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            group_requests,
            _merge_requests(group_requests)[1],
            _unpack_global_counts(responses),
        )

    if levels == 1:
        return partitioned.groupBy(*group_keys).applyInArrow(
            aggregate_root, _RESPONSE_SCHEMA
        )
    responses = _tree_aggregate(
        partitioned.groupBy(*group_keys).applyInArrow(
            forward_requests, _REQUEST_SCHEMA
        ),
        fan_in,
        num_buckets * fan_in,
        levels - 1,
    )
    responses = responses.withColumn("parent", expr(f"bucket div {fan_in}")).groupBy(
        "shard", "tally", "parent"
    )
    return (
        partitioned.groupBy(*group_keys)
        .cogroup(responses)
        .applyInArrow(distribute_responses, _RESPONSE_SCHEMA)
    )


def _build_requests(
    sender: int,
    counter_id: int,
    shard_counts: ShardCounts,
    bucket_ids: range,
    num_buckets: int,
) -> pa.Table:
    """Build one request row for each of `bucket_ids`, out of `num_buckets` equal key ranges. Keys are delta-encoded."""
    lower_bounds = np.array(
        [(bucket << 64) // num_buckets for bucket in bucket_ids], np.uint64
    )
    offsets = [
        *np.searchsorted(shard_counts.keys, lower_bounds),
        len(shard_counts.keys),
    ]
    packed = [
        pack_columns(
            np.diff(shard_counts.keys[key_slice], prepend=np.uint64(0)),
            *(column[key_slice] for column in shard_counts.counts),
        )
        for key_slice in map(slice, offsets, offsets[1:])
    ]
    num_rows = len(bucket_ids)
    return pa.table(
        {
            "shard": [sender] * num_rows,
            "tally": [counter_id] * num_rows,
            "bucket": bucket_ids,
            "counts": packed,
        }
    )


def _merge_requests(requests: pa.Table) -> tuple[ShardCounts, list[np.ndarray]]:
    """Sum the requests' counts by key. Return the merged counts and the indices of each request's keys in them."""
    payloads = [unpack_columns(packed) for packed in requests["counts"].to_pylist()]
    end_offsets = np.cumsum([payload.shape[1] for payload in payloads])
    keys = np.concatenate([payload[0].view(np.uint64).cumsum() for payload in payloads])
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    counts = np.hstack([payload[1:] for payload in payloads]).take(sort_order, axis=1)
    is_run_start = run_start_mask(keys)
    key_indices = np.empty_like(sort_order)
    key_indices[sort_order] = is_run_start.cumsum() - 1
    return ShardCounts(
        keys[is_run_start],
        np.add.reduceat(counts, np.flatnonzero(is_run_start), axis=1),
    ), np.split(key_indices, end_offsets[:-1])


def _build_responses(
    requests: pa.Table, key_indices: list[np.ndarray], totals: GlobalCounts
) -> pa.Table:
    return pa.table(
        {name: requests[name] for name in ("shard", "tally", "bucket")}
        | {
            "counts": [
                pack_columns(*totals.counts.take(indices, axis=1))
                for indices in key_indices
            ]
        }
        | {
            "distinct": [totals.distinct] * len(requests),
            "total": [totals.total] * len(requests),
        }
    )


def _unpack_global_counts(responses: pa.Table) -> GlobalCounts:
    counts = np.hstack(
        [
            unpack_columns(packed)
            for packed in responses.sort_by("bucket")["counts"].to_pylist()
        ]
    )
    return GlobalCounts(
        counts,
        pc.sum(responses["distinct"]).as_py(),
        pc.sum(responses["total"]).as_py(),
    )
