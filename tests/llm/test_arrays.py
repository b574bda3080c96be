from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyerpulse.llm.arrays import (
    hash_words,
    pack_columns,
    pack_sorted,
    unpack_columns,
    unpack_sorted,
)
from buyerpulse.llm.documents import (
    split_batches_by_bytes,
    deduplicate_by_key,
    text_bytes,
)
from buyerpulse.llm.shards import Shards, ShardCounts
from tests.llm.corpus_data import documents
from tests.support import table, to_sorted_tuples


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 300))))
def test_pack_columns_round_trips(rows):
    columns = np.array(rows, np.uint64).reshape(-1, 2).T
    assert np.array_equal(
        unpack_columns(pack_columns(*columns)).view(np.uint64), columns
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3), st.integers(0, 2**40))))
def test_pack_sorted_round_trip_returns_sorted_rows(rows):
    columns = unpack_sorted(pack_sorted(np.array(rows, np.int64).reshape(-1, 3).T))
    assert list(zip(*columns.tolist())) == sorted(rows)


@settings(deadline=None)
@given(st.lists(st.binary(max_size=30)))
def test_split_batches_by_bytes_preserves_rows_and_order(texts):
    slices = list(
        split_batches_by_bytes(
            [pa.record_batch({"text": pa.array(texts, pa.binary())})], 20
        )
    )
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert all(len(b"".join(batch["text"].to_pylist()[:-1])) <= 20 for batch in slices)


def test_deduplicate_by_key_keeps_max_text_per_id(spark):
    rows = [
        {"doc_id": key, "text": text}
        for key, text in [(1, "b"), (1, None), (1, "a"), (None, "c"), (2, None)]
    ]
    assert to_sorted_tuples(
        deduplicate_by_key(table(spark, "doc_id bigint, text string", rows))
    ) == [(1, "b"), (2, None)]


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert to_sorted_tuples(text_bytes(docs)) == [(1, "a\ufffdb".encode())]


@pytest.mark.parametrize("fan_in", [256, 3], ids=["one level", "three levels"])
def test_each_shard_receives_global_counts_for_its_keys(spark, monkeypatch, fan_in):
    monkeypatch.setattr("buyerpulse.llm.shards.FAN_IN", fan_in)
    texts = [f"hot w{i % 7} only{i}" for i in range(200)]

    def tokenize(shard):
        return b" ".join(shard["text"].to_pylist()).split()

    def count_words(shard):
        keys, counts = np.unique(hash_words(tokenize(shard)), return_counts=True)
        return [ShardCounts(keys, [counts])]

    def attach_totals(shard, totals):
        words, ((counts, distinct, total),) = tokenize(shard), totals
        indices = np.unique(hash_words(words), return_index=True)[1]
        return pa.table(
            {
                "word": pa.array(words).take(indices),
                "n": counts[0],
                "sums": [[distinct, total]] * len(indices),
            }
        )

    shards = Shards.deal(text_bytes(documents(spark, texts)), shard_bytes=150)
    result = shards.with_totals(
        count_words, attach_totals, "word binary, n long, sums array<long>"
    ).distinct()
    expected = Counter(" ".join(texts).encode().split())
    assert to_sorted_tuples(result) == sorted(
        (word, n, [len(expected), 600]) for word, n in expected.items()
    )
