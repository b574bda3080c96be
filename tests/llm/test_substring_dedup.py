import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyerpulse.llm import jobs
from buyerpulse.llm.substring_dedup import (
    flag_duplicate_suffixes,
    remove_repeated_passages,
)
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_dirty_data,
)
from tests.support import to_sorted_tuples


def brute_force_dedup(texts: list[str | None], window: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in enumerate((text or "").encode() for text in texts):
        substrings, mask = [
            text[i : i + window] for i in range(len(text) - window + 1)
        ], bytearray(len(text))
        for i, substring in enumerate(substrings):
            if substring in seen:
                mask[i : i + window] = b"x" * window
        seen.update(substrings)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        rows.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
                ),
            )
        )
    return rows


@settings(deadline=None)
@given(st.lists(st.sampled_from(b"\x00\x00\x00\xff"), max_size=200), st.integers(1, 20))
def test_radix_sort_flags_only_duplicates_in_later_documents(content, depth):
    starts = np.arange(max(len(content) - depth + 1, 0))
    doc_ids = starts * 7 % 5
    entries = [
        (bytes(content[start : start + depth]), doc_id)
        for start, doc_id in zip(starts, doc_ids)
    ]
    expected = [
        any((substring, earlier_id) in entries for earlier_id in range(doc_id))
        for substring, doc_id in entries
    ]
    assert (
        flag_duplicate_suffixes(
            np.array(content, np.uint8), starts, doc_ids, depth
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(50, 4 << 20), (50, 20_000), (9, 50_000)]
)
def test_deduplication_matches_brute_force(spark, monkeypatch, window, shard_bytes):
    monkeypatch.setattr("buyerpulse.llm.shards.FAN_IN", 8)
    rng = random.Random(1)
    frequent_passage = generate_text(rng, 30, "äbçdéfgh")
    long_text = generate_text(rng, 30_000)
    texts = [
        f"{generate_text(rng, 5)} {frequent_passage} {generate_text(rng, 5)}"
        for _ in range(900)
    ]
    texts += [
        f"<{long_text[i * 100 : i * 100 + size]}>"
        for i, size in enumerate((49, 50, 51, 99))
    ]
    texts += [
        long_text,
        long_text[:50] + long_text[500:550],
        long_text[::-1][:60] * 3,
        "a" * 40_000,
        "a" * 70,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    deduplicated_df = remove_repeated_passages(
        add_dirty_data(documents(spark, texts)), window, shard_bytes
    )
    assert to_sorted_tuples(deduplicated_df) == brute_force_dedup(texts, window)


@pytest.mark.parametrize("texts", [[], [None], ["x" * 30, "x" * 30, "x" * 60]])
def test_ignores_short_texts_and_matches_spanning_document_boundaries(spark, texts):
    assert to_sorted_tuples(
        remove_repeated_passages(documents(spark, texts))
    ) == brute_force_dedup(texts, 50)


def test_text_shuffle_is_reused_across_all_three_passes(spark, data_dir, capsys):
    result = jobs.deduplicated_passages(spark, data_dir)
    texts = [
        text
        for _, text in to_sorted_tuples(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    ]
    assert to_sorted_tuples(result) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(texts, 50)
    ]
    result.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("FileScan") == 1
