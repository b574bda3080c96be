import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from buyerpulse.llm import jobs
from buyerpulse.llm.components import connected_components
from buyerpulse.llm.golay import find_nearby_codewords
from buyerpulse.llm.near_dedup import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_dirty_data,
)
from tests.support import table, to_sorted_tuples


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: list[int], max_distance: int = 4) -> list[int]:
    labels = [None] * len(fingerprints)
    for root in range(len(fingerprints)):
        stack = [root]
        while stack:
            if labels[node := stack.pop()] is None:
                labels[node] = root
                stack += [
                    i
                    for i, value in enumerate(fingerprints)
                    if (value ^ fingerprints[node]).bit_count() <= max_distance
                ]
    return labels


def test_words_within_two_bits_share_a_golay_key():
    flip_masks = np.array(
        [
            sum(1 << bit for bit in bits)
            for count in range(3)
            for bits in combinations(range(23), count)
        ]
    )
    # The Golay code is linear, so testing one word per syndrome covers all words.
    for word in range(2048):
        indices, keys = find_nearby_codewords(word ^ flip_masks)
        assert len(set(indices[np.isin(keys, keys[indices == 0])])) == len(flip_masks)


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(4, 50_000), (4, 10), (2, 50_000)]
)
def test_groups_match_brute_force_for_bit_flips_across_segments(
    spark, distance, bucket_rows
):
    rng, fingerprints = random.Random(1), []
    for flip_counts in [
        counts for counts in product(range(6), repeat=3) if sum(counts) <= 5
    ] * 6:
        segments = (range(22), range(22, 43), range(43, 64))
        flipped_bits = [
            bit
            for segment, count in zip(segments, flip_counts)
            for bit in rng.sample(segment, count)
        ]
        fingerprints += [
            value := rng.getrandbits(64),
            value ^ sum(1 << bit for bit in flipped_bits),
        ]
    fingerprints += [
        rng.getrandbits(21) << 43 | rng.getrandbits(2) for _ in range(150)
    ] + [fingerprints[0]] * 100
    rows = [
        {"doc_id": doc_id, "fingerprint": value - (value >> 63 << 64)}
        for doc_id, value in enumerate(fingerprints)
    ]
    groups = group_fingerprints(
        table(spark, "doc_id bigint, fingerprint bigint", rows), distance, bucket_rows
    )
    assert to_sorted_tuples(groups, "doc_id", "component_id") == list(
        enumerate(brute_force_components(fingerprints, distance))
    )


def test_long_chain_forms_single_component(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        {"node": max(pair), "other": min(pair)}
        for pair in [*zip(chain, chain[1:]), (400, 500)]
    ]
    components_df = connected_components(
        table(spark, "node bigint, other bigint", edges), 302
    )
    assert to_sorted_tuples(components_df) == [
        *[(node, 0) for node in range(1, 300)],
        (500, 400),
    ]


def test_fingerprints_and_groups_for_edge_case_texts(spark, tmp_path):
    long_text = generate_text(random.Random(1), 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c",
        "a b c d e",
        "x " * 600,
        long_text,
        f"{long_text} more",
        long_text.upper(),
    ]
    add_dirty_data(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = list(map(fingerprint, texts))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in enumerate(brute_force_components(fingerprints))
    ]
    assert to_sorted_tuples(jobs.near_duplicates(spark, str(tmp_path))) == expected
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(f"{tmp_path}/documents.parquet")
    )
    assert to_sorted_tuples(deduplicated_df, "doc_id", "component_id") == [
        (label, "extra") for label in sorted(set(brute_force_components(fingerprints)))
    ]


def test_empty_input_returns_no_groups(spark):
    assert to_sorted_tuples(find_near_duplicate_groups(documents(spark, []))) == []
