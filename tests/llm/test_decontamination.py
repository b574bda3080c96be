import math
import random

import numpy as np
import pytest

from buyerpulse.llm import jobs
from buyerpulse.llm.decontamination import (
    HammingIndex,
    drop_contaminated,
    find_contamination,
    split_words,
)
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_dirty_data,
)
from tests.support import table, to_sorted_tuples


def benchmark(spark, items: list[str | None]):
    rows = [{"item_id": item_id, "text": text} for item_id, text in enumerate(items)]
    return table(
        spark, "item_id bigint, text string", [*rows, *rows[:1], {"text": "one"}]
    )


@pytest.mark.parametrize("radius", [0, 2, 7, 13])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(1)
    indexed = [rng.getrandbits(64) for _ in range(50)] * 2
    queries = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), count))
        for value in indexed
        for count in range(16)
    ]
    matches = HammingIndex(np.array(indexed, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    assert matches == {
        (i, j)
        for i, x in enumerate(queries)
        for j, y in enumerate(indexed)
        if (x ^ y).bit_count() <= radius
    }


@pytest.mark.parametrize("items_per_scan", [10_000, 5])
def test_finds_items_of_any_length_at_any_offset(spark, items_per_scan):
    rng = random.Random(1)
    items = [
        generate_text(rng, length, "qrstuvwé") for length in (3, 5, 6, 20, 47, 700)
    ]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        for prefix_len, suffix_len in [(0, 0), (0, 9), (9, 0), (8190, 20_000)]:
            expected.append((len(texts), item_id, prefix_len, len(item.split()), 1.0))
            texts.append(
                f"{generate_text(rng, prefix_len)} “{item.upper().replace(' ', ', ')}” {generate_text(rng, suffix_len)}"
            )
    item_words = items[4].split()
    texts += [
        " ".join(item_words[:24]),
        " ".join(item_words[24:]),
        generate_text(rng, 500, "qrstuvwé"),
        *EDGE_CASE_TEXTS,
    ]
    docs = add_dirty_data(documents(spark, texts))
    matches = find_contamination(
        docs, benchmark(spark, [*items, None, "?!"]), items_per_scan=items_per_scan
    )
    assert to_sorted_tuples(matches) == expected


def test_fuzzy_matches_are_verified_by_weighted_shingle_similarity(spark):
    template = [f"t{i}" for i in range(20)]
    items = [template + [f"{letter}{i}" for i in range(80)] for letter in "ab"]
    edits = [[10], [60], range(5, 100, 12)]
    texts = [
        " ".join("edit" if i in positions else word for i, word in enumerate(items[0]))
        for positions in edits
    ]
    matches = find_contamination(
        documents(spark, texts), benchmark(spark, [" ".join(item) for item in items])
    )
    template_weight = 1 / (1 + math.log(2))
    total_weight = 16 * template_weight + 80
    assert to_sorted_tuples(matches, "doc_id", "item_id", "similarity") == [
        (
            0,
            0,
            pytest.approx((total_weight - 5 * template_weight) / (total_weight + 5)),
        ),
        (1, 0, pytest.approx((total_weight - 5) / (total_weight + 5))),
    ]


def test_sample_corpus_matches_agree_with_substring_search(spark, data_dir):
    def read_normalized(table_name, id_column):
        rows = to_sorted_tuples(
            spark.read.parquet(f"{data_dir}/{table_name}.parquet"), id_column, "text"
        )
        return [
            (row_id, b" %s " % b" ".join(split_words(text))) for row_id, text in rows
        ]

    items = read_normalized("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized("documents", "doc_id")
        for item_id, words in items
        if words in text
    ]
    assert (
        expected
        and to_sorted_tuples(
            jobs.benchmark_matches(spark, data_dir), "doc_id", "item_id"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a b c d e"]), (EDGE_CASE_TEXTS, [])]
)
def test_drops_nothing_when_corpus_or_benchmark_is_empty(spark, texts, items):
    result = drop_contaminated(documents(spark, texts), benchmark(spark, items))
    assert to_sorted_tuples(result, "doc_id", "text") == list(enumerate(texts))
