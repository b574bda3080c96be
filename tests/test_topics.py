import math
import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from buyerpulse.plans.inputs import Inputs
from buyerpulse.topics.blocks import encode
from buyerpulse.topics.describe import describe_topics
from buyerpulse.topics.variational import DocumentBlock, exp_digamma
from tests.support import table, to_sorted_tuples

DOCUMENT_SCHEMA = "id int, category string, tokens string"


def documents(spark, **docs_by_category: list[list[str]]):
    rows = [
        {"category": category, "tokens": " ".join(terms)}
        for category, docs in docs_by_category.items()
        for terms in docs
    ]
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [{**row, "id": doc_id} for doc_id, row in enumerate(rows)],
    )


def mutual_information(pairs: Counter) -> float:
    x_counts = Counter()
    y_counts = Counter()
    total = pairs.total()
    for (x, y), count in pairs.items():
        x_counts[x] += count
        y_counts[y] += count
    return sum(
        n / total * math.log(n * total / x_counts[x] / y_counts[y])
        for (x, y), n in pairs.items()
    )


def assert_topic_term_mutual_information(
    rows: list[dict], vocabulary: set[tuple[str, str]]
) -> None:
    """Assert that topic-term mutual information is at least 0.4 nats in each category with 500 or more rows."""
    pair_counts = {
        category: Counter()
        for category, size in Counter(row["category"] for row in rows).items()
        if size >= 500
    }
    for row in rows:
        if row["category"] in pair_counts:
            tokens = row["tokens"].split()
            terms = [
                (row["category"], term)
                for term in [*tokens, *map(" ".join, pairwise(tokens))]
            ]
            pair_counts[row["category"]].update(
                (term, row["lda_topic"]) for term in terms if term in vocabulary
            )
    assert min(map(mutual_information, pair_counts.values())) >= 0.4


def test_exp_digamma():
    values = np.array([0.05, 0.2, 1, 7.5, 1e4])
    numerical_digamma = [
        (math.lgamma(x * (1 + 1e-5)) - math.lgamma(x * (1 - 1e-5))) / (2e-5 * x)
        for x in values
    ]
    assert np.log(exp_digamma(values)) == pytest.approx(numerical_digamma, abs=1e-5)


def test_block_inference_matches_per_document_inference():
    rng = np.random.default_rng(1)
    term_topic_weights = rng.dirichlet(np.full(50, 0.3), 4).T + 1e-9
    docs = [
        rng.integers(50, size=length)
        for length in [0, 1, 20_000, *rng.integers(60, size=900)]
    ]
    block = DocumentBlock(np.array(list(map(len, docs))), np.concatenate(docs))
    for term_ids, mixture in zip(
        docs, block.mixtures(term_topic_weights, 0.25), strict=True
    ):
        gamma = np.ones(4)
        for _ in range(40):
            unnormalized_phi = term_topic_weights[term_ids] * exp_digamma(gamma)
            gamma = 0.25 + (
                unnormalized_phi / unnormalized_phi.sum(axis=1, keepdims=True)
            ).sum(axis=0)
        assert mixture == pytest.approx(gamma / gamma.sum(), abs=1e-3)
    assert block.topic_counts(term_topic_weights, 0.25).sum(axis=1) == pytest.approx(
        np.bincount(np.concatenate(docs))
    )


def test_describe_topics_uses_custom_labels_and_breaks_ties_alphabetically(spark):
    counts = {"b": [2.0, 1.0], "a": [2.0, 2.0], "c": [3.0, 1.0], "d": [1.0, 4.0]}
    rows = [
        {"category": "A", "term": term, "counts": row, "totals": [8.0, 8.0]}
        for term, row in counts.items()
    ]
    model_df = table(
        spark,
        "category string, term string, counts array<double>, totals array<double>",
        rows,
    )
    label_row = {"category": "A", "lda_topic": 1, "topic_label": "Named"}
    labels_df = table(
        spark,
        "category string, lda_topic int, topic_label string",
        [label_row, label_row],
    )
    actual = to_sorted_tuples(
        describe_topics(model_df, labels_df), "keywords", "topic_label"
    )
    assert actual == [("c, a, b, d", "c, a, b"), ("d, a, b, c", "Named")]


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_encode_peak_memory_per_term_is_bounded():
    texts = ["motor fan " * 25 + "rare", "", "fan"] * 40_000
    docs = pa.table({"id": -np.arange(len(texts)), "tokens": texts})
    vocabulary = pa.chunked_array([["fan", "motor fan"]])
    (lengths, term_ids), peak_bytes = measure_peak_memory(
        lambda: encode(docs, vocabulary)
    )
    assert peak_bytes < 12 * len(term_ids)
    assert (
        lengths.tolist() == [50, 0, 1] * 40_000
        and term_ids.tolist() == ([0] * 25 + [1] * 25 + [0]) * 40_000
    )
    assert encode(docs, vocabulary, ["id"])[0].tolist() == [1, 0, 50] * 40_000


def test_topic_counts_peak_memory_per_term_is_bounded():
    lengths = np.full(40_000, 50)
    term_ids = np.tile(np.arange(1000, dtype=np.uint16), 2000)
    counts, peak_bytes = measure_peak_memory(
        lambda: DocumentBlock(lengths, term_ids).topic_counts(np.ones((1000, 2)), 0.5)
    )
    assert peak_bytes < 5 * len(term_ids) and np.allclose(counts, 1000)
