"""All passwords and keys in this module are fake test values, not real credentials."""

import hashlib
import random

import numpy as np
import pytest

from buyerpulse.llm import jobs
from buyerpulse.llm.randomness import ALPHABETS, run_randomness_tests
from buyerpulse.llm.secret_scan import find_secrets
from tests.llm.corpus_data import EDGE_CASE_TEXTS, documents, add_dirty_data
from tests.support import to_sorted_tuples

NAME_PARTS = "get Set User Account Name Value Handler Request Factory Buffer Index Table Stream Reader Utf8 V2".split()


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62"])
def test_random_string_statistics_are_standard_normal(encoding):
    rng = random.Random(1)
    results = [
        run_randomness_tests("".join(rng.choices(ALPHABETS[encoding], k=80)))
        for _ in range(2000)
    ]
    assert {result.encoding for result in results} == {encoding}
    scores = np.array(
        [(result.symbols, result.runs, result.serial) for result in results]
    )
    assert scores.mean(axis=0) == pytest.approx([0] * 3, abs=0.1)
    assert scores.std(axis=0) == pytest.approx([1] * 3, abs=0.1)


def test_each_statistic_detects_its_non_random_pattern():
    assert run_randomness_tests("a1" * 5 + "1a" * 15).symbols > 5
    assert run_randomness_tests(ALPHABETS["base64"]).runs < -5
    assert run_randomness_tests(ALPHABETS["base64"]).serial > 5
    assert run_randomness_tests("a+b_c") is None


def test_detects_known_secret_patterns(spark, tmp_path):
    cases = {
        '👍é PassWord\' : "aaaabbbbcccc"': "assign:3:28",
        "token=aaaabbbbccc apikey=" + "0" * 16: "assign:18:41,hex:25:41",
        "token=secret= aaaabbbbcccc ſecret=aaaabbbbcccc": "",
        "AKIA" + "A" * 13 + " AKIA" + "1" * 16: "access:18:38,hex:22:38",
        "f" * 15 + " " * 300_000 + "f" * 16: "hex:300015:300031",
        **dict.fromkeys(EDGE_CASE_TEXTS, ""),
    }
    add_dirty_data(documents(spark, list(cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_sorted_tuples(jobs.secret_findings(spark, str(tmp_path))) == [
        (
            doc_id,
            *map(spans.count, ("assign", "access", "hex")),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
        for doc_id, spans in enumerate(cases.values())
    ]


def test_distinguishes_random_keys_from_identifiers(spark):
    rng = random.Random(1)
    encodings = ["base64", "base62", "base32"] * 70
    keys = [
        "".join(rng.choices(ALPHABETS[encoding], k=rng.randint(32, 60)))
        for encoding in encodings
    ]
    identifiers = [
        "".join(rng.sample(NAME_PARTS, rng.randint(3, 8))) for _ in range(2000)
    ]
    findings = to_sorted_tuples(
        find_secrets(
            documents(spark, [f"use {text} here" for text in keys + identifiers])
        )
    )
    flagged_ids = [doc_id for doc_id, spans in findings if spans]
    assert all(
        (span["kind"], span["start"]) == ("random", 4)
        for _, spans in findings
        for span in spans
    )
    true_positives = sum(doc_id < len(keys) for doc_id in flagged_ids)
    assert true_positives >= 0.95 * len(keys) and true_positives >= 0.9 * len(
        flagged_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(find_secrets(documents(spark, []))) == []
