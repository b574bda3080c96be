import os
import random

import pytest

from buyerpulse.llm.line_dedup import (
    delete_repeated_lines,
    drop_repeated_lines,
    find_repeated_runs,
)
from buyerpulse.llm.suffix_array import build_lcp_array, sort_suffixes
from tests.llm.corpus_data import EDGE_CASE_TEXTS, documents, add_dirty_data
from tests.support import table, to_sorted_tuples


def common_prefix_length(left: list, right: list) -> int:
    return len(os.path.commonprefix([left, right]))


@pytest.fixture(scope="module")
def sequences():
    """Line id sequences covering a hot key, unique lines, exact and near-duplicates, and intra-document repeats."""
    rng = random.Random(1)
    result = [
        rng.choices([0, 0, 0, 1, 2, 100 + i], k=rng.randrange(12)) for i in range(60)
    ]
    long_seq = rng.choices(range(5), k=30)
    result += [long_seq, long_seq, [*long_seq[:27], 5], [*long_seq[5:19], 5], [7] * 20]
    rng.shuffle(result)
    return result


def test_builds_suffix_and_lcp_arrays(spark, sequences):
    rows = [
        {"doc_id": n, "line": line, "line_id": key}
        for n, ids in enumerate(sequences)
        for line, key in enumerate(ids)
    ]
    suffixes = sort_suffixes(table(spark, "doc_id bigint, line int, line_id int", rows))
    ranked = to_sorted_tuples(suffixes, "rank", "doc_id", "line", "length", "ranks")
    line_ranks = {
        sequences[doc_id][line]: ranks[0] for _, doc_id, line, _, ranks in ranked
    }
    encoded = [
        [line_ranks[key] for key in sequences[doc_id][line : line + length]]
        for _, doc_id, line, length, _ in ranked
    ]
    assert encoded == sorted(encoded)
    assert [row[0] for row in ranked] == [encoded.index(suffix) for suffix in encoded]
    expected = {
        rank: rank and common_prefix_length(encoded[rank - 1], encoded[rank])
        for rank, *_ in ranked
    }
    assert to_sorted_tuples(build_lcp_array(suffixes), "rank", "lcp") == list(
        expected.items()
    )


def test_maximal_runs_match_brute_force_across_blocks(spark, sequences):
    suffixes, expected = [], []
    for doc_id, ids in enumerate(sequences):
        end = 0
        for line in range(len(ids)):
            max_lcp = max(
                (common_prefix_length(ids[line:], suffix) for suffix in suffixes),
                default=0,
            )
            suffixes.append(ids[line:])
            if max_lcp and line + max_lcp > end:
                expected.append((doc_id, line, max_lcp))
                end = line + max_lcp
    docs = documents(spark, ["\n".join(map(str, ids)) for ids in sequences])
    runs = to_sorted_tuples(find_repeated_runs(docs, block_suffixes=7, fan_in=4))
    assert [run[:3] for run in runs] == expected
    assert runs == to_sorted_tuples(find_repeated_runs(docs))
    for doc_id, line, length, source_id, source_line in runs:
        assert (source_id, source_line) < (doc_id, line)
        assert (
            common_prefix_length(
                sequences[doc_id][line:], sequences[source_id][source_line:]
            )
            == length
        )


def test_short_lines_are_removed_only_within_a_longer_run(spark):
    notice = "All rights reserved by nobody."
    long_line = "x" * 300_000
    texts = [
        f"{notice}\n}}\nfirst",
        f"}}\n  {notice}\r\n\n}}\n\nlast\n",
        notice,
        f"{long_line}\n{long_line}",
        *EDGE_CASE_TEXTS * 2,
    ]
    result = delete_repeated_lines(add_dirty_data(documents(spark, texts)))
    assert to_sorted_tuples(result, "doc_id", "text", "n_removed_lines", "runs") == [
        (0, texts[0], 0, "extra"),
        (1, "}\n\nlast\n", 3, "extra"),
        (2, "", 1, "extra"),
        (3, long_line, 1, "extra"),
        *[(doc_id, text, 0, "extra") for doc_id, text in enumerate(texts[4:], 4)],
    ]


@pytest.mark.parametrize("texts", [[], [None, "a\nb"]])
def test_corpus_without_duplicates_is_unchanged(spark, texts):
    assert to_sorted_tuples(
        delete_repeated_lines(documents(spark, texts)), "doc_id", "text"
    ) == list(enumerate(texts))


def test_drops_exact_duplicates_with_single_udf_evaluation(spark, capsys):
    result = drop_repeated_lines(
        documents(spark, ["A line that comes a second time."] * 2 + [None, ""])
    )
    result.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert to_sorted_tuples(result, "doc_id") == [(0,), (2,), (3,)]
