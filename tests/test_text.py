import random
import re
import sys
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from buyerpulse.functions import text
from buyerpulse.models.arrays import split_words
from tests.support import evaluate_expression

STOP_WORDS = {"this", "is", "not", "a", "don't"}


@pytest.fixture(scope="module")
def jumbles():
    # Synthetic data: random strings of letters, marks, symbols, control characters and every kind of whitespace.
    alphabet = [
        *"aAbz  .,'_-07éÉßв१½★👍\u0301\u200b\x00\x7f\\$",
        *text.WHITE_SPACE,
        " a ",
        " NOT ",
    ]
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)]


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(text.WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            lambda value: text.clean_text(value, STOP_WORDS),
            {
                "This is NOT a good Wi-Fi router!!": "good wifi router",
                "Don't buy café_1": "dont buy café_1",
                "a!": "",
            },
        ),
        (text.scrub_non_ascii, {"café  ok!": "caf ok!", "é": ""}),
        (
            text.normalize_product,
            {"Mixer-Grinder 750W (3 Jars)": "mixergrinder w jars", "12": ""},
        ),
        (
            lambda value: text.topic_text(value, {"good"}),
            {"good battery4life ok tv": "battery life"},
        ),
        (text.display_name, {"_Toys_Kids": "Toys Kids"}),
        (
            lambda value: text.append_bigrams(text.words(value)),
            {"A b, a": ["a", "b", "a", "a b", "b a"], "x": ["x"], "": []},
        ),
    ],
)
def test_text_functions_match_examples_and_propagate_null(spark, function, cases):
    assert evaluate_expression(spark, function, [*cases, None]) == [
        *cases.values(),
        None,
    ]


def test_clean_text_matches_python_reference(spark, jumbles):
    def clean(value):
        valid_chars = (
            c
            for c in value.lower()
            if c == "_" or c.isspace() or unicodedata.category(c)[0] in "LN"
        )
        return " ".join(
            token for token in "".join(valid_chars).split() if token not in STOP_WORDS
        )

    assert evaluate_expression(
        spark, lambda value: text.clean_text(value, STOP_WORDS), jumbles
    ) == list(map(clean, jumbles))


@pytest.mark.parametrize(
    ("function", "plain"),
    [
        (text.trimmed, str.strip),
        (text.is_blank, lambda value: not value.strip()),
        (text.squeeze_spaces, lambda value: " ".join(value.split())),
        (
            text.scrub_non_ascii,
            lambda value: " ".join(
                "".join(c if c.isascii() else " " for c in value).split()
            ),
        ),
        (
            text.normalize_product,
            lambda value: " ".join(re.sub(r"[^a-z\s]", "", value.lower()).split()),
        ),
    ],
)
def test_whitespace_handling_matches_python_reference(spark, jumbles, function, plain):
    assert evaluate_expression(spark, function, jumbles) == list(map(plain, jumbles))


def test_token_filters_handle_special_characters_and_empty_lists(spark):
    special_tokens = ["it's", "back\\slash", "${name}", "👍", ""]
    tokens = [[*special_tokens, "plain"]]
    assert evaluate_expression(
        spark,
        lambda value: text.exclude_tokens(value, special_tokens),
        tokens,
        "array<string>",
    ) == [["plain"]]
    assert evaluate_expression(
        spark, lambda value: text.only(value, special_tokens), tokens, "array<string>"
    ) == [special_tokens]
    assert (
        evaluate_expression(
            spark, lambda value: text.exclude_tokens(value, []), tokens, "array<string>"
        )
        == tokens
    )


def test_combine_text_keeps_separator_for_null_fields(spark):
    assert evaluate_expression(
        spark, lambda value: text.combine_text(". ", value, value), ["a", None]
    ) == ["a. a", ". "]


def test_clean_text_does_not_truncate_long_input(spark):
    (cleaned,) = evaluate_expression(
        spark,
        lambda value: text.clean_text(value, STOP_WORDS),
        ["Not bad!\n" * 100_000 + "End."],
    )
    assert cleaned == "bad " * 100_000 + "end"


@given(st.lists(st.none() | st.text(), min_size=1))
def test_arrow_tokenization_matches_column_function(texts):
    actual = split_words(pa.array(["skipped", *texts], pa.string())[1:]).to_pylist()
    assert [list(filter(None, words or [])) for words in actual] == [
        re.findall("[a-z]+", t or "") for t in texts
    ]
