import math

import pytest

from buyerpulse.functions.sentiment import label_score, rating_sentiment, rating_stars
from buyerpulse.models.sentiment import LexiconScorer
from buyerpulse.operators.sentiment import score_sentiment
from tests.support import evaluate_expression, table, to_sorted_tuples

RATINGS = [
    "2",
    "3",
    "4.0",
    "4.5",
    " 5\u00a0",
    "5.9",
    "0",
    "6",
    "-1",
    "4,5",
    "NaN",
    "4e0",
    None,
]
WEIGHTS = {"good": (0, 0, 2), "bad": (2, 0, 0), "fair": (0, 1, 0)}


def scores(spark, texts, scorer, window=None):
    df = table(
        spark,
        "place int, text string",
        [{"place": i, "text": text} for i, text in enumerate(texts)],
    )
    return [
        row[2:] for row in to_sorted_tuples(score_sentiment(df, "text", scorer, window))
    ]


def test_fractional_ratings_are_rounded_down_or_rejected(spark):
    assert evaluate_expression(spark, rating_sentiment, RATINGS) == [
        "Negative",
        "Neutral",
        *["Positive"] * 4,
        *[None] * 7,
    ]
    whole_star_labels = evaluate_expression(
        spark, lambda rating: rating_sentiment(rating, whole_stars_only=True), RATINGS
    )
    assert whole_star_labels == [
        "Negative",
        "Neutral",
        "Positive",
        None,
        "Positive",
        *[None] * 8,
    ]
    assert evaluate_expression(spark, rating_stars, RATINGS) == [
        2,
        3,
        4,
        4.5,
        5,
        *[None] * 8,
    ]


def test_label_score_requires_exact_match_by_default(spark):
    labels = ["Positive", "Neutral", "Negative", " nEGATIVE ", "unknown", None]
    assert evaluate_expression(spark, label_score, labels) == [
        1,
        0,
        -1,
        None,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, lambda label: label_score(label, any_case=True), labels
    ) == [1, 0, -1, -1, None, None]


@pytest.mark.parametrize(
    "padding_words", [0, 2000], ids=["inline lexicon", "broadcast lexicon"]
)
def test_lexicon_scores(spark, padding_words):
    scorer = LexiconScorer(
        {"q" * length: (1, 0, 0) for length in range(1, padding_words)} | WEIGHTS
    )
    texts = ["so GOOD!", "good, bad", "nothing known", " \u3000", None, "bad " * 5000]
    assert scores(spark, texts, scorer) == [
        ("Positive", pytest.approx(1 / (1 + 2 * math.exp(-2))), 1),
        ("Neutral", pytest.approx(1 / (2 + math.exp(-2))), 0),
        ("Neutral", pytest.approx(1 / 3), 0),
        ("Neutral", 0.0, 0),
        ("Neutral", 0.0, 0),
        ("Negative", 1.0, -1),
    ]


def test_text_is_truncated_only_when_window_is_set(spark):
    texts = ["good " + "filler " * 511 + "bad bad"]
    assert scores(spark, texts, LexiconScorer(WEIGHTS))[0][0] == "Negative"
    assert scores(spark, texts, LexiconScorer(WEIGHTS), window=512)[0][0] == "Positive"


def test_scorer_supports_custom_label_order(spark):
    scorer = LexiconScorer(
        {"good": (3, 0, 0)}, labels=("Positive", "Negative", "Neutral")
    )
    assert scores(spark, ["good"], scorer)[0][::2] == ("Positive", 1)
