"""Tests that each job option is passed through to the step it configures."""

import json
import random
from datetime import date

import pytest

from buyerpulse.cli import find_jobs, main
from buyerpulse.operators.trends import TrendSettings
from buyerpulse.plans import alerts, runs
from buyerpulse.sinks.outputs import Outputs
from tests.feed_data import WORD_MODEL, make_article, news, page, post, posts, search
from tests.support import table, to_sorted_tuples, write_inputs

TOPIC_NAMES_SCHEMA = "category string, lda_topic int, topic_label string"


@pytest.fixture
def fan_reviews(tmp_path):
    """Write 16 reviews on two topics (too few for the default settings) and an archive that labels one topic."""
    rng = random.Random(1)
    topic_words = ["loud hum rattle buzz".split(), "cord plug wire socket".split()]
    texts = [
        " ".join(["fan", *rng.choices(topic_words[n % 2], k=12)]) for n in range(16)
    ] + [None]
    examples = [
        ("Fans", "Noise", "hum and buzz"),
        ("Fans", "Sound", "loud rattle"),
        ("Lamps", "Cable", "cord plug"),
    ]
    return write_inputs(
        tmp_path / "tables",
        shop_reviews=[
            {"review_id": n, "product_name": "fan", "summary": text}
            for n, text in enumerate(texts)
        ],
        labelled_reviews=[
            dict(zip(("category", "topic_label", "review_text"), row))
            for row in examples
        ],
    )


def test_cli_sets_rolling_window_and_shift_threshold(spark, tmp_path):
    labels = {
        "2024-01-01": "Negative",
        "2024-01-08": "Positive",
        "2024-01-15": "Neutral",
    }
    rows = [
        {"category": "A", "review_date": day, "sentiment_label": label}
        for day, label in labels.items()
    ]
    trend_json = json.dumps({"rolling_weeks": 1, "shift_threshold": 0.5})
    options = [
        "--out",
        str(tmp_path),
        "--set",
        "threshold=1.5",
        "--set",
        f"trend={trend_json}",
        "--show",
        "0",
    ]
    main(["review_alerts", write_inputs(tmp_path, labelled_reviews=rows), *options])
    assert to_sorted_tuples(Outputs(spark, tmp_path).read("review_alerts")) == [
        (date(2024, 1, 8), "A", "POSITIVE SPIKE", 2.0),
        (date(2024, 1, 15), "A", "TREND SHIFT", -1.0),
    ]


def test_feed_thresholds(spark, tmp_path):
    responses = [news(1, make_article("a", "good", 0), make_article("b", "plain", 7))]
    data_dir = write_inputs(tmp_path, news_responses=responses, word_model=WORD_MODEL)
    assert to_sorted_tuples(
        alerts.feed_run_outbox(spark, data_dir, thresholds={"news": 0.6}), "outcome"
    ) == [("all_clear",)]
    assert to_sorted_tuples(
        alerts.news_alerts(spark, data_dir, threshold=0.6, trend=TrendSettings(1)),
        "change",
    ) == [(-1.0,)]


@pytest.mark.parametrize(
    ("name", "option"),
    [
        ("ingest_news", "window"),
        ("ingest_posts", "text_chars"),
        ("ingest_api_reviews", "window"),
        ("stream_news_ingest", "window"),
        ("stream_post_snapshot", "text_chars"),
        ("stream_api_review_ingest", "window"),
    ],
)
def test_feeds_can_be_scored_without_truncation(spark, tmp_path, name, option):
    text = "bad " + "plain " * 600 + "good good"
    data_dir = write_inputs(
        tmp_path,
        word_model=WORD_MODEL,
        news_responses=[news(1, make_article("a", text))],
        post_responses=[posts(1, post(text))],
        product_responses=[search(1, "x")],
        review_responses=[page(1, "x", text)],
    )
    ((label,),) = to_sorted_tuples(
        find_jobs()[name](spark, data_dir, **{option: None}), "sentiment_label"
    )
    assert label.lower() == "positive"
