"""Tests for report jobs, using small inputs with hand-computed expected results."""

from datetime import date

import pytest

from buyerpulse.plans import alerts, dashboard, feeds, insights, streams
from tests.feed_data import WORD_MODEL, make_article, news, post, posts, make_response
from tests.support import at, to_sorted_tuples, write_inputs

FIRST_WEEK = date(2024, 1, 1)
SECOND_WEEK = date(2024, 1, 8)
FIELDS = (
    "source",
    "category",
    "product",
    "rating",
    "review_date",
    "sentiment_label",
    "topic_label",
)
ARCHIVE = [
    ("shop", "Toy_Cars", "car", "5", "2024-01-01", "Positive", "Speed"),
    ("shop", "Toy_Cars", "car", " 2.5 ", "2024-01-08", "Negative", "Wheels"),
    ("shop", "Toy_Cars", "car", "6", "2024-01-09", "Negative", "Battery"),
    (None, "Toy_Cars", "truck", "4,5", "2024-01-14", "Negative", "Wheels"),
    (None, "Toy_Cars", " ", None, "2024-01-14", "Neutral", None),
    ("shop", None, "car", None, "soon", "positive", "Speed"),
]


def make_product_page(
    request_seq: int, asin: str, *reviews: tuple[str, str, str], run: int = 1
) -> dict:
    records = [
        dict(zip(("review_text", "rating", "review_date"), review))
        for review in reviews
    ]
    return make_response(request_seq, {"data": {"reviews": records}}, run, asin=asin)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    search_payload = {
        "data": {
            "products": [
                {"asin": "a", "brand": " Acme "},
                {"asin": "b", "brand": "ACME"},
                {"asin": "c"},
            ]
        }
    }
    return write_inputs(
        tmp_path_factory.mktemp("reports"),
        word_model=WORD_MODEL,
        labelled_reviews=[
            {"review_id": n, **dict(zip(FIELDS, row))} for n, row in enumerate(ARCHIVE)
        ],
        news_responses=[
            news(
                1,
                make_article("a", "good"),
                make_article("b", "bad", 7),
                category="Toy_Cars",
            ),
            news(
                2,
                make_article("a", "bad"),
                make_article("c", publishedAt="soon"),
                category="Dolls",
            ),
            news(3, make_article("a", "bad"), run=2, day=31, category="Dolls"),
        ],
        post_responses=[
            posts(
                1,
                post("good"),
                post("good"),
                post("bad"),
                post(" "),
                category="Toy_Cars",
            )
        ],
        product_responses=[make_response(run, search_payload, run) for run in (1, 2)],
        review_responses=[
            make_product_page(
                1,
                "a",
                ("good", "5", "Reviewed in X on May 12, 2023"),
                ("bad", "5", "2023-05-31"),
            ),
            make_product_page(
                2,
                "b",
                ("bad too", "1", "05/01/2023"),
                ("plain", "4.5", "2023-06-01"),
                ("good!", "4", "?"),
            ),
            make_product_page(3, "c", ("good", "many", "2023-05-01")),
            make_product_page(4, "a", ("good", "5", "2023-07-01"), run=2),
        ],
    )


def test_facet_values(spark, folder):
    assert to_sorted_tuples(dashboard.facet_values(spark, folder)) == [
        ("category", None, None),
        ("category", "Toy_Cars", "Toy Cars"),
        ("source", None, None),
        ("source", "shop", "shop"),
    ]


def test_sentiment_kpis_cover_every_facet_combination(spark, folder):
    assert to_sorted_tuples(dashboard.sentiment_kpis_by_facet(spark, folder)) == [
        (False, False, None, "Toy_Cars", 2, 0.0, 50.0, 50.0),
        (False, False, "shop", None, 1, 0.0, 0.0, 0.0),
        (False, False, "shop", "Toy_Cars", 3, 33.3, 66.7, 0.0),
        (False, True, None, None, 2, 0.0, 50.0, 50.0),
        (False, True, "shop", None, 4, 25.0, 50.0, 0.0),
        (True, False, None, None, 1, 0.0, 0.0, 0.0),
        (True, False, None, "Toy_Cars", 5, 20.0, 60.0, 20.0),
        (True, True, None, None, 6, 16.7, 50.0, 16.7),
    ]


def test_feed_category_ranking_breaks_ties_by_name(spark, folder):
    ranked = to_sorted_tuples(dashboard.feed_category_popularity(spark, folder))
    assert ranked == [
        ("news", "Dolls", 2, 1),
        ("news", "Toy_Cars", 2, 2),
        ("post", "Toy_Cars", 3, 1),
    ]


def test_brand_sentiment_deduplicates_reviews(spark, folder):
    assert to_sorted_tuples(insights.brand_sentiment_monthly(spark, folder)) == [
        ("acme", date(2023, 5, 31), 3, 2, 2, -1 / 3),
        ("acme", date(2023, 6, 30), 1, 1, 0, 0.0),
    ]


def test_product_summaries(spark, folder):
    assert to_sorted_tuples(insights.product_feedback_summary(spark, folder)) == [
        ("car", 4, 1, 2, 3.75, date(2024, 1, 9), "Battery"),
        ("truck", 1, 0, 1, None, date(2024, 1, 14), "Wheels"),
    ]


def test_product_alerts_require_a_prior_week(spark, folder):
    assert to_sorted_tuples(alerts.product_sentiment_alerts(spark, folder)) == [
        (SECOND_WEEK, "car", "NEGATIVE SPIKE", -1.0, 2)
    ]


def test_topics_are_ranked_by_complaints(spark, folder):
    assert to_sorted_tuples(insights.topic_sentiment_by_category(spark, folder)) == [
        ("Toy_Cars", "Battery", 1, 1, -1.0, 1 / 3, 2),
        ("Toy_Cars", "Speed", 1, 0, 1.0, 0.0, 3),
        ("Toy_Cars", "Wheels", 2, 2, -1.0, 2 / 3, 1),
    ]


def test_spike_topic_contributions_sum_to_weekly_sentiment(spark, folder):
    assert to_sorted_tuples(alerts.alert_topic_breakdown(spark, folder)) == [
        (SECOND_WEEK, "Toy_Cars", None, "NEGATIVE SPIKE", 1, 0, 0.0),
        (SECOND_WEEK, "Toy_Cars", "Battery", "NEGATIVE SPIKE", 1, 1, -0.25),
        (SECOND_WEEK, "Toy_Cars", "Wheels", "NEGATIVE SPIKE", 2, 2, -0.5),
    ]


def test_higher_thresholds_trigger_fewer_alerts(spark, tmp_path):
    # The weekly means 0, 0.5, -1 and 0.5 give the changes 0.25, -0.5 and 0.
    weekly_labels = [
        ["Neutral"],
        ["Positive", "Neutral"],
        ["Negative"],
        ["Positive", "Neutral"],
    ]
    rows = [
        {
            "category": "A",
            "review_date": f"{at(7 * week):%Y-%m-%d}",
            "sentiment_label": label,
        }
        for week, labels in enumerate(weekly_labels)
        for label in labels
    ]
    actual = to_sorted_tuples(
        alerts.alert_threshold_backtest(
            spark, write_inputs(tmp_path, labelled_reviews=rows)
        )
    )
    assert actual == [
        ("A", 2, 3, 1, 1, 1),
        *[("A", tenths, 3, 1, 0, 1) for tenths in (3, 4, 5)],
    ]


def test_cross_source_weekly_sentiment(spark, folder):
    assert to_sorted_tuples(insights.cross_source_weekly_sentiment(spark, folder)) == [
        ("Toy_Cars", FIRST_WEEK, 1, 1, 3, 1.0, 1.0, 1 / 3),
        ("Toy_Cars", SECOND_WEEK, 4, 1, 0, -0.75, -1.0, None),
    ]


def test_rating_text_agreement(spark, folder):
    assert to_sorted_tuples(insights.rating_text_agreement(spark, folder)) == [
        ("Toys", "Negative", "Negative", 1, 1.0),
        ("Toys", "Positive", "Negative", 1, 0.25),
        ("Toys", "Positive", "Positive", 3, 0.75),
    ]


def test_keyword_search_returns_top_five_products_by_review_count(spark, tmp_path):
    keywords = [("product", "mixer grinder"), ("product", "42"), ("news", "mixer")]
    product_names = ["F Mixer-Grinder", *["grinder mixer", "mixer grinders"] * 3]
    data_dir = write_inputs(
        tmp_path,
        category_keywords=[
            {"keyword_id": n, "feed": feed, "keyword": word}
            for n, (feed, word) in enumerate(keywords)
        ],
        shop_reviews=[
            {"product_name": f"{letter} Mixer-Grinder"} for letter in "ABCDEF"
        ],
        sheet_reviews=[{"product_name": name} for name in product_names],
    )
    actual = to_sorted_tuples(
        feeds.search_products_by_keyword(spark, data_dir),
        "hit_rank",
        "product_name",
        "review_count",
    )
    assert actual == [
        (rank, f"{letter} Mixer-Grinder", 1 + (rank == 1))
        for rank, letter in enumerate("FABCD", 1)
    ]


def test_streaming_search_processes_each_question(spark, tmp_path):
    questions = ["Good?", None, "unknown", "bad", "Good?"]
    data_dir = write_inputs(
        tmp_path,
        word_model=WORD_MODEL,
        labelled_reviews=[{"review_id": 1, "review_text": "good"}],
        analyst_questions=[
            {"question_id": n, "asked_at": at(n), "question": text}
            for n, text in enumerate(questions)
        ],
    )
    assert to_sorted_tuples(streams.stream_question_search(spark, data_dir)) == [
        (0, 1, "review:1", 0.0, at(0)),
        (3, 1, "review:1", 2**0.5, at(3)),
        (4, 1, "review:1", 0.0, at(4)),
    ]
