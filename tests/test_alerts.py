from datetime import date

from buyerpulse.plans import alerts
from buyerpulse.sinks.outputs import Outputs
from tests.feed_data import (
    WORD_MODEL,
    make_article,
    news,
    post,
    posts,
    make_response,
    search,
)
from tests.support import (
    assert_same_rows,
    at,
    to_records,
    report,
    run_reference_sql,
    to_sorted_tuples,
    write_inputs,
)

# (days since the first Monday, sentiment) pairs. The fourth week has no rows, and the last two trigger no alerts.
SENTIMENT_TIMELINE = [
    (0, "good"),
    (6, "good"),
    (7, "bad"),
    (14, "bad"),
    (28, "good"),
    (35, "good"),
    (42, "good"),
    (49, "good"),
]
EXPECTED_ALERTS = [
    (date(2024, 1, 8), "NEGATIVE SPIKE", -1.0),
    (date(2024, 1, 15), "NEGATIVE SPIKE", -1.0),
    (date(2024, 1, 29), "POSITIVE SPIKE", 1.0),
    (date(2024, 1, 29), "TREND SHIFT", 1.0),
    (date(2024, 2, 5), "POSITIVE SPIKE", 1.0),
]
ALERT_COLUMNS = ("week_start", "alert_type", "change")


def archive(data_dir, timeline):
    labels = {"good": "Positive", "bad": "Negative"}
    rows = [
        {
            "category": "Toys",
            "review_date": f"{at(day):%m/%d/%Y}",
            "sentiment_label": labels.get(sentiment, sentiment),
        }
        for day, sentiment in timeline
    ]
    return write_inputs(data_dir, labelled_reviews=rows)


def test_unscored_week_is_included_with_null_mean(spark, tmp_path):
    timeline = [(0, "good"), (7, "?"), (14, "?"), (70, "bad"), (77, None)]
    series = alerts.weekly_sentiment_series(spark, archive(tmp_path, timeline))
    assert [row[2:] for row in to_sorted_tuples(series)] == [
        (1.0, 1.0, None, None, None),
        (None, 1.0, 1.0, 0.0, None),
        (None, None, 1.0, None, 0.0),
        (-1.0, -1.0, None, None, None),
    ]


def test_review_alerts_cover_last_two_weeks_in_order(spark, tmp_path):
    alerts_df = alerts.review_alerts(
        spark, archive(tmp_path, SENTIMENT_TIMELINE[:6]), tmp_path
    )
    assert [
        tuple(row.values()) for row in to_records(alerts_df.select(*ALERT_COLUMNS))
    ] == EXPECTED_ALERTS[2:]
    assert report(tmp_path, "review_alerts")["alert_count"] == 3


def test_reports_all_clear_after_two_weeks_without_alerts(spark, tmp_path):
    assert (
        to_sorted_tuples(
            alerts.review_alerts(spark, archive(tmp_path, SENTIMENT_TIMELINE), tmp_path)
        )
        == []
    )
    assert report(tmp_path, "review_alerts")["message"].startswith("All clear")


def test_malformed_timestamp_fails_only_affected_news_run(spark, tmp_path):
    articles = [
        make_article(str(day), sentiment, day) for day, sentiment in SENTIMENT_TIMELINE
    ]
    runs = [
        news(1, *articles, make_article("undated", publishedAt=" ")),
        news(2, *articles, make_article("garbled", publishedAt="last week"), run=2),
    ]
    alerts_df = alerts.news_alerts(
        spark,
        write_inputs(tmp_path, news_responses=runs, word_model=WORD_MODEL),
        tmp_path,
    )
    assert to_sorted_tuples(alerts_df, "run_id", *ALERT_COLUMNS) == [
        (1, *alert) for alert in EXPECTED_ALERTS
    ]
    assert to_sorted_tuples(Outputs(spark, tmp_path).read("failed_news_runs")) == [
        ("news", 2, "last week")
    ]


def test_post_alert_lookback_is_relative_to_latest_alert(spark, tmp_path):
    response = posts(
        1, *[post(sentiment, day) for day, sentiment in SENTIMENT_TIMELINE]
    )
    alerts_df = alerts.post_alerts(
        spark, write_inputs(tmp_path, post_responses=[response], word_model=WORD_MODEL)
    )
    assert to_sorted_tuples(alerts_df, *ALERT_COLUMNS) == EXPECTED_ALERTS[2:]


def test_outbox_has_one_message_per_run_with_alerts_attached(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        news_responses=[
            news(
                1,
                *[
                    make_article(str(day), sentiment, day)
                    for day, sentiment in SENTIMENT_TIMELINE
                ],
            ),
            news(2, make_article("a"), run=2),
        ],
        post_responses=[make_response(1, None, status=429)],
        product_responses=[search(1, "unreviewed")],
        word_model=WORD_MODEL,
    )
    for _ in range(2):
        outbox = alerts.feed_run_outbox(spark, data_dir, tmp_path)
    assert to_sorted_tuples(
        outbox, "feed", "run_id", "outcome", "row_count", "alert_count"
    ) == [
        ("news", 1, "alerts", 8, 5),
        ("news", 2, "all_clear", 1, 0),
        ("post", 1, "failed", 0, 0),
        ("product", 1, "no_data", 0, 0),
    ]
    (message,) = to_records(
        Outputs(spark, tmp_path).read("outbox").filter("alert_count > 0")
    )
    assert [
        tuple(alert[name] for name in ALERT_COLUMNS) for alert in message["alerts"]
    ] == EXPECTED_ALERTS


def test_outbox_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        alerts.feed_run_outbox(spark, data_dir).drop("message"),
        run_reference_sql(data_dir, "feed_run_outcomes"),
    )
