from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from buyerpulse.functions.sentiment import LABELS
from buyerpulse.plans import feeds
from buyerpulse.sinks.outputs import Outputs
from tests.feed_data import (
    WORD_MODEL,
    make_article,
    news,
    page,
    post,
    posts,
    make_response,
    search,
)
from tests.support import to_sorted_tuples, write_inputs


class BrokenScorer:
    labels = LABELS

    def logits(self, text, window):
        return raise_error("the model is gone").cast("array<double>")


def test_parses_valid_responses_and_quarantines_invalid_ones(spark, tmp_path):
    # Synthetic response bodies that are malformed or do not match the schema.
    invalid_bodies = [
        None,
        "",
        " ",
        "<html>",
        "null",
        "[]",
        "[{}]",
        "7",
        '{"articles": [{"url": "a"}',
        "{} junk",
        "{}, {}",
    ]
    invalid_bodies += [
        "{'articles': []}",
        '{"articles": "none"}',
        '{"articles": [1]}',
        '{"articles": [{"source": "x"}]}',
    ]
    invalid_bodies += ['{}], "rest": [', '{}], "closed": true}']
    valid_bodies = [
        "{}",
        ' {"articles": null} ',
        '{"articles": [], "extra": 1}',
        '{"articles": [null, {"title": 4}]}',
    ]
    responses = [
        make_response(seq, body)
        for seq, body in enumerate(invalid_bodies + valid_bodies)
    ]
    responses += [
        news(90, make_article("a"), status=500),
        news(91, make_article("a"), status=None),
    ]
    data_dir = write_inputs(tmp_path, news_responses=responses * 2)
    assert to_sorted_tuples(
        feeds.quarantine_failed_responses(spark, data_dir),
        "request_seq",
        "reason",
        "body",
    ) == [
        *[(seq, "bad_body", body) for seq, body in enumerate(invalid_bodies)],
        *[(row["request_seq"], "bad_status", row["body"]) for row in responses[-2:]],
    ]
    assert to_sorted_tuples(
        feeds.flatten_news_articles(spark, data_dir), "entry_no", "title"
    ) == [(1, None), (2, "4")]


def test_missing_post_fields_get_defaults(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        post_responses=[posts(1, None, post(" x ", score=-3, created_utc=1e15))],
    )
    actual = to_sorted_tuples(
        feeds.flatten_forum_posts(spark, data_dir),
        "entry_no",
        "title",
        "selftext",
        "score",
        "created_date",
    )
    assert actual == [
        (1, "", "", 0, datetime(1970, 1, 1, tzinfo=UTC)),
        (2, "", " x ", -3, None),
    ]


def test_news_ingest_keeps_first_requested_category_and_is_idempotent(spark, tmp_path):
    first_run = [
        news(2, make_article("a", "bad"), make_article(None), category="Later"),
        news(
            1,
            make_article(None, " "),
            make_article("a"),
            make_article("a", "bad"),
            category="First",
        ),
        make_response(3, "oops"),
    ]
    batches = {
        "one": first_run,
        "both": [*first_run, news(4, make_article("a", "bad"), run=2)],
    }
    for name in ("one", "both", "both"):
        data_dir = write_inputs(
            tmp_path / name, news_responses=batches[name], word_model=WORD_MODEL
        )
        history = feeds.ingest_news(spark, data_dir, tmp_path / "out")
    assert to_sorted_tuples(
        history, "run_id", "url", "category", "sentiment_label"
    ) == [
        (1, None, "First", "Neutral"),
        (1, "a", "First", "Positive"),
        (2, "a", "Toys", "Negative"),
    ]
    assert to_sorted_tuples(
        Outputs(spark, tmp_path / "out").read("quarantine/news"), "request_seq"
    ) == [(3,)]


def test_failed_ingest_preserves_existing_posts(spark, tmp_path):
    old_dir = write_inputs(
        tmp_path / "old",
        post_responses=[posts(1, post("good"), post(" "))],
        word_model=WORD_MODEL,
    )
    new_dir = write_inputs(
        tmp_path / "new",
        post_responses=[posts(2, post("bad"), post("bad"))],
        word_model=WORD_MODEL,
    )
    feeds.ingest_posts(spark, old_dir, tmp_path)
    with pytest.raises(PySparkException, match="the model is gone"):
        feeds.ingest_posts(spark, new_dir, tmp_path, scorer=BrokenScorer())
    assert to_sorted_tuples(
        Outputs(spark, tmp_path).versioned("posts").read(), "sentiment_label"
    ) == [("positive",)]
    assert (
        to_sorted_tuples(
            feeds.ingest_posts(spark, new_dir, tmp_path), "sentiment_label"
        )
        == [("negative",)] * 2
    )


def test_listing_without_asin_counts_towards_top_five_limit(spark, tmp_path):
    searches = [search(1, "a", None, "", "d", "e", "sixth"), search(2, "a")]
    pages = [page(9, "a", "good"), page(8, "a", " good ", None, rating=4)]
    pages += [
        page(10, "sixth", "not listed high enough"),
        page(11, "d", "of another run", run=2),
    ]
    data_dir = write_inputs(
        tmp_path,
        product_responses=searches,
        review_responses=pages,
        word_model=WORD_MODEL,
    )
    for _ in range(2):
        history = feeds.ingest_api_reviews(spark, data_dir, tmp_path / "out")
        assert to_sorted_tuples(
            history, "asin", "review_text", "brand", "rating", "sentiment_label"
        ) == [
            ("a", "", "brand 1", "4", "Neutral"),
            ("a", "good", "brand 1", "4", "Positive"),
        ]


def test_keywords_match_whole_words_within_one_field(spark, tmp_path):
    keywords = [
        {"keyword_id": keyword_id, "feed": feed, "category": "Any", "keyword": keyword}
        for keyword_id, (feed, keyword) in enumerate(
            [
                ("news", "smart tv"),
                ("news", "ups"),
                ("news", "42"),
                ("post", "Smart TV OR smart OR ! OR tv"),
            ]
        )
    ]
    articles = [
        make_article("hyphen", "A Smart-TV, a smart TV", day=23),
        make_article("across", "so smart", day=29, description="TV groups"),
        make_article("old", "ups", day=22.9),
        make_article(None, "ups", day=29),
    ]
    post_responses = [
        posts(
            1,
            post("my smart tv", score=1),
            post("my smart tv", score=9),
            post("tv", score=5),
            post("no"),
        )
    ]
    response_tables = {
        "news_responses": [news(1, *articles)],
        "post_responses": post_responses,
    }
    data_dir = write_inputs(tmp_path, category_keywords=keywords, **response_tables)
    assert to_sorted_tuples(
        feeds.match_news_keywords(spark, data_dir), "url", "keyword"
    ) == [("hyphen", "smart tv")]
    assert to_sorted_tuples(
        feeds.search_posts_by_query(spark, data_dir), "hit_rank", "score"
    ) == [(1, 5), (2, 1)]
