"""Check that downstream jobs read the outputs that upstream jobs write to the data directory."""

from buyerpulse.models.sentiment import LexiconScorer
from buyerpulse.plans import dashboard, feeds, runs
from buyerpulse.plans.insights import approx_post_engagement
from tests.feed_data import WORD_MODEL, make_article, news, post, posts
from tests.support import to_sorted_tuples, write_inputs


def test_reports_use_labels_stored_by_ingest(spark, tmp_path):
    response_tables = {
        "news_responses": [news(1, make_article("a", "good"))],
        "post_responses": [posts(1, post("good"))],
    }
    data_dir = write_inputs(tmp_path, word_model=WORD_MODEL, **response_tables)
    inverted_scorer = LexiconScorer({"good": (1, 0, 0)})
    assert to_sorted_tuples(dashboard.sentiment_distribution(spark, data_dir)) == [
        ("news", "Positive", 1)
    ]
    feeds.ingest_news(spark, data_dir, data_dir, scorer=inverted_scorer)
    feeds.ingest_posts(spark, data_dir, data_dir, scorer=inverted_scorer)
    assert to_sorted_tuples(dashboard.sentiment_distribution(spark, data_dir)) == [
        ("news", "Negative", 1)
    ]
    assert to_sorted_tuples(
        approx_post_engagement(spark, data_dir), "sentiment_label"
    ) == [("negative",)]
