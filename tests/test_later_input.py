"""Stateful jobs produce the same table whether their input arrives all at once or incrementally across two calls."""

import pyarrow.parquet as pq
import pytest

from buyerpulse.cli import find_jobs
from buyerpulse.plans import alerts, feeds, runs
from buyerpulse.sources.schemas import SCHEMAS
from tests.feed_data import WORD_MODEL, make_article, news, page, post, posts, search
from tests.support import make_arrow_table, at, to_sorted_tuples

JOBS = find_jobs()


def make_upload(file_id: int, *product_names: str) -> dict:
    content = "ProductName,Review,Summary,Rate\n" + "".join(
        f"{name},,fine,5\n" for name in product_names
    )
    return {
        "file_id": file_id,
        "file_name": "a.csv",
        "landed_at": at(),
        "file_bytes": content.encode(),
    }


def make_daily_reviews(days: range) -> list[dict]:
    defaults = {"category": "Toys", "sentiment_label": "Positive"}
    return [
        {
            "review_id": day,
            "review_date": f"{at(day):%Y-%m-%d}",
            "loaded_at": at(day),
            **defaults,
        }
        for day in days
    ]


INITIAL_INPUTS = {
    "word_model": WORD_MODEL,
    "shop_reviews": [{"review_id": 1, "product_name": "fan"}],
    "review_files": [make_upload(5, "fan", "lamp"), make_upload(6, "kettle")],
    "labelled_reviews": make_daily_reviews(range(90)),
    "news_responses": [news(5, make_article("a", "good", 0), day=1)],
    "post_responses": [posts(5, post("good"), day=1)],
    "product_responses": [search(5, "x", day=1)],
    "review_responses": [page(5, "x", "good", day=1)],
}
# Each feed gets a second run, plus a late-arriving first-run response requested before the one that already landed.
INCREMENTAL_INPUTS = {
    "shop_reviews": [{"review_id": 2, "product_name": "fan"}],
    "review_files": [
        make_upload(file_id, "mixer", "sofa", "fan") for file_id in (1, 9)
    ],
    "labelled_reviews": make_daily_reviews(range(90, 180)),
    "news_responses": [
        news(
            4,
            make_article("a", "good indeed", 0),
            make_article("late", "bad", 0),
            day=1,
        ),
        news(
            6, make_article("a", "bad", 0), make_article("b", "bad", 30), run=2, day=31
        ),
    ],
    "post_responses": [
        posts(4, post("late"), day=1),
        posts(6, post("bad"), run=2, day=0),
    ],
    "product_responses": [search(4, "x", day=1), search(6, "x", run=2, day=2)],
    "review_responses": [
        page(4, "x", "good", "late", rating="1", day=1),
        page(6, "x", "good", run=2, day=2),
    ],
}


def append_input_files(data_dir, tables: dict[str, list[dict]]) -> str:
    """Append one Parquet file to each input table in the data directory."""
    for name in SCHEMAS:
        (table_dir := data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("outbox_first", [True, False])
def test_run_pending_ingestion_is_not_reported_as_failed(spark, tmp_path, outbox_first):
    feeds.ingest_news(spark, append_input_files(tmp_path, INITIAL_INPUTS), tmp_path)
    data_dir = append_input_files(tmp_path, INCREMENTAL_INPUTS)
    if outbox_first:
        alerts.feed_run_outbox(spark, data_dir, data_dir)
    ledger_df = runs.run_news_day(spark, data_dir, data_dir, day="2024-12-31")
    assert to_sorted_tuples(ledger_df, "run_id", "articles_kept") == [(1, 2), (2, 2)]
    outbox_df = alerts.feed_run_outbox(spark, data_dir, data_dir).filter(
        "feed = 'news'"
    )
    assert to_sorted_tuples(outbox_df, "run_id", "outcome", "row_count") == [
        (1, "all_clear", 2),
        (2, "all_clear", 2),
    ]
