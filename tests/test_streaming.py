"""Test that streaming jobs produce the same tables regardless of arrival order or batch replay."""

import random
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from buyerpulse.operators.feeds import API_REVIEW_KEY, ARTICLE_KEY
from buyerpulse.plans import streams
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sinks.versioned import VersionedTable
from buyerpulse.streaming import feeds, news_trends, reviews
from buyerpulse.streaming.landing import replay
from tests.feed_data import (
    SCORER,
    WORD_MODEL,
    make_article,
    news,
    page,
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
    settings,
    run_reference_sql,
    table,
    to_sorted_tuples,
    write_inputs,
)

SENTIMENT_WORDS = ["good", "bad", "plain"]


@pytest.fixture
def outputs(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield Outputs(spark, tmp_path / "out")


def run(outputs, job, **batches: list[list[dict]]):
    batch_dfs = {
        name: [table(outputs.spark, name, rows).coalesce(1) for rows in source_batches]
        for name, source_batches in batches.items()
    }
    replay(batch_dfs, outputs, partial(job, outputs=outputs))


def run_with_restart(outputs, job, last_table: str, **batches: list[list[dict]]):
    """Fail the stream after the second batch writes `last_table` but before it commits, then restart it."""
    original_write = VersionedTable._write

    def write_then_fail(versioned_table, df, kind, version, note):
        original_write(versioned_table, df, kind, version, note)
        if version == 1 and versioned_table.path == outputs.path(last_table):
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(VersionedTable, "_write", write_then_fail)
        run(outputs, job, **batches)
    run(outputs, job, **batches)


def make_out_of_order_batches(responses: list[dict]) -> list[list[dict]]:
    """Duplicate every fourth response, then shuffle and split the responses into three batches."""
    with_duplicates = responses + responses[::4]
    random.Random(2).shuffle(with_duplicates)
    return [with_duplicates[start::3] for start in range(3)]


@pytest.fixture
def news_responses():
    rng = random.Random(1)

    def make_random_articles():
        urls = rng.choices([*"abcdefghijklmnopqrstuvwxyz", None], k=6)
        return [
            make_article(url, rng.choice(SENTIMENT_WORDS), rng.randrange(60))
            for url in urls
        ]

    responses = [
        news(
            seq,
            *make_random_articles(),
            run=seq % 3,
            day=rng.randrange(9),
            category=rng.choice("AB"),
        )
        for seq in range(24)
    ]
    return [
        *responses,
        make_response(98, "<html>"),
        news(99, make_article("undated", publishedAt="soon")),
    ]


@pytest.fixture
def archive():
    rng = random.Random(1)
    labels = ["Positive", "Negative", "Neutral", "unknown", None]
    return [
        {
            "review_id": review_id,
            "category": rng.choice(["A", "B", None]),
            "sentiment_label": rng.choice(labels),
            "review_date": (
                f"{at(review_id / 3 - rng.randrange(-3, 20)):%Y-%m-%d}"
                if review_id % 20
                else "soon"
            ),
            "loaded_at": at(review_id // 3),
        }
        for review_id in range(300)
    ]


def test_news_history(outputs, tmp_path, news_responses):
    job = partial(feeds.news_history, scorer=SCORER)
    run_with_restart(
        outputs,
        job,
        feeds.NEWS_TABLE,
        news_responses=make_out_of_order_batches(news_responses),
    )
    data_dir = write_inputs(
        tmp_path, news_responses=news_responses, word_model=WORD_MODEL
    )
    assert_same_rows(
        outputs.versioned(feeds.NEWS_TABLE, ARTICLE_KEY).read(),
        run_reference_sql(data_dir, "ingest_news"),
    )
    assert to_sorted_tuples(
        outputs.read(f"quarantine/{feeds.NEWS_TABLE}"), "request_seq"
    ) == [(98,)]


@pytest.mark.parametrize("compact_after", [1, 32])
def test_news_alerts(outputs, tmp_path, news_responses, compact_after):
    outputs.versioned = lambda name, key=(): VersionedTable(
        outputs.spark, outputs.path(name), key, compact_after
    )
    job = partial(news_trends.live_alerts, scorer=SCORER)
    run_with_restart(
        outputs,
        job,
        "news_totals",
        news_responses=make_out_of_order_batches(news_responses),
    )
    data_dir = write_inputs(
        tmp_path, news_responses=news_responses, word_model=WORD_MODEL
    )
    expected = run_reference_sql(data_dir, "stream_news_alerts")
    assert expected
    assert_same_rows(outputs.versioned(news_trends.ALERTS_TABLE).read(), expected)
    assert to_sorted_tuples(outputs.read("undated_articles"), "url") == [("undated",)]


def test_post_snapshot_keeps_most_recently_collected_run(outputs):
    first_response = posts(1, post("good"), post("good"), run=1, day=1)
    second_response = posts(2, post("bad"), run=2, day=2)
    noop_batch = [
        posts(3, post("late"), run=1, day=1),
        posts(4, post(" "), run=3, day=9),
        second_response,
    ]
    batches = [
        [first_response],
        [second_response, first_response],
        noop_batch,
        [posts(5, post("slow"), run=1, day=3)],
    ]
    job = partial(feeds.post_snapshot, scorer=SCORER)
    snapshot = outputs.versioned(feeds.POSTS_TABLE)
    run_with_restart(outputs, job, feeds.POSTS_TABLE, post_responses=batches[:3])
    assert to_sorted_tuples(snapshot.read(), "selftext", "sentiment_label") == [
        ("bad", "negative")
    ]
    run(outputs, job, post_responses=batches)
    assert to_sorted_tuples(snapshot.read(), "selftext") == [
        ("good",),
        ("good",),
        ("late",),
        ("slow",),
    ]


def test_review_pages_join_to_products_regardless_of_arrival_order(outputs, tmp_path):
    rng = random.Random(1)
    searches = [
        search(seq, *rng.choices("abcdefgh", k=2), run=seq % 2) for seq in range(8)
    ]
    pages = [
        page(
            seq,
            rng.choice("abcdefghi"),
            *rng.choices(SENTIMENT_WORDS, k=2),
            run=seq % 2,
        )
        for seq in range(40)
    ]
    batches = {
        "product_responses": make_out_of_order_batches(searches),
        "review_responses": make_out_of_order_batches(pages),
    }
    run_with_restart(
        outputs,
        partial(feeds.api_review_history, scorer=SCORER),
        feeds.API_REVIEWS_TABLE,
        **batches,
    )
    data_dir = write_inputs(
        tmp_path,
        product_responses=searches,
        review_responses=pages,
        word_model=WORD_MODEL,
    )
    history = outputs.versioned(feeds.API_REVIEWS_TABLE, API_REVIEW_KEY)
    assert_same_rows(history.read(), run_reference_sql(data_dir, "ingest_api_reviews"))


def test_dashboard_counts(outputs, tmp_path, archive):
    batches = [archive[start::3] for start in range(3)]
    run_with_restart(
        outputs,
        reviews.dashboard_counts,
        reviews.COUNTS_TABLE,
        labelled_reviews=batches,
    )
    expected = run_reference_sql(
        write_inputs(tmp_path, labelled_reviews=archive), "stream_dashboard_counts"
    )
    assert_same_rows(
        outputs.versioned(reviews.COUNTS_TABLE, reviews.COUNTS_KEY).read(), expected
    )


def test_review_alerts(outputs, tmp_path, archive):
    batches = [archive[start::3] for start in range(3)]
    run_with_restart(
        outputs, reviews.live_alerts, reviews.ALERTS_TABLE, labelled_reviews=batches
    )
    expected = run_reference_sql(
        write_inputs(tmp_path, labelled_reviews=archive), "stream_review_alerts"
    )
    assert_same_rows(outputs.versioned(reviews.ALERTS_TABLE).read(), expected)


def test_closed_weeks(outputs, tmp_path, archive):
    batches = [archive[:10], archive[10:170], archive[170:]]
    run_with_restart(
        outputs,
        reviews.closed_weeks,
        reviews.CLOSED_WEEKS_TABLE,
        labelled_reviews=batches,
    )
    expected = run_reference_sql(
        write_inputs(tmp_path, labelled_reviews=archive), "stream_closed_week_sentiment"
    )
    assert_same_rows(outputs.versioned(reviews.CLOSED_WEEKS_TABLE).read(), expected)


def test_review_arriving_at_cutoff_is_late_and_closes_week(outputs, tmp_path):
    rows = [
        {
            "category": "A",
            "review_date": "2024-01-07",
            "sentiment_label": label,
            "loaded_at": at(day),
        }
        for label, day in [("Positive", 15 - 1e-9), ("Negative", 15)]
    ]
    run(outputs, reviews.closed_weeks, labelled_reviews=[rows[:1], rows[1:]])
    closed_weeks = outputs.versioned(reviews.CLOSED_WEEKS_TABLE)
    assert (
        to_sorted_tuples(closed_weeks.changes(0)),
        to_sorted_tuples(closed_weeks.changes(1)),
    ) == ([], [("A", date(2024, 1, 1), 1, 1.0)])
    assert report(tmp_path / "out", reviews.CLOSED_WEEKS_TABLE)["late_rows"] == 1


@pytest.mark.parametrize(
    ("forget_after", "passed"), [(None, [1, 1, 3]), ("8 days", [1, 1, 3, 4])]
)
def test_deduplicates_articles_with_optional_state_expiry(
    outputs, forget_after, passed
):
    batches = [
        [
            news(
                1,
                make_article("a"),
                make_article("a"),
                make_article(None),
                make_article(None),
                day=0,
            )
        ],
        [news(2, make_article("a"), day=1), news(3, make_article("b"), day=100)],
        [news(4, make_article("a"), make_article("b"), day=101)],
    ]
    run(
        outputs,
        partial(feeds.first_sightings, forget_after=forget_after),
        news_responses=batches,
    )
    assert [
        seq
        for (seq,) in to_sorted_tuples(
            outputs.read(feeds.FIRST_SEEN_TABLE), "request_seq"
        )
    ] == passed


def test_backfill_emits_one_complete_record_per_article(spark, data_dir):
    deduped_rows = to_records(streams.stream_news_dedup(spark, data_dir))
    source_rows = [
        {column: row[column] for column in deduped_rows[0]}
        for row in run_reference_sql(data_dir, "flatten_news_articles")
    ]
    assert (
        len(deduped_rows)
        == len({row["url"] for row in deduped_rows})
        == len({row["url"] for row in source_rows})
    )
    assert all(row in source_rows for row in deduped_rows)


def test_weekly_coverage_is_finalized_when_watermark_passes(outputs):
    batches = [
        [
            news(
                1,
                make_article("a", "good", 0),
                make_article("future", "bad", 500),
                day=5,
            )
        ]
        * 2,
        [
            news(
                2,
                make_article("b", "bad", 6.9),
                make_article("c", "good", 6),
                make_article("d", "bad", 15.5),
                day=16,
            )
        ],
        [news(3, make_article("late", "bad", 1), day=17)],
    ]
    run(
        outputs,
        partial(news_trends.weekly_coverage, scorer=SCORER),
        news_responses=batches,
    )
    assert to_sorted_tuples(outputs.read(news_trends.COVERAGE_TABLE)) == [
        ("Toys", date(2024, 1, 1), 3, 1 / 3)
    ]


@pytest.mark.parametrize("files", [1, 3])
def test_rerun_processes_newly_appended_files(spark, outputs, tmp_path, archive, files):
    for new_rows in (archive[:200], archive[200:]):
        batch_df = table(spark, "labelled_reviews", new_rows).repartition(files)
        batch_df.write.parquet(f"{tmp_path}/labelled_reviews.parquet", mode="append")
        counts_df = streams.stream_dashboard_counts(spark, tmp_path, outputs.folder)
    assert sum(
        count for (count,) in to_sorted_tuples(counts_df, "review_count")
    ) == len(archive)
    assert len(outputs.versioned(reviews.COUNTS_TABLE).versions()) >= 4


def test_coverage_reports_misdated_malformed_and_late_records(spark, tmp_path):
    initial_responses = [
        news(1, make_article("a", day=30), make_article("future", day=99), day=30),
        make_response(2, "<html>", day=31),
    ]
    for responses in (
        initial_responses,
        [
            *initial_responses,
            news(
                3,
                make_article("late", day=0),
                make_article("undated", publishedAt="?"),
                day=32,
            ),
        ],
    ):
        streams.stream_news_coverage(
            spark, write_inputs(tmp_path, news_responses=responses), tmp_path
        )
    assert to_sorted_tuples(
        Outputs(spark, tmp_path).read("misdated_articles"), "url"
    ) == [("future",), ("undated",)]
    assert to_sorted_tuples(
        Outputs(spark, tmp_path).read("quarantine/coverage_rejects"), "request_seq"
    ) == [(2,)]
    assert report(tmp_path, news_trends.COVERAGE_TABLE)["late_mentions"] == 1


@pytest.mark.parametrize(
    "job", [feeds.news_history, feeds.post_snapshot, feeds.api_review_history]
)
def test_batch_does_not_read_files_from_previous_runs(
    outputs, tmp_path, monkeypatch, job
):
    def make_batches(*run_ids):
        source_specs = {
            feeds.news_history: {"news_responses": (news, make_article("a"))},
            feeds.post_snapshot: {"post_responses": (posts, post("good"))},
            feeds.api_review_history: {
                "product_responses": (search, "x"),
                "review_responses": (page, "x", "good"),
            },
        }
        return {
            name: [
                [
                    factory(run_id, *args, run=run_id, day=run_id),
                    make_response(-run_id, None, run_id),
                ]
                for run_id in run_ids
            ]
            for name, (factory, *args) in source_specs[job].items()
        }

    run(outputs, partial(job, scorer=SCORER), **make_batches(1, 2))
    # Corrupt every stored Parquet file except the current post snapshot so that any attempt to read one fails.
    for file in set(tmp_path.glob("out/**/*.parquet")) - set(
        tmp_path.glob("out/live_posts/version=1/*")
    ):
        file.write_bytes(b"damaged")
    monkeypatch.setattr(VersionedTable, "versions", lambda _: 1 / 0)
    run(outputs, partial(job, scorer=SCORER), **make_batches(1, 2, 500))
    (latest_version_dir,) = tmp_path.glob("out/live_*/version=2")
    assert to_sorted_tuples(
        outputs.spark.read.parquet(str(latest_version_dir)), "run_id"
    ) == [(500,)]
