from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from buyerpulse.plans import runs
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sinks.versioned import VersionedTable
from buyerpulse.sources.schemas import MissingColumnsError
from tests.feed_data import WORD_MODEL, make_article, news, make_response
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    run_reference_sql,
    to_sorted_tuples,
    write_inputs,
)

STAGES = ("merged", "reduced", "categorized", "labelled", "topic", "alert")


def test_completed_stages_are_not_reused_when_input_changes(spark, tmp_path):
    for row_count in (1, 2):
        data_dir = write_inputs(
            tmp_path,
            shop_reviews=[{"review_id": review_id} for review_id in range(row_count)],
        )
        assert to_sorted_tuples(
            runs.review_batch_run(spark, data_dir, tmp_path), "merged_rows"
        ) == [(row_count,)]


def test_stage_validates_upstream_schema(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        runs.Inputs, "merged_reviews", lambda _: spark.range(1).toDF("review_id")
    )
    with pytest.raises(MissingColumnsError, match="reduced stage lacks .*rating"):
        runs.review_batch_run(spark, tiny_dir, tmp_path)


def test_ledger_records_counts_for_every_run(spark, data_dir, tmp_path):
    runs_query = """
        SELECT run_id, CAST(min(collected_at) AS DATE) AS run_day, count(DISTINCT request_seq) AS requests
        FROM news_responses GROUP BY run_id
    """
    rows_by_metric = {
        "failed_requests": [
            row
            for row in run_reference_sql(data_dir, "quarantine_failed_responses")
            if row["feed"] == "news"
        ],
        "articles_fetched": run_reference_sql(data_dir, "flatten_news_articles"),
        "articles_kept": run_reference_sql(data_dir, "ingest_news"),
        "alert_count": run_reference_sql(data_dir, "news_alerts"),
    }
    per_run_counts = {
        metric: Counter(row["run_id"] for row in rows)
        for metric, rows in rows_by_metric.items()
    }
    expected = [
        run
        | {metric: per_run_counts[metric][run["run_id"]] for metric in rows_by_metric}
        for run in run_duckdb_query(data_dir, runs_query)
    ]
    assert_same_rows(runs.daily_news_run(spark, data_dir, tmp_path), expected)
    assert_same_rows(
        Outputs(spark, tmp_path).read("news"), rows_by_metric["articles_kept"]
    )
    assert_same_rows(
        Outputs(spark, tmp_path).read("run_alerts").drop("feed"),
        rows_by_metric["alert_count"],
    )


def test_news_day_retry_is_idempotent_after_failure_before_ledger_update(
    spark, tmp_path, monkeypatch
):
    responses = [
        news(1, make_article("a"), make_article("b", "bad", 7), day=8),
        make_response(2, None, day=9),
        news(3, run=2, day=9),
    ]
    data_dir = write_inputs(tmp_path, news_responses=responses, word_model=WORD_MODEL)
    outputs = Outputs(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "update", lambda *_: 1 / 0)
        runs.run_news_day(spark, data_dir, tmp_path, day="2024-01-09")
    ledger_df = runs.run_news_day(spark, data_dir, tmp_path, day=date(2024, 1, 9))
    assert to_sorted_tuples(ledger_df) == [(1, date(2024, 1, 9), 2, 1, 2, 2, 1)]
    assert [
        outputs.read(name).count()
        for name in ("news", "quarantine/news", "run_alerts", "outbox")
    ] == [2, 1, 1, 1]


def test_archive_and_stage_outputs_use_zstd_compression(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        shop_reviews=[{"review_id": review_id} for review_id in range(3)],
    )
    assert runs.publish_review_archive(spark, data_dir, tmp_path / "out").count() == 3
    for name in (
        "stages/merged",
        "stages/categorized",
        "stages/labelled",
        "labelled_reviews.parquet",
    ):
        footers = [
            pq.read_metadata(path)
            for path in (tmp_path / "out" / name).rglob("part-*.parquet")
        ]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}
