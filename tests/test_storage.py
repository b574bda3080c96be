from itertools import permutations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import month

from buyerpulse.models.categories import WordOverlapScorer
from buyerpulse.operators.categories import NAME, upsert_categories
from buyerpulse.operators.history import ARTICLE_HISTORY
from buyerpulse.sinks.review_store import append_reviews, read_store
from buyerpulse.sinks.scratch import new_scratch_path
from buyerpulse.sinks.versioned import VersionedTable
from buyerpulse.sources.tables import collect_bounded
from tests.support import at, settings, table, to_sorted_tuples

ARTICLE_SCHEMA = (
    "run_id bigint, request_seq bigint, url string, title string, collected_at timestamp, "
    "category string, published_at string, sentiment_label string"
)


def make_key_value_df(spark, values: dict):
    return table(
        spark,
        "key string, value int",
        [{"key": key, "value": value} for key, value in values.items()],
    )


def test_update_upserts_by_key_and_compacts_versions(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), ["key"], compact_after=3)
    expected = {}
    for updates in [
        {"a": 1, None: 1},
        {"a": 2, "b": 2},
        {"a": 3, None: 3},
        {"c": 4},
        {"b": 5},
    ]:
        versioned_table.update(make_key_value_df(spark, updates))
        expected |= updates
        actual = to_sorted_tuples(VersionedTable(spark, str(tmp_path), ["key"]).read())
        assert (dict(actual), len(actual)) == (expected, len(expected))
    assert versioned_table.superseded_folders() == [
        f"{tmp_path}/version={version}" for version in range(4)
    ]


def test_failed_or_replayed_write_leaves_table_unchanged(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.update(make_key_value_df(spark, {"a": 1}), version=0)
    versioned_table.update(make_key_value_df(spark, {"again": 1}), version=0)
    with pytest.raises(PySparkException, match="disk full"):
        versioned_table.replace(
            spark.range(9).selectExpr(
                "'b' AS key", "int(raise_error('disk full')) AS value"
            )
        )
    assert to_sorted_tuples(versioned_table.read()) == [("a", 1)]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
        "spark.checkpoint.dir": str(tmp_path),
    }
    with settings(spark, conf):
        assert new_scratch_path(spark).startswith(f"{tmp_path}/")
        assert new_scratch_path(spark) != new_scratch_path(spark)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
        "spark.checkpoint.dir": "",
    }
    with settings(spark, conf), pytest.raises(
        RuntimeError, match="spark.checkpoint.dir"
    ):
        new_scratch_path(spark)


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(5), 5, "The table")) == 5
    with pytest.raises(ValueError, match="more than 4 rows"):
        collect_bounded(spark.range(5), 4, "The table")


def test_late_reviews_append_to_month_partition_without_rewriting_others(
    spark, tmp_path
):
    def make_reviews_df(*rows):
        columns = ("review_id", "source", "review_date", "loaded_at")
        return table(
            spark,
            "labelled_reviews",
            [dict(zip(columns, row, strict=True)) for row in rows],
        )

    path = str(tmp_path / "store")
    late_rows = [(4, "a/b é", "01/20/2024", at(90)), (5, "", None, at(91))]
    on_time_rows = [
        (1, "a/b é", "01/05/2024", at(5)),
        (2, "", "02/05/2024", at(40)),
        (3, None, "?", at(41)),
    ]
    append_reviews(make_reviews_df(*on_time_rows), path, 1)
    february_files = sorted(tmp_path.glob("store/month_start=2024-02-01/**/*"))
    append_reviews(make_reviews_df(late_rows[0]), path, 2)
    for _ in range(2):
        append_reviews(make_reviews_df(*late_rows), path, 2)
    actual = to_sorted_tuples(
        read_store(spark, path), "review_id", "source", month("month_start")
    )
    assert actual == [
        (1, "a/b é", 1),
        (2, "", 2),
        (3, None, None),
        (4, "a/b é", 1),
        (5, "", None),
    ]
    assert (
        february_files
        and sorted(tmp_path.glob("store/month_start=2024-02-01/**/*")) == february_files
    )


@pytest.mark.parametrize("order", list(permutations([1, 2, 3]))[::2])
def test_history_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    titles = {1: "edited", 2: "original", 3: None}
    days = {1: 5, 2: 1, 3: 9}
    history = VersionedTable(spark, str(tmp_path), ARTICLE_HISTORY.key)
    for run_ids in [order[:1], order[:2], order[2:], order]:
        articles = [
            {
                "run_id": run_id,
                "request_seq": run_id,
                "url": url,
                "title": titles[run_id],
                "collected_at": at(days[run_id]),
            }
            for run_id in run_ids
            for url in (None, f"only {run_id}")
        ]
        ARTICLE_HISTORY.merge(history, table(spark, ARTICLE_SCHEMA, articles))
    assert to_sorted_tuples(
        ARTICLE_HISTORY.read(history),
        "url",
        "title",
        "latest_title",
        "first_seen",
        "run_count",
    ) == [
        (None, "original", None, at(1), 3),
        *[
            (f"only {run_id}", titles[run_id], titles[run_id], at(days[run_id]), 1)
            for run_id in (1, 2, 3)
        ],
    ]
    assert len(history.versions()) == 3


def test_failed_merge_leaves_history_readable_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    history = VersionedTable(spark, str(tmp_path), ARTICLE_HISTORY.key)
    first_df, second_df = (
        table(
            spark,
            ARTICLE_SCHEMA,
            [{"run_id": run_id, "url": "a", "collected_at": at(run_id)}],
        )
        for run_id in (1, 2)
    )
    ARTICLE_HISTORY.merge(history, first_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("buyerpulse.files.write_text", lambda *_: 1 / 0)
        ARTICLE_HISTORY.merge(history, second_df)
    assert to_sorted_tuples(ARTICLE_HISTORY.read(history), "run_count") == [(1,)]
    ARTICLE_HISTORY.merge(history, second_df)
    assert to_sorted_tuples(ARTICLE_HISTORY.read(history), "run_count") == [(2,)]


def test_upsert_categories_classifies_only_new_product_names(spark, tmp_path):
    category_table = VersionedTable(spark, str(tmp_path), [NAME])
    for load_no, label, counts in [
        (1, "Old", {"fan": 2, "sofa": 1}),
        *[(2, "New", {"fan": 3, "big fan": 1})] * 2,
    ]:
        reviews_df = make_key_value_df(spark, counts).selectExpr(
            "explode(array_repeat(key, value)) AS product_name", "0L AS origin"
        )
        upsert_categories(
            category_table,
            reviews_df,
            [],
            WordOverlapScorer({label: frozenset({"fan"})}),
            load_no,
        )
    assert to_sorted_tuples(category_table.read()) == [
        ("big fan", "New", 1.0, 2, 1),
        ("fan", "Old", 1.0, 1, 5),
        ("sofa", None, None, 1, 1),
    ]
