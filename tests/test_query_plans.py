"""Physical plan checks for the optimizations that keep jobs fast on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id, udf

from buyerpulse.cli import find_jobs
from buyerpulse.operators.categories import attach_categories
from buyerpulse.operators.feeds import api_reviews
from buyerpulse.operators.history import HistorySpec
from buyerpulse.operators.sampling import stratified_sample
from buyerpulse.sinks.scratch import materialize
from buyerpulse.sinks.versioned import VersionedTable
from buyerpulse.topics.tagging import union_untagged_reviews
from tests.feed_data import page, search
from tests.support import settings, table, to_sorted_tuples

JOBS = find_jobs()

# Makes Spark treat a few thousand rows as a table that is too large to broadcast and has a skewed partition.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "match_news_keywords",
        "api_review_alerts",
        "render_documents",
        "approx_complaint_terms",
    ],
)
def test_text_jobs_avoid_python_udfs_and_use_equi_joins(spark, tiny_dir, plan, name):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        plan(JOBS[name](spark, tiny_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan):
    scan = plan(JOBS["sentiment_kpis"](spark, tiny_dir, sources=["amazon"])).partition(
        "FileScan"
    )[2]
    assert "EqualTo(source,amazon)" in scan
    assert "ReadSchema: struct<source:string,sentiment_label:string>" in scan


@pytest.mark.parametrize(
    ("name", "parser"),
    [("weekly_sentiment_series", "try_cast("), ("match_news_keywords", "from_json(")],
)
def test_filter_does_not_reparse_input(spark, tiny_dir, plan, name, parser):
    assert plan(JOBS[name](spark, tiny_dir)).count(parser) == 1


def test_top_k_limit_is_applied_before_shuffle(spark, tiny_dir, plan):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan(JOBS["search_posts_by_query"](spark, tiny_dir)),
    )


def test_single_stratum_is_sampled_across_partitions(spark):
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": 32}):
        sample_df = stratified_sample(
            spark.range(50_000).withColumn("stratum", lit("hot")), ["stratum"], ["id"]
        )
        partition_sizes = [
            size
            for _, size in to_sorted_tuples(
                sample_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 15_000 and max(partition_sizes) < 3_000


def test_attach_categories_uses_skew_join_for_hot_product(spark, plan):
    product_expr = "if(id % 3 = 0, 'hot', translate(string(id), '0123456789', 'abcdefghij')) AS product"
    reviews_df = spark.range(30_000).selectExpr(
        "'flipkart' AS source", product_expr, "md5(string(id)) AS category"
    )
    categories_df = reviews_df.selectExpr(
        "product AS cleaned_product", "'A' AS category", "1d AS confidence"
    ).distinct()
    categories_df = materialize(categories_df)
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = attach_categories(materialize(reviews_df), categories_df)
        assert len(result_df.toArrow()) == 30_000
        assert "skew=true" in plan(result_df)


def test_api_reviews_uses_skew_join_for_hot_listing(spark, plan):
    pages = [
        page(n, f"asin {n % 3 and n}", *[f"text {n} {k}" for k in range(50)])
        for n in range(300)
    ]
    searches = [search(n, f"asin {n}") for n in range(300)]
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = api_reviews(
            table(spark, "product_responses", searches),
            table(spark, "review_responses", pages),
        )
        assert len(result_df.toArrow()) == 15_000
        assert "skew=true" in plan(result_df)


def test_stratified_sample_evaluates_input_once(spark):
    call_count = spark.sparkContext.accumulator(0)
    stratum_udf = udf(lambda row_id: call_count.add(1) or row_id % 3, "int")
    assert (
        stratified_sample(
            spark.range(300).withColumn("stratum", stratum_udf("id")),
            ["stratum"],
            ["id"],
        ).count()
        == 90
    )
    assert call_count.value == 300


def test_union_untagged_reviews_avoids_shuffle_join(spark, plan):
    rows = [("A", "fan"), ("A", ""), ("A", None), ("B", "fan"), (None, "fan")]
    rows = [
        {"id": n, "category": category, "cleaned_text": text}
        for n, (category, text) in enumerate(rows)
    ]
    reviews_df = materialize(
        table(spark, "id int, category string, cleaned_text string", rows)
    )
    result_df = union_untagged_reviews(
        reviews_df.where("id = 0").withColumn("topic_label", lit("fans")), reviews_df
    )
    assert to_sorted_tuples(result_df, "id", "topic_label") == [
        (0, "fans"),
        (1, None),
        (2, None),
        (3, None),
        (4, None),
    ]
    assert set(re.findall(r"(\w+Join) \[(\w+)", plan(result_df))) == {
        ("BroadcastHashJoin", "category")
    }


def test_history_merge_does_not_broadcast_large_loads(
    spark, tmp_path, plan, monkeypatch
):
    write_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        write_plans.append(plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    spec = HistorySpec(("text",), "run_id", (), "rating")
    history_table = VersionedTable(spark, str(tmp_path), ["text"])
    for run_id in (1, 2):
        # Only the second load merges with existing rows; the first may broadcast the empty table.
        write_plans.clear()
        columns = [
            f"{run_id} AS {name}" for name in ("run_id", "collected_at", "rating")
        ]
        spec.merge(
            history_table,
            spark.range(12_000).selectExpr("sha2(string(id), 512) AS text", *columns),
        )
    result_df = spec.read(history_table)
    assert (
        to_sorted_tuples(result_df, "latest_rating", "run_count") == [(2, 2)] * 12_000
    )
    assert "Broadcast" not in "".join([*write_plans, plan(result_df)])
