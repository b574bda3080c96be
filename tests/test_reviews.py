from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, lit

from buyerpulse.models.categories import WordOverlapScorer
from buyerpulse.operators import reviews as prepare
from buyerpulse.operators.categories import categorize_reviews
from buyerpulse.operators.sampling import stratified_sample
from tests.support import at, report, settings, table, to_sorted_tuples


def test_sample_sizes_are_exact_and_null_strata_are_excluded(spark):
    stratum_sizes = {"a": 1, "b": 3, "c": 6, "d": 7, "e": 10, "hot": 5000, None: 4}
    rows = [
        {"id": n, "stratum": stratum}
        for n, stratum in enumerate(Counter(stratum_sizes).elements())
    ]
    sample = to_sorted_tuples(
        stratified_sample(
            table(spark, "id int, stratum string", rows), ["stratum"], ["id"]
        )
    )
    sample_sizes = {"a": 1, "b": 1, "c": 1, "d": 2, "e": 3, "hot": 1500}
    expected = [
        (name, n + 1, stratum_sizes[name], stratum_sizes[name] / size)
        for name, size in sample_sizes.items()
        for n in range(size)
    ]
    assert sorted(row[1:] for row in sample) == expected
    assert 680 < sum(row[0] % 2 for row in sample if row[1] == "hot") < 820


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(3000).withColumn("stratum", col("id") % 7)
    sample = to_sorted_tuples(stratified_sample(df, ["stratum"], ["id"]))
    with settings(spark, {"spark.sql.shuffle.partitions": 67}):
        assert (
            to_sorted_tuples(
                stratified_sample(df.orderBy(desc("id")), ["stratum"], ["id"])
            )
            == sample
        )
    assert (
        to_sorted_tuples(stratified_sample(df, ["stratum"], ["id"], seed=1)) != sample
    )


def test_rules_override_classifier_and_other_sources_keep_their_category(spark):
    scorer = WordOverlapScorer(
        {
            "Cooling": frozenset({"fan", "air"}),
            "Furniture": frozenset({"sofa", "air", "kids"}),
        }
    )
    expected = {
        ("flipkart", "kids mixer"): ("Kitchen_Appliances", 1.0),
        ("flipkart", "discovery kit"): ("Mobile_Accessories", 1.0),
        ("flipkart", "fan 100"): ("Cooling", 1.0),
        ("Flipkart", "Fan 200"): ("Cooling", 1.0),
        ("flipkart", "air air"): ("Cooling", 0.5),
        ("flipkart", "air sofa"): ("Furniture", 0.667),
        ("flipkart", "123"): (None, None),
        ("flipkart", None): (None, None),
        ("amazon", "fan"): ("Own", None),
        (None, "fan"): ("Own", None),
    }
    rows = [
        {"source": source, "product": product, "category": "Own"}
        for source, product in expected
    ]
    result_df = categorize_reviews(
        table(spark, "source string, product string, category string", rows), scorer
    )
    actual = to_sorted_tuples(result_df, "source", "product", "category", "confidence")
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == expected


def test_imputed_dates_are_uniformly_distributed_and_deterministic(spark):
    undated_df = spark.range(40_000).withColumn("review_date", lit(None).cast("string"))
    imputed_rows = to_sorted_tuples(prepare.impute_dates(undated_df, ["id"]))
    dates = [
        datetime.strptime(date_str, "%m/%d/%Y").date()
        for _, date_str, _ in imputed_rows
    ]
    assert (min(dates), max(dates)) == (date(2021, 1, 1), date(2024, 12, 31))
    assert all(
        9600 < count < 10_400 for count in Counter(day.year for day in dates).values()
    )
    assert (
        to_sorted_tuples(prepare.impute_dates(undated_df.repartition(5), ["id"]))
        == imputed_rows
    )
