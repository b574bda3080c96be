import pytest

from buyerpulse.operators.dashboard import PANELS
from buyerpulse.plans import dashboard
from buyerpulse.sinks.outputs import Outputs
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    to_sorted_tuples,
    write_inputs,
)


@pytest.mark.parametrize(
    ("choice", "expected"),
    [
        ({}, (16, 6.2, 18.8, 0.0)),
        ({"sources": ["amazon"]}, (4, 25.0, 75.0, 0.0)),
        ({"sources": ["amazon"], "categories": []}, (0, None, None, None)),
    ],
)
def test_kpis_apply_filters_and_round_half_to_even(spark, tmp_path, choice, expected):
    rows = [
        {"source": "amazon", "sentiment_label": label}
        for label in ["Positive", *["Negative"] * 3]
    ]
    rows += [{"source": "Amazon", "sentiment_label": "positive"}, {}] * 6
    kpis_df = dashboard.sentiment_kpis(
        spark, write_inputs(tmp_path, labelled_reviews=rows), **choice
    )
    assert to_sorted_tuples(kpis_df) == [expected]


def test_refresh_overwrites_all_panels(spark, tiny_dir, tmp_path):
    dashboard.dashboard_refresh(
        spark,
        write_inputs(tmp_path / "in", labelled_reviews=[{"category": "Old"}]),
        tmp_path,
    )
    dashboard_df = dashboard.dashboard_refresh(spark, tiny_dir, tmp_path)
    outputs = Outputs(spark, tmp_path / "dashboard")
    assert sum(outputs.read(panel).count() for panel in PANELS) == dashboard_df.count()
    assert_same_rows(
        outputs.read("headline_figures"), run_reference_sql(tiny_dir, "sentiment_kpis")
    )
    assert_same_rows(
        outputs.read("source_comparison"),
        run_reference_sql(tiny_dir, "cross_source_comparison"),
    )
    weekly_df = outputs.read("weekly_sentiment").withColumnRenamed(
        "row_count", "review_count"
    )
    assert_same_rows(weekly_df, run_reference_sql(tiny_dir, "weekly_sentiment_counts"))
