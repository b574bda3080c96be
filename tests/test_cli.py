import pytest

from buyerpulse.cli import find_jobs, main
from tests.support import report, to_sorted_tuples, write_inputs


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in find_jobs().values())


def test_query_applies_options_then_prints_and_saves_result(spark, tmp_path, capsys):
    data_dir = write_inputs(
        tmp_path,
        labelled_reviews=[{"source": "amazon", "sentiment_label": "Neutral"}, {}],
    )
    main(
        [
            "sentiment_kpis",
            data_dir,
            "--out",
            str(tmp_path),
            "--set",
            'sources=["amazon"]',
        ]
    )
    assert "total_reviews" in capsys.readouterr().out
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/sentiment_kpis")) == [
        (1, 0.0, 0.0, 100.0)
    ]


def test_job_writes_to_output_directory(spark, tiny_dir, tmp_path):
    main(
        [
            "review_alerts",
            tiny_dir,
            "--out",
            str(tmp_path),
            "--set",
            "threshold=2.5",
            "--show",
            "0",
        ]
    )
    assert report(tmp_path, "review_alerts")["alert_count"] == 0


def test_error_message_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        main(["run_news_day", "anywhere"])
    assert "'day'" in capsys.readouterr().err
