import random

from pyspark.sql.functions import expr

from buyerpulse.llm import jobs
from buyerpulse.llm.marker_words import learn_markers, compute_marker_ratios
from buyerpulse.llm.quality import classify_quality
from tests.llm.corpus_data import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_sorted_tuples

# 'zork' is a made-up toxic word used in these tests.


def test_learn_markers_ignores_other_languages_and_near_duplicates(spark):
    rng = random.Random(1)
    duplicated_text = generate_text(rng, 200, "ijklmnop")
    toxic = [f"{generate_text(rng, 50)} Zork!" for _ in range(20)] + [
        f"{duplicated_text} {i}" for i in range(40)
    ]
    foreign = [generate_text(rng, 50, "qrstuvwx") for _ in range(40)]
    toxic = documents(
        spark, toxic + foreign, ["en"] * len(toxic) + [None] * len(foreign)
    )
    trusted = documents(
        spark, [*(generate_text(rng, 50) for _ in range(100)), *EDGE_CASE_TEXTS]
    )
    assert learn_markers(toxic, trusted) == ["zork"]
    assert (
        learn_markers(toxic, trusted.limit(0))
        == learn_markers(toxic.limit(0), trusted.limit(0))
        == []
    )


def test_marker_ratios_ignore_single_occurrence(spark):
    docs = documents(
        spark,
        [
            "a ZORK, b (zork)",
            "zork",
            "zorks zorks",
            "a " * 199_998 + "zork zork",
            *EDGE_CASE_TEXTS,
        ],
    )
    assert to_sorted_tuples(compute_marker_ratios(docs, ["zork"])) == [
        (0, 0.5),
        (3, 1e-5),
    ]
    assert to_sorted_tuples(compute_marker_ratios(docs, [])) == []


def test_rejects_fluent_toxic_documents_in_holdout_set(spark, large_dir):
    docs, labels = (
        spark.read.parquet(f"{large_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    train_df = labels.filter("doc_id % 4 != 0")
    classified_df = classify_quality(
        docs, jobs.select_trusted_ids(train_df), toxic=jobs.select_toxic_ids(train_df)
    ).select("doc_id", "keep")
    holdout_df = classified_df.join(
        labels.filter("doc_id % 4 = 0 AND quality = 1"), "doc_id"
    )
    keep_rates = dict(
        to_sorted_tuples(holdout_df.groupBy("toxic").agg(expr("avg(int(keep))")))
    )
    assert keep_rates[0] >= 0.98 and keep_rates[1] <= 0.15, keep_rates
