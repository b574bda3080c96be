"""Check that each estimate is within its stated error bound of the exact result."""

import math
import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase

from buyerpulse.plans import insights
from tests.support import to_records, run_reference_sql, to_sorted_tuples, write_inputs


def test_distinct_products(spark, data_dir):
    products = defaultdict(list)
    for row in run_reference_sql(data_dir, "dated_reviews"):
        if (
            row["category"] is not None
            and row["month_end"]
            and (row["product"] or "").strip()
        ):
            for month in (row["month_end"], None):
                products[row["category"], month].append(row["product"])
    estimates = to_sorted_tuples(insights.approx_products_reviewed(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(names) for key, names in products.items()
    }
    for category, month, _, estimate in estimates:
        exact = len(set(products[category, month]))
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_engagement_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in run_reference_sql(data_dir, "ingest_posts"):
        groups[row["category"], row["sentiment_label"]].append(row)
    estimates = to_records(insights.approx_post_engagement(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row["category"], row["sentiment_label"]]
        assert row["post_count"] == len(group)
        for metric, percentile in re.findall(r"(score|comments)_p(\d+)", " ".join(row)):
            values = sorted(
                post["score" if metric == "score" else "num_comments"] for post in group
            )
            min_rank = (int(percentile) - 1) * len(values) // 100
            max_rank = math.ceil((int(percentile) + 1) * len(values) / 100)
            assert (
                row[f"{metric}_p{percentile}"]
                in values[max(min_rank - 1, 0) : max_rank]
            )


def test_finds_frequent_complaint_terms_when_vocabulary_exceeds_sketch_capacity(
    spark, tmp_path
):
    rng = random.Random(1)
    tokens = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(93_501)]
    tokens += ["battery"] * 5000 + ["hinge"] * 1000 + ["strap"] * 499
    rng.shuffle(tokens)
    texts = [
        " ".join(tokens[start : start + 50]) for start in range(0, len(tokens), 50)
    ]
    rows = [
        {"category": "Toys", "sentiment_label": "Negative", "review_text": text}
        for text in [*texts, None, "?"]
    ]
    rows += [
        {
            "category": "Toys",
            "sentiment_label": "negative",
            "review_text": "strap " * 9000,
        }
    ]
    estimates = to_sorted_tuples(
        insights.approx_complaint_terms(
            spark, write_inputs(tmp_path, labelled_reviews=rows)
        )
    )
    assert [(term, total) for _, term, _, total in estimates] == [
        ("battery", 100_000),
        ("hinge", 100_000),
    ]
    assert all(
        abs(count - tokens.count(term)) <= 500 for _, term, count, _ in estimates
    )


def test_sampled_shares(spark, data_dir):
    label_counts = defaultdict(Counter)
    for row in run_reference_sql(data_dir, "dated_reviews"):
        if row["product"] and row["rating"] and row["category"] is not None:
            label_counts[row["category"]][row["sentiment_label"]] += 1
    estimates = to_sorted_tuples(insights.sampled_sentiment_shares(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (name, counts.total())
        for name, counts in label_counts.items()
        if counts.total() >= 50
    )
    for category, review_count, *shares in estimates:
        for label, share in zip(("Positive", "Negative"), shares, strict=True):
            assert abs(
                share - label_counts[category][label] / review_count
            ) <= 3 / math.sqrt(review_count)
