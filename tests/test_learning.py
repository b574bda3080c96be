import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, expr, translate

from buyerpulse.functions.sentiment import LABELS
from buyerpulse.models.encoders import WordVectorEncoder
from buyerpulse.models.naive_bayes import Features, NaiveBayes, count_features
from buyerpulse.models.word_vectors import embed_texts, learn_word_vectors
from buyerpulse.operators.learning import predict_categories
from buyerpulse.plans import learning
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sinks.scratch import materialize
from tests.support import (
    evaluate_expression,
    run_duckdb_query,
    to_records,
    report,
    table,
    to_sorted_tuples,
    write_inputs,
)


def fit_and_predict(examples: list[dict], tokens: list[str]) -> dict[str, float]:
    """Fit a pure-Python reference naive Bayes model and return its class probabilities for the tokens."""
    vocabulary = {token for row in examples for token in row["tokens"]}
    scores = {}
    for label, class_count in Counter(row["label"] for row in examples).items():
        counts = Counter(
            token
            for row in examples
            if row["label"] == label
            for token in set(row["tokens"])
        )
        likelihoods = [
            (counts[token] + 0.1) / (counts.total() + 0.1 * len(vocabulary))
            for token in vocabulary & {*tokens}
        ]
        scores[label] = class_count * math.prod(likelihoods)
    return {label: score / sum(scores.values()) for label, score in scores.items()}


@pytest.mark.parametrize("max_broadcast", [10**6, 0], ids=["broadcast", "joined"])
def test_leave_one_out_predictions_match_retraining_without_the_row(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr("buyerpulse.models.tables.MAX_BROADCAST_VALUES", max_broadcast)
    rng = random.Random(1)
    rows = [
        {
            "tokens": [*rng.choices("abcdefgh", k=n % 6), f"own{n}"],
            "label": rng.choice("XYZ"),
        }
        for n in range(40)
    ]
    rows += [{"tokens": ["a"], "label": "single"}, {"tokens": [], "label": "X"}]
    rows += [{"tokens": ["own1", "?"], "label": None}]
    examples_df = table(
        spark,
        "id int, tokens array<string>, label string",
        [{**r, "id": n} for n, r in enumerate(rows)],
    )
    features = Features(col("tokens"))
    model = NaiveBayes.from_table(
        count_features(examples_df.dropna(), features, "label")
    )
    for row_id, tokens, _, predicted, probability in to_sorted_tuples(
        model.predict(examples_df, features, col("label"))
    ):
        expected = fit_and_predict(
            [row for n, row in enumerate(rows) if n != row_id and row["label"]], tokens
        )
        assert (
            probability
            == pytest.approx(expected[predicted])
            == pytest.approx(max(expected.values()))
        )


def test_sentiment_classifier_is_accurate_on_unseen_reviews(spark, data_dir, tmp_path):
    predictions = {
        row[0]: row[1:]
        for row in to_sorted_tuples(
            learning.train_sentiment_classifier(spark, data_dir, tmp_path)
        )
    }
    reviews = run_duckdb_query(data_dir, "FROM sheet_reviews")
    correct_by_label = {label: [] for label in LABELS}
    assert len(predictions) == len(reviews)
    for review in reviews:
        if not (review["user_review"] or "").strip():
            assert predictions[review["review_id"]] == ("Neutral", 0.0)
        elif review["sentiment"] in LABELS:
            correct_by_label[review["sentiment"]].append(
                predictions[review["review_id"]][0] == review["sentiment"]
            )
    accuracy = np.concatenate(list(correct_by_label.values())).mean()
    assert accuracy >= 0.85 and all(
        np.mean(is_correct) >= 0.6 for is_correct in correct_by_label.values()
    )
    assert report(tmp_path, "sentiment_classifier")["accuracy"] == pytest.approx(
        accuracy
    )


def test_category_classifier_is_accurate_and_saved(spark, large_dir, tmp_path):
    predictions = to_records(
        learning.train_category_classifier(spark, large_dir, tmp_path)
    )
    assert all(0 < row["confidence"] <= 1 for row in predictions)
    is_correct = [
        row["predicted_category"] == row["known_category"]
        for row in predictions
        if row["known_category"]
    ]
    assert np.mean(is_correct) >= 0.85
    saved_model = NaiveBayes.from_table(
        Outputs(spark, tmp_path).read("category_classifier/model")
    )
    new_product_df = table(
        spark, "cleaned_product string", [{"cleaned_product": "acme gaming laptop"}]
    )
    assert to_sorted_tuples(
        predict_categories(new_product_df, saved_model), "predicted_category"
    ) == [("Computers_Tablets",)]


def test_known_category_is_most_frequent_label_within_taxonomy(spark, tmp_path):
    examples = [
        ("Fan 1", "B"),
        ("fan 2", "A"),
        *[("fan", "Unlisted")] * 3,
        ("sofa", None),
        ("12", "A"),
        (None, "A"),
    ]
    data_dir = write_inputs(
        tmp_path,
        labelled_reviews=[
            {"product": product, "category": category} for product, category in examples
        ],
        category_keywords=[{"category": category} for category in "ABB"],
    )
    predictions = to_sorted_tuples(learning.train_category_classifier(spark, data_dir))
    assert predictions == [("fan", "A", None, None), ("sofa", None, "A", 1.0)]


def test_topic_labeller_is_accurate_and_imputes_only_missing_labels(spark, data_dir):
    reviews = [
        row
        for row in run_duckdb_query(data_dir, "FROM labelled_reviews")
        if (row["review_text"] or "").strip()
    ]
    known_labels = {row["review_id"]: row["topic_label"] for row in reviews}
    result = to_sorted_tuples(learning.train_topic_labeller(spark, data_dir))
    assert [row[0] for row in result] == sorted(known_labels)
    assert all(
        (imputed, label) == (not known_labels[key], known_labels[key] or predicted)
        for key, predicted, imputed, label in result
    )
    assert (
        np.mean(
            [
                predicted == label
                for _, predicted, imputed, label in result
                if not imputed
            ]
        )
        >= 0.7
    )


def test_trained_encoder_clusters_reviews_by_topic(spark, data_dir, tmp_path):
    embeddings = dict(
        to_sorted_tuples(learning.train_review_encoder(spark, data_dir, tmp_path))
    )
    assert {
        round(float(np.linalg.norm(vector)), 5) for vector in embeddings.values()
    } == {0, 1}
    reviews = run_duckdb_query(
        data_dir,
        "FROM labelled_reviews WHERE topic_label IS NOT NULL AND trim(review_text) <> ''",
    )
    vectors = np.array([embeddings[row["review_id"]] for row in reviews])
    labels, topic_ids = np.unique(
        [row["topic_label"] for row in reviews], return_inverse=True
    )
    centroids = np.array(
        [vectors[topic_ids == topic_id].mean(axis=0) for topic_id in range(len(labels))]
    )
    assert vectors.shape[1] == 32
    assert (
        np.mean(
            np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(axis=1)
            == topic_ids
        )
        >= 0.6
    )
    saved_encoder = WordVectorEncoder.from_table(
        Outputs(spark, tmp_path).read("review_encoder")
    )
    assert evaluate_expression(
        spark, saved_encoder.embed, [reviews[0]["review_text"].upper()]
    ) == [vectors[0].tolist()]


def test_features_stay_distinct_with_high_label_cardinality(spark):
    examples_df = spark.range(12_000).selectExpr(
        "array(concat('word', id)) AS tokens", "string(id) AS label"
    )
    features = Features(col("tokens"))
    model = NaiveBayes.from_table(count_features(examples_df, features, "label"))
    predictions = to_sorted_tuples(
        model.predict(examples_df.limit(200), features), "label", "predicted"
    )
    assert np.mean([label == predicted for label, predicted in predictions]) >= 0.98


def test_word_vectors_cover_frequent_words_and_match_without_broadcast(
    spark, monkeypatch
):
    def digits_to_letters(sql_expr: str):
        return translate(expr(sql_expr).cast("string"), "0123456789", "abcdefghij")

    def compute_similarities():
        vectors_df = materialize(learn_word_vectors(texts_df, "text", dimensions=4))
        assert (
            vectors_df.filter(
                "array_max(transform(word_vector, value -> abs(value))) > 0"
            ).count()
            == 120_000
        )
        embeddings = np.array(
            [
                row[1]
                for row in to_sorted_tuples(
                    embed_texts(texts_df.filter("id < 50"), "text", vectors_df, 4)
                )
            ]
        )
        return embeddings @ embeddings.T

    texts_df = spark.range(120_000).withColumn(
        "text",
        concat_ws(" ", *map(digits_to_letters, ["id", "id ^ 1", "id ^ 2", "id % 7"])),
    )
    broadcast_similarities = compute_similarities()
    monkeypatch.setattr("buyerpulse.models.tables.MAX_BROADCAST_VALUES", 0)
    assert compute_similarities() == pytest.approx(broadcast_similarities, abs=1e-4)
