"""Tests for pretrained-model inference, using a stub ONNX model that looks up a 3-dimensional vector per token."""

import json
import os
import zipfile
from itertools import count

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from buyerpulse import files
from buyerpulse.models.neural import (
    EntailmentScorer,
    NeuralSentimentScorer,
    OnnxModel,
    SentenceEncoder,
)
from tests.support import evaluate_expression

ROWS = {"[UNK]": [0, 0, 0], "good": [3, 0, 0], "bad": [0, 4, 0], "Toys": [0, 0, 9]}
_FOLDER_COUNTER = count()


def encode_protobuf_field(tag: int, *parts: bytes) -> bytes:
    """Encode a length-delimited protobuf field. The length is always written as a two-byte varint."""
    payload = b"".join(parts)
    return bytes([tag << 3 | 2, len(payload) & 127 | 128, len(payload) >> 7]) + payload


def number(tag: int, value: int) -> bytes:
    return bytes([tag << 3, value])


@pytest.fixture
def model(spark, tmp_path):
    def make_model(classes=(), **options) -> OnnxModel:
        gather_node = encode_protobuf_field(
            1,
            encode_protobuf_field(1, b"rows"),
            encode_protobuf_field(1, b"input_ids"),
            encode_protobuf_field(2, b"output"),
            encode_protobuf_field(4, b"Gather"),
        )
        weights = np.array(list(ROWS.values()), "<f4").tobytes()
        initializer = encode_protobuf_field(
            5,
            number(1, len(ROWS)),
            number(1, 3),
            number(2, 1),
            encode_protobuf_field(8, b"rows"),
            encode_protobuf_field(9, weights),
        )
        graph_input = encode_protobuf_field(
            11,
            encode_protobuf_field(1, b"input_ids"),
            encode_protobuf_field(2, encode_protobuf_field(1, number(1, 7))),
        )
        graph_output = encode_protobuf_field(
            12,
            encode_protobuf_field(1, b"output"),
            encode_protobuf_field(2, encode_protobuf_field(1, number(1, 1))),
        )
        graph = encode_protobuf_field(
            7,
            gather_node,
            encode_protobuf_field(2, b"lookup"),
            initializer,
            graph_input,
            graph_output,
        )
        tokenizer = Tokenizer(
            models.WordLevel(
                {word: token_id for token_id, word in enumerate(ROWS)}, "[UNK]"
            )
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
        model_dir = tmp_path / f"model{next(_FOLDER_COUNTER)}"
        model_dir.mkdir()
        (model_dir / "model.onnx").write_bytes(
            number(1, 8) + graph + encode_protobuf_field(8, number(2, 13))
        )
        (model_dir / "tokenizer.json").write_text(tokenizer.to_str())
        (model_dir / "config.json").write_text(
            json.dumps({"id2label": dict(enumerate(classes))})
        )
        return OnnxModel(spark, model_dir, **options)

    return make_model


def test_long_text_is_scored_in_windows_unless_truncated(spark, model):
    scorer = NeuralSentimentScorer(
        model(["POSITIVE", "negative", "Neutral"], max_tokens=4, batch_size=2)
    )
    texts = ["good " * 4 + "bad " * 6, "bad", None]
    assert scorer.labels == ["Positive", "Negative", "Neutral"]
    full_text_logits = evaluate_expression(
        spark, lambda text: scorer.logits(text, None), texts
    )
    assert np.allclose(full_text_logits, [[1.2, 2.4, 0], [0, 4, 0], [0, 0, 0]])
    assert np.allclose(
        evaluate_expression(spark, lambda text: scorer.logits(text, 4), texts)[0],
        [3, 0, 0],
    )


def test_unnamed_classes_require_explicit_labels(model):
    unlabelled_model = model(["LABEL_0", "LABEL_1", "LABEL_2"])
    with pytest.raises(ValueError, match="give their order"):
        NeuralSentimentScorer(unlabelled_model)
    assert (
        NeuralSentimentScorer(
            unlabelled_model, ["negative", "neutral", "positive"]
        ).labels[0]
        == "Negative"
    )


def test_entailment_scores_are_normalized_across_labels(spark, model):
    scorer = EntailmentScorer(
        model(["contradiction", "neutral", "entailment"]), ["Sofas", "Toys"], claim="{}"
    )
    ball_scores, blank_scores = evaluate_expression(
        spark, scorer.scores, ["red ball", ""]
    )
    assert ball_scores == pytest.approx([1 / (1 + np.exp(3)), 1 / (1 + np.exp(-3))])
    assert blank_scores == [0, 0]


def test_sentence_embeddings_are_unit_or_zero_vectors(spark, model):
    embeddings = evaluate_expression(
        spark, SentenceEncoder(model()).embed, ["good and bad", " ", None]
    )
    assert np.allclose(embeddings, [[0.6, 0.8, 0], [0, 0, 0], [0, 0, 0]])


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Simulate a cluster by making addFile reject local directories, which Spark accepts only in local mode."""
    original_add_file = spark.sparkContext.addFile

    def add_file_rejecting_dirs(path, recursive=False):
        assert not os.path.isdir(path), "A cluster refuses local folders"
        original_add_file(path, recursive)

    monkeypatch.setattr(spark.sparkContext, "addFile", add_file_rejecting_dirs)


def test_local_encoder_is_distributed_to_executors(spark, model, as_on_a_cluster):
    assert evaluate_expression(spark, SentenceEncoder(model()).embed, ["bad"]) == [
        [0, 1, 0]
    ]


def test_model_archive_includes_weights_in_subdirectories(spark, tmp_path):
    contents = {"model.onnx": b"graph", "more weights/part 1": b"numbers"}
    for name, content in contents.items():
        files.write_bytes(spark, f"{tmp_path}/model/{name}", content)
    files.write_zip(spark, f"{tmp_path}/model.zip", f"{tmp_path}/model")
    with zipfile.ZipFile(tmp_path / "model.zip") as archive:
        assert {name: archive.read(name) for name in archive.namelist()} == contents


def test_two_local_sentiment_models_are_distributed_to_executors(
    spark, model, as_on_a_cluster
):
    first, second = (
        NeuralSentimentScorer(model(["positive", "negative", "neutral"]))
        for _ in range(2)
    )
    assert evaluate_expression(
        spark,
        lambda text: first.logits(text, None)[0] + second.logits(text, None)[0],
        ["good"],
    ) == [6]


def test_local_entailment_model_is_distributed_to_executors(
    spark, model, as_on_a_cluster
):
    scorer = EntailmentScorer(
        model(["contradiction", "neutral", "entailment"]), ["Sofas", "Beds"], claim="{}"
    )
    assert evaluate_expression(spark, scorer.scores, ["red ball"]) == [[0.5, 0.5]]
