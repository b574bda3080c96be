"""Scorers and encoders backed by pretrained transformer models exported to ONNX.

A model is a directory containing `model.onnx`, `tokenizer.json` and, for classifiers, a `config.json` that lists
the classes in `id2label`. Spark distributes the directory once per executor and each Python worker loads it once.
Executors need the `onnxruntime` and `tokenizers` packages.
"""

import hashlib
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import SparkFiles, TaskContext
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, SparkSession
from pyspark.sql.types import ArrayType, DoubleType

from buyerpulse import files
from buyerpulse.functions.sentiment import LABELS
from buyerpulse.functions.text import or_empty
from buyerpulse.sinks.scratch import new_scratch_path

# Texts are sorted by length within chunks of this size to reduce padding in each inference batch.
_TEXTS_PER_SORT = 1_024


class _OnnxRunner:
    """Runs tokenization and ONNX inference inside a Python worker."""

    def __init__(self, model_dir: str, window: int, batch_size: int):
        import onnxruntime
        from tokenizers import Tokenizer

        self.batch_size = batch_size
        self.tokenizer = Tokenizer.from_file(os.path.join(model_dir, "tokenizer.json"))
        self.pad_id = (self.tokenizer.padding or {}).get("pad_id", 0)
        self.tokenizer.no_padding()
        self.tokenizer.enable_truncation(window)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = TaskContext.get().cpus()
        gpus = TaskContext.get().resources().get("gpu")
        providers = (
            [("CUDAExecutionProvider", {"device_id": int(gpus.addresses[0])})]
            if gpus
            else []
        )
        self.session = onnxruntime.InferenceSession(
            os.path.join(model_dir, "model.onnx"),
            options,
            [*providers, "CPUExecutionProvider"],
        )

    def _forward(self, chunks: Sequence) -> np.ndarray:
        """Run a forward pass and return one row per tokenized chunk, mean-pooling token-level outputs."""
        shape = (len(chunks), max(1, *map(len, chunks)))
        ids = np.full(shape, self.pad_id)
        type_ids = np.zeros(shape, int)
        mask = np.zeros(shape, int)
        for i, chunk in enumerate(chunks):
            ids[i, : len(chunk)], type_ids[i, : len(chunk)], mask[i, : len(chunk)] = (
                chunk.ids,
                chunk.type_ids,
                1,
            )
        tensors = {"input_ids": ids, "token_type_ids": type_ids, "attention_mask": mask}
        output = self.session.run(
            None, {node.name: tensors[node.name] for node in self.session.get_inputs()}
        )[0]
        if output.ndim == 3:
            return np.einsum("btd,bt->bd", output, mask) / np.maximum(
                mask.sum(axis=1, keepdims=True), 1
            )
        return output

    def run(self, inputs: Sequence[str | tuple[str, str]], whole: bool) -> np.ndarray:
        """Return one output row per text or text pair. If `whole` is set, texts longer than the window are
        chunked instead of truncated, and the chunk outputs are averaged, weighted by token count.
        """
        chunks = [
            (i, chunk)
            for i, encoding in enumerate(map(self._tokenize, inputs))
            for chunk in [encoding, *(encoding.overflowing if whole else [])]
        ]
        chunks.sort(key=lambda item: len(item[1]))
        input_idx = np.array([i for i, _ in chunks])
        sorted_chunks = [chunk for _, chunk in chunks]
        starts = range(0, len(sorted_chunks), self.batch_size)
        outputs = np.vstack(
            [
                self._forward(sorted_chunks[start : start + self.batch_size])
                for start in starts
            ]
        )
        lengths = np.maximum([len(chunk) for chunk in sorted_chunks], 1)
        result = np.zeros((len(inputs), outputs.shape[1]))
        np.add.at(
            result,
            input_idx,
            outputs * (lengths / np.bincount(input_idx, lengths)[input_idx])[:, None],
        )
        return result

    def _tokenize(self, text: str | tuple[str, str]):
        return (
            self.tokenizer.encode(*text)
            if isinstance(text, tuple)
            else self.tokenizer.encode(text)
        )


class OnnxModel:
    """An ONNX model directory, on a shared file system or on the machine that submits the job."""

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        max_tokens: int = 512,
        batch_size: int = 32,
    ):
        self.spark = spark
        self.folder = str(model_dir).rstrip("/")
        self.max_tokens = max_tokens
        self.batch_size = batch_size
        # On a cluster, Spark cannot distribute a local directory, but it accepts an archive from any location.
        archive = f"{new_scratch_path(spark)}.zip"
        files.write_zip(spark, archive, self.folder)
        files.remove_at_exit(spark, archive)
        spark.sparkContext.addArchive(archive)
        self.name = archive.rpartition("/")[2]

    @cached_property
    def fingerprint(self) -> str:
        """A hash of the weights, tokenizer and `max_tokens`, independent of the model's path."""
        digests = [
            files.digest(self.spark, f"{self.folder}/{name}")
            for name in ("model.onnx", "tokenizer.json")
        ]
        return hashlib.sha256(repr((digests, self.max_tokens)).encode()).hexdigest()[
            :16
        ]

    def class_names(self) -> list[str]:
        """Return the lowercase class names in model output order."""
        id2label = json.loads(
            files.read_text(self.spark, f"{self.folder}/config.json")
        )["id2label"]
        return [id2label[str(i)].lower() for i in range(len(id2label))]

    def apply(
        self,
        text: Column,
        predict: Callable[[_OnnxRunner, list[str]], np.ndarray],
        window: int | None = None,
    ) -> Column:
        """Apply `predict(runner, texts)` to a column in batches, returning an array of doubles per row."""
        name, batch_size, window = (
            self.name,
            self.batch_size,
            min(window or self.max_tokens, self.max_tokens),
        )

        def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
            runner = _OnnxRunner(SparkFiles.get(name), window, batch_size)
            return lambda texts: predict(runner, texts.tolist())

        udf = predict_batch_udf(
            make_predict_fn,
            return_type=ArrayType(DoubleType()),
            batch_size=_TEXTS_PER_SORT,
        )
        return udf(or_empty(text))


class NeuralSentimentScorer:
    """A three-class sequence classifier. Pass `labels` if its configuration does not name the classes."""

    def __init__(self, model: OnnxModel, labels: Sequence[str] | None = None):
        self.model = model
        self.labels = [name.capitalize() for name in labels or model.class_names()]
        if sorted(self.labels) != sorted(LABELS):
            raise ValueError(
                f"The classes of {model.folder} are {self.labels}; give their order as {LABELS}"
            )

    def logits(self, text: Column, window: int | None) -> Column:
        return self.model.apply(
            text, lambda runner, texts: runner.run(texts, whole=window is None), window
        )


@dataclass(frozen=True)
class EntailmentScorer:
    """Zero-shot classifier (Yin, Hay and Roth, 2019). Scores how strongly a name entails each label's hypothesis."""

    model: OnnxModel
    labels: Sequence[str]
    claim: str = "This example is {}."

    @property
    def fingerprint(self) -> str:
        return repr((self.model.fingerprint, list(self.labels), self.claim))

    def scores(self, name: Column) -> Column:
        hypotheses = [self.claim.format(label) for label in self.labels]
        entailment_idx = self.model.class_names().index("entailment")

        def predict(runner: _OnnxRunner, names: list[str]) -> np.ndarray:
            probabilities = np.zeros((len(names), len(hypotheses)))
            if pairs := [
                (premise, hypothesis)
                for premise in names
                if premise
                for hypothesis in hypotheses
            ]:
                logits = runner.run(pairs, whole=True)[:, entailment_idx].reshape(
                    -1, len(hypotheses)
                )
                exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
                probabilities[list(map(bool, names))] = exp_logits / exp_logits.sum(
                    axis=1, keepdims=True
                )
            return probabilities

        return self.model.apply(name, predict)


@dataclass(frozen=True)
class SentenceEncoder:
    """Encodes the full text as the L2-normalized mean of a transformer's token embeddings."""

    model: OnnxModel

    @property
    def fingerprint(self) -> str:
        return self.model.fingerprint

    def embed(self, text: Column) -> Column:
        def predict(runner: _OnnxRunner, texts: list[str]) -> np.ndarray:
            vectors = runner.run(texts, whole=True)
            vectors[[not value.strip() for value in texts]] = 0
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            return vectors / np.where(norms > 0, norms, 1)

        return self.model.apply(text, predict).cast("array<float>")
