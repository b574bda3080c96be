"""Batch tokenization of text using a `tokenizers` definition file."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from buyerpulse.llm.arrays import (
    build_binary_column,
    flatten_binary_column,
    concat_ranges,
)
from buyerpulse.llm.documents import split_batches_by_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_BATCH_BYTES = 4 << 20
_BYTES_PER_CALL = 1 << 14
_REMEMBERED_BYTES = 10 << 20


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None, specials_as_text: bool = False
) -> Broadcast:
    """Broadcast a tokenizer definition. Defaults to `byte_bpe_50k.json` in the TOKENIZER_DIR directory."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return spark.sparkContext.broadcast(
        {"definition": file.read_text("utf-8"), "specials_as_text": specials_as_text}
    )


def tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer_broadcast: Broadcast, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per batch slice, the `doc_id`s, the token ids with `end_id` after each text, and each text's id count."""
    settings = tokenizer_broadcast.value
    # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves its word cache.
    if "encoder" not in settings:
        settings["encoder"] = BatchEncoder(**settings)
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        ids, lengths = settings["encoder"].encode(batch["text"])
        yield batch["doc_id"].to_numpy(), np.insert(
            ids, lengths.cumsum(), end_id
        ), lengths + 1


class BatchEncoder:
    """Produces the same ids as `Tokenizer.encode` without added special tokens, much faster for byte-level BPE.

    Byte-level BPE always starts a new token at a space followed by a visible character. Texts are split into words
    at those boundaries, and only uncached words are encoded. Other tokenizers encode every text in full.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = specials_as_text
        self.starts_word = _token_boundary_mask(json.loads(definition))
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self.tokenizer.get_vocab().items():
            self.token_bytes[token_id] = len(token)
        self.words = pa.array([], pa.binary())
        self.ids = np.zeros(0, np.uint32)
        self.offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.starts_word is None:
            ids_per_text = [
                self._ids(text) for text in texts.cast(pa.string()).to_pylist()
            ]
            return np.fromiter(chain.from_iterable(ids_per_text), np.uint32), np.array(
                [len(ids) for ids in ids_per_text]
            )
        content, offsets = flatten_binary_column(texts)
        spaces = np.flatnonzero(content[:-1] == ord(" "))
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[spaces[self.starts_word.take(content[spaces + 1])]] = is_boundary[
            offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        word_indices = self._learn(build_binary_column(content, boundaries))
        starts = self.offsets.take(word_indices)
        counts = self.offsets[1:].take(word_indices) - starts
        return self.ids[concat_ranges(starts, counts)], np.diff(
            np.append(0, counts.cumsum())[np.searchsorted(boundaries, offsets)]
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, then return each word's index in the cache."""
        if len(flatten_binary_column(self.words)[0]) > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            n_retained = len(self.words) // 2
            self.words, self.offsets = (
                self.words[:n_retained],
                self.offsets[: n_retained + 1],
            )
            self.ids = self.ids[: self.offsets[-1]]
        n_cached = len(self.words)
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        ids, ends = self._encode_words(encoded.dictionary[n_cached:])
        self.offsets, self.ids = np.append(
            self.offsets, len(self.ids) + ends
        ), np.append(self.ids, ids)
        self.words = encoded.dictionary
        return encoded.indices[n_cached:].to_numpy()

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and each word's end offset in them. Words starting at a token boundary are batched."""
        content, offsets = flatten_binary_column(words)
        starts = offsets[:-1]
        padded = np.append(content, np.uint8(0))
        can_batch = (
            (np.diff(offsets) > 1)
            & (padded[starts] == ord(" "))
            & self.starts_word[padded[starts + 1]]
        )
        chunk_offsets = [
            *starts[~can_batch | (np.diff(starts // _BYTES_PER_CALL, prepend=-1) > 0)],
            len(content),
        ]
        ids_per_chunk = (
            self._ids(content[start:end].tobytes().decode())
            for start, end in zip(chunk_offsets, chunk_offsets[1:])
        )
        ids = np.fromiter(chain.from_iterable(ids_per_chunk), np.uint32)
        return ids, np.searchsorted(
            self.token_bytes[ids].cumsum(), offsets[1:], "right"
        )


def _token_boundary_mask(definition: dict) -> np.ndarray | None:
    """Return a mask of byte values whose preceding space always starts a token, or None if there is no guarantee."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_byte_level = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not token["rstrip"]
            for token in added_tokens
        )
    )
    if not is_plain_byte_level:
        return None
    mask = np.arange(256) > ord(" ")
    # Exclude the leading UTF-8 bytes of non-ASCII whitespace and of added tokens.
    mask[
        [0xC2, 0xE1, 0xE2, 0xE3, *(ord(token["content"][0]) for token in added_tokens)]
    ] = False
    return mask
