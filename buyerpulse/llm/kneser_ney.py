"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1999) backed by a sharded count table.

Apart from the unigram, every count needed to score a word belongs to an n-gram with the same preceding word. Using
that word as the shard key lets each n-gram be scored entirely within one shard, with no round trip. Both sides of the
join are shuffled as packed arrays of token ids, about four bytes per n-gram.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, least, lit, sequence, spark_partition_id

from buyerpulse.llm.arrays import (
    pack_columns,
    pack_sorted,
    concat_ranges,
    run_start_mask,
    unpack_columns,
    unpack_sorted,
)
from buyerpulse.llm.documents import split_batches_by_bytes, text_bytes, total_bytes
from buyerpulse.llm.storage import store

# Reserved token ids: one for out-of-vocabulary words, and one for both start padding and the end of a text.
_UNKNOWN, _BOUNDARY = 0, 1
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_BATCH_BYTES = 8 << 20
# Log-probabilities are summed in fixed point with this unit, so the result does not depend on partitioning.
_LOG_UNIT = 2.0**-20


@dataclass(frozen=True)
class KneserNeyModel:
    """An n-gram model over words split on ASCII whitespace, preserving case and punctuation.

    Each text also has one end token. `counts` holds the n-grams of two or more words: their `length`, their words in
    reverse order (`w0` is the last), and `count`. For lower orders, this is the continuation count: the number of
    distinct preceding words. Only the vocabulary and the unigram probabilities are broadcast; the caller must limit
    the training data so that they fit in memory.
    """

    order: int
    vocabulary: Broadcast
    unigrams: Broadcast
    discounts: dict[int, np.ndarray]
    counts: DataFrame
    size: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 3) -> "KneserNeyModel":
        """Train on all of `docs`. If it is empty, the end and unknown tokens are equally likely."""
        if order < 2:
            raise ValueError("The order must be at least 2")
        docs, sc = text_bytes(docs), docs.sparkSession.sparkContext
        words = (
            docs.mapInArrow(_count_words, "word binary, count long")
            .groupBy("word")
            .agg(F.sum("count").alias("n"))
        )
        # Assign small ids to frequent words for better compression.
        words, word_counts = (
            words.toArrow()
            .sort_by([("n", "descending"), ("word", "ascending")])
            .to_pydict()
            .values()
        )
        vocabulary = sc.broadcast(
            {word: token_id for token_id, word in enumerate(words, _BOUNDARY + 1)}
        )
        word_cols = [f"w{lag}" for lag in range(order)]

        def extract_ngrams(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
                yield pa.record_batch(
                    _ngrams(*_encode_words(batch, vocabulary.value), order), word_cols
                )

        df = docs.mapInArrow(
            extract_ngrams, ", ".join(f"{name} int" for name in word_cols)
        )
        levels = []
        for length in range(order, 0, -1):
            df = store(
                df.groupBy(word_cols[:length]).count(), sum(word_counts)
            ).withColumn("length", lit(length))
            levels.append(df)
        counts = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            levels,
        ).fillna(0)
        histogram = counts.groupBy("length", least("count", lit(5))).count().collect()
        histogram = {(length, count): n_ngrams for length, count, n_ngrams in histogram}
        discounts = {
            n: _estimate_discounts([histogram.get((n, count), 0) for count in range(5)])
            for n in range(1, order + 1)
        }
        unigrams = sc.broadcast(
            _unigram_probabilities(df.toArrow(), len(words) + 2, discounts[1])
        )
        return cls(
            order,
            vocabulary,
            unigrams,
            discounts,
            counts.filter("length > 1"),
            sum(histogram.values()),
        )

    def score(
        self,
        docs: DataFrame,
        max_repeats: int | None = None,
        shard_rows: int = 500_000,
        tile_bytes: int = 256 << 20,
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens` and `log_probability` (base 10) for each document.

        A null text is scored as a single end token. If `max_repeats` is set, consecutive occurrences of a word beyond
        that limit are treated as unknown. Counts are split into shards of about `shard_rows` rows. To limit skew, each
        shard is replicated once per `tile_bytes` of text, so no task scores more than that much of the corpus, even
        for the shard of the most frequent word.
        """
        docs = text_bytes(docs)
        order = self.order
        discounts = self.discounts
        vocabulary = self.vocabulary
        unigrams = self.unigrams
        n_shards = max(math.ceil(self.size / shard_rows), 1)
        n_replicas = max(math.ceil(total_bytes(docs) / tile_bytes), 1)

        def pack_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column_names = ["length", "count", *(f"w{lag}" for lag in range(order))]
                length, count, *words = (
                    batch[name].to_numpy() for name in column_names
                )
                yield pa.record_batch(
                    _pack_ngrams_by_shard(words, [length, count], n_shards)
                )

        def pack_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
                tokens, lengths = _encode_words(batch, vocabulary.value)
                if max_repeats:
                    repeats = concat_ranges(
                        0,
                        np.diff(
                            np.flatnonzero(run_start_mask(tokens)), append=len(tokens)
                        ),
                    )
                    tokens[(repeats >= max_repeats) & (tokens != _BOUNDARY)] = _UNKNOWN
                doc_idx = np.repeat(np.arange(len(batch), dtype=np.int32), lengths)
                parts = _pack_ngrams_by_shard(
                    _ngrams(tokens, lengths, order), [doc_idx], n_shards
                )
                doc_ids = pack_columns(batch["doc_id"].to_numpy().view(np.uint64))
                yield pa.record_batch(
                    parts | {"doc_ids": [doc_ids] * len(parts["shard"])}
                )

        def score_tile(queries: pa.Table, packed_counts: pa.Table) -> pa.Table:
            return _score_shard(
                queries, packed_counts, order, unigrams.value, discounts
            )

        counts_df = self.counts.mapInArrow(pack_counts, "shard long, ngrams binary")
        counts_df = counts_df.withColumn(
            "replica", explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        queries_df = docs.mapInArrow(
            pack_texts, "shard long, ngrams binary, doc_ids binary"
        )
        # A retried task may batch its rows differently, but still routes them to the same replica.
        queries_df = queries_df.withColumn("replica", spark_partition_id() % n_replicas)
        tiles = queries_df.groupBy("shard", "replica").cogroup(
            counts_df.groupBy("shard", "replica")
        )
        sums = tiles.applyInArrow(
            score_tile, "doc_id long, n_tokens long, units long"
        ).groupBy("doc_id")
        return sums.agg(
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("units") * -_LOG_UNIT).alias("log_probability"),
        )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        words = pa.array(
            chain.from_iterable(map(bytes.split, batch["text"].to_pylist())),
            pa.binary(),
        )
        yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])


def _encode_words(
    batch: pa.RecordBatch, vocabulary: dict[bytes, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    doc_tokens = [
        np.fromiter(
            chain(map(vocabulary.get, words, repeat(_UNKNOWN)), [_BOUNDARY]),
            np.int32,
            len(words) + 1,
        )
        for words in map(bytes.split, batch["text"].to_pylist())
    ]
    return np.concatenate(doc_tokens), np.array([len(tokens) for tokens in doc_tokens])


def _ngrams(tokens: np.ndarray, lengths: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the tokens lagged by 0 to `order` - 1 positions, padding the start of each text with `_BOUNDARY`."""
    positions = concat_ranges(0, lengths)
    return [
        np.where(positions >= lag, np.roll(tokens, lag), _BOUNDARY)
        for lag in range(order)
    ]


def _estimate_discounts(histogram: list[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with each count from 0 to 4."""
    if all(histogram[1:]):
        base = histogram[1] / (histogram[1] + 2 * histogram[2])
        discounts = [
            count - (count + 1) * base * histogram[count + 1] / histogram[count]
            for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return np.array([0.0, *discounts])
    return np.array(_FALLBACK_DISCOUNTS)


def _unigram_probabilities(
    unigrams: pa.Table, size: int, discounts: np.ndarray
) -> np.ndarray:
    count = np.bincount(
        unigrams["w0"].to_numpy(), unigrams["count"].to_numpy(), size
    ).astype(np.int64)
    discount = discounts[np.minimum(count, 3)]
    return (
        (count - discount + discount.sum() / size) / count.sum()
        if count.any()
        else np.full(size, 1 / size)
    )


def _ngram_keys(words: Iterable[np.ndarray], size: int) -> np.ndarray:
    """Encode each n-gram as an integer with token ids as digits. On 64-bit overflow, it wraps and acts as a hash."""
    return reduce(
        lambda key, word: key * np.uint64(size | 1) + word,
        (word.astype(np.uint64) for word in words),
    )


def _pack_ngrams_by_shard(
    words: list[np.ndarray], extra_columns: list[np.ndarray], n_shards: int
) -> dict[str, list]:
    """Pack each shard's n-grams into one binary value, in lookup key order: the history, then the last word."""
    columns = np.array([*words[1:], words[0], *extra_columns])
    shard = words[1] % n_shards
    sort_idx = np.argsort(shard.astype(np.min_scalar_type(n_shards)), stable=True)
    parts = np.split(sort_idx, np.flatnonzero(run_start_mask(shard[sort_idx]))[1:])
    return {
        "shard": [int(shard[part[0]]) for part in parts],
        "ngrams": [pack_sorted(columns.take(part, axis=1)) for part in parts],
    }


def _unpack_ngrams(packed: bytes, order: int) -> np.ndarray:
    columns = unpack_sorted(packed)
    columns[:order] = np.roll(columns[:order], 1, axis=0)
    return columns


class _NgramLevel:
    """Discounted n-gram probabilities and per-history backoff weights for one shard and one n-gram length."""

    def __init__(
        self, words: np.ndarray, count: np.ndarray, discounts: np.ndarray, size: int
    ):
        self.size, self.length = size, len(words)
        discount = discounts[np.minimum(count, 3)]
        history_keys, history_idx = np.unique(
            _ngram_keys(words[1:], size), return_inverse=True
        )
        total = np.bincount(history_idx, count)
        keys = _ngram_keys([*words[1:], words[0]], size)
        self.shares = (
            np.sort(keys),
            ((count - discount) / total[history_idx])[np.argsort(keys)],
        )
        self.rests = history_keys, np.bincount(history_idx, discount) / total

    def interpolate(
        self, words: np.ndarray, lower_order_prob: np.ndarray
    ) -> np.ndarray:
        history_keys = _ngram_keys(words[1 : self.length], self.size)
        discounted_prob = _look_up(
            *self.shares, _ngram_keys([history_keys, words[0]], self.size), 0.0
        )
        return (
            discounted_prob
            + _look_up(*self.rests, history_keys, 1.0) * lower_order_prob
        )


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray | float:
    if not len(keys):
        return default
    idx = np.searchsorted(keys[:-1], query_keys)
    return np.where(keys[idx] == query_keys, values[idx], default)


def _score_shard(
    queries: pa.Table,
    packed_counts: pa.Table,
    order: int,
    unigrams: np.ndarray,
    discounts: dict,
) -> pa.Table:
    parts = [
        _unpack_ngrams(packed, order) for packed in packed_counts["ngrams"].to_pylist()
    ]
    counts = np.hstack([np.zeros((order + 2, 0), np.int64), *parts])
    levels = []
    for length in range(2, order + 1):
        level_counts = counts[:, counts[order] == length]
        levels.append(
            _NgramLevel(
                level_counts[:length],
                level_counts[-1],
                discounts[length],
                len(unigrams),
            )
        )

    sums = [np.zeros((3, 0), np.int64)]
    for packed, packed_ids in zip(queries["ngrams"], queries["doc_ids"]):
        words, (doc_ids,) = _unpack_ngrams(packed.as_py(), order), unpack_columns(
            packed_ids.as_py()
        )
        probability = reduce(
            lambda acc, level: level.interpolate(words, acc), levels, unigrams[words[0]]
        )
        units = np.bincount(
            words[order], np.rint(np.log10(probability) / -_LOG_UNIT), len(doc_ids)
        ).astype(np.int64)
        n_tokens = np.bincount(words[order], minlength=len(doc_ids))
        sums.append(np.array([doc_ids, n_tokens, units])[:, n_tokens > 0])
    return pa.table(list(np.hstack(sums)), ["doc_id", "n_tokens", "units"])
