"""Score texts with an n-gram model trained on the corpus itself, represented as a weighted backoff automaton.

Every n-gram seen in training is an arc, and those shorter than the model's order are also states. A state's failure
arc drops the oldest word of its history and is weighted by the probability mass reserved by smoothing
(Allauzen, Mohri and Roark, 2003). A text is scored in a single left-to-right traversal.

The full automaton is as large as the corpus and is never materialized in one place. Nothing is pruned: each shard of
documents receives the global counts of its own n-grams, which cover every state and arc that its texts can reach.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from buyerpulse.llm.arrays import extend_hashes, hash_words, concat_ranges
from buyerpulse.llm.documents import text_bytes
from buyerpulse.llm.shards import Shards, ShardCounts, GlobalCounts

# The end token, which is also the history of the next text's first word. A space cannot collide with a real word.
_BOUNDARY = b" "
_SEGMENT_TOKENS = 128
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: float = 30.0,
    shard_bytes: int = 6 << 20,
) -> DataFrame:
    """Train a model on the documents where `held_out` is not true, and score all documents with it.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended; a null or empty text has only
    the end token. Tokens are identified by a 64-bit hash and longer n-grams by a 56-bit hash. With N training tokens
    and vocabulary size V, a token with count c has the unigram probability (c + 0.5) / (N + 0.5 (V + 1)), which is 1
    if there is no training data. For a history with count h, the next lower order acts as a prior with a pseudocount
    of `smoothing` * sqrt(h).

    Returns per document `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (N),
    and the text's log10 probability under the unigram model (`base_score`) and the full model (`score`).
    `shard_bytes` sets how much text a task holds at a time; it does not affect the result.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("The order and the smoothing must be positive")
    texts_df = text_bytes(docs, held_out.eqNullSafe(True).alias("held_out"))

    def count_ngrams(shard: pa.Table) -> list[ShardCounts]:
        tokens, lengths = _tokenize_shard(shard)
        is_train = np.repeat(~shard["held_out"].to_numpy(), lengths)
        return [
            ShardCounts(
                level.keys,
                [
                    np.bincount(
                        level.at[is_train & (level.at >= 0)], minlength=len(level.keys)
                    )
                ],
            )
            for level in _ngrams(tokens, lengths, order)
        ]

    def score_shard(shard: pa.Table, totals: list[GlobalCounts]) -> pa.Table:
        tokens, lengths = _tokenize_shard(shard)
        levels = _ngrams(tokens, lengths, order)
        word_ids = levels[0].at
        starts = lengths.cumsum() - lengths
        counts = totals[0].counts[0]
        unigram_probs = (counts + 0.5) / (
            totals[0].total + 0.5 * (totals[0].distinct + 1)
        )
        automaton = _build_automaton(
            levels, [level.counts[0] for level in totals], unigram_probs, smoothing
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "held_out": shard["held_out"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    counts[word_ids] > 0, starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(shard), totals[0].total),
                "base_score": np.add.reduceat(
                    np.log10(unigram_probs)[word_ids], starts
                ),
                "score": _score_with_automaton(automaton, word_ids, lengths, order),
            }
        )

    return Shards.deal(texts_df, shard_bytes).with_totals(
        count_ngrams, score_shard, _SCORES_SCHEMA
    )


class _NgramLevel(NamedTuple):
    """A shard's distinct n-grams of one length, and the index of the n-gram ending at each token (-1 if none)."""

    keys: np.ndarray
    at: np.ndarray


class Automaton(NamedTuple):
    """A backoff automaton with arcs sorted by state * `words` + word.

    The `root` state has an arc for every word, so it never backs off.
    """

    words: int
    root: int
    arcs: np.ndarray
    weight: np.ndarray
    target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    def step(
        self, states: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, and return the next states and the log10 probabilities."""
        states, log_probs, pending = (
            states.astype(np.int64),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arc_keys = states[pending] * self.words + word_ids[pending]
            arc_idx = np.searchsorted(self.arcs, arc_keys)
            has_arc = self.arcs[arc_idx] == arc_keys
            matched = pending[has_arc]
            arc_idx = arc_idx[has_arc]
            pending = pending[~has_arc]
            log_probs[matched] += self.weight[arc_idx]
            states[matched] = self.target[arc_idx]
            log_probs[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return states, log_probs


def _tokenize_shard(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the token count of each text."""
    doc_tokens = [
        hash_words([*text.lower().split(), _BOUNDARY])
        for text in shard["text"].to_pylist()
    ]
    return np.concatenate(doc_tokens), np.array([len(tokens) for tokens in doc_tokens])


def _ngrams(tokens: np.ndarray, lengths: np.ndarray, order: int) -> list[_NgramLevel]:
    """Index the n-grams of each length. An n-gram may start as early as the boundary token before its text."""
    positions = concat_ranges(0, lengths)
    hashes = tokens
    levels = []
    for length in range(1, order + 1):
        if length > 1:
            hashes = extend_hashes(np.roll(hashes, 1), tokens) >> 8 << 8
        is_valid = positions >= length - 2
        ngram_idx = np.full(len(tokens), -1, np.int32)
        keys, ngram_idx[is_valid] = np.unique(hashes[is_valid], return_inverse=True)
        levels.append(_NgramLevel(keys, ngram_idx))
    return levels


def _build_automaton(
    levels: list[_NgramLevel],
    counts: list[np.ndarray],
    unigram_probs: np.ndarray,
    smoothing: float,
) -> Automaton:
    """Build the backoff automaton. N-gram ids are assigned level by level and also serve as state ids."""
    offsets = np.cumsum([0, *map(len, counts)]).tolist()
    count = np.concatenate(counts)
    vocab_size = len(unigram_probs)
    root = offsets[-1]
    history, backoff = np.full((2, root), root, np.int32)
    last_word = np.arange(root, dtype=np.int32)
    probs = np.resize(unigram_probs, root)
    prior = smoothing * np.sqrt(np.maximum(count[: offsets[-2]], 1))
    for n in range(1, len(levels)):
        level_ids = slice(offsets[n], offsets[n + 1])
        positions = np.flatnonzero(levels[n].at >= 0)
        example_pos = np.empty(len(counts[n]), np.int64)
        example_pos[levels[n].at[positions]] = positions
        last_word[level_ids] = levels[0].at[example_pos]
        history[level_ids] = prefix = offsets[n - 1] + levels[n - 1].at[example_pos - 1]
        backoff[level_ids] = offsets[n - 1] + levels[n - 1].at[example_pos]
        probs[level_ids] = (
            count[level_ids] + prior[prefix] * probs[backoff[level_ids]]
        ) / (count[prefix] + prior[prefix])

    arc_ngrams = np.flatnonzero((count > 0) | (history == root))
    arcs = history[arc_ngrams].astype(np.int64) * vocab_size + last_word[arc_ngrams]
    arc_ngrams = arc_ngrams[np.argsort(arcs)]
    arcs.sort()
    target = np.where(arc_ngrams < offsets[-2], arc_ngrams, backoff[arc_ngrams])
    failure_weight = np.log10(prior / (count[: offsets[-2]] + prior))
    return Automaton(
        vocab_size,
        root,
        arcs,
        np.log10(probs[arc_ngrams]),
        target,
        failure_weight,
        backoff,
    )


def _score_with_automaton(
    automaton: Automaton, word_ids: np.ndarray, lengths: np.ndarray, order: int
) -> np.ndarray:
    """Return the log10 probability of each text.

    Texts are split into segments that are processed in lockstep. A state depends only on the last `order` - 1 tokens,
    so each segment recovers the previous segment's final state by first reading those tokens without scoring them.
    """
    n_segments = -(-lengths // _SEGMENT_TOKENS)
    doc_idx = np.repeat(np.arange(len(lengths)), n_segments)
    offset = concat_ranges(0, n_segments) * _SEGMENT_TOKENS
    start = (lengths.cumsum() - lengths)[doc_idx] + offset
    remaining = lengths[doc_idx] - offset
    states = np.full(len(doc_idx), automaton.root)
    scores = np.zeros(len(doc_idx))
    for step in range(1 - order, min(_SEGMENT_TOKENS, remaining.max())):
        active = np.flatnonzero((offset + step >= -1) & (step < remaining))
        states[active], log_probs = automaton.step(
            states[active], word_ids[start[active] + step]
        )
        if step >= 0:
            scores[active] += log_probs
    return np.bincount(doc_idx, scores)
