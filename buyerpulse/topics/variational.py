"""Variational Bayes updates for latent Dirichlet allocation (Blei, Ng and Jordan, 2003) on a single block.

A block's documents are represented by their `lengths` and by `words`, the index of each token in the
block's vocabulary. Matrices have one row per term or document and one column per topic.
"""

from collections.abc import Iterator

import numpy as np

# Number of update iterations for a document's topic mixture: per training pass, and at inference.
_STEPS_PER_PASS = 5
_FINAL_STEPS = 40
# Documents of similar length are padded into arrays of about this many tokens, which fit in the CPU cache.
_OCCURRENCES_PER_CHUNK = 16_384
# Separation between topics applied by `decorrelate_topics`, relative to the mean topic.
_SEPARATION = 0.1


def exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) for x > 0 to about seven digits, using the recurrence and an asymptotic series."""
    shifted = values + 3.5
    series = shifted + (1 / 24 - 37 / 5760 / shifted / shifted) / shifted
    return series * np.exp(
        -1 / values - 1 / (values + 1) - 1 / (values + 2) - 1 / (values + 3)
    )


def term_affinity(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute exp(E[log p(term | topic)]) from term pseudo-counts and their totals over the full vocabulary."""
    return exp_digamma(counts) / exp_digamma(totals)


def topic_overlap(counts: np.ndarray) -> np.ndarray:
    """Compute the topic-by-topic Gram matrix of the counts, weighting each term by the inverse of its mean count."""
    return (counts / counts.mean(axis=1, keepdims=True)).T @ counts


def decorrelate_topics(
    counts: np.ndarray, totals: np.ndarray, overlap: np.ndarray
) -> np.ndarray:
    """Compute `term_affinity` after scaling topics to equal size and whitening their deviations from the mean.

    Without this, all topics drift along the dominant direction in the data early in training, and weaker themes
    share a topic. Whitening turns the early passes into an orthogonal iteration, which finds a direction per topic.
    `counts` may cover any subset of terms; `totals` and `overlap` must cover the full vocabulary.
    """
    uniform_weight = 1 / len(totals)
    mean_total = totals.mean()
    centering = np.diag(mean_total / totals) - uniform_weight
    variances, axes = np.linalg.eigh(centering.T @ overlap @ centering / mean_total)
    # The deviations sum to zero, so the smallest eigenvalue is zero and its axis is dropped.
    whitening = axes[:, 1:] / np.sqrt(np.maximum(variances[1:], 1e-9)) @ axes[:, 1:].T
    return term_affinity(
        np.maximum(
            counts @ (uniform_weight + _SEPARATION * centering @ whitening),
            uniform_weight,
        ),
        mean_total,
    )


class DocumentBlock:
    """A block of documents, stored as padded chunks for vectorised computation."""

    def __init__(self, lengths: np.ndarray, words: np.ndarray):
        self._count = len(lengths)
        self._chunks = list(self._pad(lengths, words))

    @staticmethod
    def _pad(
        lengths: np.ndarray, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each chunk's document indices, padded (position, document) word matrix and non-padding mask."""
        starts = np.cumsum(lengths) - lengths
        remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        while len(remaining):
            position = np.arange(lengths[remaining[0]])[:, None]
            chunk, remaining = np.split(
                remaining, [max(_OCCURRENCES_PER_CHUNK // len(position), 1)]
            )
            yield chunk, words.take(
                starts[chunk] + position, mode="clip"
            ), position < lengths[chunk]

    def _refine(
        self, affinity: np.ndarray, prior: float, steps: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each chunk's document indices, words and per-token topic responsibilities after `steps` updates."""
        topic_term_weights = np.ascontiguousarray(affinity.T, np.float32)
        for chunk, words, mask in self._chunks:
            words = words.astype(np.intp)
            word_weights = topic_term_weights.take(words, axis=1)
            expected_counts = np.ones((len(topic_term_weights), len(chunk)), np.float32)
            for _ in range(steps):
                doc_weights = exp_digamma(expected_counts + prior)
                scale = mask / np.einsum("kpd,kd->pd", word_weights, doc_weights)
                expected_counts = doc_weights * np.einsum(
                    "kpd,pd->kd", word_weights, scale
                )
            yield chunk, words, word_weights * scale * doc_weights[:, None]

    def topic_counts(self, affinity: np.ndarray, prior: float) -> np.ndarray:
        """Return the expected count of each term in each topic."""
        counts = np.zeros(affinity.T.shape)
        for _, words, responsibilities in self._refine(
            affinity, prior, _STEPS_PER_PASS
        ):
            for term_counts, responsibility in zip(
                counts, responsibilities.astype(float), strict=True
            ):
                np.add.at(term_counts, words.ravel(), responsibility.ravel())
        return counts.T

    def mixtures(self, affinity: np.ndarray, prior: float) -> np.ndarray:
        """Return each document's topic distribution, which is uniform for documents with no known terms."""
        num_topics = affinity.shape[1]
        mixtures = np.full((self._count, num_topics), 1 / num_topics)
        for chunk, _, responsibilities in self._refine(affinity, prior, _FINAL_STEPS):
            weights = prior + responsibilities.sum(axis=1, dtype=float).T
            mixtures[chunk] = weights / weights.sum(axis=1, keepdims=True)
        return mixtures
