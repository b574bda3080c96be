"""Fuzzy matching keys from the binary Golay code: every 23-bit word is within 3 bits of exactly one of 4,096 codewords.

A word's keys are the indices of the codewords within Hamming distance 4: six if the nearest is at distance 3,
otherwise one. Two words that differ in at most 2 bits always share a key, because the word halfway between them
decodes to a codeword within 4 bits of both.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for a codeword."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> _CHECK_BITS + shift) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of Hamming weight at most 4, sorted by weight and padded with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    table = np.full((1 << _CHECK_BITS, 6), -1, np.int32)
    counts = [0] * (1 << _CHECK_BITS)
    for pattern, syndrome in zip(patterns, syndromes(np.array(patterns)).tolist()):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table


_SYNDROME_TABLE = _build_syndrome_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of indices into `words` and codeword indices, with one entry per (word, key) pair."""
    errors = _SYNDROME_TABLE[syndromes(words)]
    word_idx, error_idx = np.nonzero(errors >= 0)
    return word_idx, (words[word_idx] ^ errors[word_idx, error_idx]) >> _CHECK_BITS
