"""Detect machine-generated strings with a battery of randomness tests over the string's alphabet.

Passing a randomness test is weak evidence for a short string, which has too few symbols to fail one. The battery is
therefore used as an equivalence test. The null hypothesis is that the string is human-written, in which case the
statistics grow with its length; the p-value is the probability that such a string would still look this random.
"""

import math
import string
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

_LETTERS_AND_DIGITS = string.ascii_uppercase + string.ascii_lowercase + string.digits
# Alphabets of common encodings, smallest first, with symbols ordered by value.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _LETTERS_AND_DIGITS,
    "base64": _LETTERS_AND_DIGITS + "+/",
    "base64url": _LETTERS_AND_DIGITS + "-_",
}
# Assumed minimum increase in the combined statistic per character of a name, path or phrase.
_STRUCTURE_PER_CHARACTER = 0.6


class Battery(NamedTuple):
    """Randomness test results.

    For a random string, `symbols`, `runs` and `serial` are standard normal and `classes` is chi-squared.
    """

    encoding: str
    symbols: float
    classes: float
    runs: float
    serial: float
    p_value: float


def run_randomness_tests(candidate: str) -> Battery | None:
    """Test a string over the smallest matching alphabet. Return None if none matches or the string is too short."""
    symbol_counts = Counter(candidate)
    encoding = next(
        (
            name
            for name, alphabet in ALPHABETS.items()
            if symbol_counts.keys() <= set(alphabet)
        ),
        None,
    )
    if encoding is None or len(candidate) < 2:
        return None
    alphabet = ALPHABETS[encoding]
    length = len(candidate)
    centred = [alphabet.index(symbol) - (len(alphabet) - 1) / 2 for symbol in candidate]

    dof = len(alphabet) - 1
    symbol_chi2 = (
        sum(count * count for count in symbol_counts.values()) * len(alphabet) / length
        - length
    )
    symbol_z = _chi_squared_to_z_score(
        symbol_chi2, dof, 2 * dof * (length - 1) / length
    )
    # With few observations per symbol, pooling into digits, uppercase, lowercase and punctuation gives more power.
    class_sizes = Counter(map(_symbol_class, alphabet))
    class_counts = Counter(map(_symbol_class, candidate))
    class_chi2 = (
        sum(
            class_counts[class_id] ** 2 * len(alphabet) / (length * size)
            for class_id, size in class_sizes.items()
        )
        - length
    )
    sign_changes = sum(left * right < 0 for left, right in pairwise(centred))
    runs_z = (2 * sign_changes - (length - 1)) / math.sqrt(length - 1)
    variance = (len(alphabet) ** 2 - 1) / 12
    serial_z = sum(left * right for left, right in pairwise(centred)) / (
        variance * math.sqrt(length - 1)
    )

    combined_chi2 = symbol_z**2 + class_chi2 + runs_z**2 + serial_z**2
    combined_dof = len(class_sizes) + 2
    noncentrality = _STRUCTURE_PER_CHARACTER * length
    combined_z = _chi_squared_to_z_score(
        combined_chi2,
        combined_dof + noncentrality,
        2 * (combined_dof + 2 * noncentrality),
    )
    return Battery(
        encoding,
        symbol_z,
        class_chi2,
        runs_z,
        serial_z,
        math.erfc(-combined_z / math.sqrt(2)) / 2,
    )


def _symbol_class(symbol: str) -> int:
    return symbol.isdigit() + 2 * symbol.isupper() + 3 * symbol.islower()


def _chi_squared_to_z_score(statistic: float, mean: float, variance: float) -> float:
    """Convert a chi-squared statistic to an approximate z-score (Wilson and Hilferty, 1931)."""
    cube_root_variance = variance / (9 * mean * mean)
    return (math.cbrt(statistic / mean) - 1 + cube_root_variance) / math.sqrt(
        cube_root_variance
    )
