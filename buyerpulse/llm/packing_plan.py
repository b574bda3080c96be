"""Compute a bin-packing plan from a histogram of piece lengths.

This is the configuration linear program of Gilmore and Gomory (1961). A pattern is a multiset of lengths that fits in
one sequence, and the goal is to choose pattern amounts that cover the demand for every length with the fewest
sequences. The problem size depends only on the sequence length, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[int, ...]

# Exponent for a length's initial price. A value just above 1 reserves short pieces for gaps that only they can fill.
_SIZE_POWER = 1.05
# Maximum fraction of any length's demand covered in one step.
_STEP_SIZE = 0.25
# Decay rates: the drop in a length's log price once its whole demand is covered. Low rates suffice when sequences
# can be filled completely; high rates are needed when some padding is unavoidable.
_RATES = (0.01, 0.3, 5.0)
# A pattern is reused without re-solving the knapsack while its value is at least this fraction of the best.
_PATTERN_REUSE_THRESHOLD = 0.9999


def plan_sequences(demand: np.ndarray) -> Counter:
    """Return integer pattern counts that pack exactly `demand[n]` pieces of each length n.

    The sequence capacity is `len(demand) - 1`.
    """
    lower_bound = demand @ np.linspace(0, 1, len(demand))
    plans = []
    for decay_rate in _RATES:
        plans.append(round_amounts(solve_relaxation(demand, decay_rate), demand))
        if plans[-1].total() <= lower_bound / _PATTERN_REUSE_THRESHOLD + 2:
            break
    return min(plans, key=Counter.total)


def solve_relaxation(demand: np.ndarray, decay_rate: float) -> dict[Pattern, float]:
    """Find fractional pattern amounts that cover the demand, using multiplicative weights (Garg and Koenemann, 2007).

    Each length starts with a price close to its size. The highest-value patterns are added in small steps, and the
    price of each length they cover decays exponentially, dropping to zero once its demand is met.
    """
    capacity = len(demand) - 1
    lengths = np.arange(capacity + 1)
    remaining = demand.astype(float)
    amounts = defaultdict(float)
    prices = np.where(demand > 0, lengths**_SIZE_POWER, 0.0)
    while prices.any():
        best_values, last_piece = _solve_knapsack(prices)
        # The DP table also gives the best pattern containing each length. Long pieces are hardest to pack, so go first.
        pattern_values = np.where(prices > 0, prices + best_values[::-1], 0)
        threshold = _PATTERN_REUSE_THRESHOLD * pattern_values.max()
        for length in np.flatnonzero(pattern_values >= threshold)[::-1].tolist():
            pattern = [length]
            while piece := last_piece[capacity - sum(pattern)]:
                pattern.append(piece)
            piece_counts = Counter(pattern)
            while (
                all(prices[piece] for piece in piece_counts)
                and sum(prices[piece] for piece in pattern) >= threshold
            ):
                amount = min(
                    min(max(_STEP_SIZE * demand[piece], 1), remaining[piece]) / n
                    for piece, n in piece_counts.items()
                )
                amounts[tuple(sorted(pattern, reverse=True))] += amount
                for piece, n in piece_counts.items():
                    remaining[piece] -= amount * n
                    prices[piece] *= np.exp(
                        -decay_rate * amount * n / demand[piece]
                    ) * (remaining[piece] > 1e-3)
    return amounts


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the best unbounded knapsack value for each capacity, and the longest piece it uses (0 if none fits)."""
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    last_piece = [0] * (capacity + 1)
    reversed_prices = np.where(prices > 0, prices, -np.inf)[::-1].copy()
    for space in range(int(np.flatnonzero(prices)[0]), capacity + 1):
        candidate_values = (
            reversed_prices[capacity - space : capacity] + best_values[:space]
        )
        remaining_space = int(candidate_values.argmax())
        best_values[space], last_piece[space] = (
            candidate_values[remaining_space],
            space - remaining_space,
        )
    return best_values, last_piece


def round_amounts(amounts: dict[Pattern, float], demand: np.ndarray) -> Counter:
    """Round amounts down, then up where the remaining demand allows, and pack the leftover pieces by best fit.

    Also tries dropping the least-filled patterns and repacking their pieces. Returns the plan with fewest sequences.
    """
    capacity, plans = len(demand) - 1, []
    for padding_limit in (
        capacity >> shift for shift in range(capacity.bit_length() + 1)
    ):
        remaining, plan = demand.tolist(), Counter()
        dense_patterns = [
            pattern for pattern in amounts if capacity - sum(pattern) < padding_limit
        ]
        targets = [(pattern, int(amounts[pattern])) for pattern in dense_patterns]
        targets += [
            (pattern, 1)
            for pattern in sorted(
                dense_patterns, key=lambda pattern: -(amounts[pattern] % 1)
            )
        ]
        for pattern, target_count in targets:
            allocated = min(
                target_count,
                *(remaining[piece] // n for piece, n in Counter(pattern).items()),
            )
            plan[pattern] += allocated
            for piece in pattern:
                remaining[piece] -= allocated
        plans.append(pack_best_fit(remaining, +plan))
    return min(plans, key=Counter.total)


def pack_best_fit(demand: list[int], plan: Counter) -> Counter:
    """Add pieces to a plan using best-fit decreasing. Sequences with the same pattern are updated as a group."""
    capacity = len(demand) - 1
    groups = sorted(
        (capacity - sum(pattern), pattern, count) for pattern, count in plan.items()
    )
    for length in range(capacity, 0, -1):
        remaining = demand[length]
        while remaining:
            index = bisect_left(groups, (length,))
            free_space, pattern, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            pieces_per_sequence = min(free_space // length, remaining)
            sequences_used = min(count, remaining // pieces_per_sequence)
            insort(
                groups,
                (
                    free_space - pieces_per_sequence * length,
                    pattern + (length,) * pieces_per_sequence,
                    sequences_used,
                ),
            )
            if pattern and sequences_used < count:
                insort(groups, (free_space, pattern, count - sequences_used))
            remaining -= sequences_used * pieces_per_sequence
    plan = Counter()
    for _, pattern, count in groups:
        plan[tuple(sorted(pattern, reverse=True))] += count
    return plan
