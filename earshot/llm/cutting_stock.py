"""Pack a histogram of lengths into few sequences using column generation (Gilmore and Gomory, 1961).

A *pattern* lists the lengths packed into one sequence. A linear program (LP) chooses how often to use each known
pattern. Its dual values price the lengths, and a knapsack subproblem finds new patterns with negative reduced
cost. The solution is rounded to integers, and the residual demand is solved again.

All problem sizes are bounded by the sequence capacity, regardless of the counts in the histogram.
"""

import math
from collections import Counter

import numpy as np

from earshot.functions.draws import SEED

# Distinct lengths per LP. Solve time is cubic in this number, and this many lengths can fill nearly any gap.
MAX_LENGTHS_PER_LP = 48
# Stop when the LP is provably within this relative gap of its optimum, plus this absolute gap in sequences.
OPTIMALITY_GAP = 1e-4
SPARE_SEQUENCES = 0.1
# Duals oscillate between bases, so pricing first smooths them toward the best duals so far (Wentges, 1997).
SMOOTHING = (0.99, 0.9, 0.0)
EPSILON = 1e-9

Pattern = tuple[int, ...]


def choose_patterns(histogram: np.ndarray, capacity: int) -> Counter[Pattern]:
    """Return pattern counts that provide exactly ``histogram[length]`` slots for every positive length."""
    demand = histogram.astype(np.int64)
    pattern_counts = Counter()
    demand[0] = 0
    while demand.any():
        for lengths in _partition_lengths(np.flatnonzero(demand), capacity):
            patterns, solution = solve_relaxation(lengths, demand[lengths], capacity)
            counts = _round_solution(patterns, solution, demand[lengths])
            demand[lengths] -= counts @ patterns
            for row in np.flatnonzero(counts):
                pattern_counts[
                    tuple(np.repeat(lengths, patterns[row])[::-1].tolist())
                ] += int(counts[row])
    return pattern_counts


def _partition_lengths(lengths: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Partition lengths into LPs that each span the full range, keeping pairs that sum to the capacity together.

    Plain round-robin would give each LP lengths from one residue class, which rarely sum to the capacity.
    """
    n_partitions = math.ceil(len(lengths) / MAX_LENGTHS_PER_LP)
    pair_keys, pair_idx = np.unique(
        np.minimum(lengths, capacity - lengths), return_inverse=True
    )
    round_robin = np.tile(
        np.arange(n_partitions), (math.ceil(len(pair_keys) / n_partitions), 1)
    )
    assignments = (
        np.random.default_rng(SEED).permuted(round_robin, axis=1).ravel()[pair_idx]
    )
    return [
        lengths[assignments == partition_id] for partition_id in np.unique(assignments)
    ]


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns (rows of counts per length) and their fractional usage.

    Minimizes the number of sequences with the revised simplex method, starting from single-length patterns.
    """
    max_counts = np.minimum(demand, capacity // lengths)
    # Perturb the demand to avoid degenerate pivots, so the simplex method cannot cycle.
    perturbed_demand = demand + 1e-5 * np.random.default_rng(SEED).uniform(
        0.5, 1, len(demand)
    )
    basis = np.diag(max_counts)
    inverse = np.diag(1 / max_counts)
    solution = perturbed_demand / max_counts
    best_duals = lengths / capacity
    while (
        solution.sum()
        > (1 + OPTIMALITY_GAP) * (perturbed_demand @ best_duals) + SPARE_SEQUENCES
    ):
        duals = inverse.sum(axis=0)
        for alpha in SMOOTHING:
            smoothed = alpha * best_duals + (1 - alpha) * duals
            candidates = price_patterns(lengths, max_counts, smoothed, capacity).astype(
                float
            )
            # Duals scaled so that no pattern's value exceeds 1 are feasible and give a lower bound.
            best_duals = max(
                best_duals,
                smoothed / (candidates @ smoothed).max(),
                key=perturbed_demand.dot,
            )
            if (values := candidates @ duals).max() > 1 + OPTIMALITY_GAP / 2:
                break
        while values.max() > 1 + OPTIMALITY_GAP / 2:
            entering = candidates[values.argmax()]
            direction = inverse[:, entering > 0] @ entering[entering > 0]
            eligible_rows = np.flatnonzero(direction > 100 * EPSILON)
            leaving = eligible_rows[
                (solution[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            step = solution[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            solution = np.maximum(solution - step * direction, 0)
            inverse -= direction[:, None] * pivot_row
            basis[leaving], inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )
            values -= (values.max() - 1) * np.einsum("pl,l->p", candidates, pivot_row)
    return basis, solution


def price_patterns(
    lengths: np.ndarray, max_counts: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return candidate patterns with at most ``max_counts`` pieces per length, including the highest-value one.

    Solves a bounded knapsack by binary splitting: pieces of each length are grouped into items of 1, 2, 4, etc.
    The DP table adds one item at a time, which yields the best pattern ending with each item.
    """
    items = [
        (length_idx, min(1 << power, max_counts[length_idx] + 1 - (1 << power)))
        for length_idx in np.flatnonzero(duals > EPSILON)
        for power in range(int(max_counts[length_idx]).bit_length())
    ]
    sizes = np.array([lengths[length_idx] * n_pieces for length_idx, n_pieces in items])
    best = np.zeros(capacity + 1)
    selected = np.zeros((len(items), capacity + 1), bool)
    for item_idx, ((length_idx, n_pieces), size) in enumerate(
        zip(items, sizes.tolist(), strict=True)
    ):
        with_item = best[:-size] + n_pieces * duals[length_idx]
        np.greater(with_item, best[size:], out=selected[item_idx, size:])
        np.maximum(best[size:], with_item, out=best[size:])

    patterns = np.zeros((len(lengths), len(items)), np.int64)
    remaining = np.full(len(items), capacity)
    for item_idx, (length_idx, n_pieces) in reversed(list(enumerate(items))):
        includes_item = selected[item_idx, remaining[item_idx:]]
        includes_item[0] = True
        patterns[length_idx, item_idx:] += n_pieces * includes_item
        remaining[item_idx:] -= sizes[item_idx] * includes_item
    return patterns.T


def _round_solution(
    patterns: np.ndarray, solution: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Floor the LP solution, then round up by largest remainder while demand allows. Use at least one pattern."""
    counts = np.zeros(len(solution), np.int64)
    remaining = demand.copy()

    def apply_pattern(row: int, count: int) -> None:
        in_pattern = patterns[row] > 0
        count = min(count, (remaining[in_pattern] // patterns[row, in_pattern]).min())
        counts[row] += count
        remaining[in_pattern] -= count * patterns[row, in_pattern]

    for row in np.flatnonzero(solution >= 1):
        apply_pattern(row, int(solution[row]))
    for row in np.argsort(-(solution % 1), kind="stable"):
        if solution[row] % 1 < 0.25 and counts.any():
            break
        apply_pattern(row, 1)
    return counts
