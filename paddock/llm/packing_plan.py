"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned on a histogram of lengths.

1. Split the large pieces into equal-cardinality groups and round each length up to its group's maximum.
2. Solve a linear program over these few sizes to choose how often to use each sequence configuration.
3. Replace the rounded lengths with actual lengths.
4. Place the remaining, mostly small, pieces using best-fit decreasing.

Sequences with identical contents are processed as a single run, so running time and plan size depend only on the
capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-7

# Every basis is a valid packing, so stopping a stalled simplex at this limit only wastes a little space.
MAX_PIVOTS_PER_SIZE = 100


class Placement(NamedTuple):
    """An assignment of `count` pieces of the same `length` to consecutive sequences.

    Starting at `first_sequence`, each sequence holds `per_sequence` of the pieces, beginning at `offset`.
    """

    length: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences whose contents are identical so far."""

    room: int
    first: int
    count: int


def round_up_sizes(counts: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Split a length histogram into equal-cardinality groups and round each length up to its group's maximum.

    Returns the distinct rounded sizes and the number of pieces of each size.
    """
    cumulative_counts = np.cumsum(counts)
    group_ends = -(-cumulative_counts[-1] * np.arange(1, n_groups + 1) // n_groups)
    sizes, size_indices = np.unique(
        np.searchsorted(cumulative_counts, group_ends), return_inverse=True
    )
    return sizes, np.bincount(size_indices, np.diff(group_ends, prepend=0))


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem for ascending `sizes`, returning the optimal count of each size."""
    best_value = np.zeros(capacity + 1)
    last_size_index = np.zeros(capacity + 1, int)
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        remainders = capacities[:, None] - sizes
        candidate_values = np.where(remainders >= 0, best_value[remainders] + prices, 0)
        best_value[capacities], last_size_index[capacities] = candidate_values.max(
            axis=1, initial=0
        ), candidate_values.argmax(axis=1)
    configuration = np.zeros(len(sizes))
    remaining_capacity = capacity
    while best_value[remaining_capacity] > 0:
        configuration[last_size_index[remaining_capacity]] += 1
        remaining_capacity -= sizes[last_size_index[remaining_capacity]]
    return configuration


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[list[int], float]]:
    """Minimize the fractional number of sequences that meet `demand`, returning each configuration's sizes and usage.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(MAX_PIVOTS_PER_SIZE * len(sizes)):
        inverse = np.linalg.inv(basis)
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if entering @ prices <= 1 + TOLERANCE:
            break
        usage = inverse @ demand
        direction = inverse @ entering
        leaving_candidates = np.flatnonzero(direction > TOLERANCE)
        basis[
            :,
            leaving_candidates[
                np.argmin(usage[leaving_candidates] / direction[leaving_candidates])
            ],
        ] = entering
    configurations = (
        np.repeat(sizes, column.astype(int))[::-1].tolist() for column in basis.T
    )
    return sorted(zip(configurations, np.linalg.solve(basis, demand)), reverse=True)


class _Packer:
    def __init__(self, counts: np.ndarray):
        self.unplaced = counts.copy()
        self.capacity = len(counts) - 1
        self.n_sequences = 0
        self.open_runs = []
        self.placements = []

    def _new_run(self, count: int) -> _SequenceRun:
        self.n_sequences += count
        return _SequenceRun(self.capacity, self.n_sequences - count, count)

    def _place(
        self, run: _SequenceRun, length: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add pieces to as many of the run's sequences as possible, returning the updated and unchanged sub-runs."""
        n_updated = min(run.count, int(self.unplaced[length]) // per_sequence)
        n_pieces = n_updated * per_sequence
        self.unplaced[length] -= n_pieces
        self.placements.append(
            Placement(
                length, n_pieces, run.first, per_sequence, self.capacity - run.room
            )
        )
        unchanged_run = _SequenceRun(
            run.room, run.first + n_updated, run.count - n_updated
        )
        return (
            _SequenceRun(run.room - length * per_sequence, run.first, n_updated),
            unchanged_run,
        )

    def substitute(self, configuration: list[int], count: int) -> None:
        """Fill each slot with the longest unplaced piece that leaves room for the remaining slots.

        Slack from rounding up carries over to the next slot instead of being lost in a gap too small to fill.
        """
        pending = [(self._new_run(count), configuration)]
        while pending:
            run, slots = pending.pop()
            candidate_lengths = np.flatnonzero(
                self.unplaced[: run.room - sum(slots[1:]) + 1]
            )
            if run.count and slots and len(candidate_lengths):
                updated_run, unchanged_run = self._place(
                    run, int(candidate_lengths[-1]), 1
                )
                pending += [(unchanged_run, slots), (updated_run, slots[1:])]
            elif run.count:
                insort(self.open_runs, run)

    def best_fit(self, length: int) -> None:
        while n_unplaced := int(self.unplaced[length]):
            best_index = bisect_left(self.open_runs, (length,))
            if best_index < len(self.open_runs):
                run = self.open_runs.pop(best_index)
            else:
                run = self._new_run(max(n_unplaced // (self.capacity // length), 1))
            for sub_run in self._place(
                run, length, min(run.room // length, n_unplaced)
            ):
                if sub_run.count:
                    insort(self.open_runs, sub_run)


def plan_packing(
    histogram: Mapping[int, int], capacity: int, large_fraction: float, n_groups: int
) -> list[Placement]:
    """Plan placements for a length histogram, treating pieces longer than `large_fraction * capacity` as large."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    packer = _Packer(counts)
    packer.best_fit(capacity)

    large_counts = np.where(
        np.arange(capacity + 1) > large_fraction * capacity, packer.unplaced, 0
    )
    if large_counts.any():
        for configuration, usage in solve_configuration_lp(
            *round_up_sizes(large_counts, n_groups), capacity
        ):
            packer.substitute(configuration, max(int(usage + TOLERANCE), 0))
    for length in range(capacity, 0, -1):
        packer.best_fit(length)
    return packer.placements
