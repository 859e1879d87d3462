"""Bin packing on a histogram of lengths: dominance reduction (Martello and Toth, 1990), then best-fit decreasing.

Pieces of the same length are interchangeable, so both steps process identical sequences in bulk. Running time and
plan size depend only on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """Assignment of equal-length ``pieces``, from ``first_rank`` on, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int
    fixed: bool


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan for ``histogram[length]`` pieces of each length from 1 to ``capacity``."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    builder = _PlanBuilder(capacity)
    for lengths, n_sequences in extract_fixed_sets(counts):
        builder.fix(lengths, n_sequences)
    for length in np.flatnonzero(counts)[::-1].tolist():
        builder.best_fit(length, int(counts[length]))
    return builder.placements


def extract_fixed_sets(counts: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """Yield ``(lengths, n_sequences)`` for sets of pieces that form complete sequences in some optimal packing.

    ``counts`` is indexed by length and decremented in place. Removing pieces never creates new competing sets, so a
    dominant set is fixed as many times as the counts allow. It can make other sets dominant, so the search repeats
    until none is found.
    """
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (lengths := _find_dominant_set(counts, length)):
                n_sequences = min(
                    int(counts[piece_length]) // required
                    for piece_length, required in Counter(lengths).items()
                )
                np.subtract.at(counts, list(lengths), n_sequences)
                changed = True
                yield lengths, n_sequences


def _find_dominant_set(counts: np.ndarray, length: int) -> tuple[int, ...]:
    """Return a dominant set of ``length`` and at most two other piece lengths, or an empty tuple if none is found.

    A set is dominant if the pieces of any other feasible set with this piece could be swapped into its slots.
    """
    free_space = len(counts) - 1 - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    if other_counts[free_space]:
        return length, free_space
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return (length,)
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return ()

    longest = int(candidates[-1])
    rest = candidates[:-1]
    if second := int(rest[rest <= free_space - longest].max(initial=0)):
        longer = candidates[candidates > second]
        return (
            (length, longest, second)
            if len(longer) < 2 or longer[:2].sum() > free_space
            else ()
        )
    pair_indices = (
        np.minimum(
            np.searchsorted(rest, free_space - rest, "right"), np.arange(len(rest))
        )
        - 1
    )
    max_pair_sum = (rest + rest[pair_indices])[pair_indices >= 0].max(initial=0)
    return (length, longest) if max_pair_sum <= longest else ()


class _PlanBuilder:
    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._sequences = 0
        self._placed = Counter()
        # Ranges of sequences with equal free space, as (free space, first sequence, sequence count), sorted ascending.
        self._open: list[tuple[int, int, int]] = []

    def fix(self, lengths: tuple[int, ...], n_sequences: int) -> None:
        for idx, length in enumerate(lengths):
            self._place(
                length, self._sequences, n_sequences, 1, sum(lengths[:idx]), fixed=True
            )
        self._sequences += n_sequences

    def best_fit(self, length: int, n_pieces: int) -> None:
        """Place pieces by best fit. The tightest sequence stays the tightest as it fills, so it gets as many as fit."""
        while n_pieces:
            if (idx := bisect_left(self._open, (length,))) < len(self._open):
                free_space, first_sequence, n_sequences = self._open.pop(idx)
            else:
                free_space = self._capacity
                first_sequence = self._sequences
                n_sequences = max(n_pieces // (self._capacity // length), 1)
                self._sequences += n_sequences
            per_sequence = min(free_space // length, n_pieces)
            n_used = min(n_sequences, n_pieces // per_sequence)
            self._place(
                length,
                first_sequence,
                n_used,
                per_sequence,
                self._capacity - free_space,
                fixed=False,
            )
            n_pieces -= n_used * per_sequence
            insort(
                self._open, (free_space - per_sequence * length, first_sequence, n_used)
            )
            if n_used < n_sequences:
                insort(
                    self._open,
                    (free_space, first_sequence + n_used, n_sequences - n_used),
                )

    def _place(
        self,
        length: int,
        first_sequence: int,
        n_sequences: int,
        per_sequence: int,
        offset: int,
        fixed: bool,
    ) -> None:
        self.placements.append(
            Placement(
                length,
                self._placed[length],
                n_sequences * per_sequence,
                first_sequence,
                per_sequence,
                offset,
                fixed,
            )
        )
        self._placed[length] += n_sequences * per_sequence
