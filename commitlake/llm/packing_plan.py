"""Build a sequence packing plan from a histogram of chunk lengths.

The plan's size and cost depend only on the capacity, not on the corpus size: each pattern of lengths is found once
and then repeated as often as the counts allow.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from math import comb
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of chunk ``lengths`` shared by ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


class SumIndex:
    """Remaining chunk counts, with subset-sum lookup tables for combinations of up to three lengths.

    ``_ways[k][s]`` is the number of ordered choices of ``k`` available lengths that sum to ``s``. Sums are small
    integers, so they index the tables directly.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(3):
            self._ways.append(
                np.convolve(self._ways[-1], self.counts > 0)[: capacity + 1]
            )

    def complement(self, gap: int, selected: tuple[int, ...]) -> tuple[int, ...] | None:
        """Return the fewest lengths (up to three) that sum to ``gap`` and are available after ``selected``, or None."""
        candidates = (
            lengths for size in range(4) for lengths in self._combinations(gap, size)
        )
        return next(
            (
                lengths
                for lengths in candidates
                if self.available((*selected, *lengths))
            ),
            None,
        )

    def longest_within(self, gap: int, selected: tuple[int, ...]) -> int:
        """Return the longest length that fits in ``gap`` and is still available after ``selected``, or 0."""
        candidates = map(int, np.flatnonzero(self.counts[: gap + 1])[::-1])
        return next(
            (
                length
                for length in candidates
                if self.counts[length] > selected.count(length)
            ),
            0,
        )

    def available(self, lengths: tuple[int, ...]) -> int:
        """Return how many sequences with these lengths can be built from the remaining chunks."""
        return min(
            int(self.counts[length]) // copies
            for length, copies in Counter(lengths).items()
        )

    def consume(self, pattern: PackingPattern) -> None:
        """Subtract the pattern's chunks from the counts and remove exhausted lengths from the lookup tables."""
        for length, copies in Counter(pattern.lengths).items():
            self.counts[length] -= copies * pattern.repeats
            if self.counts[length]:
                continue
            # Subtract the choices that use this length ``multiplicity`` times and other lengths for the remainder.
            for size in (1, 2, 3):
                for multiplicity in range(1, size + 1):
                    remainder_ways = self._ways[size - multiplicity][
                        : -multiplicity * length
                    ]
                    self._ways[size][multiplicity * length :] -= (
                        comb(size, multiplicity) * remainder_ways
                    )

    def _combinations(self, total: int, size: int) -> Iterator[tuple[int, ...]]:
        """Yield ``size``-tuples of lengths summing to ``total``, evenest first to save short chunks for small gaps."""
        if not self._ways[size][total]:
            return
        if size == 0:
            yield ()
            return
        first_lengths = np.flatnonzero(
            self._ways[1][: total + 1] * self._ways[size - 1][total::-1]
        )
        for first in first_lengths[first_lengths * size >= total].tolist():
            for rest in self._combinations(total - first, size - 1):
                yield first, *rest


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack ``counts``, the number of chunks per length, into sequences of ``capacity`` tokens.

    Filling large gaps exactly consumes the short chunks, which can leave long ones that pack poorly. The trade-off
    depends on the corpus, so several gap limits are tried and the plan with the fewest sequences is returned.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    plans = (
        _plan_with_max_gap(counts, capacity, widest_gap=capacity // divisor)
        for divisor in (1, 2, 3, 6, 24)
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def _plan_with_max_gap(
    counts: Mapping[int, int], capacity: int, widest_gap: int
) -> list[PackingPattern]:
    """Fill each sequence greedily, longest chunk first, until a gap of at most ``widest_gap`` has an exact complement.

    Chunks from sequences with no exact complement are packed at the end with best-fit decreasing.
    """
    index = SumIndex(counts, capacity)
    patterns = []
    residuals = Counter()
    while index.counts.any():
        selected, gap, complement = (), capacity, None
        while complement is None and (length := index.longest_within(gap, selected)):
            selected, gap = (*selected, length), gap - length
            complement = index.complement(gap, selected) if gap <= widest_gap else None
        lengths = selected + (complement or ())
        pattern = PackingPattern(lengths, index.available(lengths))
        index.consume(pattern)
        if complement is None:
            residuals.update(
                {
                    length: copies * pattern.repeats
                    for length, copies in Counter(lengths).items()
                }
            )
        else:
            patterns.append(pattern)
    return patterns + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack chunks in decreasing order of length, placing each in the smallest gap that fits it.

    Identical sequences are stored as one pattern and filled together.
    """
    by_gap: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            i = bisect.bisect_left(by_gap, (length,))
            gap, (lengths, repeats) = (
                by_gap.pop(i)
                if i < len(by_gap)
                else (capacity, PackingPattern((), remaining))
            )
            copies = min(gap // length, remaining)
            num_filled = min(repeats, remaining // copies)
            bisect.insort(
                by_gap,
                (
                    gap - copies * length,
                    PackingPattern(lengths + (length,) * copies, num_filled),
                ),
            )
            if lengths and num_filled < repeats:
                bisect.insort(
                    by_gap, (gap, PackingPattern(lengths, repeats - num_filled))
                )
            remaining -= copies * num_filled
    return [pattern for _, pattern in by_gap]
