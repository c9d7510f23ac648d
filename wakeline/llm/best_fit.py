"""Best-fit decreasing bin packing, planned from a histogram of item lengths.

See Ding et al., "Fewer Truncations Improve Language Modeling", 2024. Items of equal length are
interchangeable, as are bins with equal free space, so the plan assigns runs of items to ranges of
bins. The result is identical to placing items one at a time, but the size of the plan is bounded
by the bin capacity alone, regardless of the number of items.
"""

from collections.abc import Mapping
from typing import NamedTuple


class OpenBins:
    """Ranges of open bins indexed by free space, with a segment tree of range counts."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(capacity + 1)]

    def put(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._ranges[free_space].append(bins)
            self._count(free_space, 1)

    def take(self, free_space: int) -> range:
        self._count(free_space, -1)
        return self._ranges[free_space].pop()

    def tightest(self, length: int) -> int | None:
        """Return the free space of the best-fit bin for ``length``, if any, in logarithmic time."""
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        return node - self._leaves

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._counts[node] += delta
            node //= 2


class Run(NamedTuple):
    """An assignment of ``per_bin`` items to each bin, starting at ``first_rank`` and ``first_bin``.

    Ranks order all items by descending length. The run's first item in each bin is at ``offset``.
    """

    first_rank: int
    first_bin: int
    per_bin: int
    offset: int
    length: int


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Plan a best-fit decreasing packing of ``counts[length]`` items of each length.

    Each length splits or opens at most three ranges, and a range holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, which bounds the number of runs.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    open_bins = OpenBins(capacity)
    runs = []
    rank = 0
    num_bins = 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if free_space := open_bins.tightest(length):
                bins = open_bins.take(free_space)
            else:
                free_space = capacity
                bins = range(num_bins, num_bins - (-remaining // (capacity // length)))
                num_bins = bins.stop
            # Adding an item reduces a bin's free space, so it stays the best fit while items fit.
            per_bin = min(free_space // length, remaining)
            bins_used = min(len(bins), remaining // per_bin)
            runs.append(Run(rank, bins.start, per_bin, capacity - free_space, length))
            open_bins.put(free_space, bins[bins_used:])
            open_bins.put(free_space - per_bin * length, bins[:bins_used])
            rank += bins_used * per_bin
            remaining -= bins_used * per_bin
    return runs
