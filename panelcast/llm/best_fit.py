"""Best-fit decreasing bin packing, planned from a histogram of item lengths.

Identically filled bins are processed together as a *run*. The plan is equivalent to placing items
one at a time, but its size and cost depend on the capacity, not on the number of items.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np


class OpenBins:
    """Runs of bins indexed by free space, backed by a segment tree of run counts."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self.runs[free_space].append(bins)
            self._count(free_space, 1)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a run with the least free space that fits ``length``. Such a run must exist."""
        node = self.leaves + length
        while not self.counts[node]:
            while node % 2:
                node //= 2
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free_space = node - self.leaves
        self._count(free_space, -1)
        return free_space, self.runs[free_space].pop()

    def _count(self, free_space: int, delta: int) -> None:
        node = self.leaves + free_space
        while node:
            self.counts[node] += delta
            node //= 2


@dataclass(frozen=True)
class PackingPlan:
    """Packing steps, each distributing consecutive same-length items evenly over a run of bins.

    Items are numbered from 0 in order of decreasing length.
    """

    first_items: np.ndarray
    lengths: np.ndarray
    per_bin: np.ndarray
    first_bins: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, counts: Mapping[int, int], capacity: int) -> "PackingPlan":
        """Build a plan from ``counts``, the item count for each length from 1 to ``capacity``."""
        bins = OpenBins(capacity)
        bins.add(capacity, range(sum(counts.values())))
        steps, next_item = [], 0
        for length, remaining in sorted(counts.items(), reverse=True):
            while remaining:
                # Once a bin receives an item, it remains the best fit while another item fits.
                free_space, run = bins.take_tightest(length)
                per_bin = min(free_space // length, remaining)
                bins_used = min(len(run), remaining // per_bin)
                steps.append(
                    (next_item, length, per_bin, run.start, capacity - free_space)
                )
                bins.add(free_space, run[bins_used:])
                bins.add(free_space - per_bin * length, run[:bins_used])
                next_item += bins_used * per_bin
                remaining -= bins_used * per_bin
        return cls(*np.array(steps, np.int64).reshape(-1, 5).T.copy())

    def place(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's bin and its offset within that bin."""
        step = np.searchsorted(self.first_items, items, "right") - 1
        bin_in_run, slot = np.divmod(items - self.first_items[step], self.per_bin[step])
        return (
            self.first_bins[step] + bin_in_run,
            self.offsets[step] + slot * self.lengths[step],
        )
