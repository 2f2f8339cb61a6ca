"""Best-fit-decreasing packing of lengths into bins of one capacity, and lower bounds on the bins needed."""

from __future__ import annotations

import numpy as np


class CapacityTree:
    """Bins ordered by free space: a segment tree over the amounts of free space counts the bins at each amount."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.width)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, free: int, bin_number: int) -> None:
        """File a bin under its free space."""
        self.bins[free].append(bin_number)
        node = free + self.width
        while node:
            self.counts[node] += 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the bin with the least free space that still holds ``length``: (free space, bin), or None."""
        node = length + self.width
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.width:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.width
        while node:
            self.counts[node] -= 1
            node >>= 1
        return free, self.bins[free].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there; lengths from 1 to ``capacity``. Equal lengths keep their order."""
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    tree = CapacityTree(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found, made = (capacity, made), made + 1
        free, number = found
        bins[i], offsets[i] = number, capacity - free
        if free > length:
            tree.add(free - length, number)
    return bins, offsets


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can do without, from two families of dual feasible functions.

    Such a function maps lengths so that what fits into one bin still sums to at most 1; the
    sum over all lengths, rounded up, is then a lower bound. One family counts lengths above
    capacity - t as a whole bin and drops those below t; the other rounds to multiples of 1/k.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    many, total = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts * size)])
    t = np.arange(capacity // 2 + 1)
    whole = many[-1] - many[capacity - t + 1]
    best = int((whole + -(-(total[capacity - t + 1] - total[t]) // capacity)).max())
    for k in range(1, 101):
        exact = size * (k + 1) % capacity == 0
        scaled = np.where(exact, size * k, size * (k + 1) // capacity * capacity)  # times k * capacity
        best = max(best, -(-int((counts * scaled).sum()) // (k * capacity)))
    return best
