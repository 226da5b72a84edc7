"""Best-fit-decreasing bin packing, for use inside a task.

The best-fit search uses a segment tree indexed by remaining capacity rather than by bin, so it
takes O(log bin_size) time (Ding et al., 2024, "Fewer Truncations Improve Language Modeling").
"""

from collections import defaultdict
from collections.abc import Sequence


class CapacityTree:
    """A segment tree of capacities up to a limit. Each node holds its subtree's maximum, or 0."""

    def __init__(self, max_capacity: int):
        self._first_leaf = 1 << max_capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)

    def mark(self, capacity: int, present: bool) -> None:
        tree = self._largest
        node = self._first_leaf + capacity
        tree[node] = capacity if present else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    def tightest(self, size: int) -> int | None:
        """Return the smallest capacity that fits ``size``, or None. ``size`` must be positive."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._largest[2 * node] >= size else 2 * node + 1
        return node - self._first_leaf


def best_fit_decreasing(sizes: Sequence[int], bin_size: int) -> list[list[int]]:
    """Pack items of size 1 to ``bin_size`` and return the item indices in each bin.

    Items are placed largest first, each in the fullest bin that fits it. Ties keep input order.
    """
    bins: list[list[int]] = []
    bins_by_capacity: defaultdict[int, list[list[int]]] = defaultdict(list)
    capacities = CapacityTree(bin_size)
    for item_idx in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        capacity = capacities.tightest(sizes[item_idx])
        if capacity is None:
            capacity, target_bin = bin_size, []
            bins.append(target_bin)
        else:
            target_bin = bins_by_capacity[capacity].pop()
            capacities.mark(capacity, bool(bins_by_capacity[capacity]))
        target_bin.append(item_idx)
        if remaining := capacity - sizes[item_idx]:
            bins_by_capacity[remaining].append(target_bin)
            capacities.mark(remaining, True)
    return bins
