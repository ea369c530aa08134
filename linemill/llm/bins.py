"""Best-fit-decreasing bin packing for the items of one shard."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping

import numpy as np


class OpenBins:
    """Open bins indexed by free space, with a segment tree for best-fit lookups.

    Leaf ``r`` stores ``r`` if any bin has that much free space, and each internal node stores the
    maximum of its subtree, so a lookup is O(log capacity) regardless of the number of open bins.
    """

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_id: int, free_space: int) -> None:
        """Add a bin with the given free space. Full bins are ignored."""
        if free_space > 0:
            self._with_room[free_space].append(bin_id)
            self._set_leaf(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size``; return its id and free space, or None if none fits."""
        tree, node = self._tree, 1
        if tree[node] < size:
            return None
        while node < self._first_leaf:
            node = 2 * node if tree[2 * node] >= size else 2 * node + 1
        free_space = tree[node]
        bin_id = self._with_room[free_space].pop()
        if not self._with_room[free_space]:
            self._set_leaf(free_space, 0)
        return bin_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        tree = self._tree
        node = self._first_leaf + free_space
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and each bin's capacity. Size ties are packed in input order."""
    bin_ids = _assign_best_fit(sizes, capacity, lambda _size, _remaining: capacity)
    return bin_ids, np.full(bin_ids.max(initial=-1) + 1, capacity)


def variable_best_fit(
    sizes: np.ndarray, costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Pack like ``best_fit_decreasing``, using any bin capacity listed in ``costs``.

    Open bins of every capacity are candidates for each item. If none fits, a new bin is opened
    with the lowest cost per unit of capacity that the remaining items can fill. Finally, each bin
    is resized to the cheapest capacity that fits its contents. Ties go to the smaller capacity.
    """

    def feasible_capacities(size: int) -> list[int]:
        return [capacity for capacity in sorted(costs) if capacity >= size]

    def choose_capacity(size: int, remaining: int) -> int:
        return min(
            feasible_capacities(size),
            key=lambda capacity: costs[capacity] / min(capacity, remaining),
        )

    bin_ids = _assign_best_fit(sizes, max(costs), choose_capacity)
    return bin_ids, np.array(
        [
            min(feasible_capacities(used), key=costs.get)
            for used in np.bincount(bin_ids, sizes)
        ]
    )


def _assign_best_fit(
    sizes: np.ndarray, max_capacity: int, choose_capacity: Callable[[int, int], int]
) -> np.ndarray:
    if len(sizes) and not 1 <= sizes.min() <= sizes.max() <= max_capacity:
        raise ValueError(f"items must have sizes from 1 to {max_capacity}")
    order = np.argsort(-sizes, kind="stable")
    open_bins = OpenBins(max_capacity)
    bin_ids = np.empty(len(sizes), np.int64)
    n_bins, remaining = 0, int(sizes.sum())
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(size) or (
            n_bins,
            choose_capacity(size, remaining),
        )
        open_bins.put(bin_id, free_space - size)
        bin_ids[item] = bin_id
        n_bins = max(n_bins, bin_id + 1)
        remaining = remaining - size
    return bin_ids
