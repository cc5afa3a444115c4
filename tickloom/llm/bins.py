"""Best-fit decreasing bin packing over a histogram of item sizes, and lower bounds on the number of bins."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

NUM_DUAL_FEASIBLE_FUNCTIONS = 20


class Placement(NamedTuple):
    """`count` items of one size, starting at item index `first`, placed contiguously in `bin` at `offset`."""

    size: int
    first: int
    count: int
    bin: int
    offset: int


def best_fit_decreasing(
    size_counts: Iterable[tuple[int, int]], capacity: int
) -> Iterator[Placement]:
    """Pack items, given as (positive size, count) pairs, largest first into the fullest bin that still has room.

    Ties go to the older bin, and an item larger than `capacity` gets its own bin. A bin remains the best fit for items
    of the same size until no more fit, so they are placed as a batch rather than one at a time.
    """
    open_bins, num_bins = None, 0
    for size, count in sorted(size_counts, reverse=True):
        num_placed = 0
        while num_placed < count:
            best_fit, open_bins = _pop_ceiling(open_bins, (size, 0))
            free_space, bin_id = best_fit or (capacity, num_bins)
            num_bins += best_fit is None
            batch_size = min(count - num_placed, max(1, free_space // size))
            yield Placement(size, num_placed, batch_size, bin_id, capacity - free_space)
            num_placed += batch_size
            if free_space > batch_size * size:
                open_bins = _insert(open_bins, (free_space - batch_size * size, bin_id))


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack items of the given sizes.

    A dual-feasible function maps sizes so that any items that fit in a bin still do, so the mapped total divided by
    the mapped capacity is a lower bound. This takes the best bound from the identity and the Fekete-Schepers
    rounding functions, each composed with every threshold that drops the small items and rounds the complementary
    large items up to a full bin.
    """
    sizes, counts = np.unique(sizes.astype(np.int64), return_counts=True)
    thresholds = np.append(0, np.minimum(sizes, capacity - sizes + 1))
    thresholds = thresholds[2 * thresholds <= capacity + 1]
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, "right")
    num_large = counts.sum() - np.append(0, counts.cumsum())[large_start]

    def compute_bound(mapped_sizes: np.ndarray, mapped_capacity: int) -> int:
        prefix_sums = np.append(0, np.cumsum(mapped_sizes * counts))
        return int(
            np.max(
                num_large
                - (prefix_sums[small_end] - prefix_sums[large_start]) // mapped_capacity
            )
        )

    best = compute_bound(sizes, capacity)
    for k in range(1, NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotient, remainder = np.divmod((k + 1) * sizes, capacity)
        best = max(
            best,
            compute_bound(
                np.where(remainder == 0, k * sizes, quotient * capacity), k * capacity
            ),
        )
    return best


class _Tree(NamedTuple):
    """An AVL tree of open bins, keyed by (free space, bin id). None is the empty tree."""

    left: "_Tree | None"
    key: tuple[int, int]
    right: "_Tree | None"
    height: int


def _insert(tree: _Tree | None, key: tuple[int, int]) -> _Tree:
    if tree is None:
        return _Tree(None, key, None, 1)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_ceiling(
    tree: _Tree | None, min_key: tuple[int, int]
) -> tuple[tuple[int, int] | None, _Tree | None]:
    """Return the smallest key >= `min_key` (None if there is none) and the tree with that key removed."""
    if tree is None:
        return None, None
    left, key, right, _ = tree
    if key < min_key:
        found, right = _pop_ceiling(right, min_key)
        return found, _rebalance(left, key, right) if found else tree
    found, left = _pop_ceiling(left, min_key)
    if found:
        return found, _rebalance(left, key, right)
    successor, right = _pop_ceiling(right, key)
    return key, _rebalance(left, successor, right) if successor else left


def _rebalance(left: _Tree | None, key: tuple[int, int], right: _Tree | None) -> _Tree:
    balance_factor = _height(left) - _height(right)
    if balance_factor > 1:
        outer, child_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, child_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, child_key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if balance_factor < -1:
        inner, child_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), child_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, child_key, outer),
        )
    return _make_node(left, key, right)


def _make_node(left: _Tree | None, key: tuple[int, int], right: _Tree | None) -> _Tree:
    return _Tree(left, key, right, 1 + max(_height(left), _height(right)))


def _height(tree: _Tree | None) -> int:
    return tree.height if tree else 0
