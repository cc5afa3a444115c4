"""Test best-fit decreasing against a linear search, and lower bounds against optimal packings."""

import math
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm import bins


def reference_best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    packed_bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            items for items in packed_bins if sum(items) + size <= capacity
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            packed_bins.append([size])
    return packed_bins


def optimal_bin_count(
    sizes: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(loads)
    options = {
        tuple(sorted((*loads[:i], load + sizes[0], *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        optimal_bin_count(sizes[1:], capacity, option)
        for option in options
        if option[-1] <= capacity
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=120), st.integers(1, 100))
def test_best_fit_decreasing_matches_linear_search(sizes, capacity):
    packed_bins = {}
    for run in bins.best_fit_decreasing(Counter(sizes).items(), capacity):
        assert run.offset == sum(packed_bins.setdefault(run.bin, []))
        packed_bins[run.bin] += [run.size] * run.count
    assert list(packed_bins.values()) == reference_best_fit(sizes, capacity)


def test_tree_stays_balanced_after_sorted_inserts_and_deletes():
    tree = None
    for free_space in range(4_096):
        tree = bins._insert(tree, (free_space, 0))
    for free_space in range(1_000, 4_000):
        popped, tree = bins._pop_ceiling(tree, (1_000, 0))
        assert popped == (free_space, 0)
    assert tree.height <= 1.45 * math.log2(1_096)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 30).flatmap(
        lambda capacity: st.tuples(
            st.lists(st.integers(1, capacity), max_size=8), st.just(capacity)
        )
    )
)
def test_lower_bound_is_between_total_size_bound_and_optimum(case):
    sizes, capacity = case
    bound = bins.lower_bound(np.array(sizes), capacity)
    assert (
        math.ceil(sum(sizes) / capacity) <= bound <= optimal_bin_count(sizes, capacity)
    )


def test_dual_feasible_functions_tighten_total_size_bound():
    assert bins.lower_bound(np.full(30, 34), 100) == 15
    assert bins.lower_bound(np.array([70] * 10 + [35] * 10), 100) == 15
