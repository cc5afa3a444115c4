"""Weighted shingles and their DartMinHash signatures (Christiani, 2020).

Each element has a (weight, rank) plane divided into regions of unit area. Each region contains a Poisson-distributed
number of random points ("darts"), all derived from hashes, so they are the same for every document. A dart hits
a document if its weight is below the document's weight for that element. Each dart is assigned to one signature
coordinate, which keeps the hit with the lowest rank. Two signatures agree in a coordinate with probability equal
to the weighted Jaccard similarity. Only the lowest-rank regions are visited, so a signature of k coordinates costs
about k log k darts plus one region per unit of weight, instead of k hashes per element.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import counts_to_offsets, run_offsets, splitmix64, expand_runs
from tickloom.llm.text import Words, hash_word_windows

# CDF of a Poisson distribution with mean 1, scaled to the range of 64-bit hashes.
POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(14)]) * 2.0**64
).astype(np.uint64)
NO_DART = np.iinfo(np.uint64).max


class WeightedSets(NamedTuple):
    """Sparse vectors in COO format: `element[i]` has the positive `weight[i]` in the set with index `owner[i]`."""

    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray


def shingle_counts(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Count the word shingles in each lowercased text. A text under `shingle_size` words, even empty, is one shingle."""
    words = Words.of(pc.utf8_lower(texts))
    text_offsets = counts_to_offsets(np.maximum(words.counts, shingle_size))
    padded = np.zeros(text_offsets[-1], np.uint64)
    padded[
        np.arange(len(words.starts))
        + np.repeat((text_offsets - words.first)[:-1], words.counts)
    ] = words.hashes()
    num_shingles = np.diff(text_offsets) - shingle_size + 1
    text_idx, position = expand_runs(num_shingles)
    shingles = hash_word_windows(
        padded, text_offsets[text_idx] + position, shingle_size
    )
    for start, end in pairwise(counts_to_offsets(num_shingles).tolist()):
        shingles[start:end].sort()
    run_bounds = run_offsets(shingles, text_idx)
    return WeightedSets(
        text_idx[run_bounds[:-1]], shingles[run_bounds[:-1]], np.diff(run_bounds)
    )


def log_tf_weights(counts: WeightedSets) -> WeightedSets:
    """Apply sublinear TF weighting, 1 + ln(count), so that a frequently repeated line does not dominate its text."""
    return counts._replace(weight=1 + np.log(counts.weight))


def incremental_log_tf_weights(counts: WeightedSets) -> WeightedSets:
    """Split the weights of `log_tf_weights` into one element per occurrence, weighted by the increment it adds.

    An element then has the same weight in every set, so the sum of minima reduces to a plain set intersection.
    """
    entry_idx, occurrence_idx = expand_runs(counts.weight)
    increments = np.where(
        occurrence_idx == 0, 1, np.log1p(1 / np.maximum(occurrence_idx, 1))
    )
    return WeightedSets(
        counts.owner[entry_idx],
        splitmix64(counts.element[entry_idx], occurrence_idx),
        increments,
    )


def dart_minhash_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return each set's 32-bit fingerprints of the lowest-rank dart per coordinate. A set's total weight must be >= 1."""
    total_weights = np.bincount(sets.owner, sets.weight)
    # Scanning this many rank rows per pass yields enough hits to fill every coordinate with probability about 7/8.
    rows_per_pass = np.ceil(
        num_hashes * (math.log(num_hashes) + 2) / total_weights
    ).astype(np.int64)
    entry_idx, weight_offset = expand_runs(np.ceil(sets.weight).astype(np.int64))
    set_idx = sets.owner[entry_idx]
    column_hash = splitmix64(sets.element[entry_idx], weight_offset)
    weight_limit = sets.weight[entry_idx] - weight_offset
    min_ranks = np.full(len(total_weights) * num_hashes, NO_DART)
    pass_idx = 0
    while len(set_idx):
        column_idx, row_idx = expand_runs(rows_per_pass[set_idx])
        if pass_idx:
            row_idx += pass_idx * rows_per_pass[set_idx[column_idx]]
        region_hashes = splitmix64(column_hash[column_idx], row_idx)
        region_idx, dart_idx = expand_runs(
            np.searchsorted(POISSON_CDF_THRESHOLDS, region_hashes)
        )
        darts = splitmix64(region_hashes[region_idx], dart_idx)
        column_idx = column_idx[region_idx]
        # Dart hash layout, least significant first: coordinate (16 bits), weight (16 bits), rank within the region.
        coordinate = darts.astype(np.uint16) % np.uint16(num_hashes)
        darts = darts >> np.uint64(16)
        ranks = row_idx[region_idx].astype(np.uint64) << np.uint64(48) | darts
        ranks[darts.astype(np.uint16) >= weight_limit[column_idx] * 2**16] = NO_DART
        np.minimum.at(min_ranks, set_idx[column_idx] * num_hashes + coordinate, ranks)
        is_pending = (min_ranks.reshape(-1, num_hashes) == NO_DART).any(axis=1)[set_idx]
        set_idx = set_idx[is_pending]
        column_hash = column_hash[is_pending]
        weight_limit = weight_limit[is_pending]
        pass_idx = pass_idx + 1
    return splitmix64(min_ranks).astype(np.int32).reshape(-1, num_hashes)
