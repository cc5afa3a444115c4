"""Exact top-k inner product search with block-max pruning.

Each dimension is treated as a term, and its quantized value as the document's impact. Documents are reordered so
that similar ones are adjacent, then split into contiguous blocks. A block stores each term's minimum and maximum
impact and a forward index of its documents. A query sums its per-term maximum scores into an upper bound for each
block, scores blocks in descending order of that bound, and stops at the first bound below its k-th best score.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tickloom.llm.arrays import flatten_lists, expand_runs
from tickloom.schemas import LONG, schema
from tickloom.session import repartition_for_parallelism

HITS_SCHEMA = schema(query_id=LONG, vec_id=LONG, score=LONG)
SCORE_SENTINEL = np.iinfo(np.int64).min + 1
# Queries are batched so that the blocks scored in one step hold about this many impacts in total.
IMPACTS_PER_STEP = 1 << 19
# Number of iterations used to refine the axis along which documents are split.
BISECTION_STEPS = 4


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `impacts`, computed as floor(scale * x) for each component x of `embedding`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped, as are all other columns.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return embeddings.where(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"),
        transform(vector, lambda x: floor(x * scale)).alias("impacts"),
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    block_size: int = 32,
    tile_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top `k` documents, excluding itself, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs come from `quantize`. Ties are broken by the smaller `vec_id`. Shorter or empty vectors are
    zero-padded. Each input is deduplicated by id, keeping the lexicographically largest vector. The search fails
    if the vectors are large enough that a score could overflow 64 bits.

    Neither side is broadcast: each task searches about `tile_rows` documents for as many queries, and emits only
    its top `k` per query. Larger tiles use more memory but replicate each row fewer times.
    """
    queries, corpus = (
        df.groupBy("vec_id").agg(F.max("impacts").alias("impacts"))
        for df in (queries, corpus)
    )
    num_batches, num_segments = (
        max(1, math.ceil(df.count() / tile_rows)) for df in (queries, corpus)
    )
    query_tiles = queries.select(
        "*",
        _hash_partition_id(num_batches).alias("batch"),
        _explode_partition_ids(num_segments).alias("segment"),
    )
    corpus_tiles = corpus.select(
        "*",
        _explode_partition_ids(num_batches).alias("batch"),
        _hash_partition_id(num_segments).alias("segment"),
    )
    tiles = query_tiles.withColumn("is_query", lit(True)).unionByName(
        corpus_tiles.withColumn("is_query", lit(False))
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("vec_id"), k, block_size)

    hits = (
        repartition_for_parallelism(tiles, "batch", "segment")
        .groupBy("batch", "segment")
        .applyInArrow(search, HITS_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


@dataclass(frozen=True)
class BlockIndex:
    """Block-max index holding each block's document `ids`, `forward` index, and `highest` and `lowest` term impacts.

    The last block is padded with copies of its last document. `is_real` is false for the padding.
    """

    ids: np.ndarray
    is_real: np.ndarray
    forward: np.ndarray
    highest: np.ndarray
    lowest: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, impacts: np.ndarray, block_size: int) -> Self:
        """Build an index over the documents in the given order."""
        positions = np.arange(math.ceil(len(ids) / block_size) * block_size).reshape(
            -1, block_size
        )
        rows = np.minimum(positions, len(ids) - 1)
        forward = impacts[rows]
        return cls(
            ids[rows],
            positions < len(ids),
            forward,
            forward.max(axis=1),
            forward.min(axis=1),
        )

    def search(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top `k` ids and scores, padded with `SCORE_SENTINEL`, and the number of blocks scored."""
        upper_bounds = (
            np.maximum(weights, 0) @ self.highest.T
            + np.minimum(weights, 0) @ self.lowest.T
        )
        top_ids = np.zeros((len(weights), k), np.int64)
        top_scores = np.full((len(weights), k), SCORE_SENTINEL)
        active, num_scored = np.arange(len(weights)), 0
        for next_blocks in np.argsort(-upper_bounds, axis=1).T:
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                upper_bounds[active, next_blocks[active]] >= top_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            num_scored = num_scored + len(active)
            ids = self.ids[blocks]
            scores = np.einsum("qdt,qt->qd", self.forward[blocks], weights[active])
            scores[~self.is_real[blocks] | (ids == query_ids[active, None])] = (
                SCORE_SENTINEL
            )
            has_candidate = scores.max(axis=1) >= top_scores[active, -1]
            rows = active[has_candidate]
            ids = np.hstack([top_ids[rows], ids[has_candidate]])
            scores = np.hstack([top_scores[rows], scores[has_candidate]])
            order = np.lexsort((ids, -scores))[:, :k]
            top_ids[rows], top_scores[rows] = np.take_along_axis(
                ids, order, 1
            ), np.take_along_axis(scores, order, 1)
        return top_ids, top_scores, num_scored


def order_by_similarity(impacts: np.ndarray, block_size: int) -> np.ndarray:
    """Return a permutation that places similar documents together, which tightens the block bounds.

    Each range is sorted along its approximate principal axis and split at the widest gap in its middle half,
    until every range fits in a block. The order affects only pruning efficiency, not the search results.
    """
    order = np.arange(len(impacts))
    ranges = [(0, len(impacts))]
    while ranges:
        low, high = ranges.pop()
        if high - low > block_size:
            projection = _project_on_principal_axis(impacts[order[low:high]])
            sorted_indices = np.argsort(projection, kind="stable")
            margin = (high - low) // 4
            order[low:high] = order[low:high][sorted_indices]
            split = (
                low
                + margin
                + 1
                + np.argmax(
                    np.diff(projection[sorted_indices[margin : high - low - margin]])
                )
            )
            ranges += [(low, split), (split, high)]
    return order


def _project_on_principal_axis(impacts: np.ndarray) -> np.ndarray:
    centred = impacts - impacts.mean(axis=0)
    projection = centred @ centred[np.argmax(np.abs(centred).sum(axis=1))]
    for _ in range(BISECTION_STEPS):
        projection = centred @ (np.sign(projection) @ centred)
    return projection


def _search_tile(tile: pa.Table, k: int, block_size: int) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    values, lengths = flatten_lists(tile["impacts"])
    impacts = np.zeros((len(ids), max(1, lengths.max())), np.int64)
    impacts[expand_runs(lengths)] = values
    query_ids = ids[is_query]
    weights = impacts[is_query]
    documents = impacts[~is_query]
    max_abs_impacts = np.abs(documents, dtype=float).max(axis=0, initial=0)
    if np.any(np.abs(weights, dtype=float) @ max_abs_impacts >= 2.0**63):
        raise OverflowError(
            "inner products of these vectors may exceed 64 bits; quantize them with a smaller scale"
        )

    order = order_by_similarity(documents, block_size)
    index = BlockIndex.of(ids[~is_query][order], documents[order], block_size)
    hit_ids, scores = np.empty((2, len(weights), k), np.int64)
    batch_size = max(1, IMPACTS_PER_STEP // (block_size * impacts.shape[1]))
    for start in range(0, len(weights), batch_size):
        batch = slice(start, start + batch_size)
        hit_ids[batch], scores[batch], _ = index.search(
            query_ids[batch], weights[batch], k
        )
    is_hit = scores != SCORE_SENTINEL
    return pa.table(
        [np.repeat(query_ids, is_hit.sum(axis=1)), hit_ids[is_hit], scores[is_hit]],
        HITS_SCHEMA.names,
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))
