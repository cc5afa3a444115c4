"""Link similar members within groups of any size, without materializing all pairs.

Each task compares a bounded chunk of members with a matrix product and emits one link per member. When a group
spans several chunks, a few pivots are replicated to each, so a large cluster of near-duplicates is connected in
one linear pass. Members outside the largest cluster are then compared with all others, chunk by chunk, after
pruning those that overlap too little with the rest of the group. Every step preserves connectivity.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.arrays import factorize, run_offsets
from tickloom.llm.components import local_connected_components
from tickloom.llm.darts import WeightedSets
from tickloom.llm.groups import Materializer, salted_join, with_group_aggregates
from tickloom.schemas import DOUBLE, LONG, schema

ELEMENTS = schema(group=LONG, element=LONG, holders=LONG, node=LONG, weight=DOUBLE)

CHUNK_MEMBERS = 256
CHUNK_ELEMENTS = 1 << 19
MAX_MATRIX_CELLS = 1 << 21
NUM_PIVOTS = 16
# Prevents floating-point rounding from rejecting a similarity that equals the threshold.
TOLERANCE_FACTOR = 1 - 1e-9


@dataclass(frozen=True)
class SimilarityLinker:
    """Links nodes whose weighted Jaccard similarity is at least `threshold`.

    `payloads` has a `node` column and a `payload` column, which `decode` converts to weighted sets. An element
    must have the same weight in every set that contains it.
    """

    payloads: DataFrame
    decode: Callable[[pa.Array], WeightedSets]
    threshold: float
    store: Materializer
    chunk_members: int = CHUNK_MEMBERS

    def links(self, members: DataFrame) -> DataFrame:
        """Return links (`node`, `other`) with the same connected components as all similar pairs within groups.

        `members` has a `group`, a `node`, and the node's number of `elements` and total `weight`.
        """
        load = greatest("elements", lit(CHUNK_ELEMENTS // self.chunk_members))
        member_loads = members.select(
            "group", "node", "weight", load.cast("long").alias("load")
        )
        with_totals = with_group_aggregates(
            member_loads,
            "group",
            "node",
            size=(F.sum, lit(1)),
            group_load=(F.sum, "load"),
        )
        num_chunks = _chunks("group_load")
        is_pivot = pmod(xxhash64("node", "group"), "size") < NUM_PIVOTS
        chunk_ids = when(is_pivot, sequence(lit(0), num_chunks - 1)).otherwise(
            array(_chunk_index(num_chunks))
        )
        assignments = with_totals.withColumn("chunk", explode(chunk_ids)).select(
            *member_loads.columns,
            xxhash64("group", "chunk").alias("part"),
            is_pivot.alias("is_pivot"),
            ((num_chunks > 1) & (col("chunk") == _chunk_index(num_chunks))).alias(
                "is_open"
            ),
        )
        clustered = self.store(self._with_roots(assignments, desc("is_pivot")))
        links = clustered.select("node", "other")
        if not clustered.where("is_open").isEmpty():
            unconnected = self.store(_unconnected_groups(clustered.where("is_open")))
            if not unconnected.isEmpty():
                links = links.union(
                    self._with_roots(
                        _build_tiles(self._sharing_enough(unconnected))
                    ).select("node", "other")
                )
        return links

    def _in_parts(self, assignments: DataFrame, *sort_cols: Column) -> DataFrame:
        return (
            assignments.join(self.payloads, "node")
            .repartition("part")
            .sortWithinPartitions("part", *sort_cols, "node")
        )

    def _with_roots(self, assignments: DataFrame, *sort_cols: Column) -> DataFrame:
        """Add `other`: the first node of each member's connected component within its `part`."""
        decode, threshold = self.decode, self.threshold

        def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, offsets in _align_batches_to_parts(batches):
                roots = [
                    start
                    + _find_component_roots(
                        decode(batch["payload"][start:end]), threshold
                    )
                    for start, end in pairwise(offsets)
                ]
                yield batch.drop_columns("payload").append_column(
                    "other", batch["node"].take(np.concatenate(roots))
                )

        partitioned = self._in_parts(assignments, *sort_cols)
        return partitioned.mapInArrow(
            assign_roots, schema(partitioned.drop("payload").schema, other=LONG)
        )

    def _sharing_enough(self, members: DataFrame) -> DataFrame:
        """Prune members with too much weight on unique elements to reach the threshold with any other member."""
        decode = self.decode

        def count_element_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, offsets in _align_batches_to_parts(batches):
                for start, end in pairwise(offsets):
                    sets = decode(batch["payload"][start:end])
                    codes, unique_indices = factorize(sets.element)
                    group, node = (
                        batch[name].take(start + sets.owner[unique_indices])
                        for name in ("group", "node")
                    )
                    element = sets.element[unique_indices].astype(np.int64)
                    weight = sets.weight[unique_indices]
                    yield pa.record_batch(
                        [group, element, np.bincount(codes), node, weight],
                        ELEMENTS.names,
                    )

        partial_counts = self._in_parts(
            members.select("group", "part", "node")
        ).mapInArrow(count_element_frequencies, ELEMENTS)
        element_counts = partial_counts.groupBy("group", "element").agg(
            F.sum("holders").alias("holders"),
            F.min("node").alias("node"),
            F.min("weight").alias("weight"),
        )
        unique_weights = (
            element_counts.where(col("holders") == 1)
            .groupBy("group", "node")
            .agg(F.sum("weight").alias("own"))
        )
        weight = col("weight")
        min_overlap = (
            weight + greatest("lightest", weight * self.threshold)
        ) * _min_overlap_ratio(self.threshold)
        return members.join(unique_weights, ["group", "node"], "left").where(
            weight - coalesce("own", lit(0)) >= min_overlap
        )


def _unconnected_groups(clustered: DataFrame) -> DataFrame:
    """Return the members of groups that still have several clusters, flagging those outside the largest one."""
    clusters = clustered.groupBy("group", "other").agg(
        count("*").alias("size"), F.min("weight").alias("lightest")
    )
    group_stats = clusters.groupBy("group").agg(
        count("*").alias("families"),
        F.max(struct("size", "other"))["other"].alias("largest"),
        F.min("lightest").alias("lightest"),
    )
    return salted_join(
        clustered, group_stats.where(col("families") > 1), "group", spread_by="node"
    ).select(
        "group",
        "part",
        "node",
        "weight",
        "load",
        "lightest",
        (col("other") != col("largest")).alias("is_outside"),
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Assign parts that pair each chunk of `is_outside` members once with itself and every other chunk in its group."""
    is_outside = col("is_outside")
    load = col("load")
    with_totals = with_group_aggregates(
        members.select("group", "node", "load", "is_outside"),
        "group",
        "node",
        outside=(F.sum, when(is_outside, load).otherwise(0)),
        inside=(F.sum, when(is_outside, 0).otherwise(load)),
    )
    outside_chunks = _chunks("outside")
    inside_chunks = _chunks("inside")
    chunk_pairs = with_totals.where(outside_chunks > 0).select(
        "group",
        "node",
        when(is_outside, _chunk_index(outside_chunks))
        .otherwise(outside_chunks + _chunk_index(inside_chunks))
        .alias("own"),
        explode(
            sequence(
                lit(0),
                when(is_outside, outside_chunks + inside_chunks).otherwise(
                    outside_chunks
                )
                - 1,
            )
        ).alias("met"),
    )
    return chunk_pairs.select(
        "node",
        xxhash64("group", least("own", "met"), greatest("own", "met")).alias("part"),
    )


def _chunks(load_col: str) -> Column:
    return ceil(col(load_col) / CHUNK_ELEMENTS)


def _chunk_index(num_chunks: Column) -> Column:
    return pmod(xxhash64("node"), greatest(num_chunks, lit(1)))


def _min_overlap_ratio(threshold: float) -> float:
    """Return the minimum ratio of intersection weight to summed weights for two sets to reach `threshold`."""
    return threshold / (1 + threshold) * TOLERANCE_FACTOR


def _align_batches_to_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch input sorted by `part` so that no part spans two batches; yield each batch with its part offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(rows["part"].to_numpy()).tolist()[:-1]
        pending = [rows[offsets[-1] :]]
        if offsets[-1]:
            yield rows[: offsets[-1]], offsets
    for rows in pending:
        yield rows, [0, len(rows)]


def _find_component_roots(sets: WeightedSets, threshold: float) -> np.ndarray:
    """Return, for each set, the index of the first set in its connected component of the similarity graph."""
    set_weights = np.bincount(sets.owner, sets.weight)
    codes, _ = factorize(sets.element)
    is_shared = np.bincount(codes) > 1
    shared_indices = np.flatnonzero(is_shared[codes])
    columns = (np.cumsum(is_shared) - 1)[codes[shared_indices]]
    num_shared = is_shared.sum()
    overlaps = np.zeros((len(set_weights), len(set_weights)))
    block_size = max(1, MAX_MATRIX_CELLS // len(set_weights))
    for start in range(0, num_shared, block_size):
        in_block = (columns >= start) & (columns < start + block_size)
        matrix = np.zeros((len(set_weights), min(block_size, num_shared - start)))
        matrix[sets.owner[shared_indices[in_block]], columns[in_block] - start] = (
            np.sqrt(sets.weight[shared_indices[in_block]])
        )
        overlaps += matrix @ matrix.T
    is_similar = overlaps >= (set_weights[:, None] + set_weights) * _min_overlap_ratio(
        threshold
    )
    return local_connected_components(len(set_weights), *np.nonzero(is_similar))
