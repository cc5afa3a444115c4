"""Connected components of an edge list, computed by repeated graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from tickloom.llm.groups import Materializer, salted_join, with_group_aggregates
from tickloom.schemas import LONG, schema

COMPONENTS = schema(node=LONG, component=LONG)
# Once the graph has at most this many edges (16 MB), it is solved in a single task.
MAX_EDGES_PER_TASK = 1_000_000


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node (0 to `num_nodes` - 1) of an in-memory graph with the smallest node id in its component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def connected_components(
    edges: DataFrame,
    materialize: Materializer,
    task_links: int = MAX_EDGES_PER_TASK,
    depth: int = 0,
) -> DataFrame:
    """Return each `node` in `edges` (`node`, `other`) with its `component`, the smallest node id connected to it.

    Each round merges every node into the minimum of itself and its neighbours. The first round orders by id, which
    collapses star graphs immediately; later rounds order by a reseeded hash, which shrinks any graph by a constant
    fraction in expectation. Neighbours are only aggregated, never collected, so node degree is not limited.
    """
    edges = materialize(
        edges.select("node", "other").where(col("node") != col("other")).distinct()
    )
    if edges.count() <= task_links:
        return materialize(
            edges.coalesce(1).mapInArrow(_resolve_components_locally, COMPONENTS)
        )

    symmetric_edges = edges.union(edges.select("other", "node"))
    node_key, other_key = (
        struct(
            (xxhash64(column, lit(depth)) if depth else col(column)).alias("order"),
            col(column).alias("id"),
        )
        for column in ("node", "other")
    )
    parents = materialize(
        symmetric_edges.groupBy("node").agg(
            F.min(least(node_key, other_key))["id"].alias("merged")
        )
    )
    src_mapped = salted_join(edges, parents, "node", spread_by="other").select(
        col("merged").alias("first"), "other"
    )
    both_mapped = salted_join(
        src_mapped,
        parents.withColumnRenamed("node", "other"),
        "other",
        spread_by="first",
    )
    contracted_edges = both_mapped.select("first", "merged").toDF("node", "other")
    parent_components = connected_components(
        contracted_edges, materialize, task_links, depth + 1
    )
    labelled = salted_join(
        parents,
        parent_components.toDF("merged", "above"),
        "merged",
        spread_by="node",
        how="left",
    )
    labels = labelled.select("node", coalesce("above", "merged").alias("label"))
    return materialize(
        with_group_aggregates(labels, "label", "node", component=(F.min, "node")).drop(
            "label"
        )
    )


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *([batch["node"], batch["other"]] for batch in batches),
        ]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    yield pa.record_batch(
        [nodes, nodes[local_connected_components(len(nodes), *indices.reshape(2, -1))]],
        COMPONENTS.names,
    )
