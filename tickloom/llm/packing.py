"""Pack document pieces into training sequences using best-fit bin packing with a lower-bound optimality check.

Pieces are distributed round-robin into partitions of bounded size, and each is packed by best-fit decreasing. A
partition whose sequence count equals its dual-feasible lower bound is provably optimal and is not repacked. The
others are combined into small groups, and the pieces of each group's underfilled sequences are repacked together.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.arrays import expand_runs
from tickloom.llm.bins import best_fit_decreasing, lower_bound
from tickloom.llm.groups import (
    Materializer,
    join_results,
    temp_column_name,
    with_running_total,
    workspace,
)
from tickloom.schemas import LONG, schema
from tickloom.session import get_shuffle_partitions
from tickloom.sources.folders import materialize

PLACEMENTS = schema(
    key=LONG,
    rank=LONG,
    length=LONG,
    sequence_id=LONG,
    offset=LONG,
    partition=LONG,
    sequences=LONG,
    lower_bound=LONG,
)
PARTITIONS_PER_GROUP = 4


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = 2_048,
    pieces_per_partition: int = 8_192,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Add each piece's `sequence_id` and its `offset` in that sequence. Pieces are laid out contiguously from 0.

    `pieces` has a `doc_id`, a `piece` number and a `length` from 1 to `max_tokens`, as from `tokenize_into_chunks`.
    Each row is placed once, even if it is a duplicate or its ids are null; ties in length are broken by those ids.
    Each row also gets its `partition` and that partition's `sequences` and `lower_bound`, for checking optimality.
    Repacking stops when under two partitions exceed their bound, a round saves nothing, or after `max_repack_rounds`.
    """
    row_id_col = temp_column_name()
    pieces_with_id = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    sizes = pieces_with_id.select(
        col(row_id_col).alias("key"), "doc_id", "piece", col("length").cast("long")
    )
    total_count, valid_count = sizes.agg(
        count("*"), count_if(col("length").between(1, max_tokens))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length between 1 and {max_tokens}"
        )
    with workspace(pieces.sparkSession) as checkpoint:
        # Round-robin by rank gives all partitions the same number of pieces and the same length distribution.
        ranked = with_running_total(
            sizes,
            "rank",
            lit(1),
            [],
            [desc("length"), "doc_id", "piece", "key"],
            checkpoint,
        )
        partition = col("rank") % max(1, math.ceil(total_count / pieces_per_partition))
        partitioned = ranked.select(
            "key", "rank", "length", partition.alias("partition")
        )
        packed = checkpoint(
            _pack_by_key(partitioned, "partition", _pack_partition, max_tokens)
        )
        placements = materialize(
            _repack(packed, max_tokens, max_repack_rounds, checkpoint).drop(
                "rank", "length"
            ),
            "places",
        )
    return join_results(pieces_with_id, col(row_id_col), placements).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, concatenated `ids`, and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _pack_by_key(
    pieces: DataFrame,
    key: str,
    pack_fn: Callable[[pd.DataFrame, int], pd.DataFrame],
    max_tokens: int,
) -> DataFrame:
    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        return pack_fn(group, max_tokens)[PLACEMENTS.names]

    partitioned = pieces.withColumn(key, col(key).cast("int")).repartitionById(
        get_shuffle_partitions(pieces.sparkSession), key
    )
    return partitioned.groupBy(key).applyInPandas(pack_group, PLACEMENTS)


def _repack(
    packed: DataFrame, max_tokens: int, max_rounds: int, checkpoint: Materializer
) -> DataFrame:
    exceeds_bound = col("sequences") > col("lower_bound")
    count_exprs = (
        count("*"),
        count_if(exceeds_bound),
        count_distinct(when(exceeds_bound, col("partition"))),
    )
    optimal_dfs, prev_num_sequences = [], math.inf
    for round_index in range(max_rounds):
        num_sequences, num_pending_sequences, num_pending_partitions = (
            packed.where(col("offset") == 0).agg(*count_exprs).first()
        )
        if num_pending_partitions < 2 or num_sequences == prev_num_sequences:
            break
        optimal_dfs.append(packed.where(~exceeds_bound))
        grouped = _assign_exchange_groups(
            packed.where(exceeds_bound),
            math.ceil(num_pending_partitions / PARTITIONS_PER_GROUP),
            round_index,
            checkpoint,
        )
        packed = checkpoint(_pack_by_key(grouped, "circle", _repack_group, max_tokens))
        prev_num_sequences = num_pending_sequences
    return reduce(DataFrame.unionByName, optimal_dfs, packed)


def _assign_exchange_groups(
    pieces: DataFrame, num_groups: int, seed: int, checkpoint: Materializer
) -> DataFrame:
    """Assign partitions round-robin to groups (the `circle` column), in a pseudo-random order set by `seed`."""
    partitions = pieces.select(
        "partition", xxhash64("partition", lit(seed)).alias("draw")
    ).distinct()
    ranked = with_running_total(partitions, "seat", lit(1), [], ["draw"], checkpoint)
    return pieces.join(
        ranked.select("partition", (col("seat") % num_groups).alias("circle")),
        "partition",
    )


def _pack_partition(pieces: pd.DataFrame, max_tokens: int) -> pd.DataFrame:
    return _with_packing_bounds(_best_fit(pieces, max_tokens), max_tokens)


def _repack_group(pieces: pd.DataFrame, max_tokens: int) -> pd.DataFrame:
    """Repack a group's underfilled sequences. If that reduces their count, redistribute them over its partitions."""
    is_full = pieces.groupby("sequence_id")["length"].transform("sum") == max_tokens
    underfilled = pieces[~is_full]
    repacked = _best_fit(underfilled, max_tokens)
    if repacked["sequence_id"].nunique() >= underfilled["sequence_id"].nunique():
        return pieces
    partitions = np.unique(pieces["partition"])
    repacked["partition"] = partitions[
        pd.factorize(repacked["sequence_id"])[0] % len(partitions)
    ]
    return _with_packing_bounds(pd.concat([pieces[is_full], repacked]), max_tokens)


def _best_fit(pieces: pd.DataFrame, max_tokens: int) -> pd.DataFrame:
    """Pack pieces, which must be ranked by descending length. A sequence's id is the rank of its first piece."""
    pieces = pieces.sort_values("rank")
    runs = pd.DataFrame(
        best_fit_decreasing(pieces["length"].value_counts().items(), max_tokens)
    )
    run_index, position_in_run = expand_runs(runs["count"].to_numpy())
    offsets = (
        runs["offset"].to_numpy()[run_index]
        + position_in_run * pieces["length"].to_numpy()
    )
    sequence_ids = pieces["rank"].to_numpy()[offsets == 0]
    return pieces.assign(
        sequence_id=sequence_ids[runs["bin"].to_numpy()[run_index]], offset=offsets
    )


def _with_packing_bounds(pieces: pd.DataFrame, max_tokens: int) -> pd.DataFrame:
    partitions = pieces.groupby("partition")
    return pieces.assign(
        sequences=partitions["sequence_id"].transform("nunique"),
        lower_bound=partitions["length"].transform(
            lambda lengths: lower_bound(lengths.to_numpy(), max_tokens)
        ),
    )
