"""Helpers for converting Arrow batches to NumPy on executors and summing per-task results."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.defaults import FEATURE_LIMIT, FEATURES
from tickloom.schemas import BINARY, DOUBLE_ARRAY, INT, LONG, schema

# (cleaned features, targets) pairs, one per Arrow batch.
Examples = Iterator[tuple[np.ndarray, np.ndarray]]

# Maximum number of partial sums collected to the driver, regardless of the number of tasks.
MAX_COLLECTED_SUMS = 8
CORES_PER_REDUCER = 64
PARTIAL_SUMS = schema(total=DOUBLE_ARRAY)
# A chunk holds consecutive rows of a shard as raw bytes: cleaned features as float32 and targets as int8.
SHARD_CHUNKS = schema(shard=INT, piece=LONG, features=BINARY, targets=BINARY)


def non_feature_columns(df: DataFrame) -> list[str]:
    """Return the names of all columns that are not features."""
    return [name for name in df.columns if name not in FEATURES]


def feature_matrix(features: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of feature arrays to a matrix, applying the same cleaning as `clean_feature`."""
    values = (
        features.flatten()
        .to_numpy(zero_copy_only=False)
        .clip(-FEATURE_LIMIT, FEATURE_LIMIT)
    )
    values[np.isnan(values)] = 0
    return values.reshape(-1, len(FEATURES))


def pack_shards(df: DataFrame) -> DataFrame:
    """Serialise `shard`, `features` and `target` into `SHARD_CHUNKS` rows, numbered sequentially per partition.

    Reading a chunk only copies its bytes, which avoids converting every value again in each epoch.
    """
    arrow_schema = to_arrow_schema(SHARD_CHUNKS)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = (
            batch.filter(pc.equal(batch["shard"], key))
            for batch in batches
            for key in batch["shard"].unique()
        )
        for chunk_index, group in enumerate(groups):
            chunk = {
                "shard": group["shard"][0].as_py(),
                "piece": chunk_index,
                "features": feature_matrix(group["features"]).astype("<f4").tobytes(),
                "targets": group["target"].to_numpy().astype("i1").tobytes(),
            }
            yield pa.RecordBatch.from_pylist([chunk], arrow_schema)

    return df.select("shard", "features", "target").mapInArrow(
        pack_partition, SHARD_CHUNKS
    )


def iter_shards(batches: Iterable[pa.RecordBatch]) -> Examples:
    """Deserialise `SHARD_CHUNKS` rows into one (features, targets) pair per shard. Its chunks must be contiguous."""
    chunks = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )
    for _, group in groupby(chunks, lambda chunk: chunk["shard"]):
        features, targets = map(
            b"".join, zip(*((chunk["features"], chunk["targets"]) for chunk in group))
        )
        yield np.frombuffer(features, "<f4").reshape(-1, len(FEATURES)), np.frombuffer(
            targets, "i1"
        )


def row_examples(batches: Iterable[pa.RecordBatch]) -> Examples:
    """Convert each batch's `features` and `target` columns to a (features, targets) pair."""
    return (
        (feature_matrix(batch["features"]), batch["target"].to_numpy())
        for batch in batches
    )


def sum_over_tasks(
    df: DataFrame,
    aggregate_fn: Callable[[Examples], np.ndarray],
    num_tasks: int | None = None,
    decode_fn: Callable[[Iterable[pa.RecordBatch]], Examples] = row_examples,
) -> np.ndarray:
    """Decode each partition with `decode_fn`, reduce it to a fixed-size vector with `aggregate_fn`, and sum those.

    Unless `num_tasks` is known to be small, a second stage merges the partial sums on the executors first.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _to_record_batch(aggregate_fn(decode_fn(batches)))

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (total := _total(batches)) is not None:
            yield _to_record_batch(total)

    sums_df = df.mapInArrow(aggregate_partition, PARTIAL_SUMS)
    if num_tasks is None or num_tasks > MAX_COLLECTED_SUMS:
        num_reducers = min(
            MAX_COLLECTED_SUMS,
            1 + df.sparkSession.sparkContext.defaultParallelism // CORES_PER_REDUCER,
        )
        sums_df = sums_df.repartition(num_reducers).mapInArrow(
            merge_partial_sums, PARTIAL_SUMS
        )
    return _total(sums_df.toArrow().to_batches())


def _to_record_batch(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"total": pa.ListArray.from_arrays([0, len(vector)], vector.astype(np.float64))}
    )


def _total(batches: Iterable[pa.RecordBatch]) -> np.ndarray | None:
    vectors = (
        partial_sum.values.to_numpy()
        for batch in batches
        for partial_sum in batch["total"]
    )
    first = next(vectors, None)
    return first if first is None else sum(vectors, first)
