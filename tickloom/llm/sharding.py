"""Sharding by best-fit-decreasing bin packing of indivisible groups of documents.

Groups of equal size are interchangeable under best fit, so the packing is computed on a histogram of group sizes.
Spark then ranks the groups within each size and joins them to their placements. The result matches a sequential
packing of all groups, without collecting them into a single process.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tickloom.llm.bins import Placement, best_fit_decreasing
from tickloom.llm.groups import (
    Materializer,
    join_results,
    row_key,
    salted_join,
    temp_column_name,
    with_running_total,
    workspace,
)
from tickloom.llm.text import content_digest, sanitize_text
from tickloom.operators.running import with_row_position
from tickloom.schemas import LONG, schema
from tickloom.session import create_small_dataframe
from tickloom.sources.folders import materialize

ID_BYTES = 8
# Group sizes are rounded up to this many significant bits. This is exact below 16 KiB and within 0.013% above it,
# and keeps the histogram of any corpus under 420,000 rows.
SIZE_DIGITS = 14
RANKS_PER_BUCKET = 1_024

RUNS_SCHEMA = schema(**dict.fromkeys(Placement._fields, LONG))


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add `size` (bytes of text and id), `shard`, and `slot`, a dense 0-based pseudo-random position in the shard.

    Pass either `capacity` in bytes, to use as few shards as best fit allows, or a number of `shards`, to search
    for the smallest capacity that fits the data into that many, which makes their sizes nearly equal.

    Documents with the same `group` (the text by default) share a shard; null is treated as the empty string.
    A group larger than the capacity gets its own shard. With fewer groups than `shards`, trailing shards are empty.
    Groups of equal size are ordered by their digest. Duplicate rows get consecutive slots.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    group_key = (
        sanitize_text() if group is None else coalesce(group.cast("string"), lit(""))
    )
    key = (
        row_key("doc_id", "text")
        if group is None
        else row_key("doc_id", "text", group_key)
    )
    size = octet_length(sanitize_text()).cast("long") + ID_BYTES
    row_sizes = docs.select(
        key.alias("key"), content_digest(group_key).alias("group"), size.alias("size")
    )
    with workspace(docs.sparkSession) as checkpoint:
        distinct_rows = checkpoint(
            row_sizes.groupBy("key", "group", "size").agg(F.count("*").alias("copies"))
        )
        groups = checkpoint(
            distinct_rows.groupBy("group").agg(
                _round_up_size(F.sum(col("size") * col("copies"))).alias("size")
            )
        )
        histogram = [tuple(row) for row in groups.groupBy("size").count().collect()]
        runs = list(
            best_fit_decreasing(
                histogram, capacity or find_min_capacity(histogram, shards)
            )
        )
        sharded = salted_join(
            distinct_rows,
            _assign_groups_to_shards(groups, runs, checkpoint),
            "group",
            spread_by="key",
        )
        with_sort_key = checkpoint(
            sharded.select(
                "key", "size", "copies", "shard", xxhash64("key").alias("draw")
            )
        )
        with_slots = with_running_total(
            with_sort_key, "slot", col("copies"), ["shard"], ["draw", "key"], checkpoint
        )
        assignments = materialize(
            with_slots.select("key", "size", "shard", "slot", "copies"), "shards"
        )
    return _join_shard_assignments(docs, key, assignments)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet dataset, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").option("compression", "zstd").parquet(path)


def find_min_capacity(histogram: Sequence[tuple[int, int]], shards: int) -> int:
    """Binary search for a capacity at which best fit needs at most `shards` bins, but more with one byte less."""

    def is_feasible(capacity: int) -> bool:
        return all(run.bin < shards for run in best_fit_decreasing(histogram, capacity))

    # Best fit leaves at most one bin half empty, so twice the average shard size is always feasible.
    low = 0
    high = 2 * sum(size * count for size, count in histogram) // shards + 1
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (low, mid) if is_feasible(mid) else (mid, high)
    return high


def _join_shard_assignments(
    docs: DataFrame, key: Column, assignments: DataFrame
) -> DataFrame:
    """Join rows to their shards and slots. Only duplicates, which share a starting slot, are reshuffled for numbering.

    They are numbered within the join's partitions. The join splits skewed keys, so no task gets all copies of a row.
    """
    copies_col = temp_column_name()
    joined = join_results(
        docs, key, assignments.withColumnRenamed("copies", copies_col)
    )
    if assignments.where(col("copies") > 1).isEmpty():
        return joined.drop(copies_col)
    row = struct("*").dropFields(copies_col).alias("row")
    is_duplicate = col(copies_col) > 1
    rows = materialize(
        joined.select(
            row, copies_col, "shard", "slot", spark_partition_id().alias("block")
        ),
        "placed",
    )
    duplicates = with_row_position(
        rows.where(is_duplicate), ["shard", "slot"], ["block"]
    )
    renumbered = duplicates.select(
        col("row").withField("slot", col("slot") + col("position"))
    )
    return rows.where(~is_duplicate).select("row").union(renumbered).select("row.*")


def _round_up_size(size: Column) -> Column:
    step = F.pow(2, greatest(length(F.bin(size)) - SIZE_DIGITS, lit(0))).cast("long")
    return size + pmod(-size, step)


def _assign_groups_to_shards(
    groups: DataFrame, runs: Sequence[Placement], checkpoint: Materializer
) -> DataFrame:
    """Return each group's shard. Bucketing the ranks turns the range join into an equi-join without a hot key."""
    rank = col("rank")
    start = col("first")
    end = col("first") + col("count")
    buckets = sequence(
        floor(start / RANKS_PER_BUCKET), floor((end - 1) / RANKS_PER_BUCKET)
    )
    placements = create_small_dataframe(
        groups.sparkSession, [run._asdict() for run in runs], RUNS_SCHEMA
    )
    return (
        with_running_total(groups, "rank", lit(1), ["size"], ["group"], checkpoint)
        .withColumn("bucket", floor(rank / RANKS_PER_BUCKET))
        .join(placements.withColumn("bucket", explode(buckets)), ["size", "bucket"])
        .where((rank >= start) & (rank < end))
        .select("group", col("bin").cast("int").alias("shard"))
    )
