"""Partition each symbol's rows into blocks of bounded size.

A symbol's history can hold billions of rows, so no step groups or sorts them by symbol alone. A *block* is a
time range, such as an hour of 100 ms bars, or a range of trade IDs. The bar interval or ID range bounds its
distinct row count, and duplicates are dropped map-side, before the shuffle.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    flatten,
    inline_outer,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tickloom.defaults import DAY_MS, HOUR_MS, MINUTE_MS
from tickloom.functions.clock import floor_to, start_of_month, period_start
from tickloom.schemas import DATE, LONG, schema
from tickloom.session import (
    create_small_dataframe,
    repartition_for_expansion,
    estimate_num_partitions,
)

BLOCK_KEYS = ["symbol", "block"]
BLOCK_SPANS_MS = (MINUTE_MS, 10 * MINUTE_MS, HOUR_MS, 6 * HOUR_MS, DAY_MS)
MAX_BLOCK_ROWS = 250_000
CHUNKS_PER_BLOCK = 24
# Sentinel block length that selects calendar-month blocks.
MONTH_MS = 31 * DAY_MS
# Per day: the row count of the blocks starting that day, and the cumulative row count of all earlier blocks.
DAY_OFFSETS_SCHEMA = schema(_day=DATE, _rows=LONG, _earlier=LONG)


def choose_block_span(width_ms: int, max_rows: int = MAX_BLOCK_ROWS) -> int:
    """Return the longest span in `BLOCK_SPANS_MS` that holds at most `max_rows` bars of the given width.

    Jobs that write blocks use this span because a block is the smallest unit written to a file.
    """
    return max(
        (span for span in BLOCK_SPANS_MS if span <= max_rows * width_ms),
        default=MINUTE_MS,
    )


def choose_series_span(width_ms: int) -> int:
    """Like `choose_block_span`, but use monthly blocks for wide bars so each block stays much larger than its halo."""
    return (
        MONTH_MS
        if MONTH_MS <= MAX_BLOCK_ROWS * width_ms
        else choose_block_span(width_ms)
    )


def with_time_blocks(df: DataFrame, block_ms: int = HOUR_MS) -> DataFrame:
    """Add `block` (the start of the period containing `datetime`) and its chunk key `piece`. Blocks never cross months."""
    if block_ms == MONTH_MS:
        return df.withColumns(
            {
                "piece": col("datetime").cast("date"),
                "block": start_of_month().cast("timestamp_ntz"),
            }
        )
    if block_ms <= 0 or DAY_MS % block_ms:
        raise ValueError(f"a block of {block_ms} ms does not divide a day")
    chunked = df.withColumn(
        "piece", period_start("datetime", math.ceil(block_ms / CHUNKS_PER_BLOCK))
    )
    return chunked.withColumn("block", period_start("datetime", block_ms))


def with_id_blocks(df: DataFrame, column: str, ids_per_block: int) -> DataFrame:
    """Add `block` (the start of the ID range containing `column`) and its chunk key `piece`."""
    ids_per_chunk = math.ceil(ids_per_block / CHUNKS_PER_BLOCK)
    return df.withColumns(
        {
            "block": floor_to(column, ids_per_block),
            "piece": floor_to(column, ids_per_chunk),
        }
    )


def pack_blocks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect the distinct rows of each symbol and `block` into a `rows` array, sorted by the first of `columns`.

    Rows are deduplicated and sorted per chunk, which is much faster than using one large set.
    """
    sorted_rows = sort_array(collect_set(struct(*columns)))
    chunks = df.groupBy("piece", *BLOCK_KEYS).agg(sorted_rows.alias("rows"))
    # Packed rows are cheap to shuffle, so balance the blocks across partitions before they are exploded.
    # Applying the not-null filter that a join would add anyway lets all consumers reuse this exchange.
    repartitioned = repartition_for_expansion(
        chunks.where("symbol IS NOT NULL AND block IS NOT NULL"), *BLOCK_KEYS
    )
    return repartitioned.groupBy(*BLOCK_KEYS).agg(
        flatten(sort_array(collect_list("rows"))).alias("rows")
    )


def deduplicate_by_block(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct rows, partitioned so that grouping or sorting within blocks needs no further shuffle."""
    return pack_blocks(df, columns).select(*BLOCK_KEYS, inline_outer("rows"))


def repartition_by_day(
    blocks: DataFrame, source_df: DataFrame, block_ms: int
) -> DataFrame:
    """Repartition packed `blocks`, deriving the partition count from the unpacked row count of `source_df`.

    Partitions follow date order: low-volume days share a partition and high-volume days are split across several.
    Each task therefore writes to few table partitions, and a correction rewrites few files.
    """
    spark = blocks.sparkSession
    day = col("block").cast("date")
    daily_counts = dict(
        sorted(
            with_time_blocks(source_df, block_ms)
            .where(day.isNotNull())
            .groupBy(day)
            .count()
            .collect()
        )
    )
    *offsets, row_count = accumulate(daily_counts.values(), initial=0)
    day_offsets = [
        {"_day": date, "_rows": daily_counts[date], "_earlier": offset}
        for date, offset in zip(daily_counts, offsets)
    ]
    joined = blocks.join(
        broadcast(create_small_dataframe(spark, day_offsets, DAY_OFFSETS_SCHEMA)),
        day == col("_day"),
        "left",
    )
    num_partitions = estimate_num_partitions(spark, row_count)
    position = col("_earlier") + pmod(xxhash64(*BLOCK_KEYS), "_rows")
    partition_id = zeroifnull(position * (num_partitions / max(row_count, 1))).cast(
        "int"
    )
    return (
        joined.withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
        .select(*blocks.columns)
    )
