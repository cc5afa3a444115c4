"""Resample ticks into time bars and roll bars up to longer intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    min_by,
    pmod,
    shiftleft,
    struct,
    when,
)

from tickloom import schemas
from tickloom.defaults import BAR_MS, HOUR_MS, SECOND_MS
from tickloom.functions import explode_literals
from tickloom.functions.clock import floor_to, from_epoch_ms, period_start, to_epoch_ms
from tickloom.functions.stats import total
from tickloom.functions.trades import signed_volume
from tickloom.operators.blocks import BLOCK_KEYS, deduplicate_by_block, with_time_blocks
from tickloom.operators.ticks import with_trade_time_ms

BAR_KEYS = ["symbol", "datetime"]
PRICE_COLUMNS = ("open", "high", "low", "close")
ADDITIVE_COLUMNS = ("volume", "delta_volume", "count")


def bar_aggregates(open_order: Column | str, close_order: Column | str) -> list[Column]:
    """Return the aggregates that merge bars, selecting the open by min `open_order` and the close by max `close_order`."""
    return [
        min_by("open", open_order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", close_order).alias("close"),
        *[total(name).alias(name) for name in ADDITIVE_COLUMNS],
    ]


def single_trade_bar_columns(num_copies: Column | int = 1) -> dict[str, Column]:
    """Return the bar columns for a single trade repeated `num_copies` times."""
    additive_values = (
        col("quantity") * num_copies,
        signed_volume() * num_copies,
        lit(num_copies),
    )
    return dict.fromkeys(PRICE_COLUMNS, col("price")) | dict(
        zip(ADDITIVE_COLUMNS, additive_values)
    )


def mergeable_bars(ticks: DataFrame, width_ms: int = BAR_MS) -> DataFrame:
    """Build `ohlcv_bars` with the extra `first_trade` and `last_trade` columns required by `merge_bars`."""
    key_columns = {
        "slot": floor_to("time_ms", width_ms),
        "place": _tick_sort_key(ticks, width_ms),
    }
    boundary_trades = [
        struct(
            *[
                agg_func(field, "place").alias(field)
                for field in schemas.TRADE_ORDER_SCHEMA.names
            ]
        ).alias(name)
        for name, agg_func in (("first_trade", min_by), ("last_trade", max_by))
    ]
    trade_bars = with_trade_time_ms(ticks).withColumns(
        single_trade_bar_columns() | key_columns
    )
    bars = trade_bars.groupBy("slot", "symbol").agg(
        *bar_aggregates("place", "place"), *boundary_trades
    )
    return bars.withColumn("datetime", from_epoch_ms("slot")).select(
        *schemas.MERGEABLE_BARS_SCHEMA.names
    )


def ohlcv_bars(ticks: DataFrame, width_ms: int = BAR_MS) -> DataFrame:
    """Aggregate ticks into one bar per symbol and non-empty, epoch-aligned, left-closed interval.

    Open and close are the prices of the first and last tick ordered by time and trade ID, even if null.
    Ticks without a timestamp are dropped. Ticks are not deduplicated.
    """
    return mergeable_bars(ticks, width_ms).select(*schemas.BARS_SCHEMA.names)


def merge_bars(partial_bars: DataFrame) -> DataFrame:
    """Merge `mergeable_bars` built from separate tick batches into the `ohlcv_bars` of all the ticks."""
    merged = partial_bars.groupBy("datetime", "symbol").agg(
        *bar_aggregates("first_trade", "last_trade")
    )
    return merged.select(*schemas.BARS_SCHEMA.names)


def rollup_bars(
    bars: DataFrame, widths_seconds: Sequence[int], block_ms: int = HOUR_MS
) -> DataFrame:
    """Deduplicate bars and roll them up to several widths at once, ignoring null opens and closes.

    The input is pre-aggregated to one-second bars, from which every width is derived.
    """
    time = col("datetime")
    aggregates = bar_aggregates(
        when(col("open").isNotNull(), time), when(col("close").isNotNull(), time)
    )
    aggregates.append(F.sum("bar_count").alias("bar_count"))
    deduplicated = deduplicate_by_block(
        with_time_blocks(bars, block_ms),
        ["datetime", *PRICE_COLUMNS, *ADDITIVE_COLUMNS],
    )
    base_bars = deduplicated.withColumns(
        {"second": period_start(time, SECOND_MS), "bar_count": lit(1)}
    )
    second_bars = base_bars.groupBy(*BLOCK_KEYS, "second").agg(*aggregates)
    exploded = second_bars.withColumn("datetime", to_epoch_ms("second")).withColumn(
        "width_seconds", explode_literals(widths_seconds)
    )
    start = time - pmod(time, col("width_seconds").cast("long") * SECOND_MS)
    rolled_up = exploded.groupBy("symbol", "width_seconds", start.alias("start")).agg(
        *aggregates
    )
    return rolled_up.withColumn("start", from_epoch_ms("start")).withColumnRenamed(
        "start", "datetime"
    )


def _tick_sort_key(ticks: DataFrame, width_ms: int) -> Column:
    """Return a key that sorts the ticks within a bar by time, then trade ID.

    A single integer key allows hash aggregation, which is twice as fast as the sort aggregation a struct
    requires. The IDs are range-checked first to make sure they fit; Parquet statistics make that check cheap.
    """
    id_bits = 63 - width_ms.bit_length()
    trade_id = col("agg_trade_id")
    if (
        not ticks.isStreaming
        and ticks.where((trade_id < 0) | (trade_id >= 1 << id_bits)).isEmpty()
    ):
        return shiftleft(pmod("time_ms", lit(width_ms)), id_bits) + trade_id
    return struct(*schemas.TRADE_ORDER_SCHEMA.names)
