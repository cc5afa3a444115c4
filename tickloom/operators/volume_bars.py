"""Volume bars: aggregate trades by traded volume instead of by time interval."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    when,
)

from tickloom.defaults import MINUTE_MS
from tickloom.functions.clock import floor_to, from_epoch_ms, integer_divide
from tickloom.functions.trades import is_priced_trade
from tickloom.operators.bars import single_trade_bar_columns, bar_aggregates
from tickloom.operators.running import with_prefix_sums
from tickloom.operators.ticks import IDS_PER_BLOCK, with_trade_time_ms
from tickloom.schemas import TRADE_ORDER_SCHEMA
from tickloom.sources.folders import materialize

# Resolution of the log-scale histogram used to find the median: each bin is about 0.1% wide.
BINS_PER_LOG_UNIT = 1_024
CHUNKS_PER_ARRAY = 65_536
# Volumes use fixed-point arithmetic at this scale, so sums are exact and independent of row order.
FIXED_POINT_SCALE = 18
FIXED_POINT_TYPE = "decimal(38, 0)"


def median_quantities(trades: DataFrame) -> DataFrame:
    """Compute the exact lower `median` of positive quantities per symbol, weighting each row by `copies`.

    A histogram locates the bin containing the median, so only that bin's distinct quantities need sorting.
    """
    counts = trades.groupBy("symbol", "quantity").agg(F.sum("copies").alias("ticks"))
    binned = counts.withColumn("bin", floor(log("quantity") * BINS_PER_LOG_UNIT))
    # Apply the join's implicit null filter up front so both sides can reuse one scan.
    binned = binned.where("symbol IS NOT NULL AND bin IS NOT NULL")
    by_symbol = Window.partitionBy("symbol")

    def find_row_at_rank(df: DataFrame, window: WindowSpec) -> DataFrame:
        """Return the row where the cumulative tick count reaches `rank`, with `rank` made relative to that row."""
        relative_rank = col("rank") - F.sum("ticks").over(window) + col("ticks")
        return df.withColumn("rank", relative_rank).where(
            col("rank").between(1, col("ticks"))
        )

    histogram = binned.groupBy("symbol", "bin").agg(F.sum("ticks").alias("ticks"))
    with_median_rank = histogram.withColumn(
        "rank", integer_divide(F.sum("ticks").over(by_symbol) + 1, 2)
    )
    median_bin = binned.join(
        find_row_at_rank(with_median_rank, by_symbol.orderBy("bin")).drop("ticks"),
        ["symbol", "bin"],
    )
    medians = find_row_at_rank(
        median_bin, Window.partitionBy("symbol", "bin").orderBy("quantity")
    )
    return medians.select("symbol", col("quantity").alias("median"))


def volume_bars(
    ticks: DataFrame, medians_per_bar: int = 100, block_ms: int = MINUTE_MS
) -> DataFrame:
    """Aggregate each symbol's priced trades into bars of `medians_per_bar` times its median quantity.

    Each tick is assigned to a single bar based on the cumulative volume before it, so large ticks leave gaps in
    the bar numbers. Cumulative volume uses decimal arithmetic, so 100 ticks of 0.1 sum to exactly 10. To avoid
    skew from bursts of ticks, duplicate trades are pre-aggregated and time blocks are subdivided by millisecond
    and trade ID range.
    """
    priced = with_trade_time_ms(ticks.where(is_priced_trade()))
    grouped = priced.groupBy(
        *TRADE_ORDER_SCHEMA.names, "symbol", "price", "quantity", "is_buyer_maker"
    )
    trades = materialize(grouped.agg(count("*").alias("copies")), "trades")
    bar_sizes = median_quantities(trades).select(
        "symbol", (_to_fixed_point("median") * medians_per_bar).alias("bar_size")
    )

    sub_block_key = struct("time_ms", floor_to("agg_trade_id", IDS_PER_BLOCK))
    block_keys = {"block": floor_to("time_ms", block_ms), "moment": sub_block_key}
    with_units = trades.withColumns(
        {"units": _to_fixed_point("quantity"), **block_keys}
    )
    volume = col("units") * col("copies")
    cumulative = with_prefix_sums(
        with_units,
        volume,
        TRADE_ORDER_SCHEMA.names,
        {"before": ["symbol"]},
        list(block_keys),
    )
    allocated = _allocate_copies_to_bars(
        cumulative.join(bar_sizes, "symbol")
    ).withColumns(single_trade_bar_columns(col("copies")))

    sort_key = struct(*TRADE_ORDER_SCHEMA.names)
    # This is a sort-based aggregation, which is fastest with the higher-cardinality key first.
    bars = allocated.groupBy("bar_no", "symbol").agg(
        from_epoch_ms(F.min("time_ms")).alias("start_time"),
        from_epoch_ms(F.max("time_ms")).alias("end_time"),
        *bar_aggregates(sort_key, sort_key),
    )
    return bars.select("symbol", *bars.drop("symbol").columns)


def _to_fixed_point(column_name: str) -> Column:
    """Convert a positive quantity to fixed point, scaling its integer and fractional parts separately to avoid rounding."""
    decimal_value = col(column_name).cast(f"decimal(38, {FIXED_POINT_SCALE})")
    fraction = (decimal_value % 1).cast(
        f"decimal({FIXED_POINT_SCALE}, {FIXED_POINT_SCALE})"
    )
    return greatest(
        floor(decimal_value) * 10**FIXED_POINT_SCALE
        + (fraction * 10**FIXED_POINT_SCALE).cast(FIXED_POINT_TYPE),
        lit(1),
    )


def _allocate_copies_to_bars(trades: DataFrame) -> DataFrame:
    """Distribute each trade's `copies` across the bars they span, without exploding to one row per copy."""
    volume_before, units, copies, bar_size = (
        col(name) for name in ("before", "units", "copies", "bar_size")
    )
    chunk = col("piece")
    last_chunk = col("last_piece")
    first_bar = col("first_bar")

    def get_bar_number(copy_index: Column) -> Column:
        return when(copy_index == 0, first_bar).otherwise(
            integer_divide(volume_before + units * copy_index, bar_size)
        )

    def get_first_copy_index(chunk_index: Column) -> Column:
        copy_index = (
            integer_divide(
                (first_bar + chunk_index) * bar_size - volume_before - 1, units
            )
            + 1
        )
        return (
            when(chunk_index == 0, 0)
            .when(chunk_index > last_chunk, copies)
            .otherwise(copy_index)
        )

    # Each chunk (`piece`) covers one bar, or one copy when a single copy exceeds the bar size.
    with_first_bar = trades.withColumn(
        "first_bar", integer_divide(volume_before, bar_size)
    )
    with_last_chunk = with_first_bar.withColumn(
        "last_piece", least(copies - 1, get_bar_number(copies - 1) - first_bar)
    )
    array_starts = with_last_chunk.withColumn(
        "piece", explode(sequence(lit(0), last_chunk, lit(CHUNKS_PER_ARRAY)))
    )
    array_end = least(chunk + (CHUNKS_PER_ARRAY - 1), last_chunk)
    chunks = array_starts.withColumn("piece", explode(sequence(chunk, array_end)))
    is_large_trade = units >= bar_size
    return chunks.withColumns(
        {
            "bar_no": when(is_large_trade, get_bar_number(chunk)).otherwise(
                first_bar + chunk
            ),
            "copies": when(is_large_trade, 1).otherwise(
                get_first_copy_index(chunk + 1) - get_first_copy_index(chunk)
            ),
        }
    )
