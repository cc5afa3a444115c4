"""Normalise raw ticks and run data quality checks before aggregating them into bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, rint, try_divide

from tickloom.functions.clock import from_epoch_ms, normalize_epoch, trade_time
from tickloom.functions.stats import total
from tickloom.functions.trades import is_late, signed_volume, trade_direction
from tickloom.operators.blocks import with_id_blocks
from tickloom.operators.halo import with_halo

DAY_KEYS = ["symbol", "archive_date"]
IDS_PER_BLOCK = 32_768
# Maximum distance from a multiple of the tick size, as a fraction of the tick size, for a price to be on the grid.
GRID_TOLERANCE = 1 / 1024


def with_trade_time_ms(ticks: DataFrame) -> DataFrame:
    """Drop ticks with a null timestamp and add the trade time in epoch milliseconds as `time_ms`."""
    return ticks.where(col("timestamp").isNotNull()).withColumn(
        "time_ms", normalize_epoch("timestamp")
    )


def downcast_to_float(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast `columns` to single precision, which halves their size but keeps only about seven significant digits."""
    return df.withColumns({name: col(name).cast("float") for name in columns})


def with_signed_volume(ticks: DataFrame) -> DataFrame:
    """Return ticks with normalised timestamps, single-precision values, `direction` and `signed_volume`."""
    return downcast_to_float(ticks, ["price", "quantity"]).select(
        "symbol",
        "agg_trade_id",
        trade_time().alias("datetime"),
        "price",
        "quantity",
        trade_direction().alias("direction"),
        signed_volume().alias("signed_volume"),
    )


def aggregate_daily_totals(ticks: DataFrame) -> DataFrame:
    """Compute `tick_count`, `quantity_sum`, and the ID and trade time ranges per symbol and archive date."""
    time_ms = normalize_epoch("timestamp")
    return ticks.groupBy(*DAY_KEYS).agg(
        count("*").alias("tick_count"),
        F.min("agg_trade_id").alias("min_id"),
        F.max("agg_trade_id").alias("max_id"),
        from_epoch_ms(F.min(time_ms)).alias("first_time"),
        from_epoch_ms(F.max(time_ms)).alias("last_time"),
        total("quantity").alias("quantity_sum"),
    )


def tick_quality(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Count duplicate, incomplete, invalid, late and off-grid ticks per symbol and archive date."""
    price_in_ticks = try_divide("price", "tick_size")
    row_count = count("*")
    return (
        ticks.join(markets.select("symbol", "tick_size"), "symbol", "left")
        .groupBy(*DAY_KEYS)
        .agg(
            row_count.alias("row_count"),
            (row_count - count_distinct("agg_trade_id")).alias("repeated_rows"),
            (row_count - count("timestamp")).alias("null_times"),
            (row_count - count("is_buyer_maker")).alias("null_sides"),
            (row_count - count_if(col("price") > 0)).alias("bad_prices"),
            (row_count - count_if(col("quantity") > 0)).alias("bad_quantities"),
            count_if(is_late()).alias("late_rows"),
            count_if(
                F.abs(price_in_ticks - rint(price_in_ticks)) > GRID_TOLERANCE
            ).alias("off_grid_prices"),
        )
    )


def find_trade_id_gaps(
    ticks: DataFrame, ids_per_block: int = IDS_PER_BLOCK
) -> DataFrame:
    """Return the missing ID ranges between each symbol's stored trades, with the trade times before and after."""
    blocked_df = with_id_blocks(ticks, "agg_trade_id", ids_per_block)
    trades_df = with_halo(
        blocked_df,
        ["agg_trade_id", "first_trade_id", "last_trade_id", "timestamp"],
        before=1,
    ).rows(
        "agg_trade_id",
        "first_trade_id",
        "timestamp",
        id_before=("agg_trade_id", -1),
        fill_before=("last_trade_id", -1),
        timestamp_before=("timestamp", -1),
    )
    first_missing = col("id_before") + 1
    last_missing = col("agg_trade_id") - 1
    return trades_df.where(first_missing <= last_missing).select(
        "symbol",
        first_missing.alias("first_missing_id"),
        last_missing.alias("last_missing_id"),
        (last_missing - col("id_before")).alias("missing_trades"),
        (col("first_trade_id") - col("fill_before") - 1).alias("missing_fills"),
        trade_time("timestamp_before").alias("time_before"),
        trade_time().alias("time_after"),
    )
