"""Reports on raw ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import BAR_MS, LOOKAHEAD_MS, MINUTE_MS, SECOND_MS
from tickloom.operators import flow, sketches, ticks
from tickloom.sources.dataset import load


def signed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with a normalised timestamp, float32 values, trade direction and signed volume."""
    return ticks.with_signed_volume(load(spark, data_dir, "trade_ticks"))


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and late ticks, and prices off the tick-size grid, per symbol and archive date."""
    return ticks.tick_quality(
        load(spark, data_dir, "trade_ticks"), load(spark, data_dir, "markets")
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trade IDs, which gap filling would otherwise mask as bars with no trades."""
    return ticks.find_trade_id_gaps(load(spark, data_dir, "trade_ticks"))


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade count, volume, turnover, VWAP, buy share and turnover share per symbol and day."""
    return flow.daily_summary(
        load(spark, data_dir, "trade_ticks"), load(spark, data_dir, "markets")
    )


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute markouts (price moves in the aggressor's favour) one bar, one second and five seconds after a trade."""
    return flow.markouts(
        load(spark, data_dir, "trade_ticks"),
        horizons_ms=(BAR_MS, SECOND_MS, LOOKAHEAD_MS),
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of trade size per symbol."""
    return sketches.trade_size_quantiles(
        load(spark, data_dir, "trade_ticks"), per_mille=(500, 900, 990, 999)
    )


def approx_grid_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of non-empty intervals at three bar widths, to help choose one before building the grid."""
    return sketches.estimate_grid_occupancy(
        load(spark, data_dir, "trade_ticks"), widths_ms=(BAR_MS, SECOND_MS, MINUTE_MS)
    )
