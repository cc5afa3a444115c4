"""Technical indicators over bar series.

A *series* is a symbol's deduplicated bars with a non-null close, ordered by time. It continues across month
boundaries and resets only after a calendar month with no bars. Windows are row-based, not time-based.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, zip_with

from tickloom.defaults import HOUR_MS, RSI_PERIOD, VOLATILITY_WINDOW
from tickloom.functions import prices
from tickloom.functions.arrays import map_with_previous
from tickloom.functions.clock import month_index
from tickloom.operators.averages import ExponentialAverage
from tickloom.operators.blocks import with_time_blocks
from tickloom.operators.halo import HaloBlocks, with_halo
from tickloom.operators.recurrences import trailing_mean_square
from tickloom.schemas import BAR_KEY_SCHEMA, DOUBLE, schema

RSI_AVERAGES = ("avg_gain", "avg_loss")
# State persisted for a series' latest bars so that its indicators can be updated incrementally.
SERIES_STATE_SCHEMA = schema(
    BAR_KEY_SCHEMA, close=DOUBLE, ofi=DOUBLE, **dict.fromkeys(RSI_AVERAGES, DOUBLE)
)


def build_bar_series(
    bars: DataFrame,
    before: int = 0,
    after: int = 0,
    columns: Sequence[str] = (),
    averages: Sequence[ExponentialAverage] = (),
    block_ms: int = HOUR_MS,
) -> HaloBlocks:
    """Build the series of `bars` as halo blocks containing `datetime`, `close` and any extra `columns`."""
    blocked_df = with_time_blocks(bars.where(col("close").isNotNull()), block_ms)
    return with_halo(
        blocked_df,
        ["datetime", "close", *columns],
        before,
        after,
        averages,
        era=month_index("block"),
    )


def with_flow_imbalance(bars: DataFrame) -> DataFrame:
    """Add each bar's order flow imbalance as `ofi`."""
    return bars.withColumn("ofi", prices.flow_imbalance())


def bar_returns(bars: DataFrame, block_ms: int = HOUR_MS) -> DataFrame:
    """Compute each bar's `ofi`, and its `log_return`, `gain` and `loss` relative to the previous row."""
    series = build_bar_series(
        with_flow_imbalance(bars), before=1, columns=["ofi"], block_ms=block_ms
    )
    prev_close = col("previous")
    close = col("close")
    return series.rows("datetime", "close", "ofi", previous=("close", -1)).select(
        "symbol",
        "datetime",
        prices.log_return(prev_close, close).alias("log_return"),
        prices.gain(prev_close, close).alias("gain"),
        prices.loss(prev_close, close).alias("loss"),
        "ofi",
    )


def smoothed_closes(
    bars: DataFrame, periods: Mapping[str, int], block_ms: int = HOUR_MS
) -> DataFrame:
    """Compute an exponential moving average of the close per `name: period`; null until `period` bars exist."""
    averages = [
        ExponentialAverage(name, "close", period) for name, period in periods.items()
    ]
    ema_df = build_bar_series(bars, averages=averages, block_ms=block_ms).rows(
        "datetime", "position", *periods
    )
    ema_cols = [
        when(col("position") >= period - 1, col(name)).alias(name)
        for name, period in periods.items()
    ]
    return ema_df.select("symbol", "datetime", *ema_cols)


def relative_strength(
    bars: DataFrame, period: int = RSI_PERIOD, block_ms: int = HOUR_MS
) -> DataFrame:
    """Compute `avg_gain`, `avg_loss` and `rsi`, which are null until `period` price changes exist.

    The averages are seeded with the first change, not with a simple mean of the first `period` changes.
    """
    series = build_bar_series(bars, averages=rsi_averages(period), block_ms=block_ms)
    average_gain, average_loss = (
        when(col("position") >= period, col(name)) for name in RSI_AVERAGES
    )
    return series.rows("datetime", "position", *RSI_AVERAGES).select(
        "symbol",
        "datetime",
        average_gain.alias("avg_gain"),
        average_loss.alias("avg_loss"),
        prices.strength_index(average_gain, average_loss).alias("rsi"),
    )


def rolling_volatility(
    bars: DataFrame, window: int = VOLATILITY_WINDOW, block_ms: int = HOUR_MS
) -> DataFrame:
    """Compute `volatility` as the mean of the last `window` squared log returns, with no square root or demeaning."""
    return _with_volatility(
        build_bar_series(bars, before=window, block_ms=block_ms), window
    ).rows("datetime", "volatility")


def build_indicator_series(
    bars: DataFrame,
    after: int = 0,
    columns: Sequence[str] = (),
    block_ms: int = HOUR_MS,
) -> HaloBlocks:
    """Build halo blocks with all four indicators: `log_return`, `ofi`, `rsi` and `volatility`."""
    ofi_df = bars if "ofi" in bars.columns else with_flow_imbalance(bars)
    series = build_bar_series(
        ofi_df,
        VOLATILITY_WINDOW,
        after,
        ["ofi", *columns],
        rsi_averages(RSI_PERIOD),
        block_ms,
    )
    return _with_volatility(series, VOLATILITY_WINDOW).with_arrays(
        rsi=zip_with(*RSI_AVERAGES, prices.strength_index)
    )


def explode_indicator_series(series: HaloBlocks, *columns: str) -> DataFrame:
    """Explode `build_indicator_series` output to one row per bar, with the four indicators and any extra `columns`."""
    exploded_df = series.rows(
        "datetime", "log_return", "ofi", "rsi", "volatility", "position", *columns
    )
    return exploded_df.withColumn(
        "rsi", when(col("position") >= RSI_PERIOD, col("rsi"))
    ).drop("position")


def rsi_averages(period: int) -> list[ExponentialAverage]:
    """Return the exponential averages of gain and loss used by the relative strength index (RSI)."""
    return [
        ExponentialAverage(name, "close", period, value_fn)
        for name, value_fn in zip(RSI_AVERAGES, (prices.gain, prices.loss))
    ]


def _with_volatility(series: HaloBlocks, window: int) -> HaloBlocks:
    returns = series.with_arrays(
        log_return=map_with_previous(col("close"), prices.log_return)
    )
    return returns.with_arrays(volatility=trailing_mean_square("log_return", window))
