"""Backtest the trading signals of a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickloom.defaults import BAR_MS, BUY, LOOKAHEAD, WAIT
from tickloom.learning.scoring import score
from tickloom.operators.blocks import choose_block_span, choose_series_span
from tickloom.operators.features import OLDEST_LAG, lag_matrix
from tickloom.operators.indicators import build_indicator_series
from tickloom.operators.positions import take_positions, with_profit
from tickloom.sources.checkpoints import load_checkpoint
from tickloom.sources.tables import bar_table


def backtest_signals(
    spark: SparkSession,
    bar_path: str,
    model_path: str,
    holding_bars: int = LOOKAHEAD,
    width_ms: int = BAR_MS,
) -> DataFrame:
    """Simulate trading each symbol's buy and sell signals without transaction costs; return one row per position.

    A position enters at the signal bar's close and exits at the close `holding_bars` later in the same series. Both
    prices must be positive. Each symbol holds one position at a time, and signals are ignored while it is open.
    Returns, cumulative returns and drawdowns are in basis points.
    """
    if holding_bars < 1:
        raise ValueError("a position lasts at least one bar")
    bars = bar_table(spark, bar_path).required().read()
    series = build_indicator_series(
        bars, OLDEST_LAG + holding_bars, block_ms=choose_series_span(width_ms)
    )
    exit_columns = {
        "exit_time": ("datetime", holding_bars),
        "exit_price": ("close", holding_bars),
    }
    tradable = lag_matrix(series, entry_price=("close", 0), **exit_columns).where(
        "entry_price > 0 AND exit_price > 0"
    )
    scored = score(tradable, load_checkpoint(spark, model_path).network)
    direction = (
        when(col("prediction") == BUY, 1)
        .otherwise(-1)
        .cast("tinyint")
        .alias("direction")
    )
    signals = scored.where(col("prediction") != WAIT).select(
        "symbol",
        col("datetime").alias("entry_time"),
        "exit_time",
        direction,
        "entry_price",
        "exit_price",
    )
    return with_profit(
        take_positions(signals, holding_bars, choose_block_span(width_ms))
    )
