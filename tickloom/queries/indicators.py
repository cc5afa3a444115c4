"""Queries that compute indicators and correlations from the stored bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import correlations, flow, indicators
from tickloom.sources.dataset import load


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's log return, gain, loss and order flow imbalance."""
    return indicators.bar_returns(load(spark, data_dir, "stored_bars"))


def smoothed_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast (14-bar) and slow (600-bar, one minute) exponential moving averages of the close."""
    return indicators.smoothed_closes(
        load(spark, data_dir, "stored_bars"), {"ewma_fast": 14, "ewma_slow": 600}
    )


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI), with its smoothed gain and loss."""
    return indicators.relative_strength(load(spark, data_dir, "stored_bars"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 100-bar rolling mean of squared log returns."""
    return indicators.rolling_volatility(load(spark, data_dir, "stored_bars"))


def cumulative_volume_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative net taker buy volume per symbol, over its full history and within each day."""
    return flow.cumulative_delta(load(spark, data_dir, "stored_bars"))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of one-second returns for symbols with overlapping trading periods."""
    return correlations.cross_correlations(load(spark, data_dir, "stored_bars"))


def return_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of returns and squared returns at the model's lags 1 to 9."""
    return correlations.autocorrelation(load(spark, data_dir, "stored_bars"))
