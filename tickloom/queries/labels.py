"""Queries that label stored bars as wait, buy or sell, and analyses for tuning the label parameters."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import labels
from tickloom.operators.metrics import live_signals
from tickloom.sources.dataset import load


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar using the close 50 bars ahead, dropping bars that have no future close."""
    return labels.forward_labels(load(spark, data_dir, "stored_bars"))


def label_balance_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance per symbol over a grid of three lookaheads and three thresholds."""
    bars = load(spark, data_dir, "stored_bars")
    return labels.label_balance(
        bars, lookaheads=(10, 50, 250), thresholds_bp=(2, 5, 10)
    )


def single_precision_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels that would change if close prices were stored as float32 to save space."""
    return labels.single_precision_labels(load(spark, data_dir, "stored_bars"))


def approx_label_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds that put 50, 70 and 90 percent of each symbol's bars in the wait class."""
    return labels.estimate_label_thresholds(
        load(spark, data_dir, "stored_bars"), wait_percents=(50, 70, 90)
    )


def indicator_zone_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels by RSI zone (such as overbought or oversold) and order flow direction."""
    return labels.zone_outcomes(load(spark, data_dir, "stored_bars"))


def fit_flow_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-symbol linear regression of the 50-bar forward return on order flow imbalance."""
    return labels.regress_flow_impact(load(spark, data_dir, "stored_bars"))


def largest_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest five-second price moves per symbol and month, to detect crashes and outliers."""
    return labels.largest_moves(load(spark, data_dir, "stored_bars"))


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the price moves that follow live signals, per deployed model and predicted class."""
    signals = live_signals(load(spark, data_dir, "scored_rows"))
    return labels.signal_outcomes(signals, load(spark, data_dir, "stored_bars"))
