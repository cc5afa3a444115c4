"""Queries that run each streaming job until it has processed all available data.

Jobs that tolerate out-of-order rows stream the table's files directly. Jobs that require event-time order
read a time-ordered replay of the table.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries.models import TRAINING_SCHEDULE
from tickloom.sources.dataset import load, load_stream, get_table_path
from tickloom.sources.folders import new_work_dir
from tickloom.streaming.bars import DenseBars, TradedBars
from tickloom.streaming.replay import replay_history
from tickloom.streaming.scores import DelayedLabels, ModelMetrics, OnlineTraining
from tickloom.streaming.series import Indicators, Signals
from tickloom.streaming.ticks import (
    ArchiveIngest,
    FlowImbalance,
    TradingBursts,
    UniqueTicks,
)


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each archive once on arrival and return one row per dated file."""
    job = ArchiveIngest(spark, new_work_dir(spark, "archive-stream"))
    return job.catch_up(load_stream(spark, data_dir, "trade_archives"))


def stream_unique_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once tick feed so that each trade is written exactly once."""
    return UniqueTicks(spark, new_work_dir(spark, "unique-ticks")).catch_up(
        load_stream(spark, data_dir, "trade_ticks")
    )


def stream_ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update 100 ms OHLCV bars for intervals with trades, including late-arriving trades."""
    return TradedBars(spark, new_work_dir(spark, "live-bars")).catch_up(
        load_stream(spark, data_dir, "trade_ticks")
    )


def stream_dense_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update gap-filled 100 ms bars, forward-filling each symbol's close over empty intervals."""
    return DenseBars(spark, new_work_dir(spark, "dense-bars")).catch_up(
        load_stream(spark, data_dir, "trade_ticks")
    )


def stream_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order flow imbalance over ten-second sliding windows."""
    return FlowImbalance(spark, new_work_dir(spark, "flow")).catch_up(
        load_stream(spark, data_dir, "trade_ticks")
    )


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each symbol's ticks into trading bursts separated by inactivity gaps."""
    return TradingBursts(spark, new_work_dir(spark, "bursts")).catch_up(
        load_stream(spark, data_dir, "trade_ticks")
    )


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the four indicators for each incoming bar."""
    return replay_history(
        Indicators(spark, new_work_dir(spark, "indicators")),
        load(spark, data_dir, "stored_bars"),
        slices=2,
    )


def stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a signal for each incoming bar using the latest model checkpoint."""
    job = Signals(
        spark,
        new_work_dir(spark, "live-signals"),
        get_table_path(data_dir, "model_weights"),
    )
    return replay_history(job, load(spark, data_dir, "stored_bars"), slices=2).drop(
        "close"
    )


def stream_delayed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ground-truth label to each live score once the bar five seconds later has arrived."""
    job = DelayedLabels(spark, new_work_dir(spark, "delayed-labels"))
    scores = load_stream(spark, data_dir, "scored_rows")
    bars = load_stream(spark, data_dir, "stored_bars")
    return job.catch_up(job.feed(scores, bars))


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each deployed model's daily accuracy, loss and count of invalid outputs."""
    job = ModelMetrics(spark, new_work_dir(spark, "model-metrics"))
    return job.catch_up(load_stream(spark, data_dir, "scored_rows"))


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the saved network online as labelled rows arrive; return one row per batch, scored before the update."""
    model_path = get_table_path(data_dir, "model_weights")
    job = OnlineTraining(
        spark,
        new_work_dir(spark, "online-training"),
        model_path,
        schedule=TRAINING_SCHEDULE,
    )
    return replay_history(job, load(spark, data_dir, "training_rows"), slices=3)
