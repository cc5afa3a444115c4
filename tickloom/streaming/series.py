"""Streaming jobs for a live feed of bars whose micro-batches arrive in time order.

The only state the indicators need is each symbol's last 109 bars, with their smoothed gain and loss. These bars
are prepended to the next micro-batch, which is then processed by the block-partitioned batch operators.
A high-volume symbol is therefore split across tasks, even while the job catches up on a large backlog.
"""

import logging
from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, element_at, lit, row_number
from pyspark.sql.types import StructType

from tickloom.learning.scoring import score
from tickloom.operators.bars import BAR_KEYS
from tickloom.operators.features import WARM_UP_BARS, lag_matrix
from tickloom.operators.halo import HaloBlocks
from tickloom.operators.indicators import (
    RSI_AVERAGES,
    SERIES_STATE_SCHEMA,
    explode_indicator_series,
    build_indicator_series,
    with_flow_imbalance,
)
from tickloom.schemas import BAR_KEY_SCHEMA, BARS_SCHEMA, DOUBLE, SIGNALS_SCHEMA, schema
from tickloom.sources.checkpoints import load_checkpoint
from tickloom.sources.folders import staged
from tickloom.sources.tables import DAILY_PARTITIONS
from tickloom.streaming.job import AppendOnlyTable, StreamJob, VersionedTable

INDICATORS_SCHEMA = schema(
    BAR_KEY_SCHEMA, log_return=DOUBLE, ofi=DOUBLE, rsi=DOUBLE, volatility=DOUBLE
)
log = logging.getLogger(__name__)


class SeriesJob(StreamJob):
    """Appends result rows for each new bar and skips duplicates of bars that were already processed.

    Any other bar at or before its symbol's latest timestamp is out of order and would change rows that were already
    emitted. It is written to the `quarantine` table and a warning is logged.
    """

    input_schema = BARS_SCHEMA
    result_schema: StructType

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.tails = VersionedTable(
            spark, f"{folder}/tails", SERIES_STATE_SCHEMA, keep=2
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", BARS_SCHEMA, partitions=DAILY_PARTITIONS
        )
        self.results = AppendOnlyTable(
            spark, f"{folder}/table", self.result_schema, partitions=DAILY_PARTITIONS
        )

    @abstractmethod
    def emit(self, series: HaloBlocks) -> DataFrame:
        """Return the result rows for the bars flagged `is_new` in an indicator series."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state_df = self.tails.read(batch_id - 1)
        watermarks_df = state_df.groupBy("symbol").agg(
            F.max("datetime").alias("seen_until")
        )
        is_new = col("seen_until").isNull() | (col("datetime") > col("seen_until"))
        incoming_df = batch.join(watermarks_df, "symbol", "left")
        if batch_id:
            self._set_aside(
                incoming_df.where(~is_new)
                .dropna(subset="close")
                .join(state_df, BAR_KEYS, "left_anti"),
                batch_id,
            )
        new_bars_df = with_flow_imbalance(incoming_df.where(is_new)).select(
            *BAR_KEYS, "close", "ofi", lit(True).alias("is_new")
        )
        bars_df = new_bars_df.unionByName(state_df, allowMissingColumns=True)
        lazy_series = build_indicator_series(
            bars_df, WARM_UP_BARS, ["is_new", *RSI_AVERAGES]
        )
        with staged(lazy_series.frame) as staged_df:
            series = replace(lazy_series, frame=staged_df)
            self.results.append(self.emit(series), batch_id)
            self.tails.write(_get_latest_bars(series), batch_id)

    def read(self) -> DataFrame:
        return self.results.read()

    def _set_aside(self, late_df: DataFrame, batch_id: int) -> None:
        if days := self.quarantine.table.periods_of(late_df):
            unprocessed_df = late_df.join(
                self.results.read(days), BAR_KEYS, "left_anti"
            ).distinct()
            if self.quarantine.append_unseen(unprocessed_df, BAR_KEYS, days, batch_id):
                log.warning(
                    "batch %d brought bars out of order; see %s",
                    batch_id,
                    self.quarantine.table.path,
                )


class Indicators(SeriesJob):
    """Computes the log return, order flow imbalance, RSI and volatility of each bar."""

    result_schema = INDICATORS_SCHEMA

    def emit(self, series: HaloBlocks) -> DataFrame:
        return explode_indicator_series(series, "is_new").where("is_new")


class Signals(SeriesJob):
    """Scores each bar after the warm-up with a saved network, emitting logits and a wait, buy or sell signal."""

    result_schema = SIGNALS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, model_path: str) -> None:
        super().__init__(spark, folder)
        self.network = load_checkpoint(spark, model_path).network

    def emit(self, series: HaloBlocks) -> DataFrame:
        return score(
            lag_matrix(series, close=("close", 0), is_new=("is_new", 0)).where(
                "is_new"
            ),
            self.network,
        )


def _get_latest_bars(series: HaloBlocks) -> DataFrame:
    trailing_blocks = series.where(element_at("datetime", -1).isNull())
    recency_rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("datetime"))
    )
    bars_df = trailing_blocks.rows(
        *SERIES_STATE_SCHEMA.names[1:], far_ahead=("datetime", WARM_UP_BARS)
    )
    return (
        bars_df.where(col("far_ahead").isNull())
        .withColumn("age", recency_rank)
        .where(col("age") <= WARM_UP_BARS)
    )
