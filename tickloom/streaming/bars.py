"""Streaming jobs that incrementally update bars from a live tick feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from tickloom.defaults import BAR_MS, DAY_MS, HOUR_MS
from tickloom.functions.clock import start_of_month
from tickloom.operators.bars import BAR_KEYS, merge_bars, mergeable_bars
from tickloom.operators.gapfill import (
    block_summaries,
    fill_block_span,
    fill_blocks,
    grid_outline,
)
from tickloom.schemas import (
    BARS_SCHEMA,
    DATE,
    DOUBLE,
    MERGEABLE_BARS_SCHEMA,
    STRING,
    TICKS_SCHEMA,
    TIME,
    schema,
)
from tickloom.session import cached
from tickloom.sources.tables import (
    DAILY_PARTITIONS,
    HOURLY_PARTITIONS,
    MONTHLY_PARTITIONS,
    Table,
)
from tickloom.streaming.job import (
    IncrementalAggregateJob,
    PartitionedStateStore,
    StreamJob,
    VersionedTable,
)

BLOCK_SUMMARIES_SCHEMA = schema(
    symbol=STRING,
    block=TIME,
    first_bar=TIME,
    last_bar=TIME,
    first_close=DOUBLE,
    last_close=DOUBLE,
)
MONTH_CLOSES_SCHEMA = schema(symbol=STRING, month=DATE, last_close=DOUBLE)


class TradedBars(IncrementalAggregateJob):
    """Maintain one up-to-date bar for each symbol and time bucket with at least one tick."""

    input_schema = TICKS_SCHEMA
    partial_schema = MERGEABLE_BARS_SCHEMA
    result_schema = BARS_SCHEMA
    keys = BAR_KEYS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width_ms: int = BAR_MS,
        num_buckets: int = 1,
    ) -> None:
        super().__init__(spark, folder, num_buckets)
        self.width_ms = width_ms

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return mergeable_bars(batch_df, self.width_ms)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return merge_bars(partials_df)


class DenseBars(StreamJob):
    """Maintain gap-filled bars that, after every micro-batch, match a batch build over all ticks so far.

    A tick can affect more than its own hour: it can extend the month's time grid over hours without trades, or
    supply the price forward-filled into later ones. Diffing the grid outline before and after the micro-batch
    identifies exactly those hours. Months are subpartitioned by day and hour, so only affected partitions are
    rewritten. For months before a micro-batch's earliest tick, only each symbol's last close is read.
    """

    input_schema = TICKS_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, width_ms: int = BAR_MS
    ) -> None:
        super().__init__(spark, folder)
        block_ms, partitions = (
            (DAY_MS, DAILY_PARTITIONS)
            if HOUR_MS % width_ms
            else (HOUR_MS, HOURLY_PARTITIONS)
        )
        self.width_ms = width_ms
        self.block_ms = fill_block_span(width_ms, block_ms)
        self.partials = PartitionedStateStore(
            spark, f"{folder}/partials", MERGEABLE_BARS_SCHEMA, partitions=partitions
        )
        self.summaries = PartitionedStateStore(
            spark,
            f"{folder}/summaries",
            BLOCK_SUMMARIES_SCHEMA,
            "block",
            MONTHLY_PARTITIONS,
        )
        self.closes = VersionedTable(
            spark, f"{folder}/closes", MONTH_CLOSES_SCHEMA, keep=2
        )
        self.table = Table(spark, f"{folder}/table", BARS_SCHEMA, partitions)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_periods = self.partials.add(
            mergeable_bars(batch_df, self.width_ms), batch_id
        )
        closes_df = self.closes.read(batch_id - 1)
        if not batch_periods:
            self.closes.write(closes_df, batch_id)
            return
        months = self._months_from(batch_periods)
        closes_df = closes_df.where(col("month") < min(months))
        with cached(
            merge_bars(
                self.partials.written_by(batch_periods, batch_id, batch_df.sparkSession)
            )
        ) as updated_bars_df:
            unchanged_summaries_df = self.summaries.read(months, batch_id - 1).where(
                ~self.table.in_periods(batch_periods, "block")
            )
            self.summaries.write(
                unchanged_summaries_df.unionByName(
                    block_summaries(updated_bars_df, self.block_ms)
                ),
                months,
                batch_id,
            )
            old_summaries_df = self.summaries.read(months, batch_id - 1)
            new_summaries_df = self.summaries.written_by(months, batch_id)
            self.closes.write(
                closes_df.unionByName(_get_month_closes(new_summaries_df)), batch_id
            )

            outline_df = self._outline(new_summaries_df, closes_df)
            refill_periods = {
                *self.table.periods_of(
                    outline_df.subtract(self._outline(old_summaries_df, closes_df)),
                    "block",
                )
            } - {*batch_periods}
            traded_bars_df = updated_bars_df.unionByName(
                merge_bars(self.partials.read(refill_periods, batch_id))
            )
            blocks_to_fill_df = outline_df.where(
                self.table.in_periods([*batch_periods, *refill_periods], "block")
            )
            self.table.overwrite(
                fill_blocks(
                    traded_bars_df, blocks_to_fill_df, self.width_ms, self.block_ms
                )
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def _months_from(self, periods: list[date]) -> set[date]:
        """Return the months containing `periods`, plus all stored months after the earliest of them."""
        months = {date(period.year, period.month, 1) for period in periods}
        return months | {
            month
            for month in self.summaries.table.period_folders().values()
            if month > min(months)
        }

    def _outline(
        self, summaries_df: DataFrame, prior_closes_df: DataFrame
    ) -> DataFrame:
        latest_closes_df = prior_closes_df.groupBy("symbol").agg(
            max_by("last_close", "month").alias("last_close")
        )
        return grid_outline(
            summaries_df,
            self.width_ms,
            carried=latest_closes_df,
            block_ms=self.block_ms,
        )


def _get_month_closes(summaries_df: DataFrame) -> DataFrame:
    grouped_by_month = summaries_df.where(col("last_close").isNotNull()).groupBy(
        "symbol", start_of_month("block").alias("month")
    )
    return grouped_by_month.agg(max_by("last_close", "block").alias("last_close"))
