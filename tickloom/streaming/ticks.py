"""Streaming jobs for archive ingestion and live tick feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by
from pyspark.sql.types import TimestampType

from tickloom.functions.archive_names import FEED
from tickloom.functions.clock import trade_time
from tickloom.operators import flow
from tickloom.operators.ticks import DAY_KEYS
from tickloom.plans.ingest import load_archives, not_stored, with_stored_ticks
from tickloom.schemas import (
    ARCHIVE_DAY_SCHEMA,
    ARCHIVES_SCHEMA,
    BINARY,
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TICKS_SCHEMA,
    TIME,
    schema,
)
from tickloom.session import cached
from tickloom.sources.archives import LOADED, dated, scan_archives
from tickloom.sources.dataset import UNLIMITED_FILE_AGE_OPTIONS
from tickloom.sources.folders import materialize
from tickloom.sources.tables import DAILY_PARTITIONS
from tickloom.streaming.job import (
    AppendOnlyTable,
    IncrementalAggregateJob,
    StreamJob,
    VersionedTable,
)

BINARY_FILES_SCHEMA = schema(
    path=STRING, modificationTime=TimestampType(), length=LONG, content=BINARY
)
FILES_PER_BATCH = 10_000
TRADE_KEYS = ["symbol", "agg_trade_id"]
UNIQUE_TICKS_SCHEMA = schema(
    symbol=STRING,
    agg_trade_id=LONG,
    archive_date=DATE,
    datetime=TIME,
    price=DOUBLE,
    quantity=DOUBLE,
    is_buyer_maker=BOOLEAN,
)


class ArchiveIngest(StreamJob):
    """Loads each new archive into the `ticks` table exactly once and records failed files in the `ledger` table."""

    input_schema = ARCHIVES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, feed: str = FEED) -> None:
        super().__init__(spark, folder)
        self.feed, self.watched = feed, None
        self.tick_path = f"{folder}/ticks"
        self.ledger_path = f"{folder}/ledger"
        self.outcomes = VersionedTable(
            spark, f"{folder}/outcomes", schema(ARCHIVE_DAY_SCHEMA, status=STRING)
        )

    def watch(self, folder: str) -> DataFrame:
        """Return a stream of metadata for the ZIP files in `folder`, regardless of age. Tasks open them by `uri`."""
        self.watched = folder
        reader = self.spark.readStream.format("binaryFile").schema(BINARY_FILES_SCHEMA)
        files_df = reader.options(
            pathGlobFilter="*.zip",
            maxFilesPerTrigger=FILES_PER_BATCH,
            **UNLIMITED_FILE_AGE_OPTIONS,
        ).load(folder)
        return files_df.selectExpr(
            "_metadata.file_name", "_metadata.file_path AS uri", "length AS size"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        files_df = dated(batch, self.feed)
        if self.watched:
            files_df = files_df.unionByName(self._new_empty_files(batch_id))
        load_status_df = load_archives(
            not_stored(files_df, self.tick_path),
            self.tick_path,
            self.ledger_path,
            log_once=True,
        )
        # A file with no load status was already loaded by an earlier attempt at this batch.
        outcomes_df = (
            files_df.select(*DAY_KEYS)
            .join(load_status_df, DAY_KEYS, "left")
            .fillna({"status": LOADED})
        )
        self.outcomes.write(outcomes_df, batch_id)

    def read(self) -> DataFrame:
        latest_status_df = (
            self.outcomes.history()
            .groupBy(*DAY_KEYS)
            .agg(max_by("status", "batch").alias("status"))
        )
        return with_stored_ticks(latest_status_df, self.tick_path)

    def _new_empty_files(self, batch_id: int) -> DataFrame:
        """List the folder to find unprocessed empty files, since Spark's file source emits no rows for them."""
        empty_files_df = scan_archives(self.spark, self.watched, self.feed).where(
            col("size") == 0
        )
        processed_df = self.outcomes.history().where(col("batch") < batch_id)
        return materialize(
            empty_files_df.join(processed_df, DAY_KEYS, "left_anti"), "empty-archives"
        )


class UniqueTicks(StreamJob):
    """Deduplicates trades and normalizes their timestamp unit. Ticks with a null timestamp go to `quarantine`.

    Duplicates of a trade share an archive date, so only the dates in the micro-batch are checked for duplicates.
    """

    input_schema = TICKS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.ticks = AppendOnlyTable(
            spark,
            f"{folder}/ticks",
            UNIQUE_TICKS_SCHEMA,
            "archive_date",
            DAILY_PARTITIONS,
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{folder}/quarantine",
            TICKS_SCHEMA,
            "archive_date",
            DAILY_PARTITIONS,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        has_timestamp = col("timestamp").isNotNull()
        with cached(batch.dropDuplicates(TRADE_KEYS)) as trades_df:
            days = self.ticks.table.periods_of(trades_df)
            valid_df = trades_df.where(has_timestamp).withColumn(
                "datetime", trade_time()
            )
            self.ticks.append_unseen(valid_df, TRADE_KEYS, days, batch_id)
            self.quarantine.append_unseen(
                trades_df.where(~has_timestamp), TRADE_KEYS, days, batch_id
            )

    def read(self) -> DataFrame:
        return self.ticks.read()


class FlowImbalance(IncrementalAggregateJob):
    """Computes order flow imbalance per symbol over ten-second windows that slide every two seconds."""

    input_schema = TICKS_SCHEMA
    partial_schema = schema(
        symbol=STRING,
        period_start=TIME,
        trades=LONG,
        volume=DOUBLE,
        delta_volume=DOUBLE,
    )
    result_schema = schema(partial_schema, ofi=DOUBLE)
    keys = ("symbol", "period_start")

    def reduce(self, batch: DataFrame) -> DataFrame:
        return flow.sliding_flow(batch)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return flow.merge_flow(partials_df)


class TradingBursts(IncrementalAggregateJob):
    """Sessionizes each symbol's ticks into bursts with gaps of at most a second, stored by hour and merged on read."""

    input_schema = TICKS_SCHEMA
    partial_schema = result_schema = schema(
        symbol=STRING, start_time=TIME, end_time=TIME, trades=LONG, volume=DOUBLE
    )
    keys = ("symbol", "start_time")

    def reduce(self, batch: DataFrame) -> DataFrame:
        return flow.aggregate_active_seconds(batch)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return flow.hourly_bursts(partials_df)

    def read(self) -> DataFrame:
        return flow.merge_hourly_bursts(self.table.read())
