"""Base classes for streaming jobs, and tables that support idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.session import cached, get_shuffle_partitions, small_splits
from tickloom.sources import folders
from tickloom.sources.dataset import read_parquet_stream
from tickloom.sources.tables import HOURLY_PARTITIONS, Table

STATE_PARTITION_COLUMNS = ["period", "bucket"]
# Grouping ticks takes about 20x their file size in memory, so cap the input size per task.
SPLIT_BYTES = 16 << 20


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and streaming checkpoint in `folder`.

    After a failure Spark retries the last micro-batch with the same ID, so `process` must be idempotent.
    """

    input_schema: StructType

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def watch(self, folder: str) -> DataFrame:
        """Return a file stream over `folder`. The job also accepts any other stream that matches `input_schema`."""
        return read_parquet_stream(self.spark, folder, self.input_schema)

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or restart the job. `trigger` takes Spark's trigger options, such as `processingTime="1 minute"`."""
        writer = stream_df.writeStream.foreachBatch(self._run).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        # A streaming query runs in a cloned session, which keeps the config that was set when the query started.
        with small_splits(stream_df.sparkSession, SPLIT_BYTES):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        # The file source splits a backlog into tasks using the config of the session that created the source.
        with small_splits(stream_df.sparkSession, SPLIT_BYTES):
            self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def _run(self, batch: DataFrame, batch_id: int) -> None:
        """Call `process` with shuffle partitions scaled to the micro-batch, so that task size stays bounded."""
        num_partitions = max(
            get_shuffle_partitions(self.spark), batch.rdd.getNumPartitions()
        )
        batch.sparkSession.conf.set("spark.sql.shuffle.partitions", num_partitions)
        self.process(batch, batch_id)


class AppendOnlyTable:
    """An append-only table partitioned by period and micro-batch. A retried batch overwrites its own partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str = "datetime",
        partitions: Sequence[str] = HOURLY_PARTITIONS,
    ) -> None:
        self.columns = schema.names
        table_schema = schemas.schema(schema, batch=schemas.LONG)
        sort_columns = [schema.names[0], date_column]
        self.table = Table(
            spark,
            path,
            table_schema,
            partitions,
            date_column,
            sort_columns,
            subfolders=["batch"],
        )

    def append(self, rows: DataFrame, batch_id: int) -> list[date]:
        """Write the rows of one micro-batch and return the affected periods."""
        observation = Observation()
        batch_df = rows.withColumn("batch", lit(batch_id))
        periods = collect_set(self.table.period).alias("all")
        self.table.overwrite(self.table.balance(batch_df).observe(observation, periods))
        return sorted(map(self.table.start_of, observation.get["all"]))

    def append_unseen(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        periods: Collection[date],
        batch_id: int,
    ) -> list[date]:
        """Append the rows whose keys no earlier micro-batch has written. All `rows` must fall within `periods`."""
        existing_df = self.table.read(periods).where(col("batch") < batch_id)
        return self.append(rows.join(existing_df, list(keys), "left_anti"), batch_id)

    def read(
        self, periods: Collection[date] | None = None, batch_id: int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by period and micro-batch."""
        rows = self.table.read(periods)
        return (
            rows if batch_id is None else rows.where(col("batch") == batch_id)
        ).select(*self.columns)


class VersionedTable:
    """A small table with one version per micro-batch, so that a retried batch can read the previous version.

    If `keep` is set, each version overwrites the one written `keep` batches earlier.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keep: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = schema.names
        self.keep = keep
        self.schema = schemas.schema(schema, batch=schemas.LONG)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write `rows` as the version for `batch_id`."""
        versioned_df = rows.select(
            *self.columns, lit(batch_id).cast("long").alias("batch")
        )
        writer = versioned_df.withColumn(
            "slot", lit(self._slot(batch_id))
        ).write.partitionBy("slot")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def read(self, batch_id: int) -> DataFrame:
        """Return the version for `batch_id`, or an empty DataFrame if it does not exist."""
        return (
            self._scan(f"{self.path}/slot={self._slot(batch_id)}")
            .where(col("batch") == batch_id)
            .drop("batch")
        )

    def history(self) -> DataFrame:
        """Return all retained versions, including the `batch` column."""
        return self._scan(self.path)

    def _slot(self, batch_id: int) -> int:
        return batch_id % self.keep if self.keep else batch_id

    def _scan(self, path: str) -> DataFrame:
        paths = [path] if folders.exists(self.spark, path) else []
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )


class PartitionedStateStore:
    """Job state partitioned by period and by a hash of the first column into `buckets` buckets.

    Each state partition is double-buffered: a micro-batch reads the newer of two slots and overwrites the other.
    A retried batch can therefore still read the previous state, and neither the number of files to read nor the
    number of stored versions grows with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str = "datetime",
        partitions: Sequence[str] = HOURLY_PARTITIONS,
        buckets: int = 1,
    ) -> None:
        self.columns = schema.names
        self.bucket = pmod(F.hash(schema.names[0]), lit(buckets))
        table_schema = schemas.schema(
            schema, batch=schemas.LONG, bucket=schemas.INT, slot=schemas.INT
        )
        sort_columns = [schema.names[0], date_column]
        self.bucket_folders = ["bucket"] if buckets > 1 else []
        self.table = Table(
            spark,
            path,
            table_schema,
            partitions,
            date_column,
            sort_columns,
            [*self.bucket_folders, "slot"],
        )
        if not folders.exists(spark, f"{path}/_buckets"):
            folders.write_json_atomically(spark, f"{path}/_buckets", buckets)
        if folders.read_json(spark, f"{path}/_buckets") != buckets:
            raise ValueError(f"{path} was started with another number of buckets")

    def read(self, periods: Collection[date], batch_id: int) -> DataFrame:
        """Return the state of `periods` as of `batch_id`, which must be the latest micro-batch or the one before."""
        rows, latest_versions_df = self._versions(periods, batch_id)
        return rows.join(
            latest_versions_df, [*STATE_PARTITION_COLUMNS, "batch"], "left_semi"
        ).select(*self.columns)

    def written_by(
        self,
        periods: Collection[date],
        batch_id: int,
        spark: SparkSession | None = None,
    ) -> DataFrame:
        """Return all rows of the state partitions written by `batch_id`, which must be the latest micro-batch.

        Pass that batch's session as `spark` to read and shuffle with the batch's split size and partition count.
        """
        table = replace(self.table, spark=spark or self.table.spark)
        return table.read(periods).where(col("batch") == batch_id).select(*self.columns)

    def add(self, rows: DataFrame, batch_id: int) -> list[date]:
        """Append `rows` to the previous state of their partitions and return the affected periods."""
        with cached(rows.select(*self.columns)) as state_df:
            periods = self.table.periods_of(state_df)
            if self.table.read(periods).inputFiles():
                previous_df = self._in_cells(self.read(periods, batch_id - 1))
                state_df = state_df.union(
                    previous_df.join(
                        self._in_cells(state_df)
                        .select(*STATE_PARTITION_COLUMNS)
                        .distinct(),
                        STATE_PARTITION_COLUMNS,
                    ).select(*self.columns)
                )
            self.write(state_df, periods, batch_id)
        return periods

    def write(self, rows: DataFrame, periods: Collection[date], batch_id: int) -> None:
        """Replace the contents of the affected state partitions with `rows`, which must all fall within `periods`."""
        free_slots_df = self._versions(periods, batch_id - 1)[1].select(
            *STATE_PARTITION_COLUMNS, (1 - col("slot")).alias("slot")
        )
        state_df = (
            self._in_cells(rows)
            .join(free_slots_df, STATE_PARTITION_COLUMNS, "left")
            .fillna({"slot": 0})
        )
        self.table.overwrite(
            self.table.balance(state_df.withColumn("batch", lit(batch_id).cast("long")))
        )

    def _in_cells(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns({"period": self.table.period, "bucket": self.bucket})

    def _versions(
        self, periods: Collection[date], batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows written up to `batch_id`, and the latest `batch` and its `slot` for each state partition."""
        rows = (
            self.table.read(periods)
            .where(col("batch") <= batch_id)
            .withColumn("period", self.table.period)
        )
        return rows, rows.groupBy(*STATE_PARTITION_COLUMNS).agg(
            F.max("batch").alias("batch"), max_by("slot", "batch").alias("slot")
        )


class IncrementalAggregateJob(StreamJob):
    """Incrementally maintains a partitioned aggregate, accepting arbitrarily late data.

    Each micro-batch is reduced to partial aggregates, which are added to the state for their period (an hour by
    default) and symbol bucket. Only the affected partitions are then re-aggregated and overwritten in the table.
    """

    partial_schema: StructType
    result_schema: StructType
    # Unique key of a result row. The time column must come last and must also be in `partial_schema`.
    keys: Sequence[str]
    partitions: Sequence[str] = HOURLY_PARTITIONS

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 1) -> None:
        super().__init__(spark, folder)
        time_column = self.keys[-1]
        table_schema = schemas.schema(self.result_schema, bucket=schemas.INT)
        self.partials = PartitionedStateStore(
            spark,
            f"{folder}/partials",
            self.partial_schema,
            time_column,
            self.partitions,
            buckets,
        )
        subfolders = self.partials.bucket_folders
        self.table = Table(
            spark,
            f"{folder}/table",
            table_schema,
            self.partitions,
            time_column,
            self.keys,
            subfolders,
        )

    @abstractmethod
    def reduce(self, batch: DataFrame) -> DataFrame:
        """Compute the partial aggregates of one micro-batch."""

    @abstractmethod
    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into final rows. `partials_df` holds all rows of each affected state partition."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if periods := self.partials.add(self.reduce(batch), batch_id):
            rows = self.combine(
                self.partials.written_by(periods, batch_id, batch.sparkSession)
            )
            self.table.overwrite(
                self.table.balance(rows.withColumn("bucket", self.partials.bucket))
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")
