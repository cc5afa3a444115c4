"""Parquet tables partitioned by calendar month, day or hour.

Each change is a single commit. New files are written to a hidden staging directory, along with a manifest listing
the files they supersede. The commit takes effect as soon as the manifest exists: if the writer fails, the next
reader or writer completes the file moves. Superseded files are archived in `_replaced`.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, hour, lit, regexp_extract, url_decode
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.clock import normalize_epoch
from tickloom.operators.joins import join_by_time_range
from tickloom.session import create_small_dataframe
from tickloom.sources import folders

MONTHLY_PARTITIONS = ("year", "month")
DAILY_PARTITIONS = (*MONTHLY_PARTITIONS, "day")
HOURLY_PARTITIONS = (*DAILY_PARTITIONS, "hour")
# Above this many partitions, listing whole months is faster than looking up each partition.
FEW_PARTITIONS_THRESHOLD = 32
# Date format of the numeric partition key, by number of partition levels.
PARTITION_FORMATS = {
    len(MONTHLY_PARTITIONS): "%Y%m",
    len(DAILY_PARTITIONS): "%Y%m%d",
    len(HOURLY_PARTITIONS): "%Y%m%d%H",
}

COMMITS, REPLACED = "_commits", "_replaced"
PENDING, FINISHED = "_pending", "_finished"


@dataclass(frozen=True)
class Table:
    """A zstd-compressed Parquet table with one partition per calendar period of `date_column`.

    All symbols share a partition; rows within a file are sorted by `order`.
    `partitions` lists the calendar partition columns, and `subfolders` any additional partition columns.
    A period is identified by its start: a `date`, or a `datetime` for hourly partitions.
    An unpartitioned file or directory with the same schema can also be read. Concurrent writers are not supported.
    `damage` maps periods to their corrupt files, and reads skip those periods. For an unpartitioned table the key
    is None, and reads ignore corrupt files instead.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitions: Sequence[str] = MONTHLY_PARTITIONS
    date_column: str = "datetime"
    order: Sequence[Column | str] = ("symbol", "datetime")
    subfolders: Sequence[str] = ()
    damage: Mapping[date | None, Sequence[str]] = field(default_factory=dict)

    @property
    def monthly(self) -> Self:
        """A view of this table for reading whole months, regardless of its partition granularity."""
        return replace(self, partitions=self.partitions[:2])

    def calendar(self, time_column: str | None = None) -> dict[str, Column]:
        """Derive the calendar partition columns from `time_column` (default: `date_column`)."""
        extractors = (F.year, F.month, day, hour)
        return {
            level: extract(time_column or self.date_column)
            for level, extract in zip(self.partitions, extractors)
        }

    @property
    def period(self) -> Column:
        """A row's numeric partition key, which sorts chronologically, such as 202401 for a month."""
        return _encode_partition_key(self.calendar().values())

    def in_periods(
        self, periods: Collection[date], time_column: str | None = None
    ) -> Column:
        """Return a predicate for whether `time_column` (default: `date_column`) falls in one of `periods`."""
        return _encode_partition_key(self.calendar(time_column).values()).isin(
            self._numbers(periods)
        )

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return folders.exists(self.spark, self.path)

    def required(self) -> Self:
        """Return this table, or raise if it does not exist, so that a mistyped input path is not read as empty."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self

    def is_partitioned(self) -> bool:
        """Return whether partition directories exist; False for a missing, empty or unpartitioned table."""
        self.finish_commits()
        return bool(
            folders.glob_paths(self.spark, f"{self.path}/{self.partitions[0]}=*")
        )

    def periods_of(self, df: DataFrame, time_column: str | None = None) -> list[date]:
        """Return the sorted distinct periods in `df`. The collected result is bounded by the date range."""
        partition_keys = (
            df.select(_encode_partition_key(self.calendar(time_column).values()))
            .distinct()
            .collect()
        )
        return sorted(self.start_of(key) for (key,) in partition_keys)

    def start_of(self, partition_key: int) -> date:
        """Convert a numeric partition key to the start of its period."""
        start = datetime.strptime(
            str(partition_key), PARTITION_FORMATS[len(self.partitions)]
        )
        return start if len(self.partitions) == len(HOURLY_PARTITIONS) else start.date()

    def period_folders(self) -> dict[str, date]:
        """Map each partition directory to the start of its period. Empty for an unpartitioned table."""
        self.finish_commits()
        paths = folders.glob_paths(
            self.spark,
            "/".join([self.path, *(f"{level}=[0-9]*" for level in self.partitions)]),
        )
        values_by_path = {
            path: re.findall(r"=(\d+)", path)[-len(self.partitions) :] for path in paths
        }
        return {
            path: self.start_of(int("".join(value.zfill(2) for value in values)))
            for path, values in values_by_path.items()
        }

    def file_name(self, uri_column: str = "_metadata.file_path") -> Column:
        """Extract the table-relative file path from `uri_column` (default: the scanned row's source file)."""
        encoded_path = regexp_extract(
            uri_column, rf"/(({self.partitions[0]}=\d+/([^/]+=[^/]*/)*)?[^/]+)\z", 1
        )
        return url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))

    def scan(
        self, periods: Collection[date] | None = None, skip_corrupt: bool = False
    ) -> DataFrame:
        """Read rows with their partition columns. Months outside `periods` are pruned before file listing."""
        reader = self.spark.read.schema(self.schema).option(
            "ignoreCorruptFiles", skip_corrupt or None in self.damage
        )
        is_partitioned = self.is_partitioned()
        if is_partitioned and self.damage:
            periods = set(
                self.period_folders().values() if periods is None else periods
            ) - set(self.damage)
        if is_partitioned and periods is not None:
            paths = self._folders_around(periods)
            # Spark infers no partition columns from directories that no longer contain any files.
            if (
                paths
                and self.partitions[0]
                in (df := reader.option("basePath", self.path).parquet(*paths)).columns
            ):
                return df.where(
                    _encode_partition_key(map(col, self.partitions)).isin(
                        self._numbers(periods)
                    )
                )
        elif self.exists():
            df = reader.parquet(self.path)
            return df if periods is None else df.where(self.in_periods(periods))
        return create_small_dataframe(self.spark, [], self.schema)

    def read(
        self, periods: Collection[date] | None = None, skip_corrupt: bool = False
    ) -> DataFrame:
        """Read the schema columns for `periods` (default: all). A missing table or partition yields no rows."""
        return self.scan(periods, skip_corrupt).select(*self.schema.names)

    def read_years(self, years: tuple[int, int] | None) -> DataFrame:
        """Read the months in an inclusive range of years, or all years if `years` is None."""
        return self.read(years and list_month_starts(years))

    def balance(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Repartition `df` so that small periods are written as one file and large ones are split.

        Adaptive query execution sizes the partitions unless `num_partitions` is given.
        """
        if num_partitions:
            return df.repartitionByRange(num_partitions, self.period, *self.order)
        return (
            df.withColumn("_period", self.period)
            .hint("rebalance", "_period")
            .drop("_period")
        )

    def add(self, df: DataFrame) -> None:
        """Append `df` atomically without rewriting existing files.

        No shuffle is performed; call `balance` first if each period's rows are scattered across many tasks.
        """
        with self._commit(df):
            pass

    def replace(self, df: DataFrame, emptied: Collection[date] = ()) -> list[date]:
        """Replace the partitions present in `df`, clear the others in `emptied`, and return the periods written."""
        with self._commit(df) as (staging_table, superseded_files):
            written_periods = sorted(staging_table.period_folders().values())
            periods = {*written_periods, *emptied}
            for partition_dir in (
                path
                for path, period in self.period_folders().items()
                if period in periods
            ):
                paths = folders.glob_paths(
                    self.spark, f"{partition_dir}/{folders.VISIBLE_FILES_GLOB}"
                )
                superseded_files += [
                    "/".join(path.split("/")[-len(self.partitions) - 1 :])
                    for path in paths
                ]
        return written_periods

    def upsert(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        on: Sequence[str],
        files_to_remove: Collection[str] = (),
    ) -> None:
        """Upsert `df`, replacing the existing rows that match `keys_df` on period and the `on` columns.

        With `on=["symbol"]`, a symbol's whole day or month is replaced. `keys_df` must contain the `on` columns and
        the date column, and cover every key in `df`. Only files with matching rows are rewritten. Files in
        `files_to_remove` are removed from the table without being read.
        """
        periods = self.periods_of(keys_df)
        if not (periods or files_to_remove):
            return
        df = df.select(*self.schema.names)
        existing_df = self.scan(periods)
        matched_files = []
        if existing_df.inputFiles():
            period_keys_df = keys_df.select(*on, self.period.alias("_period"))
            join_keys = [*on, "_period"]
            existing_df = existing_df.where(
                ~self.file_name().isin(*files_to_remove)
            ).withColumn("_period", self.period)
            matched_df = existing_df.select(
                *join_keys, self.file_name().alias("_file")
            ).join(period_keys_df, join_keys, "left_semi")
            matched_files = [
                name for (name,) in matched_df.select("_file").distinct().collect()
            ]
            rewrite_df = existing_df.where(self.file_name().isin(matched_files))
            if matched_files and self.date_column in on:
                retained_df = join_by_time_range(
                    rewrite_df, period_keys_df, join_keys, "left_anti", self.date_column
                )
            else:
                retained_df = rewrite_df.join(period_keys_df, join_keys, "left_anti")
            df = df.unionByName(retained_df.select(*self.schema.names))
        with self._commit(self.balance(df)) as (_, superseded_files):
            superseded_files += [*matched_files, *files_to_remove]

    def overwrite(self, df: DataFrame) -> None:
        """Dynamically overwrite the leaf partitions present in `df`, without archiving the old files.

        An interrupted write can leave a partition empty, so use this only for data that is rewritten on restart.
        """
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def finish_commits(self) -> None:
        """Complete the file moves of pending commits, including interrupted ones. Called before every read."""
        for manifest_path in folders.glob_paths(
            self.spark, f"{self.path}/{COMMITS}/*/{PENDING}"
        ):
            staging_dir = manifest_path.removesuffix(f"/{PENDING}")
            archive_dir = f"{self.path}/{REPLACED}/{staging_dir.rpartition('/')[2]}"
            archive_moves = [
                (f"{self.path}/{name}", f"{archive_dir}/{name}")
                for name in folders.read_json(self.spark, manifest_path)
            ]
            folders.move_all(self.spark, archive_moves)
            folders.move_all(
                self.spark, folders.plan_merge_moves(self.spark, staging_dir, self.path)
            )
            folders.move_all(self.spark, [(manifest_path, f"{staging_dir}/{FINISHED}")])

    @contextmanager
    def _commit(self, df: DataFrame) -> Iterator[tuple[Self, list[str]]]:
        """Stage `df`, yield the staging table and a list for the caller to fill with superseded files, then commit."""
        self.finish_commits()
        with folders.scratch_folder(
            self.spark, f"{self.path}/{COMMITS}"
        ) as staging_dir:
            self._writer(df).parquet(staging_dir)
            superseded_files = []
            yield replace(self, path=staging_dir), superseded_files
            folders.write_json_atomically(
                self.spark, f"{staging_dir}/{PENDING}", superseded_files
            )
            self.finish_commits()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if folders.glob_paths(self.spark, f"{self.path}/*.parquet"):
            raise ValueError(
                f"{self.path} is a flat table; period folders beside its files would hide them"
            )
        partition_columns = [*self.partitions, *self.subfolders]
        output_df = df.select(*self.schema.names).withColumns(self.calendar())
        sorted_df = output_df.sortWithinPartitions(*partition_columns, *self.order)
        # Dictionary-encode only strings: numbers compress as well without it, and it dominates the write time.
        dictionary_options = {
            f"parquet.enable.dictionary#{name}": True
            for name, dtype in sorted_df.dtypes
            if dtype == "string"
        }
        options = {
            "compression": "zstd",
            "parquet.enable.dictionary": False,
            **dictionary_options,
        }
        return sorted_df.write.partitionBy(*partition_columns).options(**options)

    def _numbers(self, periods: Collection[date]) -> list[int]:
        return [
            int(period.strftime(PARTITION_FORMATS[len(self.partitions)]))
            for period in periods
        ]

    def _folders_around(self, periods: Collection[date]) -> list[str]:
        """Return the existing directories covering `periods`. Other writers may have zero-padded partition values."""
        levels = (
            self.partitions
            if len(periods) <= FEW_PARTITIONS_THRESHOLD
            else self.partitions[:2]
        )
        patterns = {
            "/".join(
                f"{level}={{{value},{value:02d}}}"
                for level, value in zip(levels, period.timetuple())
            )
            for period in periods
        }
        return [
            path
            for pattern in sorted(patterns)
            for path in folders.glob_paths(self.spark, f"{self.path}/{pattern}")
        ]


def list_month_starts(years: tuple[int, int]) -> list[date]:
    """Return the first day of every month in an inclusive range of years."""
    return [
        date(year, month, 1)
        for year in range(years[0], years[1] + 1)
        for month in range(1, 13)
    ]


def tick_table(spark: SparkSession, path: str) -> Table:
    """Return the tick table, partitioned by archive date and sorted by symbol and trade time."""
    sort_columns = ("symbol", normalize_epoch("timestamp"), "agg_trade_id")
    return Table(
        spark,
        path,
        schemas.TICKS_SCHEMA,
        DAILY_PARTITIONS,
        "archive_date",
        sort_columns,
    )


def bar_table(spark: SparkSession, path: str) -> Table:
    """Return the bar table, partitioned by month."""
    return Table(spark, path, schemas.BARS_SCHEMA)


def repaired_bar_table(spark: SparkSession, path: str) -> Table:
    """Return a bar table that also flags the bars added by a repair."""
    return Table(spark, path, schemas.REPAIRED_BARS_SCHEMA)


def training_table(spark: SparkSession, path: str) -> Table:
    """Return the labelled feature table, partitioned by month. Single-precision features are upcast on read."""
    return Table(spark, path, schemas.TRAINING_TABLE_SCHEMA)


def signal_table(spark: SparkSession, path: str) -> Table:
    """Return the table of per-bar model outputs, partitioned by month."""
    return Table(spark, path, schemas.SIGNALS_SCHEMA)


def save_report(report_df: DataFrame, folder: str) -> DataFrame:
    """Write `report_df` to a new `run=` partition under `folder`, keeping earlier runs, and read it back."""
    return folders.write_and_read(
        report_df, f"{folder}/run={folders.generate_run_id()}"
    )


def _encode_partition_key(partition_values: Iterable[Column]) -> Column:
    return reduce(lambda acc, value: acc.cast("long") * 100 + value, partition_values)
