"""Detect months of a table that contain corrupt files and exclude them from reads."""

import logging
import re
from collections.abc import Callable, Collection, Iterator
from dataclasses import replace
from datetime import date
from typing import NamedTuple, TypeVar

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    lit,
    make_date,
    regexp_extract,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tickloom.schemas import DATE, LONG, STRING, schema
from tickloom.session import create_small_dataframe
from tickloom.sources import files, folders
from tickloom.sources.tables import Table, save_report

FOOTERS_SCHEMA = schema(uri=STRING, rows=LONG, missing=ArrayType(STRING))
CORRUPTION_REPORT_SCHEMA = schema(month=DATE, reason=STRING)
CORRUPTION_REPORT_DIR = "_damage"
Result = TypeVar("Result")
log = logging.getLogger(__name__)


class MonthHealth(NamedTuple):
    """Health check result for one month: its corrupt files and the schema columns missing from any of its files."""

    damaged_files: list[str]
    missing_columns: frozenset[str]

    @property
    def readable(self) -> bool:
        """Whether the month has no corrupt files."""
        return not self.damaged_files


def check_month_health(
    table: Table, months: Collection[date] | None = None, decode: bool = True
) -> dict[date | None, MonthHealth]:
    """Return the health of each of `months` (default: all) that has files. An unpartitioned table has one key, None.

    A file is valid if its footer is readable and, with `decode`, the row count Spark reads matches the footer's.
    """
    files_df = _read_footers(_list_table_files(table, months), table).withColumn(
        "file", table.file_name("uri")
    )
    is_valid = col("rows").isNotNull()
    scan_df = table.monthly.scan(months if table.is_partitioned() else None, True)
    if decode and scan_df.inputFiles():
        grouped_by_file = scan_df.withColumn("uri", col("_metadata.file_path")).groupBy(
            "uri"
        )
        file_stats_df = folders.materialize(
            grouped_by_file.agg(count("*").alias("read"), checksum(table)), "decoded"
        )
        row_counts_df = file_stats_df.select(
            table.file_name("uri").alias("file"), "read"
        )
        files_df = files_df.join(row_counts_df, "file", "left")
        is_valid = col("rows").eqNullSafe(zeroifnull("read"))
    corrupt_files = sort_array(collect_list(when(~is_valid, col("file"))))
    monthly_df = files_df.groupBy(_month_from_file_path(table)).agg(
        corrupt_files, flatten(collect_set("missing"))
    )
    return {
        month: MonthHealth(file_names, frozenset(missing_columns))
        for month, file_names, missing_columns in monthly_df.collect()
    }


def get_month_fingerprints(table: Table) -> dict[date, int]:
    """Return a hash of each month's file names, sizes and modification times, without opening any files."""
    if not table.is_partitioned():
        return {}
    listing_df = _list_table_files(table, None).withColumn(
        "file", table.file_name("uri")
    )
    return dict(
        listing_df.groupBy(_month_from_file_path(table))
        .agg(bit_xor(xxhash64("file", "size", "modified")))
        .collect()
    )


def checksum(table: Table) -> Column:
    """Return an aggregate that forces Spark to decode every page of every column, exposing any corruption."""
    return F.max(F.hash(*table.schema.names)).alias("checksum")


def exclude_corrupt_months(
    table: Table, months: Collection[date] | None = None, decode: bool = True
) -> Table:
    """Check `months` (default: all) and return a view of `table` that skips those with corrupt files."""
    health_by_month = check_month_health(table, months, decode)
    corrupt_files_by_month = {
        month: health.damaged_files
        for month, health in health_by_month.items()
        if not health.readable
    }
    if corrupt_files_by_month:
        log.warning(
            "%s: passing over the unreadable months %s",
            table.path,
            sorted(map(str, corrupt_files_by_month)),
        )
    return replace(table.monthly, damage=corrupt_files_by_month)


def build_corruption_report(table: Table) -> DataFrame:
    """Return the `month` and `reason` for each month skipped by a view from `exclude_corrupt_months`."""
    rows = [
        {
            "month": month,
            "reason": f"{len(file_names)} unreadable file(s), the first being {table.path}/{file_names[0]}",
        }
        for month, file_names in table.damage.items()
    ]
    return create_small_dataframe(table.spark, rows, CORRUPTION_REPORT_SCHEMA)


def save_corruption_report(table: Table, folder: str) -> None:
    """Save the corruption report to `_damage` under `folder` if the view skips any months."""
    if table.damage:
        save_report(build_corruption_report(table), f"{folder}/{CORRUPTION_REPORT_DIR}")


def run_with_corruption_fallback(
    action: Callable[[], Result], fallback: Callable[[], Result]
) -> Result:
    """Run `action`, calling `fallback` only if it fails with a `FAILED_READ_FILE` error."""
    try:
        return action()
    except (Py4JJavaError, PySparkException) as error:
        read_error_match = re.search(r"\[FAILED_READ_FILE.*", str(error))
        if not read_error_match:
            raise
        log.warning("working around an unreadable file: %s", read_error_match[0])
    return fallback()


def run_on_readable_months(
    table: Table, job: Callable[[Table], Result], months: Collection[date] | None = None
) -> Result:
    """Run `job` on a view of the table that excludes months with corrupt Parquet footers.

    If a file with a valid footer turns out to be corrupt, retry with all corrupt months excluded. A healthy table
    is therefore read only once, and errors are not masked by ignoring all unreadable files.
    """
    footer_checked_table = (
        exclude_corrupt_months(table, months, decode=False)
        if table.is_partitioned()
        else table
    )
    return run_with_corruption_fallback(
        lambda: job(footer_checked_table),
        lambda: job(exclude_corrupt_months(table, months)),
    )


def _list_table_files(table: Table, months: Collection[date] | None) -> DataFrame:
    month_dirs = table.monthly.period_folders()
    roots = (
        [
            path
            for path, month in month_dirs.items()
            if months is None or month in months
        ]
        if month_dirs
        else [table.path]
    )
    return files.list_files(
        table.spark, [folders.as_uri(table.spark, root) for root in roots]
    )


def _month_from_file_path(table: Table) -> Column:
    """Parse the month's start date from the partition path in `file`; null for an unpartitioned table."""
    partition_values = (
        regexp_extract("file", rf"\b{level}=(\d+)/", 1).try_cast("int")
        for level in table.partitions[:2]
    )
    return make_date(*partition_values, lit(1))


def _read_footers(listing_df: DataFrame, table: Table) -> DataFrame:
    """Return each file's row count (`rows`) and `missing` schema columns; both are null if its footer is unreadable."""
    expected_columns = table.schema.names
    arrow_schema = to_arrow_schema(FOOTERS_SCHEMA)

    def read_footer(uri: str) -> dict:
        try:
            with files.open_file(uri) as file:
                parquet_file = pq.ParquetFile(file)
                missing_columns = [
                    name
                    for name in expected_columns
                    if name not in parquet_file.schema_arrow.names
                ]
                return {
                    "uri": uri,
                    "rows": parquet_file.metadata.num_rows,
                    "missing": missing_columns,
                }
        except (OSError, pa.ArrowException):
            return {"uri": uri}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [read_footer(uri) for uri in batch["uri"].to_pylist()], arrow_schema
            )

    return listing_df.mapInArrow(read_partition, FOOTERS_SCHEMA)
