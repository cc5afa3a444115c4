"""Spark session helpers. The library works in any session, regardless of its time zone or ANSI mode."""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TASKS_PER_CORE = 4
# Sorting this many feature rows takes about 200 MB of memory per task.
ROWS_PER_TASK = 500_000
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def create_local_session(
    cores: int | str = "*", memory: str = "8g", shuffle_partitions: int = 8
) -> SparkSession:
    """Create a local-mode session. On a cluster, let `spark-submit` configure the session instead."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tickloom")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", shuffle_partitions)
        .config("spark.sql.codegen.cache.maxEntries", 1_000)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the configured shuffle partition count, increased if needed so each task's rows fit in memory."""
    return max(get_shuffle_partitions(spark), math.ceil(row_count / ROWS_PER_TASK))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows whose size does not reflect their processing cost, such as file paths or URLs.

    The partition count is explicit because adaptive query execution would coalesce them into a single task.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    if is_local_mode(spark):
        num_partitions = min(
            num_partitions, TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    return rows.repartition(num_partitions, *keys)


def repartition_for_expansion(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that expand to many times their input size.

    A small shuffle partition count is kept as is; a large one is left to adaptive query execution to coalesce
    based on data size.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    has_few_partitions = (
        num_partitions <= TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return (
        rows.repartition(num_partitions, *keys)
        if has_few_partitions
        else rows.repartition(*keys)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame with the given schema from a small, possibly empty, sequence of in-memory rows."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for reuse within the block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def small_splits(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Temporarily cap the file split size at `max_bytes`, keeping the session's setting if it is lower."""
    original_value = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", original_value.strip().lower()
    ).groups()
    spark.conf.set(
        MAX_PARTITION_BYTES_KEY,
        min(max_bytes, int(number) * 1024 ** "bkmgtp".index(unit or "b")),
    )
    try:
        yield
    finally:
        spark.conf.set(MAX_PARTITION_BYTES_KEY, original_value)
