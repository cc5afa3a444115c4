"""Hadoop FileSystem utilities and helpers for staging data in the shared checkpoint directory."""

import json
import math
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tickloom.session import is_local_mode

# Matches names that Spark does not treat as hidden.
VISIBLE_FILES_GLOB = "[!_.]*"
MAX_MOVE_THREADS = 32
# Staged data is mostly numeric, so disabling dictionary encoding gives faster writes and smaller files.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": False}


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.exists(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves identically on every executor."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_filesystem(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to `target`, atomically if the filesystem supports it."""
    filesystem, source_path = _resolve_filesystem(spark, source)
    _, target_path = _resolve_filesystem(spark, target)
    if not (
        filesystem.mkdirs(target_path.getParent())
        and filesystem.rename(source_path, target_path)
    ):
        raise OSError(f"could not move {source} to {target}")


def move_all(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Run `(source, target)` moves concurrently. Completed moves are skipped, so the call is idempotent."""

    def move_if_needed(source: str, target: str) -> None:
        try:
            if not exists(spark, target):
                move(spark, source, target)
        except (OSError, Py4JJavaError):
            if exists(spark, source):
                raise

    if moves:
        with ThreadPoolExecutor(
            min(MAX_MOVE_THREADS, math.ceil(len(moves) / MAX_MOVE_THREADS))
        ) as pool:
            list(pool.map(move_if_needed, *zip(*moves)))


def plan_merge_moves(
    spark: SparkSession, source: str, target: str
) -> list[tuple[str, str]]:
    """Return the fewest moves needed to merge the data under `source` into `target` without overwriting files."""
    moves = []
    for path in glob_paths(spark, f"{source}/{VISIBLE_FILES_GLOB}"):
        target_path = f"{target}/{path.rpartition('/')[2]}"
        moves += (
            plan_merge_moves(spark, path, target_path)
            if exists(spark, target_path)
            else [(path, target_path)]
        )
    return moves


def write_json_atomically(spark: SparkSession, path: str, content: object) -> None:
    """Write a small value to a new JSON file atomically, using a temporary file and a rename."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_filesystem(spark, temp_path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(json.dumps(content).encode())
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> object:
    """Read a value written by `write_json_atomically`."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's `spark.checkpoint.dir`.

    Only a session on one machine may do without the setting; it gets a folder that lasts as long as the process.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(_get_local_temp_dir().name).as_uri()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tickloom-", ignore_cleanup_errors=True)


def generate_run_id() -> str:
    """Generate a unique run ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique working directory path for one run, under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tickloom/{purpose}-{generate_run_id()}"


@contextmanager
def scratch_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a unique scratch directory path and delete the directory if the `with` block succeeds.

    On failure, the directory is kept for debugging or for recovery by the next run.
    """
    scratch_dir = (
        f"{parent}/{generate_run_id()}" if parent else new_work_dir(spark, "scratch")
    )
    yield scratch_dir
    filesystem, hadoop_path = _resolve_filesystem(spark, scratch_dir)
    filesystem.delete(hadoop_path, True)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write `frame` to the checkpoint directory and read it back.

    This truncates the lineage: the result survives executor loss, does not repeat side effects and is
    unaffected when its source tables are rewritten.
    """
    return write_and_read(frame, new_work_dir(frame.sparkSession, purpose))


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize `frame` for the duration of a `with` block.

    Unlike caching, this lets Spark size upstream tasks adaptively and reuse downstream shuffles.
    """
    with scratch_folder(frame.sparkSession) as staging_dir:
        yield write_and_read(frame, staging_dir, **COMPACT_PARQUET_OPTIONS)


def write_and_read(frame: DataFrame, path: str, **options) -> DataFrame:
    """Write `frame` as Parquet to the new directory `path` and read it back."""
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
