"""Executor-side file access for formats that Spark's readers do not support."""

import re
import shutil
import uuid
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.schemas import LONG, STRING, schema
from tickloom.session import create_small_dataframe, repartition_for_parallelism

COPY_BUFFER_BYTES = 1 << 20
FILES_PER_BATCH = 10_000
# `root` is the listed folder, and `modified` is in nanoseconds since the epoch.
FILE_LISTING_SCHEMA = schema(root=STRING, uri=STRING, size=LONG, modified=LONG)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def join_uri(folder_uri: str, relative_path: str) -> str:
    """Append a URL-encoded file name or relative path to a folder URI."""
    return f"{folder_uri.rstrip('/')}/{quote(relative_path, safe='/=')}"


def open_file(uri: str) -> BinaryIO:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def get_file_size(uri: str) -> int | None:
    """Return the file size in bytes, or None if the file does not exist."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path).size


def write_file_atomically(source: BinaryIO, uri: str) -> None:
    """Stream `source` to a temporary file, then rename it to `uri` so that partial writes are never visible."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(parent_dir)
    sink = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with sink:
            shutil.copyfileobj(source, sink, COPY_BUFFER_BYTES)
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _iter_data_files(uri: str, recursive: bool) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(uri)
    entries = [filesystem.get_file_info(path)]
    if not entries[0].is_file:
        entries = filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True, recursive=recursive)
        )
    for entry in entries:
        relative_path = entry.path.removeprefix(path)
        if entry.is_file and not re.search(r"/[._]", relative_path):
            yield {
                "root": uri,
                "uri": uri + quote(relative_path, safe="/="),
                "size": entry.size,
                "modified": entry.mtime_ns,
            }


def list_files(
    spark: SparkSession, folder_uris: list[str], recursive: bool = True
) -> DataFrame:
    """List the non-hidden files in the folders as `FILE_LISTING_SCHEMA` rows, repartitioned for parallelism.

    Unlike Spark's file sources, this includes zero-byte files so that they can be reported as corrupt.
    """
    arrow_schema = to_arrow_schema(FILE_LISTING_SCHEMA)

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        roots = (
            root.rstrip("/") for batch in batches for root in batch["root"].to_pylist()
        )
        entries = (
            entry for root in roots for entry in _iter_data_files(root, recursive)
        )
        while rows := list(islice(entries, FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    roots_df = create_small_dataframe(
        spark, [{"root": uri} for uri in folder_uris], schema(root=STRING)
    )
    return repartition_for_parallelism(
        roots_df.mapInArrow(list_partition_files, FILE_LISTING_SCHEMA), "uri"
    )
