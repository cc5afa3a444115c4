"""Read and write Zstandard-compressed web archives (`.warc.zst`). Each task processes one archive at a time."""

import io
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType

from tickloom.llm.groups import (
    join_results,
    salted_join,
    with_group_aggregates,
    workspace,
)
from tickloom.llm.text import content_digest, sanitize_text
from tickloom.llm.warc_format import (
    Record,
    WarcError,
    format_record,
    read_records,
    sha1_base32,
    start_archive,
)
from tickloom.schemas import BINARY, LONG, STRING, schema
from tickloom.sources import files, folders

ARCHIVE_SUFFIX = ".warc.zst"
PAGE_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES_SCHEMA = schema(uri=STRING, records=LONG, bytes=LONG)
RECORDS_SCHEMA = schema(
    uri=STRING,
    offset=LONG,
    record_id=STRING,
    record_type=STRING,
    url=STRING,
    refers_to=STRING,
    headers=MapType(STRING, STRING),
    payload=BINARY,
    payload_digest=STRING,
    error=STRING,
)

# Each archive's compression dictionary is trained on its first records, up to this many bytes.
SAMPLE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
RECORD_OVERHEAD_BYTES = 2_048


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the `uri` of every archive under `folder`."""
    return files.list_files(spark, [folders.as_uri(spark, folder)]).where(
        col("uri").endswith(ARCHIVE_SUFFIX)
    )


def read_archives(
    archives: DataFrame, strict: bool = True, max_record_bytes: int = 1 << 28
) -> DataFrame:
    """Return one `RECORDS_SCHEMA` row per record; `offset` is the byte offset of the record's frame.

    Each file is streamed from its `uri` in `archives`. For storage that only Spark can access, also include a
    `content` column, as produced by the `binaryFile` source. `payload` is the record block without HTTP headers and
    `payload_digest` is its base32 SHA-1; both are null for revisit records (see `resolve_revisits`).

    An empty file, invalid dictionary, corrupt or oversized frame, missing header, or length or digest mismatch
    fails the job. If `strict` is false, each produces a row with `error` set, and the other records are still read.
    """
    columns = ["uri", "content"] if "content" in archives.columns else ["uri"]
    return archives.select(*columns).mapInArrow(
        partial(_read_partition, strict=strict, max_bytes=max_record_bytes),
        RECORDS_SCHEMA,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`: a struct of `columns` from the record that each revisit refers to, or null for other records."""
    originals_by_id = records.where(col("record_type") != "revisit").groupBy(
        col("record_id").alias("refers_to")
    )
    lookup_df = originals_by_id.agg(first(struct(*columns)).alias("original"))
    return salted_join(
        records.drop("original"),
        lookup_df,
        "refers_to",
        spread_by="record_id",
        how="left",
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new folder and return one row per archive.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` is written as a
    response record and the others as revisit records that refer to it. A null `html` becomes an empty payload, a
    null `url` becomes `about:blank`, and a page with a null `page_id` is never the target of a revisit. Duplicate
    rows produce duplicate records, and other columns are ignored.

    Writes are atomic and idempotent: a retried task rewrites the same files, so none are lost or duplicated.
    """
    spark = pages.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    payload = sanitize_text("html").cast("binary").alias("payload")
    payloads_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    join_key = struct("page_id", content_digest(col("payload")).alias("digest"))
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_fn = partial(
        _write_partition,
        folder=folders.as_uri(spark, folder),
        archive_bytes=archive_bytes,
        date=date,
    )
    with workspace(spark) as materialize:
        digests_df = materialize(
            payloads_df.where(length("payload") >= min_revisit_bytes).select(
                join_key.alias("key")
            )
        )
        first_ids_df = with_group_aggregates(
            digests_df.select("key", "key.*"),
            "digest",
            "page_id",
            first_id=(F.min, "page_id"),
        )
        revisits_df = first_ids_df.where(
            ~col("page_id").eqNullSafe(col("first_id"))
        ).select("key", "first_id")
        sorted_df = join_results(
            payloads_df, join_key, revisits_df
        ).sortWithinPartitions("page_id", "url", "payload")
        return folders.write_and_read(
            sorted_df.mapInArrow(write_fn, ARCHIVES_SCHEMA), f"{folder}/_archives"
        )


def _read_partition(
    batches: Iterator[pa.RecordBatch], strict: bool, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = []
    buffered_bytes = 0
    arrow_schema = to_arrow_schema(RECORDS_SCHEMA)
    for archive in _rows(batches):
        uri = archive["uri"]
        source = (
            io.BytesIO(archive["content"] or b"")
            if "content" in archive
            else files.open_file(uri)
        )
        with io.BufferedReader(source, files.COPY_BUFFER_BYTES) as stream:
            for offset, record in read_records(stream, max_bytes):
                if strict and isinstance(record, WarcError):
                    raise WarcError(f"{uri} at byte {offset}: {record}")
                rows.append({"uri": uri, "offset": offset, **_record_to_row(record)})
                buffered_bytes += RECORD_OVERHEAD_BYTES + len(
                    rows[-1].get("payload") or b""
                )
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, arrow_schema)


def _record_to_row(record: Record | WarcError) -> dict:
    if isinstance(record, WarcError):
        return {"error": str(record)}
    headers, payload = record
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "payload": payload,
        "payload_digest": None if payload is None else sha1_base32(payload),
    }


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int, date: str
) -> Iterator[pa.RecordBatch]:
    records = (_build_record(date=date, **page) for page in _rows(batches))
    manifest = []
    while samples := _take_up_to_bytes(records, min(SAMPLE_BYTES, archive_bytes)):
        archive_header, compressor = start_archive(samples)
        frames = [compressor.compress(record) for record in samples]
        frames += _take_up_to_bytes(
            map(compressor.compress, records), archive_bytes - sum(map(len, frames))
        )
        uri = files.join_uri(
            folder,
            f"pages-{TaskContext.get().partitionId():06d}-{len(manifest):04d}{ARCHIVE_SUFFIX}",
        )
        content = b"".join([archive_header, *frames])
        files.write_file_atomically(io.BytesIO(content), uri)
        manifest.append({"uri": uri, "records": len(frames), "bytes": len(content)})
    yield pa.RecordBatch.from_pylist(manifest, to_arrow_schema(ARCHIVES_SCHEMA))


def _build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    first_id: int | None,
    date: str,
) -> bytes:
    digest = sha1_base32(payload)
    is_revisit = first_id is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        PAGE_HEADER: page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(first_id, digest) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(
        headers, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _take_up_to_bytes(chunks: Iterator[bytes], byte_budget: int) -> list[bytes]:
    """Consume chunks until their total size reaches `byte_budget`. The last chunk may exceed the budget."""
    taken = []
    while byte_budget > 0 and (chunk := next(chunks, None)) is not None:
        taken.append(chunk)
        byte_budget -= len(chunk)
    return taken
