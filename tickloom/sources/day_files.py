"""Read per-symbol tick folders with one Parquet file per day, where column types were inferred per file.

Spark's reader applies one schema to all files and cannot report which ones failed, so tasks open each file directly.
"""

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, regexp_replace, substring, when
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.schemas import (
    ARCHIVE_DAY_SCHEMA,
    STRING,
    TICK_CSV_SCHEMA,
    TICKS_SCHEMA,
    schema,
)
from tickloom.session import create_small_dataframe, repartition_for_parallelism
from tickloom.sources import files, folders

DAY_FILES_SCHEMA = schema(ARCHIVE_DAY_SCHEMA, uri=STRING)


def find_day_files(
    spark: SparkSession,
    symbols_by_path: Mapping[str, str],
    partition_columns: Sequence[str],
    file_name: str,
) -> DataFrame:
    """List the daily files under each symbol's folder as `DAY_FILES_SCHEMA` rows, ignoring non-matching paths."""
    sources = [
        {"root": folders.as_uri(spark, path).rstrip("/"), "symbol": symbol}
        for path, symbol in symbols_by_path.items()
    ]
    year, month, day, name = map(re.escape, [*partition_columns, file_name])
    pattern = rf"\A/{year}=((?!0000)\d{{4}})/{month}=(\d\d)/{day}=(\d\d)/{name}\z"
    relative_path = substring("uri", length("root") + 1, length("uri"))
    archive_date = when(
        relative_path.rlike(pattern),
        regexp_replace(relative_path, pattern, "$1-$2-$3").try_cast("date"),
    )
    listing_df = files.list_files(spark, [source["root"] for source in sources])
    symbol_files_df = listing_df.join(
        create_small_dataframe(spark, sources, schema(root=STRING, symbol=STRING)),
        "root",
    )
    return (
        symbol_files_df.withColumn("archive_date", archive_date)
        .select(*DAY_FILES_SCHEMA.names)
        .dropna()
    )


def validate_day_files(day_files_df: DataFrame) -> DataFrame:
    """Read each file in full and add a `reason` column with its validation error, or null if it is valid."""

    def get_validation_error(uri: str) -> str | None:
        try:
            for _ in _read_tick_batches(uri):
                pass
        except MemoryError:
            raise
        except (OSError, ValueError, pa.ArrowException) as error:
            return f"Convert error: {error}"
        return None

    def validate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "reason",
                pa.array(
                    map(get_validation_error, batch["uri"].to_pylist()), pa.string()
                ),
            )

    return repartition_for_parallelism(
        day_files_df.select(*DAY_FILES_SCHEMA.names), "uri"
    ).mapInArrow(validate_partition, schema(DAY_FILES_SCHEMA, reason=STRING))


def read_ticks(day_files_df: DataFrame) -> DataFrame:
    """Read ticks from files that have passed `validate_day_files`."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for symbol, archive_date, uri in zip(*batch.columns):
                for columns in _read_tick_batches(uri.as_py()):
                    key_columns = [
                        pa.repeat(key, len(columns[0]))
                        for key in (symbol, archive_date)
                    ]
                    yield pa.record_batch(key_columns + columns, TICKS_SCHEMA.names)

    return repartition_for_parallelism(
        day_files_df.select(*DAY_FILES_SCHEMA.names), "uri"
    ).mapInArrow(read_partition, TICKS_SCHEMA)


def _read_tick_batches(uri: str) -> Iterator[list[pa.Array]]:
    """Yield each batch's columns cast to the tick schema. The schema is validated even if the file has no rows."""
    expected_schema = to_arrow_schema(TICK_CSV_SCHEMA)
    with files.open_file(uri) as file:
        parquet_file, row_count = (
            pq.ParquetFile(file, page_checksum_verification=True),
            0,
        )
        for field in expected_schema:
            _cast_column(
                pa.RecordBatch.from_pylist([], parquet_file.schema_arrow), field
            )
        for batch in parquet_file.iter_batches(use_threads=False):
            row_count += len(batch)
            yield [_cast_column(batch, field) for field in expected_schema]
        if row_count != parquet_file.metadata.num_rows:
            raise ValueError(
                f"only {row_count} of {parquet_file.metadata.num_rows} rows can be read"
            )


def _cast_column(batch: pa.RecordBatch, field: pa.Field) -> pa.Array:
    """Validate a column and cast it to its expected type.

    Schema inference may have typed whole-number prices as integers and all-null columns as strings.
    """
    if batch.column_names.count(field.name) != 1:
        raise ValueError(f"the column {field.name} is missing or repeated")
    column = batch[field.name]
    if field.name == "agg_trade_id" and column.null_count:
        raise ValueError("a trade has no id")
    is_all_null_string = column.type in (
        pa.string(),
        pa.large_string(),
    ) and column.null_count == len(column)
    if not (
        column.type == field.type
        or (column.type, field.type) == (pa.int64(), pa.float64())
        or is_all_null_string
    ):
        raise ValueError(f"the column {field.name} holds {column.type}")
    return column.cast(field.type, safe=False)
