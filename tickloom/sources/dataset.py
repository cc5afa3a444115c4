"""Readers for an exchange's dataset directory, which holds one `NAME.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas

TABLE_SCHEMAS = {
    "download_requests": schemas.DOWNLOAD_REQUESTS_SCHEMA,
    "failure_log": schemas.FAILURE_LOG_SCHEMA,
    "legacy_tick_files": schemas.STORED_FILES_SCHEMA,
    "markets": schemas.MARKETS_SCHEMA,
    "model_weights": schemas.MODEL_WEIGHTS_SCHEMA,
    "scored_rows": schemas.SCORES_SCHEMA,
    "stored_bars": schemas.BARS_SCHEMA,
    "trade_archives": schemas.ARCHIVES_SCHEMA,
    "trade_ticks": schemas.TICKS_SCHEMA,
    "training_rows": schemas.FLOAT32_TRAINING_TABLE_SCHEMA,
}

# Maximum input bytes per micro-batch for each core in the cluster.
STREAM_BYTES_PER_CORE = 512 << 20
# By default, Spark silently skips files more than a week older than the newest one, which would drop backfilled files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the dataset directory."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    schema = TABLE_SCHEMAS[table_name]
    return (
        spark.read.schema(schema)
        .parquet(get_table_path(data_dir, table_name))
        .select(*schema.names)
    )


def load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's files as a stream, in arrival order."""
    # The streaming file source only accepts a single file via a glob pattern; the same glob also matches a directory.
    return read_parquet_stream(
        spark, f"{data_dir}/{{{table_name}.parquet}}", TABLE_SCHEMAS[table_name]
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files under `path` with an explicit schema and a bounded micro-batch size."""
    max_batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_batch_bytes, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.parquet(path).select(*schema.names)
