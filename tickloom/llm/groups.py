"""Skew-resistant joins, group aggregates and running totals."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tickloom.operators.running import with_prefix_sums
from tickloom.session import get_shuffle_partitions
from tickloom.sources.folders import scratch_folder, write_and_read

Materializer = Callable[[DataFrame], DataFrame]

# A broadcast table of this many ids takes about 64 MB.
MAX_BROADCAST_IDS = 1_000_000


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that truncates a DataFrame's lineage by writing it to shared storage. Files are deleted on exit."""
    with scratch_folder(spark) as folder:
        counter = count()
        yield lambda df: write_and_read(df, f"{folder}/{next(counter)}")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: str,
    **values: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add aggregates over the rows with the same non-null `key`, e.g. `total=(F.sum, "size")`.

    Each aggregate function must be able to merge its own partial results. Rows are salted by `spread_by`, and only
    one partial aggregate per key and salt is merged, so no task has to process a whole group.
    """
    salted = _with_salt(rows, spread_by).repartition(key, "_salt")
    partials = salted.groupBy(key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in values.items())
    )
    key_window = Window.partitionBy(key)
    merged = partials.withColumns(
        {name: agg_fn(name).over(key_window) for name, (agg_fn, _) in values.items()}
    )
    return salted.join(merged, [key, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join `rows`, salted by `spread_by`, to `lookup`, replicating lookup rows only for the salts their key occurs with."""
    salted = _with_salt(rows, spread_by)
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def with_running_total(
    rows: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    materialize: Materializer,
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows with the same `keys`, which may be null.

    Range partitioning splits large groups into blocks. The sampled boundaries balance the load and do not affect the result.
    """
    grouped = rows.withColumn("_group", F.struct(lit(True), *keys))
    partitioned = materialize(
        grouped.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    return with_prefix_sums(
        partitioned, value, order_by, {output_col: ["_group"]}, ["_block"]
    ).drop("_group", "_block")


def row_key(id_col: str, *content: Column | str) -> Column:
    """Build a non-null key that distinguishes rows even if their id is null or repeated. Exact duplicates share a key."""
    return F.struct(
        col(id_col).cast("long").alias("id"), xxhash64(*content).alias("content")
    )


def join_results(rows: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left-join the columns of `results` onto `rows`. `results` must have at most one row per value of its `key` column."""
    key_col = temp_column_name()
    result_cols = [column for column in results.columns if column != "key"]
    keyed = rows.withColumn(key_col, key).drop(*result_cols)
    return keyed.join(results.withColumnRenamed("key", key_col), key_col, "left").drop(
        key_col
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, computing the struct once."""
    struct_col = temp_column_name()
    struct_df = rows.withColumn(struct_col, struct)
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def filter_by_ids(
    rows: DataFrame, ids: DataFrame, keep: bool, column: str = "doc_id"
) -> DataFrame:
    """Keep (or drop, if `keep` is false) the rows whose `column` is in `ids`. Small id sets are broadcast to avoid a shuffle."""
    ids = ids.select(column)
    lookup = broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return rows.join(
        lookup, rows[column] == ids[column], "left_semi" if keep else "left_anti"
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt", pmod(F.hash(spread_by), lit(get_shuffle_partitions(rows.sparkSession)))
    )
