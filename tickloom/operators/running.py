"""Running totals and ranks over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickloom.session import get_shuffle_partitions

MAX_VALUE_BLOCKS = 20_000


def with_prefix_sums(
    df: DataFrame,
    value: Column,
    order_by: Sequence[Column | str],
    groups: Mapping[str, Sequence[str]],
    block_cols: Sequence[str] = ("block",),
) -> DataFrame:
    """For each `name: keys` in `groups`, add the exclusive prefix sum of `value` over rows with the same keys.

    The first of `block_cols` splits the `order_by` ordering into contiguous ranges, and each later one subdivides
    them. Rows are summed within their innermost block, and only one total per block is passed to the next level.
    Rows with a null key or block are dropped.
    """

    def sum_preceding(keys: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    if not block_cols:
        return df.withColumns(
            {name: sum_preceding(keys) for name, keys in groups.items()}
        )
    partition_keys = [
        *dict.fromkeys(key for keys in groups.values() for key in keys),
        *block_cols,
    ]
    # Apply the join's implicit not-null filter up front so both sides share an input that Spark computes only once.
    df = df.where(" AND ".join(f"`{key}` IS NOT NULL" for key in partition_keys))
    totals_df = df.groupBy(*partition_keys).agg(F.sum(value).alias("_total"))
    offsets_df = with_prefix_sums(
        totals_df, col("_total"), block_cols[-1:], groups, block_cols[:-1]
    ).drop("_total")
    joined_df = df.withColumn("_inside", sum_preceding(partition_keys)).join(
        offsets_df, partition_keys
    )
    return joined_df.withColumns(
        {name: col(name) + col("_inside") for name in groups}
    ).drop("_inside")


def with_row_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `position`, a zero-based row number per group. Requires a `block` column; see `with_prefix_sums`."""
    return with_prefix_sums(df, lit(1), order_by, {"position": keys})


def with_quantile_blocks(df: DataFrame, column: str, like: DataFrame) -> DataFrame:
    """Add `block` by bucketing a numeric column on its approximate quantiles in `like`.

    The split points only affect load balancing. Equal values always fall in the same block.
    """
    num_blocks = min(4 * get_shuffle_partitions(df.sparkSession), MAX_VALUE_BLOCKS)
    quantiles = like.approxQuantile(
        column, [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
    )
    splits = [-float("inf"), *sorted({0.0, *quantiles}), float("inf")]
    return Bucketizer(splits=splits, inputCol=column, outputCol="block").transform(df)
