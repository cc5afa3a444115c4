"""Joins that preserve the time locality of wide time series rows.

A feature row shares 90% of its values with the previous row, so adjacent rows compress well. A regular join
hash-partitions by timestamp and loses that compression. Partitioning by time bucket keeps adjacent rows together.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from tickloom.defaults import HOUR_MS
from tickloom.functions.clock import to_epoch_ms, integer_divide
from tickloom.session import estimate_num_partitions

TIME_BUCKET_MS = 6 * HOUR_MS


def join_by_time_range(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "full", "left_anti"] = "inner",
    time_col: str = "datetime",
    row_count: int | None = None,
) -> DataFrame:
    """Compute `left_df.join(right_df, keys, how)`, partitioned by time bucket. `keys` must include `time_col`.

    `row_count` determines the number of shuffle partitions. If it is omitted, `left_df` is counted first.
    """
    right_cols = (
        []
        if how == "left_anti"
        else [name for name in right_df.columns if name not in keys]
    )
    right_struct_df = right_df.select(
        *keys, struct(lit(True).alias("_present"), *right_cols).alias("_other")
    )
    union_df = left_df.unionByName(right_struct_df, allowMissingColumns=True)
    num_partitions = estimate_num_partitions(
        left_df.sparkSession, left_df.count() if row_count is None else row_count
    )
    bucketed_df = union_df.withColumn(
        "_stretch", integer_divide(to_epoch_ms(time_col), TIME_BUCKET_MS)
    )
    partitioned_df = bucketed_df.repartition(
        num_partitions, "_stretch", *[key for key in keys if key != time_col]
    )

    key_window = Window.partitionBy("_stretch", *keys)
    is_left = isnull("_other")
    keys_not_null = reduce(operator.and_, map(isnotnull, keys))
    matches_df = partitioned_df.withColumns(
        {
            "_matches": collect_list(when(keys_not_null, col("_other"))).over(
                key_window
            ),
            "_is_met": F.max(is_left & keys_not_null).over(key_window),
        }
    )
    join_filters = {
        "inner": is_left & (size("_matches") > 0),
        "left": is_left,
        "full": is_left | ~col("_is_met"),
        "left_anti": is_left & (size("_matches") == 0),
    }
    matches = when(is_left, col("_matches")).otherwise(array("_other"))
    joined_df = matches_df.where(join_filters[how]).withColumn(
        "_match", explode_outer(matches)
    )
    left_cols = [name for name in left_df.columns if name not in keys]
    return joined_df.select(
        *keys, *left_cols, *[col("_match")[name].alias(name) for name in right_cols]
    )
