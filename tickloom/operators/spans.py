"""Merge a symbol's adjacent time spans into runs (gaps and islands), such as trade bursts or idle periods.

Runs are first built within each time block. Only a block's first and last runs can extend into another
block, so only those two go through the symbol-wide window.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when

from tickloom.operators.blocks import BLOCK_KEYS


class SpanMergeRule(NamedTuple):
    """Defines when a span extends the previous run and how the remaining columns are aggregated.

    A span extends the run if `continues(previous end_time, start_time)` is true and the `alike` columns match.
    `measures` are aggregates aliased to their input column names, so that they can be applied repeatedly.
    """

    continues: Callable[[Column, Column], Column]
    measures: Sequence[Column]
    alike: Sequence[str] = ()


def merge_spans_within_blocks(spans: DataFrame, rule: SpanMergeRule) -> DataFrame:
    """Merge non-overlapping spans (`symbol`, `block`, `start_time`, `end_time`) into runs within each block."""
    window = Window.partitionBy(*BLOCK_KEYS).orderBy("start_time")
    return _merge(spans, BLOCK_KEYS, window, lit(True), rule)


def merge_runs_across_blocks(runs: DataFrame, rule: SpanMergeRule) -> DataFrame:
    """Merge runs from `merge_spans_within_blocks` that were split at a block boundary."""
    block_window = Window.partitionBy(*BLOCK_KEYS)
    start = col("start_time")
    is_interior = (start > F.min(start).over(block_window)) & (
        start < F.max(start).over(block_window)
    )
    keyed_df = runs.withColumn("_lane", when(is_interior, col("block")))
    window = Window.partitionBy("symbol", "_lane").orderBy("start_time")
    crosses_boundary = lag("block").over(window) != col("block")
    return _merge(keyed_df, ["symbol", "_lane"], window, crosses_boundary, rule).drop(
        "_lane"
    )


def _merge(
    spans: DataFrame,
    keys: Sequence[str],
    window: WindowSpec,
    can_merge: Column,
    rule: SpanMergeRule,
) -> DataFrame:
    continues_run = can_merge & rule.continues(
        lag("end_time").over(window), col("start_time")
    )
    for name in rule.alike:
        continues_run &= lag(name).over(window) == col(name)
    run_starts_df = spans.withColumn(
        "_run", when(continues_run, None).otherwise(col("start_time"))
    )
    run_ids_df = run_starts_df.withColumn(
        "_run", F.max("_run").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    bounds = [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    ]
    return (
        run_ids_df.groupBy(*keys, *rule.alike, "_run")
        .agg(*bounds, *rule.measures)
        .drop("_run")
    )
