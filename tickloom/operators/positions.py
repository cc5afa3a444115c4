"""Backtest signals with at most one open position per symbol, and compute profit and drawdown.

Whether a signal is traded depends on all earlier signals, but only through the exit time of the open position.
A block has at most `holding_bars` candidates for its first trade, so each block precomputes its final exit time
for each candidate. A sequential pass over one row per block then resolves the actual first trades for each symbol,
after which all blocks select their trades in parallel.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull
from pyspark.sql.types import ArrayType

from tickloom.defaults import HOUR_MS, LOOKAHEAD
from tickloom.functions.clock import period_start
from tickloom.functions.prices import BASIS_POINTS, relative_move
from tickloom.operators.blocks import BLOCK_KEYS
from tickloom.schemas import LONG, STRING, TIME, schema
from tickloom.sources.folders import materialize

BLOCK_ENTRIES_SCHEMA = schema(symbol=STRING, block=TIME, first_signal=LONG)
BLOCK_TRANSITIONS_SCHEMA = schema(
    symbol=STRING, block=TIME, entered=ArrayType(TIME), left=ArrayType(TIME)
)


def take_positions(
    signals: DataFrame, holding_bars: int = LOOKAHEAD, block_ms: int = HOUR_MS
) -> DataFrame:
    """Return the `signals` that occur while their symbol has no open position, with a `block` column added.

    Each signal has an `entry_time` and an `exit_time` at most `holding_bars` bars later. The next position can
    open at or after that `exit_time`.
    """
    blocked_df = materialize(
        signals.withColumn("block", period_start("entry_time", block_ms)), "signals"
    )

    def compute_block_transitions(block: pa.Table) -> pa.Table:
        block = block.sort_by("entry_time")
        next_indices = _next_eligible_indices(block)
        last_indices = np.where(
            next_indices < len(block), next_indices, np.arange(len(block))
        )
        while not np.array_equal(
            jumped_indices := last_indices[last_indices], last_indices
        ):
            last_indices = jumped_indices
        time_columns = block["entry_time"][:holding_bars], block["exit_time"].take(
            last_indices[:holding_bars]
        )
        list_arrays = [
            pa.ListArray.from_arrays([0, len(column)], column.combine_chunks())
            for column in time_columns
        ]
        return pa.table(
            [*block.select(BLOCK_KEYS)[:1].columns, *list_arrays],
            BLOCK_TRANSITIONS_SCHEMA.names,
        )

    transitions_df = blocked_df.groupBy(*BLOCK_KEYS).applyInArrow(
        compute_block_transitions, BLOCK_TRANSITIONS_SCHEMA
    )
    entries_df = transitions_df.groupBy("symbol").applyInArrow(
        _resolve_block_entries, BLOCK_ENTRIES_SCHEMA
    )
    return (
        blocked_df.join(entries_df, BLOCK_KEYS)
        .groupBy(*BLOCK_KEYS)
        .applyInArrow(_select_block_trades, blocked_df.schema)
    )


def with_profit(positions: DataFrame) -> DataFrame:
    """Add `return_bp`, the symbol's cumulative `total_bp`, and `drawdown_bp` from its running peak (at least 0).

    `positions` is the output of `take_positions` and must have `direction`, `entry_price` and `exit_price`.
    """
    running_window = (
        Window.partitionBy(*BLOCK_KEYS)
        .orderBy("entry_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_blocks_window = (
        Window.partitionBy("symbol")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return_bp = (
        col("direction").cast("double")
        * BASIS_POINTS
        * relative_move("entry_price", "exit_price")
    )
    returns_df = positions.withColumn("return_bp", return_bp).withColumn(
        "gained", F.sum("return_bp").over(running_window)
    )
    within_block_df = materialize(
        returns_df.withColumn("best", F.max("gained").over(running_window)), "positions"
    )

    block_totals_df = within_block_df.groupBy(*BLOCK_KEYS).agg(
        F.sum("return_bp").alias("gained"), F.max("best").alias("best")
    )
    offsets_df = block_totals_df.withColumn(
        "start", zeroifnull(F.sum("gained").over(prior_blocks_window))
    )
    block_state_df = offsets_df.select(
        *BLOCK_KEYS,
        "start",
        F.max(col("start") + col("best")).over(prior_blocks_window).alias("peak"),
    )
    total = col("start") + col("gained")
    peak = greatest(lit(0.0), "peak", col("start") + col("best"))
    return within_block_df.join(block_state_df, BLOCK_KEYS).select(
        *positions.drop("block").columns,
        "return_bp",
        total.alias("total_bp"),
        (peak - total).alias("drawdown_bp"),
    )


def _next_eligible_indices(block: pa.Table) -> np.ndarray:
    """For each signal in a time-sorted block, return the index of the first signal at or after its exit time."""
    return np.searchsorted(
        block["entry_time"].to_numpy(), block["exit_time"].to_numpy()
    )


def _resolve_block_entries(passages: pa.Table) -> pa.Table:
    passages = passages.sort_by("block")
    last_exit_time = None
    first_signals = []
    for entry_times, exit_times in zip(
        passages["entered"].to_numpy(), passages["left"].to_numpy()
    ):
        first_signals.append(
            0
            if last_exit_time is None
            else np.searchsorted(entry_times, last_exit_time)
        )
        if first_signals[-1] < len(exit_times):
            last_exit_time = exit_times[first_signals[-1]]
    return passages.select(BLOCK_KEYS).append_column(
        "first_signal", pa.array(first_signals, pa.int64())
    )


def _select_block_trades(block: pa.Table) -> pa.Table:
    block = block.sort_by("entry_time")
    next_indices = _next_eligible_indices(block)
    index = block["first_signal"][0].as_py()
    is_traded = np.zeros(len(block), bool)
    while index < len(block):
        is_traded[index], index = True, next_indices[index]
    return block.filter(is_traded).drop_columns("first_signal")
