"""Autocorrelation and cross-symbol correlation of returns."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tickloom.defaults import HOUR_MS, LAGS, SECOND_MS
from tickloom.functions import stats
from tickloom.functions.arrays import map_with_previous
from tickloom.functions.clock import period_start, to_epoch_ms, integer_divide
from tickloom.functions.prices import finite_log_return
from tickloom.operators.indicators import build_bar_series
from tickloom.operators.labels import with_close_after_delay
from tickloom.schemas import DOUBLE, STRING, schema
from tickloom.session import repartition_for_expansion
from tickloom.sources.folders import materialize

SECONDS_PER_TILE = 2_048
SYMBOLS_PER_TILE = 256
SUM_COLUMNS = ("n", "x", "y", "xx", "yy", "xy")
# `level_x` is the value of x if it is constant within a tile, and null otherwise.
TILE_MOMENTS_SCHEMA = schema(
    symbol_a=STRING,
    symbol_b=STRING,
    **dict.fromkeys([*SUM_COLUMNS, "level_x", "level_y"], DOUBLE),
)


def autocorrelation(
    bars: DataFrame, max_lag: int = LAGS - 1, block_ms: int = HOUR_MS
) -> DataFrame:
    """Compute the autocorrelation of returns and squared returns per symbol and `lag` (in rows)."""
    series = build_bar_series(bars, before=max_lag + 1, block_ms=block_ms)
    returns = series.with_arrays(now=map_with_previous(col("close"), finite_log_return))
    lags = {f"lag_{lag}": ("now", -lag) for lag in range(1, max_lag + 1)}
    pairs = returns.rows("now", **lags).select(
        "symbol", "now", posexplode(array(*lags)).alias("index", "then")
    )
    is_valid_pair = col("now").isNotNull() & col("then").isNotNull()
    current = when(is_valid_pair, col("now"))
    lagged = when(is_valid_pair, col("then"))
    return pairs.groupBy("symbol", (col("index") + 1).alias("lag")).agg(
        count(current).alias("pairs"),
        stats.correlation(current, lagged).alias("return_corr"),
        stats.correlation(current * current, lagged * lagged).alias("square_corr"),
    )


def second_returns(bars: DataFrame) -> DataFrame:
    """Compute the log return (`value`) from the previous second's close, per symbol and epoch `second`."""
    valid_bars = bars.where(col("close") > 0).withColumn(
        "second", period_start("datetime", SECOND_MS)
    )
    closes = valid_bars.groupBy("symbol", "second").agg(
        max_by("close", "datetime").alias("close")
    )
    return with_close_after_delay(
        closes.withColumnRenamed("second", "datetime"), SECOND_MS
    ).select(
        "symbol",
        (integer_divide(to_epoch_ms("datetime"), SECOND_MS) + 1).alias("second"),
        finite_log_return("close", "future_close").alias("value"),
    )


def cross_correlations(
    bars: DataFrame,
    min_seconds: int = 10,
    seconds_per_tile: int = SECONDS_PER_TILE,
    symbols_per_tile: int = SYMBOLS_PER_TILE,
) -> DataFrame:
    """Compute pairwise correlations of one-second returns, over the seconds in which both symbols have a return.

    Uses block matrix multiplication: returns are packed into tiles of bounded size, tiles covering the
    same time range are multiplied, and the partial sums are aggregated per symbol pair.
    This avoids materializing a row for every pair and second.
    """
    tiles = _build_tiles(second_returns(bars), seconds_per_tile, symbols_per_tile)
    left = tiles.select("period", "tile", col("returns").alias("left"))
    left_tile_ids = explode(sequence(lit(0), "tile"))
    right = tiles.select(
        "period", left_tile_ids.alias("tile"), col("returns").alias("right")
    )
    repartitioned = repartition_for_expansion(right, "period", "tile")
    moments = (
        left.join(repartitioned, ["period", "tile"])
        .select("left", "right")
        .mapInArrow(_multiply_tiles, TILE_MOMENTS_SCHEMA)
    )

    has_variance = [
        (count(level) < count("*")) | stats.has_multiple_values(level)
        for level in ("level_x", "level_y")
    ]
    n, x, y, xx, yy, xy = (F.sum(name) for name in SUM_COLUMNS)
    corr = try_divide(
        xy - x * y / n, sqrt(F.abs(xx - x * x / n)) * sqrt(F.abs(yy - y * y / n))
    )
    pairs = moments.groupBy("symbol_a", "symbol_b").agg(
        n.cast("long").alias("seconds"),
        when(has_variance[0] & has_variance[1], stats.clip_to_unit_range(corr)).alias(
            "correlation"
        ),
    )
    return pairs.where(col("seconds") >= min_seconds)


def _build_tiles(
    returns: DataFrame, seconds_per_tile: int, symbols_per_tile: int
) -> DataFrame:
    """Group the `returns` of the symbols traded in each `period` into tiles, numbered in symbol order."""
    point = struct(pmod("second", lit(seconds_per_tile)).alias("offset"), "value")
    period = floor(col("second") / seconds_per_tile).alias("period")
    vectors = materialize(
        returns.groupBy(period, "symbol").agg(collect_list(point).alias("points")),
        "returns",
    )
    # Rank only the keys, so a single task receives a period's symbol names but not their returns.
    join_keys = ["period", "symbol"]
    rank = row_number().over(Window.partitionBy("period").orderBy("symbol")) - 1
    tiled = vectors.join(
        vectors.select(
            "period", "symbol", integer_divide(rank, symbols_per_tile).alias("tile")
        ),
        join_keys,
    )
    return tiled.groupBy("period", "tile").agg(
        collect_list(struct("symbol", "points")).alias("returns")
    )


class _Tile(NamedTuple):
    """Dense symbol-by-second matrices, with 0 for missing returns. `codes` index the distinct values in `levels`."""

    symbols: np.ndarray
    present: np.ndarray
    values: np.ndarray
    codes: np.ndarray
    levels: np.ndarray


def _multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            offsets = [
                tile.values.field("points").flatten().field("offset")
                for tile in (left, right)
            ]
            seconds = np.union1d(*offsets)
            a, b = _to_dense_tile(left.values, seconds), _to_dense_tile(
                right.values, seconds
            )
            n = a.present @ b.present.T
            x, xx, level_x = _compute_overlap_sums(a, b, n)
            y, yy, level_y = (matrix.T for matrix in _compute_overlap_sums(b, a, n.T))
            rows, columns = np.nonzero((n > 0) & (a.symbols[:, None] < b.symbols))
            moments = [
                matrix[rows, columns]
                for matrix in (n, x, y, xx, yy, a.values @ b.values.T, level_x, level_y)
            ]
            symbol_arrays = [
                pa.array(symbols, pa.string())
                for symbols in (a.symbols[rows], b.symbols[columns])
            ]
            yield pa.record_batch(
                symbol_arrays + [pa.array(m, from_pandas=True) for m in moments],
                names=TILE_MOMENTS_SCHEMA.names,
            )


def _to_dense_tile(returns: pa.StructArray, seconds: np.ndarray) -> _Tile:
    points = returns.field("points").flatten()
    columns = np.searchsorted(seconds, points.field("offset"))
    values = points.field("value").to_numpy()
    end_offsets = np.cumsum(pc.list_value_length(returns.field("points")).to_numpy())
    tile = _Tile(
        returns.field("symbol").to_numpy(False),
        *np.zeros((4, len(returns), len(seconds))),
    )
    for row, (row_columns, row_values) in enumerate(
        zip(np.split(columns, end_offsets[:-1]), np.split(values, end_offsets[:-1]))
    ):
        levels, tile.codes[row, row_columns] = np.unique(
            row_values, return_inverse=True
        )
        tile.levels[row, : len(levels)] = levels
        tile.present[row, row_columns] = 1
        tile.values[row, row_columns] = row_values
    return tile


def _compute_overlap_sums(
    tile: _Tile, other: _Tile, n: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sum, sum of squares and constant value (else NaN) of `tile` over each symbol pair's shared seconds.

    The check for constant values uses the integer codes because their sums are exact.
    """
    other_mask = other.present.T
    code_sums = tile.codes @ other_mask
    is_constant = n * (tile.codes**2 @ other_mask) == code_sums**2
    level = np.take_along_axis(
        tile.levels, (code_sums // np.maximum(n, 1)).astype(int), axis=1
    )
    return (
        tile.values @ other_mask,
        tile.values**2 @ other_mask,
        np.where(is_constant, level, np.nan),
    )
