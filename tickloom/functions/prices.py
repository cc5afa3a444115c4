"""Column expressions for the technical indicators and the label."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import log, try_divide, when

from tickloom.defaults import BUY, LABEL_THRESHOLD, SELL, WAIT
from tickloom.functions import ColumnOrName, as_column

BASIS_POINTS = 10_000


def log_return(previous: Column, close: Column) -> Column:
    """Return ln(close / previous) with IEEE 754 semantics: infinite if one price is zero, NaN if both are."""
    ratio = try_divide(close, previous)
    div_by_zero_result = when(close == 0, math.nan).when(close > 0, math.inf)
    return (
        when(previous == 0, div_by_zero_result)
        .when(ratio == 0, -math.inf)
        .otherwise(log(ratio))
    )


def finite_log_return(previous: ColumnOrName, close: ColumnOrName) -> Column:
    """Return ln(close / previous), or null unless both prices are positive."""
    return log(try_divide(close, previous))


def gain(previous: Column, close: Column) -> Column:
    """Return the price increase: 0 if the price did not rise, null if either price is null."""
    return when(close > previous, close - previous).when(close <= previous, 0.0)


def loss(previous: Column, close: Column) -> Column:
    """Return the price decrease: 0 if the price did not fall, null if either price is null."""
    return gain(close, previous)


def strength_index(average_gain: Column, average_loss: Column) -> Column:
    """Return the relative strength index (RSI), from 0 to 100; NaN if both averages are 0."""
    total_movement = average_gain + average_loss
    return when(total_movement == 0, math.nan).otherwise(
        try_divide(average_gain, total_movement) * 100
    )


def flow_imbalance(
    delta_volume: ColumnOrName = "delta_volume", volume: ColumnOrName = "volume"
) -> Column:
    """Return the order flow imbalance (OFI): net taker buy volume over total volume, or 0 if there is no volume."""
    return when(as_column(volume) > 0, try_divide(delta_volume, volume)).otherwise(0.0)


def relative_move(
    close: ColumnOrName = "close", future_close: ColumnOrName = "future_close"
) -> Column:
    """Return the forward return, future_close / close - 1; null if the close is 0."""
    return try_divide(future_close, close) - 1


def direction_label(
    close: ColumnOrName = "close",
    future_close: ColumnOrName = "future_close",
    threshold: float = LABEL_THRESHOLD,
) -> Column:
    """Label a row BUY or SELL if the forward return is strictly beyond `threshold`, otherwise (or if null) WAIT."""
    current = as_column(close)
    future = as_column(future_close)
    label = when(future > current * (1 + threshold), BUY).when(
        future < current * (1 - threshold), SELL
    )
    return label.otherwise(WAIT).cast("tinyint")
