"""Date and time expressions. Timestamps are UTC `timestamp_ntz` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    pmod,
    trunc,
    unix_millis,
    when,
    window,
    year,
)

from tickloom.defaults import DAY_MS
from tickloom.functions import ColumnOrName, as_column

# Epoch values above this are treated as microseconds; as milliseconds they would be after the year 5000.
MAX_EPOCH_MS = 10**14
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact over the full 64-bit range."""
    return call_function("div", as_column(dividend), lit(divisor))


def milliseconds(count: int) -> Column:
    """Return an interval literal of `count` milliseconds."""
    return expr(f"INTERVAL '{count // 1000}.{count % 1000:03d}' SECOND")


def normalize_epoch(timestamp: ColumnOrName) -> Column:
    """Normalise an epoch value in milliseconds or microseconds to milliseconds, detecting the unit per row."""
    value = as_column(timestamp)
    return when(value > MAX_EPOCH_MS, integer_divide(value, 1000)).otherwise(value)


def from_epoch_ms(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return expr(EPOCH) + milliseconds(1) * as_column(epoch_ms)


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of `step`."""
    return as_column(value) - pmod(value, lit(step))


def trade_time(timestamp: ColumnOrName = "timestamp") -> Column:
    """Convert a tick's raw epoch value to a timestamp, truncated to milliseconds."""
    return from_epoch_ms(normalize_epoch(timestamp))


def trade_date(timestamp: ColumnOrName = "timestamp") -> Column:
    """Convert a tick's raw epoch value to a UTC date."""
    return date_from_unix_date(floor(normalize_epoch(timestamp) / DAY_MS).cast("int"))


def ms_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole milliseconds from `start` to `end`."""
    return integer_divide(as_column(end) - as_column(start), milliseconds(1))


def to_epoch_ms(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole epoch milliseconds."""
    return ms_between(expr(EPOCH), timestamp)


def period_start(timestamp: ColumnOrName, duration_ms: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `timestamp`.

    Spark allows only one time window expression per projection, and drops rows with a null timestamp.
    """
    return window(timestamp, f"{duration_ms} milliseconds")["start"]


def midnight(day: date | None) -> Column:
    """Return a timestamp literal for the start of `day`, or null if it is None."""
    return lit(day and day.isoformat()).cast("timestamp_ntz")


def start_of_month(timestamp: ColumnOrName = "datetime") -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return a sequential month number, so that consecutive calendar months differ by one."""
    day = as_column(timestamp).cast("date")
    return year(day) * 12 + month(day)


def utc_now() -> Column:
    """Return the current UTC timestamp."""
    return from_epoch_ms(unix_millis(current_timestamp()))
