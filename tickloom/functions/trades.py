"""Column expressions for individual trades."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tickloom.functions import ColumnOrName, as_column
from tickloom.functions.clock import MAX_EPOCH_MS, trade_date


def trade_direction(is_buyer_maker: ColumnOrName = "is_buyer_maker") -> Column:
    """Return -1 for a taker sell (the buyer was the maker), and 1 for a taker buy or an unknown side."""
    return when(as_column(is_buyer_maker), -1).otherwise(1).cast("tinyint")


def signed_volume(
    quantity: ColumnOrName = "quantity", is_buyer_maker: ColumnOrName = "is_buyer_maker"
) -> Column:
    """Return the quantity, negated for a taker sell. Preserves the data type."""
    quantity_col = as_column(quantity)
    return when(as_column(is_buyer_maker), -quantity_col).otherwise(quantity_col)


def is_priced_trade() -> Column:
    """Check that a tick has a non-null timestamp and a positive price and quantity."""
    return col("timestamp").isNotNull() & (col("price") > 0) & (col("quantity") > 0)


def traded_between(start_ms: int, end_ms: int) -> Column:
    """Check that a tick's timestamp is in [start_ms, end_ms), in a form that allows Parquet predicate pushdown."""
    timestamp = col("timestamp")
    in_ms_range = timestamp.between(start_ms, min(end_ms - 1, MAX_EPOCH_MS))
    return in_ms_range | timestamp.between(
        max(start_ms * 1000, MAX_EPOCH_MS + 1), end_ms * 1000 - 1
    )


def is_late() -> Column:
    """Check whether a tick arrived in an archive dated after its trade date; null if the timestamp is null."""
    return trade_date() < col("archive_date")
