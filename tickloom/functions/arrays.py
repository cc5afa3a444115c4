"""Column expressions for arrays of consecutive time series values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, concat, lit, size, zip_with

from tickloom.functions import ColumnOrName


def nulls(count: int) -> Column:
    """Return an array of `count` nulls."""
    return array_repeat(lit(None), count)


def head_padded(array: ColumnOrName, count: int) -> Column:
    """Return the first `count` elements of an array, right-padded with nulls if it is shorter."""
    return F.slice(concat(array, nulls(count)), 1, count)


def tail_padded(array: ColumnOrName, count: int) -> Column:
    """Return the last `count` elements of an array, left-padded with nulls if it is shorter."""
    return F.slice(concat(nulls(count), array), size(array) + 1, count)


def map_with_previous(
    array: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(previous, current)` to each array element; `previous` is null for the first one."""
    previous = concat(nulls(1), F.slice(array, 1, size(array) - 1))
    return zip_with(previous, array, func)
