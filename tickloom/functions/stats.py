"""Aggregates and ratios with well-defined results for empty or constant input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    covar_pop,
    lit,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from tickloom.defaults import CLASS_NAMES
from tickloom.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return numerator / denominator, or 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean of a group; null for empty input."""
    return try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has at least two distinct values. Avoids the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation; null if either column is constant. `x` and `y` must be null in the same rows."""
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y), clip_to_unit_range(corr)
    )


def clip_to_unit_range(value: Column) -> Column:
    """Clip a value to [-1, 1] to correct for floating-point error."""
    return when(F.abs(value) > 1, signum(value)).otherwise(value)


def class_counts(
    label: ColumnOrName = "target", pattern: str = "{}_rows"
) -> list[Column]:
    """Return one row count per class, aliased by formatting `pattern` with the class name."""
    return [
        count_if(as_column(label) == index).alias(pattern.format(name))
        for index, name in enumerate(CLASS_NAMES)
    ]
