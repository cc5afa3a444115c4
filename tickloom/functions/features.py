"""Column expressions that clean feature columns and assemble them into model inputs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    least,
    lit,
    nanvl,
    transform,
)

from tickloom.defaults import FEATURE_LIMIT, FEATURES
from tickloom.functions import ColumnOrName, as_column


def clean_feature(value: ColumnOrName, limit: float = FEATURE_LIMIT) -> Column:
    """Cast a feature to double, replace NaN and null with 0, and clip it (infinities too) to [-limit, limit]."""
    imputed = coalesce(nanvl(as_column(value).cast("double"), lit(0.0)), lit(0.0))
    return least(greatest(imputed, lit(-limit)), lit(limit))


def feature_array(feature_cols: Sequence[str] = FEATURES) -> Column:
    """Combine the raw feature columns into an array, in the order of `feature_cols`."""
    return array(*feature_cols)


def assemble_features(
    feature_cols: Sequence[str] = FEATURES, limit: float = FEATURE_LIMIT
) -> Column:
    """Combine the cleaned feature columns into an array, in the order of `feature_cols`.

    Uses a single `transform`: inlining the expression 40 times would generate code too large for the JVM to compile.
    """
    return transform(
        feature_array(feature_cols), lambda value: clean_feature(value, limit)
    )
