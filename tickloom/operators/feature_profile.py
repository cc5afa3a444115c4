"""Profile features to check whether the fixed scales and clipping limit still fit the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    isnan,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from tickloom.defaults import FEATURE_LIMIT, FEATURES
from tickloom.functions.clock import start_of_month
from tickloom.functions.features import clean_feature
from tickloom.functions.stats import is_finite
from tickloom.operators.sketches import approx_quantiles


def clipping_report(df: DataFrame, limit: float = FEATURE_LIMIT) -> DataFrame:
    """Report NaN, infinite and clipped counts per month and feature, with the mean and stddev after cleaning."""
    abs_value = F.abs("value")
    cleaned = clean_feature("value", limit)
    report = (
        _unpivot_features(df.withColumn("month", start_of_month()), "month")
        .groupBy("month", "feature")
        .agg(
            count("*").alias("row_count"),
            count_if(isnan("value")).alias("nan_count"),
            count_if(abs_value == float("inf")).alias("infinite_count"),
            count_if(is_finite("value") & (abs_value > limit)).alias("clipped_count"),
            avg(cleaned).alias("clean_mean"),
            stddev_pop(cleaned).alias("clean_stddev"),
        )
    )
    return report.withColumn("feature", _feature_name())


def feature_quantiles(df: DataFrame, per_mille: Sequence[int]) -> DataFrame:
    """Compute approximate quantiles of each raw feature's finite values."""
    finite_values = _unpivot_features(df).withColumn(
        "value", when(is_finite("value"), col("value"))
    )
    estimates = approx_quantiles(
        finite_values, "feature", "value", per_mille, out_of=1_000
    )
    return estimates.withColumn("feature", _feature_name()).toDF(
        "feature", "per_mille", "finite_count", "estimate"
    )


def _unpivot_features(df: DataFrame, *keys: str) -> DataFrame:
    """Unpivot to one row per feature `value`. Features are keyed by index, which is cheaper to group by than name."""
    return df.select(*keys, posexplode(array(*FEATURES)).alias("feature", "value"))


def _feature_name() -> Column:
    return get(lit(list(FEATURES)), "feature")
