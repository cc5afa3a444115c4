"""Single-pass estimates using mergeable sketches, for sizing decisions that do not need exact results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from tickloom.functions.clock import start_of_month, trade_date, integer_divide
from tickloom.operators.ticks import with_trade_time_ms

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14


def approx_quantiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    levels: Sequence[int],
    out_of: int,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the exact value `count` and an `estimate` of the `level / out_of` quantile, per key and `level`.

    The estimate is always an input value, and its rank error is at most `count / accuracy`.
    """
    estimates = percentile_approx(
        value_col, [level / out_of for level in levels], accuracy
    )
    aggregated_df = df.groupBy(key_col).agg(
        count(value_col).alias("count"), estimates.alias("estimates")
    )
    exploded_df = aggregated_df.select(
        "*", posexplode(lit(list(levels))).alias("index", "level")
    )
    return exploded_df.select(
        key_col,
        "level",
        "count",
        get("estimates", "index").cast("double").alias("estimate"),
    )


def trade_size_quantiles(ticks: DataFrame, per_mille: Sequence[int]) -> DataFrame:
    """Estimate quantiles of each symbol's positive trade quantities."""
    quantiles_df = approx_quantiles(
        ticks.where(col("quantity") > 0), "symbol", "quantity", per_mille, out_of=1_000
    )
    return quantiles_df.toDF("symbol", "per_mille", "trades", "quantity")


def estimate_grid_occupancy(ticks: DataFrame, widths_ms: Sequence[int]) -> DataFrame:
    """Compute the exact `grid_slots` and approximate `traded_slots` counts per symbol, month and bar width."""
    occupancy_structs = []
    for width_ms in widths_ms:
        slot = integer_divide("time_ms", width_ms)
        grid_slots = F.max(slot) - F.min(slot) + 1
        estimate = hll_sketch_estimate(hll_sketch_agg(slot, DISTINCT_SKETCH_BITS))
        occupancy_structs.append(
            struct(lit(width_ms), grid_slots, least(estimate, grid_slots))
        )
    grouped = with_trade_time_ms(ticks).groupBy(
        "symbol", start_of_month(trade_date()).alias("month")
    )
    occupancy_cols = inline("cells").alias("width_ms", "grid_slots", "traded_slots")
    return grouped.agg(array(*occupancy_structs).alias("cells")).select(
        "symbol", "month", occupancy_cols
    )
