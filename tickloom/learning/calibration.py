"""Temperature scaling: fit the logit divisor that minimises a model's loss on its logged outcomes.

The mean loss has a single minimum, and its gradient is a very smooth function of the log temperature.
A single pass therefore sums the gradient at fixed Chebyshev nodes for all models at once, and the minimum is
found from the interpolating polynomial. An iterative search would scan the prediction log once per step.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.polynomial import Chebyshev, chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    exp,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tickloom.functions.scores import (
    LOGITS,
    cross_entropy,
    select_by_class,
    shift_logits,
)
from tickloom.schemas import DOUBLE

TEMPERATURE_RANGE = (0.05, 20.0)
# Enough points for the interpolation to be as precise as the gradient sums themselves.
NUM_GRID_POINTS = 64
LOG_TEMPERATURE_GRID = np.interp(
    chebyshev.chebpts2(NUM_GRID_POINTS), (-1, 1), np.log(TEMPERATURE_RANGE)
)
BISECTION_STEPS = 50


def fit_temperatures(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit the optimal `temperature` per group and report the mean loss before and after scaling.

    The temperature is 1 if the loss does not depend on it.
    """
    shifted_df = scored_df.select(
        *keys,
        "target",
        *[logit.alias(name) for name, logit in zip(LOGITS, shift_logits())]
    )
    grid_df = shifted_df.select(
        "*", posexplode(lit(np.exp(LOG_TEMPERATURE_GRID))).alias("probe", "temperature")
    )
    gradients_df = grid_df.groupBy(*keys, "probe").agg(
        F.sum(_loss_slope()).alias("slope")
    )
    sorted_points = sort_array(collect_list(struct("probe", "slope")))
    curves_df = gradients_df.groupBy(*keys).agg(sorted_points["slope"].alias("slopes"))
    fitted_df = curves_df.select(
        *keys, arrow_udf(_best_temperatures, DOUBLE)("slopes").alias("temperature")
    )

    raw_loss = avg(cross_entropy())
    scaled_loss = avg(
        cross_entropy([col(name) / col("temperature") for name in LOGITS])
    )
    grouped = shifted_df.join(fitted_df, list(keys)).groupBy(*keys, "temperature")
    summary_df = grouped.agg(
        count("*").alias("row_count"),
        raw_loss.alias("loss_before"),
        least(raw_loss, scaled_loss).alias("loss_after"),
    )
    return summary_df.select(
        *keys, "row_count", "temperature", "loss_before", "loss_after"
    )


def _loss_slope() -> Column:
    """Return the target logit minus the expected logit, a positive multiple of the row's loss gradient."""
    wait, buy, sell = logits = [col(name) for name in LOGITS]
    exp_wait, exp_buy, exp_sell = (exp(logit / col("temperature")) for logit in logits)
    expected_logit = (wait * exp_wait + buy * exp_buy + sell * exp_sell) / (
        exp_wait + exp_buy + exp_sell
    )
    return select_by_class("target", logits) - expected_logit


def _best_temperatures(curves: pa.Array) -> pa.Array:
    return pa.array(
        [_bisect_temperature(np.array(gradients)) for gradients in curves.to_pylist()],
        pa.float64(),
    )


def _bisect_temperature(gradients: np.ndarray) -> float:
    if not gradients.any():
        return 1.0
    if gradients[0] >= 0 or gradients[-1] <= 0:
        return TEMPERATURE_RANGE[0 if gradients[0] >= 0 else 1]
    interpolant = Chebyshev.fit(LOG_TEMPERATURE_GRID, gradients, NUM_GRID_POINTS - 1)
    crossing_index = int(np.argmax(gradients >= 0))
    low, high = LOG_TEMPERATURE_GRID[crossing_index - 1 : crossing_index + 1]
    for _ in range(BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (mid, high) if interpolant(mid) < 0 else (low, mid)
    return float(np.clip(np.exp(high), *TEMPERATURE_RANGE))
