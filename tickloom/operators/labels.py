"""Forward-looking labels and forward return analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    isnan,
    lit,
    row_number,
    signum,
    stack,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickloom.defaults import (
    BUY,
    HOUR_MS,
    LABEL_THRESHOLD,
    LOOKAHEAD,
    LOOKAHEAD_MS,
    RSI_PERIOD,
    SELL,
)
from tickloom.functions import prices, stats
from tickloom.functions.clock import milliseconds, start_of_month
from tickloom.functions.prices import BASIS_POINTS, direction_label, relative_move
from tickloom.operators.bars import BAR_KEYS
from tickloom.operators.indicators import RSI_AVERAGES, build_bar_series, rsi_averages
from tickloom.operators.sketches import approx_quantiles

CLOSE_COLUMNS = ("close", "future_close")
# Conventional thresholds for the relative strength index (RSI).
OVERSOLD, OVERBOUGHT = 30, 70


def with_future_close(
    bars: DataFrame,
    lookahead: int = LOOKAHEAD,
    columns: Sequence[str] = (),
    block_ms: int = HOUR_MS,
) -> DataFrame:
    """Add the close `lookahead` rows ahead as `future_close`, dropping bars whose series ends before then."""
    series = build_bar_series(bars, after=lookahead, columns=columns, block_ms=block_ms)
    closes_df = series.rows(
        "datetime", "close", *columns, future_close=("close", lookahead)
    )
    return closes_df.where(col("future_close").isNotNull())


def with_close_after_delay(bars: DataFrame, delay_ms: int = LOOKAHEAD_MS) -> DataFrame:
    """Return the deduplicated bars that have both a close and a `future_close` exactly `delay_ms` later.

    Uses one aggregation instead of a self-join, so most pairs and duplicates are merged before the shuffle.
    """
    return pair_close_candidates(emit_close_candidates(bars, delay_ms))


def emit_close_candidates(bars: DataFrame, delay_ms: int = LOOKAHEAD_MS) -> DataFrame:
    """Emit each close twice: as `close` at its own timestamp, and as `future_close` at `delay_ms` earlier."""
    time = col("datetime")
    close = col("close")
    null = lit(None)
    stacked = stack(
        lit(2), time, close, null, time - milliseconds(delay_ms), null, close
    )
    return bars.where(close.isNotNull()).select(
        "symbol", stacked.alias("datetime", *CLOSE_COLUMNS)
    )


def merge_close_candidates(candidates: DataFrame) -> DataFrame:
    """Aggregate `emit_close_candidates` output to one row per symbol and timestamp."""
    return candidates.groupBy(*BAR_KEYS).agg(
        *[F.max(name).alias(name) for name in CLOSE_COLUMNS]
    )


def pair_close_candidates(candidates: DataFrame) -> DataFrame:
    """Merge `emit_close_candidates` output and keep the rows that have both `close` and `future_close`."""
    return merge_close_candidates(candidates).dropna(subset=CLOSE_COLUMNS)


def forward_labels(
    bars: DataFrame,
    lookahead: int = LOOKAHEAD,
    threshold: float = LABEL_THRESHOLD,
    block_ms: int = HOUR_MS,
) -> DataFrame:
    """Label each bar using the close `lookahead` rows ahead. Bars without a future close are dropped."""
    closes_df = with_future_close(bars, lookahead, block_ms=block_ms)
    return closes_df.withColumn("target", direction_label(threshold=threshold))


def label_balance(
    bars: DataFrame, lookaheads: Sequence[int], thresholds_bp: Sequence[int]
) -> DataFrame:
    """Compute each symbol's class counts for every lookahead and threshold in a single pass over the bars."""
    lead_specs = {
        f"close_{lookahead}": ("close", lookahead) for lookahead in lookaheads
    }
    count_structs = []
    for future_col, (_, lookahead) in lead_specs.items():
        labelled_count = count(future_col)
        for threshold_bp in thresholds_bp:
            label = direction_label("close", future_col, threshold_bp / BASIS_POINTS)
            buys = count_if(label == BUY)
            sells = count_if(label == SELL)
            counts = [
                labelled_count - buys - sells,
                buys,
                sells,
                count("*") - labelled_count,
            ]
            count_structs.append(struct(lit(lookahead), lit(threshold_bp), *counts))
    closes_df = build_bar_series(bars, after=max(lookaheads)).rows(
        "close", **lead_specs
    )
    output_cols = [
        "lookahead",
        "threshold_bp",
        "wait_rows",
        "buy_rows",
        "sell_rows",
        "tail_rows",
    ]
    return (
        closes_df.groupBy("symbol")
        .agg(array(*count_structs).alias("cells"))
        .select("symbol", inline("cells").alias(*output_cols))
    )


def single_precision_labels(
    bars: DataFrame, lookahead: int = LOOKAHEAD, threshold: float = LABEL_THRESHOLD
) -> DataFrame:
    """Measure how storing closes in single precision would affect the labelled bars, per symbol and month.

    `changed_labels` counts bars whose class changes, and `lost_moves` counts price changes lost to rounding.
    """
    rounded_close, rounded_future = (
        col(name).cast("float").cast("double") for name in CLOSE_COLUMNS
    )
    return (
        forward_labels(bars, lookahead, threshold)
        .groupBy("symbol", start_of_month().alias("month"))
        .agg(
            count("*").alias("row_count"),
            count_if(
                direction_label(rounded_close, rounded_future, threshold)
                != col("target")
            ).alias("changed_labels"),
            count_if(
                (rounded_close == rounded_future)
                & (col("close") != col("future_close"))
            ).alias("lost_moves"),
            F.max(F.abs(rounded_close - col("close"))).alias("largest_error"),
        )
    )


def estimate_label_thresholds(
    bars: DataFrame, wait_percents: Sequence[int], lookahead: int = LOOKAHEAD
) -> DataFrame:
    """Estimate the `threshold` that would put `wait_percent` of each symbol's bars in the wait class."""
    closes_df = with_future_close(bars, lookahead).where(
        (col("close") > 0) & (col("future_close") > 0)
    )
    moves_df = closes_df.select("symbol", F.abs(relative_move()).alias("move"))
    quantiles_df = approx_quantiles(
        moves_df, "symbol", "move", wait_percents, out_of=100, accuracy=2_000
    )
    return quantiles_df.toDF("symbol", "wait_percent", "moves", "threshold")


def zone_outcomes(bars: DataFrame) -> DataFrame:
    """Count forward labels by symbol, RSI `zone` and order `flow` direction."""
    flow_sign = when(col("volume") > 0, signum("delta_volume"))
    series = build_bar_series(
        bars.withColumn("pressure", flow_sign),
        after=LOOKAHEAD,
        columns=["pressure"],
        averages=rsi_averages(RSI_PERIOD),
    )
    exploded_df = series.rows(
        "close",
        "pressure",
        "position",
        *RSI_AVERAGES,
        future_close=("close", LOOKAHEAD),
    )
    # Round to six decimals so floating-point error cannot push a value that is exactly on a threshold across it.
    rsi = F.round(prices.strength_index(*map(col, RSI_AVERAGES)), 6)
    zone = (
        when(isnan(rsi), "undefined")
        .when(rsi < OVERSOLD, "oversold")
        .when(rsi > OVERBOUGHT, "overbought")
    )
    flow = when(col("pressure") > 0, "buying").when(col("pressure") < 0, "selling")
    return (
        exploded_df.where(
            (col("position") >= RSI_PERIOD) & col("future_close").isNotNull()
        )
        .groupBy(
            "symbol",
            zone.otherwise("neutral").alias("zone"),
            flow.otherwise("none").alias("flow"),
        )
        .agg(*stats.class_counts(direction_label()))
    )


def regress_flow_impact(bars: DataFrame, lookahead: int = LOOKAHEAD) -> DataFrame:
    """Fit a least-squares regression of forward log return (basis points) on order flow imbalance, per symbol."""
    ofi = when(col("volume") > 0, prices.flow_imbalance())
    closes_df = with_future_close(bars.withColumn("x", ofi), lookahead, ["x"])
    observations_df = closes_df.withColumn(
        "y", prices.finite_log_return("close", "future_close") * BASIS_POINTS
    )
    slope = when(
        stats.has_multiple_values("x"), try_divide(covar_pop("x", "y"), var_pop("x"))
    )
    return (
        observations_df.where(col("x").isNotNull() & col("y").isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("observations"),
            slope.alias("slope"),
            (avg("y") - slope * avg("x")).alias("intercept"),
            F.pow(stats.correlation("x", "y"), 2).alias("r_squared"),
        )
    )


def largest_moves(
    bars: DataFrame, top_n: int = 10, delay_ms: int = LOOKAHEAD_MS
) -> DataFrame:
    """Return the `top_n` largest price moves in either direction over `delay_ms`, per symbol and month.

    Spark applies the limit within each task first, so only `top_n` rows per task and group are shuffled.
    """
    moves_df = (
        with_close_after_delay(bars.where(col("close") > 0), delay_ms)
        .where(col("future_close") != col("close"))
        .withColumns(
            {"month": start_of_month(), "move_bp": relative_move() * BASIS_POINTS}
        )
    )
    rank_window = Window.partitionBy("symbol", "month").orderBy(
        F.abs("move_bp").desc(), "datetime"
    )
    ranked_df = moves_df.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= top_n
    )
    return ranked_df.select(
        "symbol", "month", "place", "datetime", "close", "future_close", "move_bp"
    )


def signal_outcomes(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Summarise the realised labels and mean forward return of `signals` by `model_name` and `prediction`."""
    labels_df = forward_labels(bars).where(col("close") > 0)
    return (
        signals.select("model_name", *BAR_KEYS, "prediction")
        .join(labels_df, BAR_KEYS, "left")
        .groupBy("model_name", "prediction")
        .agg(
            count("*").alias("signals"),
            *stats.class_counts(),
            avg(relative_move() * BASIS_POINTS).alias("mean_move_bp"),
        )
    )
