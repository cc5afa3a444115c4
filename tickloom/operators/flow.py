"""Trade flow metrics: aggressor side, traded volume and price impact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from tickloom.defaults import HOUR_MS, MINUTE_MS, SECOND_MS
from tickloom.functions import explode_literals
from tickloom.functions.clock import (
    floor_to,
    from_epoch_ms,
    milliseconds,
    period_start,
    trade_date,
)
from tickloom.functions.prices import BASIS_POINTS, flow_imbalance
from tickloom.functions.stats import total
from tickloom.functions.trades import is_priced_trade, signed_volume, trade_direction
from tickloom.operators.bars import BAR_KEYS
from tickloom.operators.blocks import BLOCK_KEYS, deduplicate_by_block, with_time_blocks
from tickloom.operators.running import with_prefix_sums
from tickloom.operators.spans import (
    SpanMergeRule,
    merge_runs_across_blocks,
    merge_spans_within_blocks,
)
from tickloom.operators.ticks import with_trade_time_ms

# Maximum gap between consecutive ticks in the same burst.
BURST_GAP_MS = SECOND_MS


def daily_summary(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Summarize daily trading per listed symbol, including its share of the turnover in its quote currency."""
    quantity = col("quantity")
    daily_totals = (
        ticks.where(is_priced_trade())
        .groupBy("symbol", trade_date().alias("trade_date"))
        .agg(
            count("*").alias("trades"),
            F.sum(quantity).alias("volume"),
            F.sum(col("price") * quantity).alias("turnover"),
            total(when(trade_direction() > 0, quantity)).alias("bought"),
        )
    )
    quote_turnover = F.sum("turnover").over(
        Window.partitionBy("quote_asset", "trade_date")
    )
    return daily_totals.join(markets.select("symbol", "quote_asset"), "symbol").select(
        "symbol",
        "trade_date",
        "quote_asset",
        "trades",
        "volume",
        "turnover",
        try_divide("turnover", "volume").alias("vwap"),
        try_divide("bought", "volume").alias("buy_share"),
        try_divide("turnover", quote_turnover).alias("turnover_share"),
    )


def cumulative_delta(bars: DataFrame, block_ms: int = HOUR_MS) -> DataFrame:
    """Compute cumulative volume delta per distinct bar: `total_delta` since the first bar and `day_delta` since midnight."""
    deduplicated = deduplicate_by_block(
        with_time_blocks(bars, block_ms), ["datetime", "delta_volume"]
    )
    delta = coalesce("delta_volume", lit(0.0))
    partition_keys = {"total_delta": ["symbol"], "day_delta": ["symbol", "day"]}
    prefix_sums = with_prefix_sums(
        deduplicated.withColumn("day", col("block").cast("date")),
        delta,
        ["datetime"],
        partition_keys,
    )
    return prefix_sums.select(
        *BAR_KEYS, *[(col(name) + delta).alias(name) for name in partition_keys]
    )


def markouts(
    ticks: DataFrame, horizons_ms: Sequence[int], block_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Compute the mean post-trade price move in the aggressor's favour, in basis points, per symbol, side and horizon.

    Trades in the same millisecond share a future price, so they are pre-aggregated. The future price is then
    looked up with a window over each time block, extended into the next block by the longest horizon.
    """
    max_horizon_ms = max(horizons_ms)
    if max_horizon_ms > block_ms:
        raise ValueError(f"horizons must not exceed the block of {block_ms} ms")
    price = col("price")
    quantity = col("quantity")
    measures = {
        "trades": lit(1),
        "inverse": 1 / price,
        "volume": quantity,
        "weighted_inverse": quantity / price,
    }
    ms_totals = (
        with_trade_time_ms(ticks.where(is_priced_trade()))
        .groupBy("symbol", "time_ms", trade_direction().alias("direction"))
        .agg(
            F.max("agg_trade_id").alias("last_id"),
            max_by(price, "agg_trade_id").alias("price"),
            *[F.sum(value).alias(name) for name, value in measures.items()],
        )
    )
    trade_block = floor_to("time_ms", block_ms)
    blocks = sequence(
        floor_to(col("time_ms") - max_horizon_ms, block_ms), trade_block, lit(block_ms)
    )
    window = Window.partitionBy(*BLOCK_KEYS).orderBy("time_ms")
    last_price = max_by(price, struct("time_ms", "last_id"))
    future_prices = [
        last_price.over(window.rangeBetween(Window.unboundedPreceding, horizon))
        for horizon in horizons_ms
    ]
    with_prices = ms_totals.withColumn("block", explode(blocks)).withColumn(
        "later", array(*future_prices)
    )
    exploded = with_prices.where(col("block") == trade_block).select(
        "*", posexplode("later").alias("index", "later_price")
    )

    def mean_markout_bp(weight: str, weight_per_price: str):
        weighted_return_sum = F.sum(
            col("later_price") * col(weight_per_price) - col(weight)
        )
        return col("direction") * weighted_return_sum / F.sum(weight) * BASIS_POINTS

    summary = exploded.groupBy("symbol", "direction", "index").agg(
        F.sum("trades").alias("trades"),
        mean_markout_bp("trades", "inverse").alias("mean_bp"),
        mean_markout_bp("volume", "weighted_inverse").alias("weighted_bp"),
    )
    side = when(col("direction") > 0, "buy").otherwise("sell")
    horizon = get(lit(list(horizons_ms)), "index")
    return summary.select(
        "symbol",
        side.alias("side"),
        horizon.alias("horizon_ms"),
        "trades",
        "mean_bp",
        "weighted_bp",
    )


def sliding_flow(
    ticks: DataFrame, length_ms: int = 10 * SECOND_MS, slide_ms: int = 2 * SECOND_MS
) -> DataFrame:
    """Compute `trades`, `volume`, `delta_volume` and `ofi` per symbol and non-empty sliding window."""
    if length_ms % slide_ms:
        raise ValueError("the length of a period must be a multiple of its slide")
    panes = (
        with_trade_time_ms(ticks)
        .groupBy("symbol", floor_to("time_ms", slide_ms).alias("pane"))
        .agg(
            count("*").alias("trades"),
            total("quantity").alias("volume"),
            total(signed_volume()).alias("delta_volume"),
        )
    )
    shifted = panes.withColumn("shift", explode_literals(range(0, length_ms, slide_ms)))
    return merge_flow(
        shifted.withColumn("period_start", from_epoch_ms(col("pane") - col("shift")))
    )


def merge_flow(partial_flows: DataFrame) -> DataFrame:
    """Merge `sliding_flow` results computed from separate tick batches."""
    sums = [F.sum(name).alias(name) for name in ("trades", "volume", "delta_volume")]
    return (
        partial_flows.groupBy("symbol", "period_start")
        .agg(*sums)
        .withColumn("ofi", flow_imbalance())
    )


def aggregate_active_seconds(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks per symbol and clock second into the first and last trade time, `trades` and `volume`.

    Ticks in the same second always belong to the same burst, so these rows are sufficient for burst detection.
    """
    return (
        with_trade_time_ms(ticks)
        .groupBy("symbol", floor_to("time_ms", BURST_GAP_MS).alias("second"))
        .agg(
            from_epoch_ms(F.min("time_ms")).alias("start_time"),
            from_epoch_ms(F.max("time_ms")).alias("end_time"),
            count("*").alias("trades"),
            total("quantity").alias("volume"),
        )
        .drop("second")
    )


def hourly_bursts(active_seconds: DataFrame) -> DataFrame:
    """Sessionize one or more `aggregate_active_seconds` results into bursts, split at hour boundaries."""
    rule = _burst_rule()
    merged = (
        active_seconds.withColumn("second", period_start("start_time", BURST_GAP_MS))
        .groupBy("symbol", "second")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *rule.measures,
        )
    )
    return merge_spans_within_blocks(
        merged.withColumn("block", period_start("second", HOUR_MS)), rule
    ).drop("block")


def merge_hourly_bursts(bursts: DataFrame) -> DataFrame:
    """Merge the bursts that `hourly_bursts` split at an hour boundary."""
    return merge_runs_across_blocks(
        bursts.withColumn("block", period_start("start_time", HOUR_MS)), _burst_rule()
    )


def _burst_rule() -> SpanMergeRule:
    return SpanMergeRule(
        continues=lambda end, start: start <= end + milliseconds(BURST_GAP_MS),
        measures=[F.sum(name).alias(name) for name in ("trades", "volume")],
    )
