"""Common table expressions (CTEs) shared by the DuckDB reference SQL in this package."""

from tickloom.defaults import FEATURE_SCALES, FEATURES, LAGS

TIMED_TICKS_CTE = """
timed AS (
    SELECT *, epoch_ms(ms) AS trade_time, CASE WHEN is_buyer_maker THEN -quantity ELSE quantity END AS signed
    FROM (SELECT *, CASE WHEN "timestamp" > 100000000000000 THEN "timestamp" // 1000 ELSE "timestamp" END AS ms
          FROM trade_ticks)
),
priced AS (SELECT * FROM timed WHERE ms IS NOT NULL AND price > 0 AND quantity > 0)"""

BAR_AGGREGATES = """
    first(price ORDER BY ms, agg_trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ms, agg_trade_id) AS close, coalesce(sum(quantity), 0) AS volume,
    coalesce(sum(signed), 0) AS delta_volume, count(*) AS count"""

MONTH_EXPR = "date_trunc('month', datetime)::DATE"
LABEL_EXPR = """(CASE WHEN future_close > close * 1.0005::DOUBLE THEN 1
                 WHEN future_close < close * 0.9995::DOUBLE THEN 2 ELSE 0 END)::TINYINT"""
CLASS_COUNTS = """count(*) FILTER (target = 0) AS wait_rows, count(*) FILTER (target = 1) AS buy_rows,
    count(*) FILTER (target = 2) AS sell_rows"""
PREDICTION_EXPR = "(list_position(logits, list_max(logits)) - 1)::TINYINT"
ROW_LOSS_EXPR = """ln(exp(logits[1] - list_max(logits)) + exp(logits[2] - list_max(logits))
    + exp(logits[3] - list_max(logits))) - (logits[target + 1] - list_max(logits))"""
CLASS_WEIGHT_EXPR = (
    "(CASE target WHEN 0 THEN 1 WHEN 1 THEN 5 WHEN 2 THEN 5 END)::DOUBLE"
)
CLEAN_FEATURES_EXPR = f"""list_transform([{", ".join(FEATURES)}]::DOUBLE[],
    lambda x: CASE WHEN isnan(x) THEN 0 ELSE least(greatest(x, -5), 5) END)"""

SCORES_CTE = f"""
logged AS (
    SELECT model_name, symbol, datetime, target,
           CASE WHEN isfinite(logits[1]) AND isfinite(logits[2]) AND isfinite(logits[3])
                THEN logits::DOUBLE[] END AS logits
    FROM (SELECT DISTINCT * FROM scored_rows)
),
scores AS (
    SELECT *, {PREDICTION_EXPR} AS prediction, {ROW_LOSS_EXPR} AS loss, {CLASS_WEIGHT_EXPR} AS weight,
           list_transform(logits, lambda x: exp(x - list_max(logits))) AS odds
    FROM logged
),
labelled AS (SELECT * FROM scores WHERE logits IS NOT NULL AND target IS NOT NULL),
live AS (SELECT model_name, symbol, datetime, prediction FROM scores WHERE logits IS NOT NULL AND target IS NULL)"""

SPLIT_ROWS_CTE = f"""
in_range AS (SELECT *, {MONTH_EXPR} AS month FROM training_rows WHERE year(datetime) BETWEEN 2017 AND 2019),
boundary AS (
    SELECT min(month)::TIMESTAMP AS starts_at
    FROM (SELECT month FROM (SELECT DISTINCT month FROM in_range)
          QUALIFY row_number() OVER (ORDER BY month DESC) <= greatest(1, count(*) OVER () // 10))
),
split_rows AS (
    SELECT *, CASE WHEN datetime < (SELECT starts_at FROM boundary) THEN 'train' ELSE 'validation' END AS split
    FROM in_range
)"""


def traded_bars(width_ms: int = 100, ticks: str = "timed") -> str:
    """Build the `traded` CTE: one bar per interval with at least one tick."""
    return f"""
traded AS (
    SELECT symbol, epoch_ms(ms - ms % {width_ms}) AS datetime, {BAR_AGGREGATES}
    FROM {ticks} WHERE ms IS NOT NULL GROUP BY 1, 2
)"""


MONTH_GRID_CTE = f"""
grid AS (
    SELECT symbol, {MONTH_EXPR} AS stretch,
           unnest(generate_series(min(datetime), max(datetime), INTERVAL 100 MILLISECOND)) AS datetime
    FROM traded GROUP BY 1, 2
)"""


def dense_bars(initial_close_expr: str = "NULL") -> str:
    """Build the `dense` CTE: `grid` left-joined to the `traded` bars, with missing prices filled."""
    return f"""
dense AS (
    SELECT symbol, datetime, coalesce(open, filled) AS open, coalesce(high, filled) AS high,
           coalesce(low, filled) AS low, filled AS close, coalesce(volume, 0) AS volume,
           coalesce(delta_volume, 0) AS delta_volume, coalesce(count, 0) AS count, was_missing
    FROM (
        SELECT *, traded.datetime IS NULL AS was_missing, coalesce(
            last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY datetime),
            {initial_close_expr},
            last_value(close IGNORE NULLS) OVER (PARTITION BY symbol, stretch ORDER BY datetime DESC)) AS filled
        FROM grid LEFT JOIN traded USING (symbol, datetime))
)"""


BUILT_BARS_CTE = f"{TIMED_TICKS_CTE}, {traded_bars()}, {MONTH_GRID_CTE}, {dense_bars()}"


def series_cte(source_table: str = "stored_bars") -> str:
    """Build the `series` CTE: deduplicated bars with a close, plus position, lag/lead closes, return and order flow imbalance."""
    return f"""
series AS (
    SELECT *, CASE WHEN previous = 0 AND close = 0 THEN 'NaN'::DOUBLE WHEN previous = 0 THEN 'Infinity'::DOUBLE
                   WHEN previous > 0 AND close = 0 THEN '-Infinity'::DOUBLE ELSE ln(close / previous) END AS log_return,
           CASE WHEN previous IS NOT NULL THEN greatest(close - previous, 0) END AS gain,
           CASE WHEN previous IS NOT NULL THEN greatest(previous - close, 0) END AS loss,
           CASE WHEN volume > 0 THEN delta_volume / volume ELSE 0 END AS ofi, {LABEL_EXPR} AS target
    FROM (
        SELECT *, row_number() OVER w - 1 AS position, lag(close) OVER w AS previous,
               lead(close, 50) OVER w AS future_close
        FROM (SELECT *, year(datetime) * 12 + month(datetime)
                        - dense_rank() OVER (PARTITION BY symbol ORDER BY {MONTH_EXPR}) AS run
              FROM (SELECT DISTINCT * FROM {source_table} WHERE close IS NOT NULL))
        WINDOW w AS (PARTITION BY symbol, run ORDER BY datetime))
)"""


def smoothed(name: str, value: str, period: int) -> str:
    """Build an EWMA CTE called `name`: y = (1 - 1/period) * y + value / period, seeded with each series' first value.

    The recurrence is expanded into a weighted sum and evaluated in chunks so the weights do not overflow.
    """
    decay = f"(1 - 1 / {period}::DOUBLE)"
    return f"""
{name}_terms AS (
    SELECT symbol, run, datetime, step // 2000 AS chunk, step % 2000 AS step,
           CASE WHEN step = 0 THEN x ELSE x / {period} END * pow({decay}, -(step % 2000)) AS term
    FROM (SELECT *, {value} AS x, row_number() OVER (PARTITION BY symbol, run ORDER BY datetime) - 1 AS step
          FROM series WHERE {value} IS NOT NULL)
),
{name}_chunks AS (SELECT symbol, run, chunk, sum(term) * pow({decay}, 2000) AS total FROM {name}_terms GROUP BY ALL),
{name}_carried AS (
    SELECT symbol, run, a.chunk, sum(b.total * pow({decay}, 2000 * (a.chunk - b.chunk - 1))) AS carried
    FROM {name}_chunks a JOIN {name}_chunks b USING (symbol, run) WHERE b.chunk < a.chunk GROUP BY ALL
),
{name} AS (
    SELECT symbol, datetime, pow({decay}, step)
           * (coalesce(carried, 0) + sum(term) OVER (PARTITION BY symbol, run, chunk ORDER BY step)) AS y
    FROM {name}_terms LEFT JOIN {name}_carried USING (symbol, run, chunk)
)"""


INDICATORS_CTE = f"""{smoothed("gains", "gain", 14)}, {smoothed("losses", "loss", 14)},
indicators AS (
    SELECT series.*, CASE WHEN position >= 14 THEN gains.y END AS avg_gain,
           CASE WHEN position >= 14 THEN losses.y END AS avg_loss,
           CASE WHEN avg_gain + avg_loss = 0 THEN 'NaN'::DOUBLE ELSE 100 * avg_gain / (avg_gain + avg_loss) END AS rsi,
           CASE WHEN position >= 100 THEN sum(log_return * log_return)
                OVER (PARTITION BY symbol, run ORDER BY datetime ROWS 99 PRECEDING) / 100 END AS volatility
    FROM series LEFT JOIN gains USING (symbol, datetime) LEFT JOIN losses USING (symbol, datetime)
)"""

_LAG_COLUMNS = ", ".join(
    f"lag({indicator} * {scale}::DOUBLE, {lag}) OVER w AS {feature}_lag_{lag}"
    for lag in range(LAGS)
    for feature, (indicator, scale) in FEATURE_SCALES.items()
)
FEATURE_ROWS_CTE = f"""{INDICATORS_CTE},
feature_rows AS (
    SELECT symbol, datetime, {_LAG_COLUMNS}, target, close FROM indicators
    WINDOW w AS (PARTITION BY symbol, run ORDER BY datetime)
    QUALIFY {" AND ".join(f"{feature} IS NOT NULL" for feature in FEATURES)}
)"""


def network_outputs_cte(
    source_table: str,
    epochs_query: str = "SELECT max(epoch) AS epoch FROM model_weights",
) -> str:
    """Build the `outputs` CTE: the feature rows of `source_table` with `logits` for each saved epoch in `epochs_query`."""
    tensor_names = [
        f"layer{layer}.{name}" for layer in range(1, 5) for name in ("weight", "bias")
    ]
    batch_norm_params = ("weight", "bias", "running_mean", "running_var")
    tensor_names += [
        f"bn{layer}.{name}" for layer in range(1, 4) for name in batch_norm_params
    ]
    ctes = [
        f"""networks AS (PIVOT (SELECT epoch, tensor_name, weights::DOUBLE[] AS weights FROM model_weights)
            ON tensor_name IN ({", ".join(f"'{name}'" for name in tensor_names)}) USING first(weights))""",
        f"layer0 AS (SELECT symbol, datetime, epoch, {CLEAN_FEATURES_EXPR} AS x FROM {source_table}, ({epochs_query}))",
    ]
    for layer, (in_features, out_features) in enumerate(
        [(40, 64), (64, 32), (32, 16), (16, 3)], start=1
    ):
        output_expr = "list_dot_product(x, w) + b"
        batch_norm_columns = ""
        if layer < 4:
            output_expr = f"greatest(0, ({output_expr} - mean) / sqrt(variance + 1e-5) * gain + shift)"
            batch_norm_columns = f""", "bn{layer}.weight"[unit] AS gain, "bn{layer}.bias"[unit] AS shift,
                "bn{layer}.running_mean"[unit] AS mean, "bn{layer}.running_var"[unit] AS variance"""
        ctes.append(f"""
layer{layer} AS (
    SELECT symbol, datetime, epoch, list({output_expr} ORDER BY unit) AS x
    FROM layer{layer - 1} JOIN (
        SELECT epoch, unit, "layer{layer}.weight"[(unit - 1) * {in_features} + 1 : unit * {in_features}] AS w,
               "layer{layer}.bias"[unit] AS b {batch_norm_columns}
        FROM networks, range(1, {out_features + 1}) units(unit)) USING (epoch)
    GROUP BY ALL
)""")
    ctes.append(
        f"outputs AS (SELECT {source_table}.*, epoch, x AS logits FROM {source_table} JOIN layer4 USING (symbol, datetime))"
    )
    return ",\n".join(ctes)


SIGNAL_COLUMNS = f"logits[1] AS logit_wait, logits[2] AS logit_buy, logits[3] AS logit_sell, {PREDICTION_EXPR} AS prediction"
