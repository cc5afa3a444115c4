"""DuckDB SQL for the output of each streaming job after it has processed all available data."""

from tickloom.queries.common_sql import (
    FEATURE_ROWS_CTE,
    INDICATORS_CTE,
    LABEL_EXPR,
    SCORES_CTE,
    SIGNAL_COLUMNS,
    TIMED_TICKS_CTE,
    network_outputs_cte,
    series_cte,
)

UNIQUE_TICKS_SQL = f"""
WITH {TIMED_TICKS_CTE}
SELECT DISTINCT symbol, agg_trade_id, archive_date, trade_time AS datetime, price, quantity, is_buyer_maker
FROM timed WHERE ms IS NOT NULL"""

FLOW_IMBALANCE_SQL = f"""
WITH {TIMED_TICKS_CTE}
SELECT symbol, epoch_ms(ms - ms % 2000 - back) AS period_start, count(*) AS trades,
       coalesce(sum(quantity), 0) AS volume,
       coalesce(sum(signed), 0) AS delta_volume, CASE WHEN volume > 0 THEN delta_volume / volume ELSE 0 END AS ofi
FROM (SELECT *, unnest(range(0, 10000, 2000)) AS back FROM timed WHERE ms IS NOT NULL) GROUP BY 1, 2"""

TRADING_BURSTS_SQL = f"""
WITH {TIMED_TICKS_CTE},
marked AS (
    SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY symbol ORDER BY ms) > 1000, true) AS starts
    FROM timed WHERE ms IS NOT NULL
)
SELECT symbol, min(trade_time) AS start_time, max(trade_time) AS end_time, count(*) AS trades,
       coalesce(sum(quantity), 0) AS volume
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY symbol ORDER BY ms) AS burst FROM marked) GROUP BY symbol, burst"""

INDICATORS_SQL = f"""
WITH {series_cte()}, {INDICATORS_CTE} SELECT symbol, datetime, log_return, ofi, rsi, volatility FROM indicators"""

SIGNALS_SQL = f"""
WITH {series_cte()}, {FEATURE_ROWS_CTE}, {network_outputs_cte("feature_rows")}
SELECT symbol, datetime, {SIGNAL_COLUMNS} FROM outputs"""

DELAYED_LABELS_SQL = f"""
WITH {SCORES_CTE},
bars AS (SELECT DISTINCT symbol, datetime, close FROM stored_bars WHERE close IS NOT NULL),
futures AS (SELECT symbol, datetime - INTERVAL 5 SECOND AS datetime, close AS future_close FROM bars)
SELECT *, {LABEL_EXPR} AS target FROM live JOIN bars USING (symbol, datetime) JOIN futures USING (symbol, datetime)"""

MODEL_METRICS_SQL = f"""
WITH {SCORES_CTE}
SELECT model_name, datetime::DATE AS score_date, count(logits) AS row_count, count(*) - count(logits) AS unusable_rows,
       avg((target = prediction)::INT) AS accuracy,
       sum(weight * loss) / sum(weight) FILTER (logits IS NOT NULL) AS weighted_loss
FROM scores WHERE target IS NOT NULL GROUP BY 1, 2"""
