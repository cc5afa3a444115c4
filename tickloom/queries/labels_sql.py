"""DuckDB SQL for the labelling and label analysis queries."""

from tickloom.queries.common_sql import (
    CLASS_COUNTS,
    INDICATORS_CTE,
    LABEL_EXPR,
    MONTH_EXPR,
    SCORES_CTE,
    series_cte,
)

FORWARD_LABELS_SQL = f"""
WITH {series_cte()} SELECT symbol, datetime, close, future_close, target FROM series WHERE future_close IS NOT NULL"""

LABEL_BALANCE_GRID_SQL = f"""
WITH {series_cte()},
futures AS (
    SELECT symbol, close, lookahead,
           lead(close, lookahead) OVER (PARTITION BY symbol, run, lookahead ORDER BY datetime) AS f
    FROM (SELECT *, unnest([10, 50, 250]) AS lookahead FROM series)
),
labels AS (
    SELECT *, CASE WHEN f > close * (1 + threshold_bp / 10000) THEN 1 WHEN f < close * (1 - threshold_bp / 10000) THEN 2
                   WHEN f IS NOT NULL THEN 0 END AS target
    FROM (SELECT *, unnest([2, 5, 10]) AS threshold_bp FROM futures)
)
SELECT symbol, lookahead, threshold_bp, {CLASS_COUNTS}, count(*) FILTER (f IS NULL) AS tail_rows
FROM labels GROUP BY 1, 2, 3"""

SINGLE_PRECISION_LABELS_SQL = f"""
WITH {series_cte()},
narrowed AS (
    SELECT * REPLACE (close::FLOAT::DOUBLE AS close, future_close::FLOAT::DOUBLE AS future_close),
           series.close AS exact, series.future_close AS exact_future
    FROM series WHERE series.future_close IS NOT NULL
)
SELECT symbol, {MONTH_EXPR} AS month, count(*) AS row_count, count(*) FILTER ({LABEL_EXPR} <> target) AS changed_labels,
       count(*) FILTER (close = future_close AND exact <> exact_future) AS lost_moves,
       max(abs(close - exact)) AS largest_error
FROM narrowed GROUP BY 1, 2"""

INDICATOR_ZONE_OUTCOMES_SQL = f"""
WITH {series_cte()}, {INDICATORS_CTE}
SELECT symbol,
       CASE WHEN isnan(rsi) THEN 'undefined' WHEN round(rsi, 6) < 30 THEN 'oversold'
            WHEN round(rsi, 6) > 70 THEN 'overbought' ELSE 'neutral' END AS zone,
       CASE WHEN volume > 0 AND delta_volume > 0 THEN 'buying' WHEN volume > 0 AND delta_volume < 0 THEN 'selling'
            ELSE 'none' END AS flow,
       {CLASS_COUNTS}
FROM indicators WHERE rsi IS NOT NULL AND future_close IS NOT NULL GROUP BY 1, 2, 3"""

FIT_FLOW_IMPACT_SQL = f"""
WITH {series_cte()},
points AS (
    SELECT symbol, ofi AS x, 10000 * ln(future_close / close) AS y
    FROM series WHERE volume > 0 AND delta_volume IS NOT NULL AND close > 0 AND future_close > 0
)
SELECT symbol, count(*) AS observations, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN pow(corr(y, x), 2) END AS r_squared
FROM points GROUP BY 1"""

LARGEST_MOVES_SQL = """
WITH bars AS (SELECT DISTINCT symbol, datetime, close FROM stored_bars WHERE close > 0),
moves AS (
    SELECT a.*, date_trunc('month', a.datetime)::DATE AS month, b.close AS future_close,
           10000 * (b.close / a.close - 1) AS move_bp
    FROM bars a JOIN bars b ON a.symbol = b.symbol AND b.datetime = a.datetime + INTERVAL 5 SECOND
    WHERE a.close <> b.close
)
SELECT symbol, month,
       (row_number() OVER (PARTITION BY symbol, month ORDER BY abs(move_bp) DESC, datetime))::INT AS place,
       datetime, close, future_close, move_bp
FROM moves QUALIFY place <= 10"""

SIGNAL_OUTCOMES_SQL = f"""
WITH {series_cte()}, {SCORES_CTE}
SELECT model_name, prediction, count(*) AS signals, {CLASS_COUNTS},
       avg(10000 * (future_close / close - 1)) AS mean_move_bp
FROM live LEFT JOIN (SELECT * FROM series WHERE close > 0 AND future_close IS NOT NULL) USING (symbol, datetime)
GROUP BY 1, 2"""
