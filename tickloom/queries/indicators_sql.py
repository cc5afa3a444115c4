"""DuckDB reference SQL for the indicator and correlation queries."""

from tickloom.queries.common_sql import INDICATORS_CTE, series_cte, smoothed

BAR_RETURNS_SQL = f"WITH {series_cte()} SELECT symbol, datetime, log_return, gain, loss, ofi FROM series"

SMOOTHED_CLOSES_SQL = f"""
WITH {series_cte()}, {smoothed("fast", "close", 14)}, {smoothed("slow", "close", 600)}
SELECT symbol, datetime, CASE WHEN position >= 13 THEN fast.y END AS ewma_fast,
       CASE WHEN position >= 599 THEN slow.y END AS ewma_slow
FROM series JOIN fast USING (symbol, datetime) JOIN slow USING (symbol, datetime)"""

RELATIVE_STRENGTH_SQL = f"""
WITH {series_cte()}, {INDICATORS_CTE} SELECT symbol, datetime, avg_gain, avg_loss, rsi FROM indicators"""

ROLLING_VOLATILITY_SQL = f"WITH {series_cte()}, {INDICATORS_CTE} SELECT symbol, datetime, volatility FROM indicators"

CUMULATIVE_VOLUME_DELTA_SQL = """
SELECT symbol, datetime, sum(coalesce(delta_volume, 0)) OVER (PARTITION BY symbol ORDER BY datetime) AS total_delta,
       sum(coalesce(delta_volume, 0)) OVER (PARTITION BY symbol, datetime::DATE ORDER BY datetime) AS day_delta
FROM (SELECT DISTINCT * FROM stored_bars)"""

RETURN_CORRELATIONS_SQL = """
WITH prices AS (
    SELECT symbol, epoch_us(datetime) // 1000000 AS second, last(close ORDER BY datetime) AS price
    FROM stored_bars WHERE close > 0 GROUP BY 1, 2
),
moves AS (
    SELECT now.symbol, now.second, ln(now.price / earlier.price) AS value
    FROM prices now JOIN prices earlier ON now.symbol = earlier.symbol AND now.second = earlier.second + 1
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS seconds,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM moves a JOIN moves b ON a.second = b.second AND a.symbol < b.symbol GROUP BY 1, 2 HAVING count(*) >= 10"""

RETURN_AUTOCORRELATION_SQL = f"""
WITH {series_cte()},
moves AS (SELECT symbol, run, position, log_return AS value FROM series WHERE isfinite(log_return)),
pairs AS (
    SELECT a.symbol, a.lag, a.value AS x, b.value AS y
    FROM (SELECT *, unnest(range(1, 10)) AS lag FROM moves) a
    JOIN moves b ON a.symbol = b.symbol AND a.run = b.run AND a.position - a.lag = b.position
)
SELECT symbol, lag::INT AS lag, count(x) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS return_corr,
       CASE WHEN min(x * x) < max(x * x) AND min(y * y) < max(y * y) THEN corr(x * x, y * y) END AS square_corr
FROM (SELECT symbol, unnest(range(1, 10)) AS lag FROM (SELECT DISTINCT symbol FROM series))
LEFT JOIN pairs USING (symbol, lag) GROUP BY 1, 2"""
