"""DuckDB reference SQL for the queries that build, maintain and validate bars."""

from tickloom.queries.common_sql import (
    BAR_AGGREGATES,
    BUILT_BARS_CTE,
    MONTH_EXPR,
    MONTH_GRID_CTE,
    TIMED_TICKS_CTE,
    dense_bars,
    traded_bars,
)

OHLCV_BARS_SQL = f"WITH {TIMED_TICKS_CTE}, {traded_bars()} SELECT * FROM traded"

BUILD_BARS_SQL = f"WITH {BUILT_BARS_CTE} SELECT * EXCLUDE (was_missing) FROM dense"

RESUME_BARS_SQL = f"""
WITH {TIMED_TICKS_CTE},
marks AS (SELECT symbol, max({MONTH_EXPR}) AS mark, last(close ORDER BY datetime) AS carried FROM stored_bars GROUP BY 1),
later AS (
    SELECT * FROM timed LEFT JOIN marks USING (symbol) WHERE mark IS NULL OR date_trunc('month', trade_time) > mark
),
{traded_bars(ticks="later")}, {MONTH_GRID_CTE}, {dense_bars("(SELECT carried FROM marks WHERE marks.symbol = grid.symbol)")}
SELECT * EXCLUDE (was_missing) FROM dense"""

BACKFILL_BAR_MONTHS_SQL = f"""
WITH {BUILT_BARS_CTE},
old AS (SELECT *, {MONTH_EXPR} AS month FROM stored_bars),
fresh AS (SELECT * EXCLUDE (was_missing), {MONTH_EXPR} AS month FROM dense),
actions AS (
    SELECT symbol, month, CASE WHEN is_latest IS NULL THEN 'added' ELSE 'replaced' END AS action
    FROM (SELECT DISTINCT symbol, month FROM fresh)
    LEFT JOIN (SELECT DISTINCT symbol, month, month = max(month) OVER (PARTITION BY symbol) AS is_latest FROM old)
    USING (symbol, month) WHERE is_latest IS NOT FALSE
),
final AS (
    SELECT * FROM fresh JOIN actions USING (symbol, month)
    UNION ALL BY NAME SELECT *, 'kept' AS action FROM old ANTI JOIN actions USING (symbol, month)
)
SELECT symbol, month, action, count(*) AS row_count, coalesce(sum(volume), 0) AS volume, min(datetime) AS first_bar,
       max(datetime) AS last_bar, last(close ORDER BY datetime) AS last_close
FROM final GROUP BY 1, 2, 3"""

MERGE_LATE_TRADES_SQL = f"""
WITH {TIMED_TICKS_CTE}
SELECT symbol, epoch_ms(ms - ms % 100) AS datetime,
       CASE WHEN bool_and(archive_date > trade_time::DATE) THEN 'inserted' ELSE 'updated' END AS action,
       count(*) FILTER (archive_date > trade_time::DATE) AS late_ticks, {BAR_AGGREGATES}
FROM timed WHERE ms IS NOT NULL GROUP BY 1, 2 HAVING late_ticks > 0"""

REPAIR_STORED_BARS_SQL = f"""
WITH traded AS (SELECT DISTINCT * FROM stored_bars WHERE epoch_us(datetime) % 100000 = 0), {MONTH_GRID_CTE}, {dense_bars()}
SELECT * FROM dense"""

ALIGNED_HOURLY_BARS_SQL = f"""
WITH {TIMED_TICKS_CTE}, {traded_bars(3_600_000)},
grid AS (
    SELECT symbol, 0 AS stretch,
           unnest((SELECT generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR) FROM traded)) AS datetime
    FROM (SELECT DISTINCT symbol FROM traded)
), {dense_bars()}
SELECT * EXCLUDE (was_missing) FROM dense"""

ROLLUP_BARS_SQL = """
SELECT symbol, width_seconds, make_timestamp(us - us % (width_seconds::BIGINT * 1000000)) AS datetime,
       first(open ORDER BY us) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY us) FILTER (close IS NOT NULL) AS close, coalesce(sum(volume), 0) AS volume,
       coalesce(sum(delta_volume), 0) AS delta_volume, coalesce(sum(count), 0)::BIGINT AS count, count(*) AS bar_count
FROM (SELECT * EXCLUDE (datetime), epoch_us(datetime) AS us, unnest([1, 60, 3600, 86400]) AS width_seconds
      FROM (SELECT DISTINCT * FROM stored_bars))
GROUP BY 1, 2, 3"""

VOLUME_BARS_SQL = f"""
WITH {TIMED_TICKS_CTE},
sizes AS (
    SELECT symbol, 100 * list(quantity ORDER BY quantity)[(count(*) + 1) // 2] AS bar_size FROM priced GROUP BY 1
),
placed AS (
    SELECT *, coalesce(sum(quantity) OVER (PARTITION BY symbol ORDER BY ms, agg_trade_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS volume_before
    FROM priced JOIN sizes USING (symbol)
)
SELECT symbol, floor(volume_before / bar_size)::BIGINT AS bar_no, min(trade_time) AS start_time,
       max(trade_time) AS end_time, {BAR_AGGREGATES}
FROM placed GROUP BY 1, 2"""

VERIFY_BARS_SQL = f"""
WITH steps AS (
    SELECT *, {MONTH_EXPR} AS month,
           epoch_us(datetime) - lag(epoch_us(datetime)) OVER (PARTITION BY symbol, {MONTH_EXPR} ORDER BY datetime) AS step
    FROM stored_bars
),
expected AS (
    SELECT symbol, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM steps GROUP BY 1
)
SELECT symbol, month, count(datetime) AS row_count, count(datetime) - count(close) AS null_closes,
       count(*) FILTER (step <> 100000) AS irregular_intervals, 0 AS missing_columns,
       row_count > 0 AND null_closes = 0 AS passed
FROM expected LEFT JOIN steps USING (symbol, month) GROUP BY 1, 2"""

MONTH_HANDOVER_SQL = f"""
SELECT *, lag(last_close IGNORE NULLS) OVER w AS carried_close,
       (epoch_us(first_bar) - epoch_us(lag(last_bar) OVER w)) // 1000 AS seam_ms,
       lead(month) OVER w IS NULL AS is_latest
FROM (SELECT symbol, {MONTH_EXPR} AS month, min(datetime) AS first_bar, max(datetime) AS last_bar,
             last(close ORDER BY datetime) AS last_close
      FROM stored_bars GROUP BY 1, 2)
WINDOW w AS (PARTITION BY symbol ORDER BY month)"""

BAR_DEFECTS_SQL = f"""
WITH bars AS (
    SELECT *, epoch_us(datetime) - lag(epoch_us(datetime)) OVER (PARTITION BY symbol, {MONTH_EXPR} ORDER BY datetime) AS step
    FROM (SELECT *, count(*) AS copies FROM stored_bars GROUP BY ALL)
)
SELECT * FROM (
    SELECT symbol, datetime, unnest([
        CASE WHEN copies > 1 THEN 'repeated' END,
        CASE WHEN epoch_us(datetime) % 100000 <> 0 THEN 'off_grid' END,
        CASE WHEN step > 100000 THEN 'gap_before' END,
        CASE WHEN open + high + low + close + volume + delta_volume + count IS NULL THEN 'null_field' END,
        CASE WHEN close = 0 THEN 'zero_close' END,
        CASE WHEN open > high OR close > high OR open < low OR close < low THEN 'price_range' END,
        CASE WHEN abs(delta_volume) > volume THEN 'excess_delta' END]) AS defect
    FROM bars)
WHERE defect IS NOT NULL"""

IDLE_STRETCHES_SQL = """
WITH marked AS (
    SELECT *, (count = 0 AND lag(count) OVER w = 0
               AND datetime = lag(datetime) OVER w + INTERVAL 100 MILLISECOND) IS NOT TRUE AS starts
    FROM (SELECT DISTINCT * FROM stored_bars) WINDOW w AS (PARTITION BY symbol ORDER BY datetime)
)
SELECT symbol, min(datetime) AS first_bar, max(datetime) AS last_bar, count(*) AS bar_count,
       first(close ORDER BY datetime) AS close
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY symbol ORDER BY datetime) AS stretch FROM marked)
WHERE count = 0 GROUP BY symbol, stretch HAVING count(*) >= 50"""
