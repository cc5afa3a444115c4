"""DuckDB SQL for the reports on raw ticks."""

from tickloom.queries.common_sql import TIMED_TICKS_CTE

SIGNED_TICKS_SQL = f"""
WITH {TIMED_TICKS_CTE}
SELECT symbol, agg_trade_id, trade_time AS datetime, price::FLOAT AS price, quantity::FLOAT AS quantity,
       (CASE WHEN is_buyer_maker THEN -1 ELSE 1 END)::TINYINT AS direction, signed::FLOAT AS signed_volume
FROM timed"""

TICK_QUALITY_REPORT_SQL = f"""
WITH {TIMED_TICKS_CTE}
SELECT symbol, archive_date, count(*) AS row_count, count(*) - count(DISTINCT agg_trade_id) AS repeated_rows,
       count(*) FILTER (ms IS NULL) AS null_times, count(*) FILTER (is_buyer_maker IS NULL) AS null_sides,
       count(*) FILTER (price IS NULL OR price <= 0) AS bad_prices,
       count(*) FILTER (quantity IS NULL OR quantity <= 0) AS bad_quantities,
       count(*) FILTER (trade_time::DATE < archive_date) AS late_rows,
       count(*) FILTER (abs(price / tick_size - round(price / tick_size)) > 1 / 1024) AS off_grid_prices
FROM timed LEFT JOIN markets USING (symbol) GROUP BY 1, 2"""

TRADE_ID_GAPS_SQL = f"""
WITH {TIMED_TICKS_CTE}
SELECT symbol, lag(agg_trade_id) OVER w + 1 AS first_missing_id, agg_trade_id - 1 AS last_missing_id,
       agg_trade_id - lag(agg_trade_id) OVER w - 1 AS missing_trades,
       first_trade_id - lag(last_trade_id) OVER w - 1 AS missing_fills,
       lag(trade_time) OVER w AS time_before, trade_time AS time_after
FROM (SELECT DISTINCT * FROM timed)
WINDOW w AS (PARTITION BY symbol ORDER BY agg_trade_id) QUALIFY missing_trades > 0"""

DAILY_MARKET_SUMMARY_SQL = f"""
WITH {TIMED_TICKS_CTE}
SELECT *, turnover / sum(turnover) OVER (PARTITION BY quote_asset, trade_date) AS turnover_share
FROM (SELECT symbol, trade_time::DATE AS trade_date, quote_asset, count(*) AS trades, sum(quantity) AS volume,
             sum(price * quantity) AS turnover, turnover / volume AS vwap,
             sum(greatest(signed, 0)) / volume AS buy_share
      FROM priced JOIN markets USING (symbol) GROUP BY 1, 2, 3)"""

TRADE_MARKOUTS_SQL = f"""
WITH {TIMED_TICKS_CTE},
last_prices AS (SELECT symbol, ms, last(price ORDER BY agg_trade_id) AS later FROM priced GROUP BY 1, 2),
asked AS (SELECT *, ms + horizon_ms AS due FROM (SELECT *, unnest([100, 1000, 5000]) AS horizon_ms FROM priced)),
marked AS (
    SELECT asked.*, 10000 * (later / price - 1) * sign(signed) AS markout
    FROM asked ASOF JOIN last_prices ON asked.symbol = last_prices.symbol AND due >= last_prices.ms
)
SELECT symbol, CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END AS side, horizon_ms, count(*) AS trades,
       avg(markout) AS mean_bp, sum(markout * quantity) / sum(quantity) AS weighted_bp
FROM marked GROUP BY 1, 2, 3"""
