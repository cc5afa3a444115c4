"""DuckDB SQL for the ingest reports that do not require extracting archives."""

from tickloom.queries.common_sql import TIMED_TICKS_CTE

_REQUESTED_CTE = """
requested AS (
    SELECT symbol, archive_date, symbol || '-trades-' || archive_date || '.zip' AS file_name, base_url,
           count(*) AS request_count
    FROM (SELECT symbol, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS archive_date
          FROM download_requests WHERE start_date <= end_date)
    JOIN markets USING (symbol) GROUP BY ALL
)"""

_LOG_ENTRIES_CTE = r"""
entries AS (
    SELECT line_id, try_cast(part.time AS TIMESTAMP) AS logged_at, part.file AS file_name, part.reason AS reason
    FROM (SELECT line_id, regexp_extract(line,
              '(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{6})?) - (.*?) - (.*)$',
              ['time', 'file', 'reason']) AS part
          FROM failure_log)
    WHERE logged_at IS NOT NULL
)"""

PENDING_DOWNLOADS_SQL = f"""
WITH {_REQUESTED_CTE}
SELECT symbol, archive_date, file_name, base_url || file_name AS url, request_count
FROM requested ANTI JOIN trade_ticks USING (symbol, archive_date)"""

INGEST_PROGRESS_SQL = f"""
WITH {_REQUESTED_CTE},
days AS (
    SELECT symbol, archive_date,
           CASE WHEN (symbol, archive_date) IN (SELECT (symbol, archive_date) FROM trade_ticks) THEN 'stored'
                WHEN file_name IN (SELECT file_name FROM trade_archives) THEN 'waiting' ELSE 'unpublished' END AS state
    FROM requested
),
stretches AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, state, stretch) AS length
    FROM (SELECT *,
                 archive_date - (row_number() OVER (PARTITION BY symbol, state ORDER BY archive_date))::INT AS stretch
          FROM days)
)
SELECT symbol, count(*) AS requested_days, count(*) FILTER (state = 'stored') AS stored_days,
       count(*) FILTER (state = 'waiting') AS waiting_days, count(*) FILTER (state = 'unpublished') AS unpublished_days,
       100 * stored_days / requested_days AS percent_complete,
       coalesce(max(length) FILTER (state = 'unpublished'), 0) AS longest_unpublished
FROM stretches GROUP BY symbol"""

FAILURE_SUMMARY_SQL = f"""
WITH {_LOG_ENTRIES_CTE}
SELECT file_name,
       CASE WHEN regexp_full_match(reason, 'HTTP [0-9][0-9][0-9]') THEN 'http'
            WHEN starts_with(reason, 'Extract error:') THEN 'extract'
            WHEN starts_with(reason, 'Convert error:') THEN 'convert' ELSE 'network' END AS kind,
       count(*) AS entries, min(logged_at) AS first_logged, max(logged_at) AS last_logged,
       last(reason ORDER BY logged_at, line_id) AS last_reason
FROM entries GROUP BY 1, 2"""

RETRY_LIST_SQL = rf"""
WITH {_LOG_ENTRIES_CTE},
dated AS (
    SELECT *, split_part(file_name, '-', 1) AS symbol, try_cast(file_name[-14:-5] AS DATE) AS archive_date
    FROM entries WHERE regexp_full_match(file_name, '[A-Z0-9]+-trades-\d\d\d\d-\d\d-\d\d\.(zip|csv)')
)
SELECT symbol, archive_date, count(*) AS attempts, max(logged_at) AS last_logged,
       last(reason ORDER BY logged_at, line_id) AS last_reason,
       symbol || '-trades-' || archive_date || '.zip' IN (SELECT file_name FROM trade_archives) AS published
FROM dated ANTI JOIN trade_ticks USING (symbol, archive_date)
WHERE archive_date IS NOT NULL GROUP BY symbol, archive_date"""

COMPACT_TICK_TABLE_SQL = f"""
WITH {TIMED_TICKS_CTE}
SELECT symbol, archive_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       min(agg_trade_id) AS min_id, max(agg_trade_id) AS max_id, min(trade_time) AS first_time,
       max(trade_time) AS last_time, coalesce(sum(quantity), 0) AS quantity_sum
FROM (SELECT *, count(*) AS copies FROM timed GROUP BY ALL) GROUP BY 1, 2"""
