"""DuckDB SQL for the training table and its reports."""

from tickloom.defaults import FEATURES
from tickloom.queries.common_sql import (
    CLEAN_FEATURES_EXPR,
    FEATURE_ROWS_CTE,
    MONTH_EXPR,
    SPLIT_ROWS_CTE,
    CLASS_WEIGHT_EXPR,
    series_cte,
)

BUILD_TRAINING_TABLE_SQL = f"WITH {series_cte()}, {FEATURE_ROWS_CTE} SELECT * EXCLUDE (close) FROM feature_rows"

REFRESH_TRAINING_MONTH_SQL = f"""
WITH earlier AS (
    SELECT * FROM stored_bars WHERE close IS NOT NULL QUALIFY {MONTH_EXPR} < max({MONTH_EXPR}) OVER (PARTITION BY symbol)
),
old AS (WITH {series_cte("earlier")} SELECT symbol, datetime, target AS old_target FROM series WHERE position >= 109),
{series_cte()}, {FEATURE_ROWS_CTE}
SELECT symbol, datetime, CASE WHEN old_target IS NULL THEN 'inserted' ELSE 'updated' END AS action, old_target,
       {", ".join(FEATURES)}, target
FROM feature_rows LEFT JOIN old USING (symbol, datetime) WHERE target IS DISTINCT FROM old_target"""

MODEL_INPUTS_SQL = f"""
SELECT symbol, datetime, {CLEAN_FEATURES_EXPR} AS features, target, {CLASS_WEIGHT_EXPR} AS weight FROM training_rows"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {SPLIT_ROWS_CTE}
SELECT symbol, datetime, month, split,
       split = 'train' AND datetime >= (SELECT starts_at FROM boundary) - INTERVAL 5 SECOND AS crosses_boundary
FROM split_rows"""

FEATURE_CLIPPING_REPORT_SQL = f"""
SELECT month, feature, count(*) AS row_count, count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (isinf(value)) AS infinite_count,
       count(*) FILTER (isfinite(value) AND abs(value) > 5) AS clipped_count,
       avg(cleaned) AS clean_mean, stddev_pop(cleaned) AS clean_stddev
FROM (SELECT {MONTH_EXPR} AS month, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS value,
             unnest({CLEAN_FEATURES_EXPR}) AS cleaned
      FROM training_rows)
GROUP BY 1, 2"""
