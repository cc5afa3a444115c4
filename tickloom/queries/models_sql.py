"""DuckDB SQL for scoring and evaluating saved model checkpoints."""

from tickloom.queries.common_sql import (
    BUILT_BARS_CTE,
    FEATURE_ROWS_CTE,
    MONTH_EXPR,
    PREDICTION_EXPR,
    ROW_LOSS_EXPR,
    SIGNAL_COLUMNS,
    SPLIT_ROWS_CTE,
    CLASS_WEIGHT_EXPR,
    network_outputs_cte,
    series_cte,
)

SCORE_TRAINING_ROWS_SQL = f"""
WITH {network_outputs_cte("training_rows")} SELECT symbol, datetime, {SIGNAL_COLUMNS}, target FROM outputs"""

EVALUATE_MODEL_SQL = f"""
WITH {network_outputs_cte("training_rows")},
judged AS (
    SELECT {MONTH_EXPR} AS month, target AS truth, {PREDICTION_EXPR} AS prediction, unnest([0, 1, 2]) AS label FROM outputs
)
SELECT month, label::TINYINT AS target, count(*) FILTER (truth = label AND prediction = 0) AS predicted_wait,
       count(*) FILTER (truth = label AND prediction = 1) AS predicted_buy,
       count(*) FILTER (truth = label AND prediction = 2) AS predicted_sell,
       coalesce(avg((truth = prediction)::INT) FILTER (prediction = label), 0) AS precision,
       coalesce(avg((truth = prediction)::INT) FILTER (truth = label), 0) AS recall,
       avg((truth = prediction)::INT) AS accuracy
FROM judged GROUP BY month, label"""

SELECT_BEST_CHECKPOINT_SQL = f"""
WITH {SPLIT_ROWS_CTE}, validation AS (SELECT * FROM split_rows WHERE split = 'validation'),
{network_outputs_cte("validation", "SELECT DISTINCT epoch FROM model_weights")},
losses AS (
    SELECT epoch, count(target) AS row_count, sum({CLASS_WEIGHT_EXPR} * ({ROW_LOSS_EXPR})) / sum({CLASS_WEIGHT_EXPR}) AS validation_loss
    FROM (SELECT DISTINCT epoch FROM model_weights) LEFT JOIN outputs USING (epoch) GROUP BY 1
)
SELECT *, coalesce(validation_loss < coalesce(min(validation_loss) OVER earlier, 'Infinity'), false) AS improved,
       validation_loss IS NOT NULL AND row_number() OVER (ORDER BY validation_loss, epoch) = 1 AS is_best
FROM losses WINDOW earlier AS (ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

TICKS_TO_SIGNALS_SQL = f"""
WITH {BUILT_BARS_CTE}, {series_cte("dense")}, {FEATURE_ROWS_CTE}, {network_outputs_cte("feature_rows")}
SELECT symbol, datetime, close, {SIGNAL_COLUMNS} FROM outputs"""
