"""DuckDB SQL for the reports on logged model scores."""

from tickloom.queries.common_sql import MONTH_EXPR, SCORES_CTE

CONFUSION_MATRIX_SQL = f"""
WITH {SCORES_CTE},
cells AS (
    SELECT *, unnest([0, 1, 2])::TINYINT AS prediction
    FROM (SELECT *, unnest([0, 1, 2])::TINYINT AS target FROM (SELECT DISTINCT model_name FROM scored_rows))
)
SELECT model_name, target, prediction, count(datetime) AS row_count
FROM cells LEFT JOIN labelled USING (model_name, target, prediction) GROUP BY ALL"""

PRECISION_RECALL_BY_SYMBOL_SQL = f"""
WITH {SCORES_CTE}
SELECT model_name, symbol, label, count(*) FILTER (target = label) AS support,
       count(*) FILTER (prediction = label) AS predicted,
       count(*) FILTER (target = label AND prediction = label) AS correct,
       correct / greatest(predicted, 1) AS precision, correct / greatest(support, 1) AS recall,
       avg((target = prediction)::INT) AS accuracy
FROM (SELECT *, unnest([0, 1, 2])::TINYINT AS label FROM labelled) GROUP BY 1, 2, 3"""

WEIGHTED_LOG_LOSS_SQL = f"""
WITH {SCORES_CTE},
batches AS (
    SELECT model_name, month, position // 4096 AS batch, count(*) AS size,
           sum(weight * loss) AS loss, sum(weight) AS weight
    FROM (SELECT *, {MONTH_EXPR} AS month,
                 row_number() OVER (PARTITION BY model_name, {MONTH_EXPR} ORDER BY datetime, symbol) - 1 AS position
          FROM labelled)
    GROUP BY 1, 2, 3
)
SELECT model_name, month, sum(size)::BIGINT AS row_count, count(*) AS batch_count,
       sum(loss) / sum(weight) AS weighted_loss, avg(loss / weight) AS batch_mean_loss
FROM batches GROUP BY 1, 2"""

CONFIDENCE_SWEEP_SQL = f"""
WITH {SCORES_CTE},
grid AS (
    SELECT *, prediction = label AND 1 / (odds[1] + odds[2] + odds[3]) >= min_percent / 100 AS is_signal
    FROM (SELECT *, unnest([35, 45, 55, 65, 75, 85, 95]) AS min_percent
          FROM (SELECT *, unnest([1, 2])::TINYINT AS label FROM labelled))
)
SELECT model_name, label, min_percent, count(*) FILTER (is_signal) AS signals,
       count(*) FILTER (is_signal AND target = label) AS hits, hits / greatest(signals, 1) AS precision,
       hits / greatest(count(*) FILTER (target = label), 1) AS recall
FROM grid GROUP BY 1, 2, 3"""

CLASS_AUC_SQL = f"""
WITH {SCORES_CTE},
ranked AS (
    SELECT model_name, label, target = label AS is_positive,
           rank() OVER (PARTITION BY model_name, label ORDER BY score)
           + (count(*) OVER (PARTITION BY model_name, label, score) - 1) / 2 AS mid_rank
    FROM (SELECT *, odds[label + 1] / (odds[1] + odds[2] + odds[3]) AS score
          FROM (SELECT *, unnest([0, 1, 2])::TINYINT AS label FROM labelled))
)
SELECT model_name, label, count(*) FILTER (is_positive) AS positives, count(*) FILTER (NOT is_positive) AS negatives,
       (sum(mid_rank) FILTER (is_positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY 1, 2"""
