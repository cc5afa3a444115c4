"""Classification metrics: confusion matrix, precision, recall, accuracy, loss and ROC AUC.

*Scored rows* have a `target`, one logit column per class and a `prediction`.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    posexplode,
    try_divide,
    when,
)

from tickloom.defaults import BATCH_SIZE, BUY, CLASS_NAMES, LABELS, SELL
from tickloom.functions import explode_literals
from tickloom.functions.clock import start_of_month
from tickloom.functions.scores import (
    LOGITS,
    class_weight,
    cross_entropy,
    predict_class,
    softmax,
)
from tickloom.functions.stats import is_finite, ratio_or_zero, weighted_mean
from tickloom.operators.running import with_quantile_blocks, with_prefix_sums
from tickloom.operators.splits import assign_batches

SCORE_KEYS = ["model_name", "symbol", "datetime"]
PREDICTED_COLUMNS = tuple(f"predicted_{name}" for name in CLASS_NAMES)


def unpack_scores(score_log: DataFrame) -> DataFrame:
    """Convert a model output log to deduplicated scored rows, nulling a row's logits unless all are finite."""
    return _deduplicate_scores(
        score_log.withColumn("logits", when(_is_usable(), col("logits")))
    )


def labelled_scores(score_log: DataFrame) -> DataFrame:
    """Return the deduplicated scored rows that have finite logits and a non-null `target`."""
    return _deduplicate_scores(
        score_log.where(col("target").isNotNull() & _is_usable())
    )


def live_signals(score_log: DataFrame) -> DataFrame:
    """Return the predictions of deduplicated rows that have finite logits but no `target` yet."""
    return _deduplicate_scores(
        score_log.where(col("target").isNull() & _is_usable())
    ).select(*SCORE_KEYS, "prediction")


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return avg((col("target") == col("prediction")).cast("int"))


def weighted_loss() -> Column:
    """Return an aggregate expression for the class-weighted mean cross-entropy of rows with non-null logits."""
    return weighted_mean(
        cross_entropy(), when(col(LOGITS[0]).isNotNull(), class_weight())
    )


def class_report(
    scored_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Build a classification report with three rows per group, one per `label`, including labels that never occur.

    Each row contains the label's confusion matrix row (`predicted_wait`, ...), its `support`, `predicted`
    and `correct` counts, `precision` and `recall` (0 when the denominator is zero), the group's
    `accuracy` and any `extra_aggs`.
    """
    cell_index = col("target") * len(LABELS) + col("prediction")
    matrix_rows = [
        array(*[count_if(cell_index == target * len(LABELS) + pred) for pred in LABELS])
        for target in LABELS
    ]
    matrix_df = scored_df.groupBy(*keys).agg(
        array(*matrix_rows).alias("matrix"), accuracy().alias("accuracy"), *extra_aggs
    )
    per_label_df = matrix_df.select("*", posexplode("matrix").alias("label", "row"))
    label = col("label")
    matrix = col("matrix")
    row = col("row")
    counts = {
        **{name: row[pred] for pred, name in zip(LABELS, PREDICTED_COLUMNS)},
        "support": reduce(operator.add, [row[pred] for pred in LABELS]),
        "predicted": reduce(operator.add, [matrix[target][label] for target in LABELS]),
        "correct": row[label],
        "label": label.cast("tinyint"),
    }
    rates = {
        "precision": ratio_or_zero("correct", "predicted"),
        "recall": ratio_or_zero("correct", "support"),
    }
    return per_label_df.withColumns(counts).withColumns(rates).drop("matrix", "row")


def confusion_matrix(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return nine rows per group: the `row_count` of each `target` and `prediction` pair, including zero counts."""
    cells = posexplode(array(*PREDICTED_COLUMNS)).alias("prediction", "row_count")
    matrix_df = class_report(scored_df, keys).select(
        *keys, col("label").alias("target"), cells
    )
    return matrix_df.withColumn("prediction", col("prediction").cast("tinyint"))


def monthly_loss(
    scored_df: DataFrame, keys: Sequence[str], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute the overall `weighted_loss` and the unweighted mean over time-ordered batches, per group and month."""
    keys = [*keys, "month"]
    losses_df = scored_df.withColumns(
        {"month": start_of_month(), "loss": cross_entropy(), "weight": class_weight()}
    )
    batches_df = (
        assign_batches(
            losses_df.select(*keys, "symbol", "datetime", "loss", "weight"),
            keys,
            batch_size=batch_size,
        )
        .groupBy(*keys, "batch")
        .agg(
            count("*").alias("rows"),
            weighted_mean("loss", "weight").alias("loss"),
            F.sum("weight").alias("weight"),
        )
    )
    return batches_df.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("batch_count"),
        weighted_mean("loss", "weight").alias("weighted_loss"),
        avg("loss").alias("batch_mean_loss"),
    )


def confidence_sweep(
    scored_df: DataFrame, keys: Sequence[str], min_percents: Sequence[int]
) -> DataFrame:
    """Compute precision and recall of buy and sell signals at each confidence threshold in `min_percents`."""
    confidence = greatest(*softmax())
    confidence_bin = coalesce(
        *[
            when(col("confidence") >= p / 100, p)
            for p in sorted(min_percents, reverse=True)
        ]
    )
    grouped = scored_df.withColumn("confidence", confidence).groupBy(
        *keys, "target", "prediction", confidence_bin.alias("reached")
    )
    per_label_df = grouped.count().withColumn(
        "label", explode_literals([BUY, SELL], "tinyint")
    )
    grid_df = per_label_df.withColumn("min_percent", explode_literals(min_percents))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_signal = (col("prediction") == col("label")) & (
        col("reached") >= col("min_percent")
    )
    is_positive = col("target") == col("label")
    signal_count = count_where(is_signal)
    true_positives = count_where(is_signal & is_positive)
    return grid_df.groupBy(*keys, "label", "min_percent").agg(
        signal_count.alias("signals"),
        true_positives.alias("hits"),
        ratio_or_zero(true_positives, signal_count).alias("precision"),
        ratio_or_zero(true_positives, count_where(is_positive)).alias("recall"),
    )


def class_auc(score_log: DataFrame) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per model and `label`.

    Rows are grouped by score, and each group is compared with the cumulative count of negatives that
    have a lower score. This avoids generating positive-negative pairs.
    """
    keys = ["model_name", "label"]

    def explode_class_scores(scored_df: DataFrame) -> DataFrame:
        return scored_df.select(
            "model_name",
            "target",
            posexplode(array(*softmax())).alias("label", "score"),
        )

    is_positive = col("target") == col("label")
    score_counts_df = (
        explode_class_scores(labelled_scores(score_log))
        .groupBy(*keys, "score")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
    )
    blocked_df = with_quantile_blocks(
        score_counts_df,
        "score",
        like=explode_class_scores(
            _select_logit_columns(score_log.where(col("target").isNotNull()))
        ),
    )
    ranked_df = with_prefix_sums(
        blocked_df, col("negatives"), ["score"], {"negatives_below": keys}
    )
    u_statistic = F.sum(
        col("positives") * (col("negatives_below") + col("negatives") / 2)
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return ranked_df.groupBy(
        "model_name", col("label").cast("tinyint").alias("label")
    ).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )


def aggregate_daily_sums(scored_df: DataFrame) -> DataFrame:
    """Aggregate labelled rows by model and `score_date` into the partial sums used by `compute_daily_metrics`."""
    weight = when(col("prediction").isNotNull(), class_weight())
    return scored_df.groupBy(
        "model_name", col("datetime").cast("date").alias("score_date")
    ).agg(
        count("prediction").alias("row_count"),
        count_if(col("prediction").isNull()).alias("unusable_rows"),
        count_if(col("prediction") == col("target")).alias("correct"),
        F.sum(weight * cross_entropy()).alias("loss"),
        F.sum(weight).alias("weight"),
    )


def compute_daily_metrics(daily_sums_df: DataFrame) -> DataFrame:
    """Merge `aggregate_daily_sums` of disjoint inputs into usable and unusable counts, accuracy and weighted loss."""
    return daily_sums_df.groupBy("model_name", "score_date").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("unusable_rows").alias("unusable_rows"),
        try_divide(F.sum("correct"), F.sum("row_count")).alias("accuracy"),
        try_divide(F.sum("loss"), F.sum("weight")).alias("weighted_loss"),
    )


def _is_usable() -> Column:
    return reduce(operator.and_, [is_finite(get("logits", label)) for label in LABELS])


def _select_logit_columns(score_log: DataFrame) -> DataFrame:
    logits = [
        get("logits", label).cast("double").alias(name)
        for label, name in zip(LABELS, LOGITS)
    ]
    return score_log.select(*SCORE_KEYS, "target", *logits)


def _deduplicate_scores(score_log: DataFrame) -> DataFrame:
    return (
        _select_logit_columns(score_log)
        .distinct()
        .withColumn("prediction", predict_class())
    )
