"""Queries that evaluate deployed models from their logged scores."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.learning.calibration import fit_temperatures
from tickloom.operators import metrics
from tickloom.sources.dataset import load

MODEL_KEYS = ["model_name"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each logged model, including zero-count cells."""
    return metrics.confusion_matrix(
        metrics.unpack_scores(load(spark, data_dir, "scored_rows")), MODEL_KEYS
    )


def precision_recall_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision and recall, and overall accuracy, for each model and symbol."""
    group_keys = [*MODEL_KEYS, "symbol"]
    report = metrics.class_report(_load_labelled_scores(spark, data_dir), group_keys)
    return report.select(
        *group_keys,
        "label",
        "support",
        "predicted",
        "correct",
        "precision",
        "recall",
        "accuracy"
    )


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class-weighted cross-entropy per model and month, both overall and averaged over batches."""
    return metrics.monthly_loss(_load_labelled_scores(spark, data_dir), MODEL_KEYS)


def confidence_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of buy and sell signals across a range of confidence thresholds."""
    return metrics.confidence_sweep(
        _load_labelled_scores(spark, data_dir),
        MODEL_KEYS,
        min_percents=range(35, 100, 10),
    )


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each model and class."""
    return metrics.class_auc(load(spark, data_dir, "scored_rows"))


def fit_logit_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the temperature scaling parameter that best calibrates each model's confidence."""
    return fit_temperatures(_load_labelled_scores(spark, data_dir), MODEL_KEYS)


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.labelled_scores(load(spark, data_dir, "scored_rows"))
