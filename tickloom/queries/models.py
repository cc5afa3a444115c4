"""Queries for model training, selection, inference and comparison."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.scores import LOGITS, PROBABILITIES
from tickloom.learning import sensitivity
from tickloom.learning.network import Network
from tickloom.learning.scoring import score
from tickloom.learning.training import Schedule
from tickloom.operators.bars import BAR_KEYS
from tickloom.plans import backtest, end_to_end, experiments, models
from tickloom.sources.checkpoints import load_checkpoint
from tickloom.sources.dataset import load, get_table_path
from tickloom.sources.folders import new_work_dir

SPLIT_ROW_COLUMNS = (*BAR_KEYS, "split", "target")
# Use small batches so that even a few thousand rows give the optimiser enough steps. Training from ticks yields one
# row per bar interval, far more than the sampled runs in `training_rows`, so it needs fewer passes.
TRAINING_SCHEDULE = Schedule(batch_size=64, shards=4, passes=4)
TICK_TRAINING_SCHEDULE = Schedule(batch_size=128, shards=4)


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new network, save its best checkpoint and return class probabilities for each training row."""
    training_path = get_table_path(data_dir, "training_rows")
    run = models.train_classifier(
        spark, training_path, new_work_dir(spark, "models"), schedule=TRAINING_SCHEDULE
    )
    return run.scored.select(*SPLIT_ROW_COLUMNS, *PROBABILITIES, "prediction")


def ticks_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain end to end from raw ticks and return class probabilities for each training row."""
    ticks_path = get_table_path(data_dir, "trade_ticks")
    run = end_to_end.ticks_to_model(
        spark,
        ticks_path,
        new_work_dir(spark, "ticks-to-model"),
        schedule=TICK_TRAINING_SCHEDULE,
    )
    return run.scored.select(*SPLIT_ROW_COLUMNS, *PROBABILITIES, "prediction")


def continue_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume training from the latest checkpoint and return each training row's loss before and after."""
    training_path = get_table_path(data_dir, "training_rows")
    model_path = get_table_path(data_dir, "model_weights")
    losses = models.continue_training(
        spark,
        training_path,
        model_path,
        new_work_dir(spark, "continued-model"),
        schedule=TRAINING_SCHEDULE,
    )
    return losses.select(*SPLIT_ROW_COLUMNS, "loss_before", "loss_after")


def select_best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the checkpoint with the lowest validation loss for deployment and return one row per checkpoint."""
    training_path = get_table_path(data_dir, "training_rows")
    checkpoints_path = get_table_path(data_dir, "model_weights")
    return models.select_best_checkpoint(
        spark, training_path, checkpoints_path, new_work_dir(spark, "best-model")
    )


def score_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest checkpoint's logits and predicted class for each training row."""
    scored = score(
        load(spark, data_dir, "training_rows"), _load_saved_network(spark, data_dir)
    )
    return scored.select(*BAR_KEYS, *LOGITS, "prediction", "target")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest checkpoint's confusion matrix, precision, recall and accuracy per month."""
    return models.evaluate_model(
        spark,
        get_table_path(data_dir, "model_weights"),
        get_table_path(data_dir, "training_rows"),
    )


def input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latest checkpoint's feature importance by ablating each indicator and each of the ten lags."""
    return sensitivity.input_importance(
        load(spark, data_dir, "training_rows"), _load_saved_network(spark, data_dir)
    )


def fixed_point_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the signals that change when exported parameters are quantised to 4-16 fractional bits for hardware."""
    training_df = load(spark, data_dir, "training_rows")
    network = _load_saved_network(spark, data_dir)
    return sensitivity.fixed_point_agreement(
        training_df, network, fraction_bits=(4, 6, 8, 12, 16)
    )


def ticks_to_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw ticks end to end with the latest checkpoint and return one row per signal."""
    ticks_path = get_table_path(data_dir, "trade_ticks")
    model_path = get_table_path(data_dir, "model_weights")
    return end_to_end.ticks_to_signals(
        spark, ticks_path, model_path, new_work_dir(spark, "signals")
    )


def backtest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the latest checkpoint's signals on the stored bars and return profit and drawdown per position."""
    return backtest.backtest_signals(
        spark,
        get_table_path(data_dir, "stored_bars"),
        get_table_path(data_dir, "model_weights"),
    )


def fit_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline linear classifier and return class probabilities for each training row."""
    training_path = get_table_path(data_dir, "training_rows")
    scored = experiments.fit_linear_baseline(
        spark, training_path, new_work_dir(spark, "baseline")
    )
    return scored.select(*SPLIT_ROW_COLUMNS, *PROBABILITIES)


def compare_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation precision and recall for buy/sell class weights of 1, 5, 10 and 25 relative to wait."""
    training_path = get_table_path(data_dir, "training_rows")
    report = experiments.compare_class_weights(
        spark, training_path, (1, 5, 10, 25), schedule=TRAINING_SCHEDULE
    )
    return report.select(
        "signal_weight",
        "label",
        "support",
        "predicted",
        "correct",
        "precision",
        "recall",
    )


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each year with a model trained on earlier data and return a prediction for each row of those years."""
    training_path = get_table_path(data_dir, "training_rows")
    scored = experiments.walk_forward(
        spark,
        training_path,
        new_work_dir(spark, "walk-forward"),
        schedule=TRAINING_SCHEDULE,
    )
    return scored.select(
        *BAR_KEYS, "fold_year", "history_rows", "target", *PROBABILITIES, "prediction"
    )


def cluster_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the training rows into four market regimes and return each row's label and regime."""
    clustered = experiments.cluster_regimes(
        spark, get_table_path(data_dir, "training_rows"), new_work_dir(spark, "regimes")
    )
    return clustered.select(*BAR_KEYS, "target", "regime")


def _load_saved_network(spark: SparkSession, data_dir: str) -> Network:
    return load_checkpoint(spark, get_table_path(data_dir, "model_weights")).network
