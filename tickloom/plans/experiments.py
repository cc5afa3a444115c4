"""Model experiments: linear baseline, class weight sweep, walk-forward validation and market regime clustering.

All jobs skip unreadable months and record them in the training table's `_damage` directory.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from tickloom import schemas
from tickloom.defaults import EPOCHS, LOOKAHEAD_MS, TRAINING_YEARS, VALIDATION_SHARE
from tickloom.functions.clock import milliseconds
from tickloom.functions.scores import LOGITS
from tickloom.learning.linear import fit_linear, linear_logits
from tickloom.learning.regimes import assign_regimes, profile_regimes
from tickloom.learning.scoring import score, score_variants, with_probabilities
from tickloom.learning.training import Schedule, fit_networks
from tickloom.operators.metrics import class_report, weighted_loss
from tickloom.plans.training_data import (
    open_readable_training_table,
    split_training_table,
)
from tickloom.session import create_small_dataframe
from tickloom.sources.checkpoints import load_linear, save_linear
from tickloom.sources.tables import save_report

MAX_CONCURRENT_FOLDS = 4
FOLD_SCORES_SCHEMA = schemas.schema(
    schemas.BAR_KEY_SCHEMA,
    fold_year=schemas.INT,
    history_rows=schemas.LONG,
    target=schemas.BYTE,
    **dict.fromkeys(LOGITS, schemas.DOUBLE),
    prediction=schemas.BYTE,
)


def fit_linear_baseline(
    spark: SparkSession,
    training_path: str,
    model_path: str,
    years: tuple[int, int] | None = TRAINING_YEARS,
    validation_share: float = VALIDATION_SHARE,
) -> DataFrame:
    """Fit the linear baseline on the training split, save it to `model_path` (a new path), and score every row."""
    table, split = split_training_table(spark, training_path, years, validation_share)
    save_linear(spark, model_path, fit_linear(table.read(split.train)))
    scored = score(table.read(), load_linear(spark, model_path), linear_logits)
    return with_probabilities(scored.withColumn("split", split.label()))


def compare_class_weights(
    spark: SparkSession,
    training_path: str,
    signal_weights: Sequence[int],
    years: tuple[int, int] | None = TRAINING_YEARS,
    validation_share: float = VALIDATION_SHARE,
    epochs: int = EPOCHS,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Train one network per buy/sell class weight and return per-class metrics on the validation split."""
    table, split = split_training_table(
        spark, training_path, years, validation_share, with_test_months=False
    )
    class_weights = [(1, weight, weight) for weight in signal_weights]
    networks = fit_networks(table.read(split.train), epochs, schedule, class_weights)
    report = class_report(
        score_variants(table.read(split.validation), networks), ["variant"]
    )
    return report.withColumn(
        "signal_weight", get(lit(list(signal_weights)), "variant")
    ).drop("variant")


def walk_forward(
    spark: SparkSession,
    training_path: str,
    output_folder: str,
    epochs: int = EPOCHS,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Score each year with a network trained only on rows whose labels were available before that year.

    Writes the scores and a per-year report under `output_folder`, and returns the scored rows.
    """
    table = open_readable_training_table(spark, training_path)
    history_counts = _count_history_rows_by_year(table.read())

    def score_year(year: int) -> DataFrame:
        train_df = table.read_years((min(history_counts), year - 1)).where(
            _label_available_year() < year
        )
        (network,) = fit_networks(train_df, epochs, schedule)
        fold_metadata = {
            "fold_year": lit(year),
            "history_rows": lit(history_counts[year]),
        }
        return score(table.read_years((year, year)), network).withColumns(fold_metadata)

    with ThreadPoolExecutor(MAX_CONCURRENT_FOLDS) as pool:
        years = sorted(year for year, count in history_counts.items() if count)
        futures = [
            pool.submit(inheritable_thread_target(spark)(score_year), year)
            for year in years
        ]
    scored = reduce(
        DataFrame.unionByName,
        [future.result() for future in futures],
        create_small_dataframe(spark, [], FOLD_SCORES_SCHEMA),
    )
    saved_scores = save_report(scored, f"{output_folder}/scores")
    save_report(
        class_report(
            saved_scores, ["fold_year"], weighted_loss().alias("weighted_loss")
        ),
        f"{output_folder}/report",
    )
    return with_probabilities(saved_scores)


def cluster_regimes(
    spark: SparkSession, training_path: str, profile_folder: str, count: int = 4
) -> DataFrame:
    """Cluster the labelled rows into `count` market regimes and save a profile of each regime."""
    assigned = assign_regimes(
        open_readable_training_table(spark, training_path).read(), count
    )
    save_report(profile_regimes(assigned), profile_folder)
    return assigned


def _label_available_year() -> Column:
    """Return the year in which a row's label becomes available."""
    return F.year(col("datetime") + milliseconds(LOOKAHEAD_MS))


def _count_history_rows_by_year(df: DataFrame) -> dict[int, int]:
    """For each year in `df`, count the rows whose labels were available before that year."""
    counts = df.groupBy(F.year("datetime"), _label_available_year()).count().collect()
    return {
        year: sum(count for _, label_year, count in counts if label_year < year)
        for year, _, _ in counts
    }
