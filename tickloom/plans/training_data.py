"""Jobs that build, refresh and export the month-partitioned training table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.defaults import BAR_MS, BATCH_SIZE, TRAINING_YEARS, VALIDATION_SHARE
from tickloom.operators.features import model_inputs
from tickloom.operators.splits import (
    TRAIN,
    Split,
    assign_batches,
    chronological_split,
    find_split,
)
from tickloom.plans.training_builder import TrainingBuilder
from tickloom.sources.health import (
    save_corruption_report,
    run_on_readable_months,
    run_with_corruption_fallback,
    exclude_corrupt_months,
)
from tickloom.sources.tables import Table, bar_table, list_month_starts, training_table


def build_training_table(
    spark: SparkSession,
    bar_path: str,
    training_path: str,
    width_ms: int = BAR_MS,
    keep_tail: bool = True,
    months: Collection[date] | None = None,
) -> None:
    """Build labelled feature rows from all readable months of bars, overwriting the matching partitions.

    If `months` is given, build those months and update the rest incrementally, as in `refresh_training_table`.
    Unreadable months are recorded in the training table's `_damage` directory.
    """
    table = training_table(spark, training_path)
    if months is None:
        source_table = bar_table(spark, bar_path).required()
        run_on_readable_months(
            source_table,
            lambda bars: TrainingBuilder(bars, table, width_ms, keep_tail).build(),
        )
    else:
        refresh_training_table(
            spark, bar_path, training_path, width_ms, keep_tail, months
        )


def refresh_training_table(
    spark: SparkSession,
    bar_path: str,
    training_path: str,
    width_ms: int = BAR_MS,
    keep_tail: bool = True,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Incrementally update the training table to match a full build after bars are added, corrected or backfilled.

    Reads only the changed months, any additional `months`, and the months a change propagates to. Rewrites only files
    with changed rows. Returns the changed keys with their `old_target` and `action` (inserted, updated or deleted).
    """
    bars = bar_table(spark, bar_path).required()

    def create_builder(source_table: Table) -> TrainingBuilder:
        return TrainingBuilder(
            source_table, training_table(spark, training_path), width_ms, keep_tail
        )

    prechecked_bars = (
        exclude_corrupt_months(
            bars, create_builder(bars).changed_months(), decode=False
        )
        if bars.is_partitioned()
        else bars
    )
    return run_with_corruption_fallback(
        lambda: create_builder(prechecked_bars).refresh(months or ()),
        lambda: create_builder(exclude_corrupt_months(bars)).refresh(months or ()),
    )


def open_readable_training_table(
    spark: SparkSession, training_path: str, months: Collection[date] | None = None
) -> Table:
    """Open the training table, excluding corrupt `months` (default: check all) and recording them in `_damage`."""
    table = training_table(spark, training_path)
    if table.is_partitioned():
        table = exclude_corrupt_months(table, months)
        save_corruption_report(table, training_path)
    return table


def split_training_table(
    spark: SparkSession,
    training_path: str,
    years: tuple[int, int] | None,
    validation_share: float,
    with_test_months: bool = True,
) -> tuple[Table, Split]:
    """Return the readable training table and its train/validation split, so each split can be read separately.

    Unreadable months contribute no rows but are still counted, so corruption does not shift the split boundary.
    """
    table = open_readable_training_table(
        spark,
        training_path,
        None if with_test_months else years and list_month_starts(years),
    )
    return table, find_split(
        table.read_years(years), years, validation_share, without_rows=table.damage
    )


def export_batches(
    spark: SparkSession,
    training_path: str,
    export_path: str,
    years: tuple[int, int] | None = TRAINING_YEARS,
    validation_share: float = VALIDATION_SHARE,
    batch_size: int = BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Export cleaned rows for an external trainer to a new directory, partitioned by split and month.

    Rows are shuffled within training months and stay chronological in validation months. Files are sorted by
    `position`, and a batch never spans two files. Returns the exported rows, read back from `export_path`.
    """
    table, split = split_training_table(
        spark, training_path, years, validation_share, with_test_months=False
    )
    inputs = model_inputs(chronological_split(table.read_years(years), split))
    batches = assign_batches(inputs, ["month"], col("split") == TRAIN, batch_size, seed)
    ordered = batches.repartitionByRange(
        "split", "month", "batch"
    ).sortWithinPartitions("split", "month", "position")
    ordered.write.partitionBy("split", "month").option("compression", "zstd").parquet(
        export_path
    )
    return spark.read.schema(batches.schema).parquet(export_path)
