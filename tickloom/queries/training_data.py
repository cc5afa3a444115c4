"""Queries that build, split, export and profile labelled feature rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tickloom.defaults import FEATURES, MINUTE_MS
from tickloom.functions.clock import start_of_month
from tickloom.operators import feature_profile, features, splits
from tickloom.operators.bars import BAR_KEYS
from tickloom.operators.joins import join_by_time_range
from tickloom.operators.months import high_water_marks, symbol_months, within_months
from tickloom.plans import end_to_end
from tickloom.plans import training_data as jobs
from tickloom.sources.dataset import load, get_table_path
from tickloom.sources.fetch import export_archives
from tickloom.sources.folders import new_work_dir
from tickloom.sources.tables import training_table


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month-partitioned training table from the stored bars and return its rows."""
    table = training_table(spark, new_work_dir(spark, "training"))
    jobs.build_training_table(
        spark, get_table_path(data_dir, "stored_bars"), table.path
    )
    return table.read()


def refresh_training_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table without each symbol's latest month, then refresh it and return the changed rows."""
    bars = load(spark, data_dir, "stored_bars").where(col("close").isNotNull())
    earlier_bars = bars.join(broadcast(high_water_marks(bars)), "symbol").where(
        start_of_month() < col("mark")
    )
    table = training_table(spark, new_work_dir(spark, "refreshed-training"))
    table.add(features.training_rows(earlier_bars))
    changes = jobs.refresh_training_table(
        spark, get_table_path(data_dir, "stored_bars"), table.path
    )
    refreshed_rows = within_months(table.read(), broadcast(symbol_months(changes)))
    return join_by_time_range(refreshed_rows, changes, BAR_KEYS).select(
        *changes.columns, *FEATURES, "target"
    )


def archives_to_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows end to end from ZIP archives, using 15-minute bars because trades are sparse."""
    work_dir = new_work_dir(spark, "archives-to-training")
    export_archives(load(spark, data_dir, "trade_archives"), f"{work_dir}/archives")
    return end_to_end.archives_to_training_table(
        spark, f"{work_dir}/archives", work_dir, width_ms=15 * MINUTE_MS
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row as a cleaned, clipped feature vector with its label and class weight."""
    return features.model_inputs(load(spark, data_dir, "training_rows"))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training years into train and validation rows, flagging labels that leak across the boundary."""
    keys_df = load(spark, data_dir, "training_rows").select(*BAR_KEYS)
    return splits.chronological_split(keys_df, splits.find_split(keys_df))


def export_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training years in batches of 4,096 rows and return each row's split, position and batch."""
    exported = jobs.export_batches(
        spark, get_table_path(data_dir, "training_rows"), new_work_dir(spark, "batches")
    )
    return exported.select(*BAR_KEYS, "month", "split", "position", "batch")


def feature_clipping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-finite and clipped values per feature and month."""
    return feature_profile.clipping_report(load(spark, data_dir, "training_rows"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each feature."""
    return feature_profile.feature_quantiles(
        load(spark, data_dir, "training_rows"), per_mille=(1, 10, 500, 990, 999)
    )
