"""Migrate legacy single-symbol tables that have no symbol column and use their own directory layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.plans.ingest import not_stored
from tickloom.sources import day_files
from tickloom.sources.folders import materialize
from tickloom.sources.ledger import record_failures
from tickloom.sources.tables import (
    DAILY_PARTITIONS,
    Table,
    bar_table,
    tick_table,
    training_table,
)


def adopt_ticks(
    spark: SparkSession,
    source_paths: Sequence[str],
    symbols: Sequence[str],
    tick_path: str,
    ledger_path: str,
    levels: Sequence[str] = DAILY_PARTITIONS,
    file_name: str = "data.parquet",
    stored_elsewhere: DataFrame | None = None,
) -> DataFrame:
    """Import the days missing from the tick table, reading from one source directory per symbol.

    `levels` names the source year, month and day partitions, from which `archive_date` is derived. Files that are
    corrupt or have an incompatible schema are skipped and recorded in the ledger. The sources are not modified.
    Returns one row per attempted file, with its failure `reason` (null on success).
    """
    table = tick_table(spark, tick_path)
    source_files = day_files.find_day_files(
        spark, dict(zip(source_paths, symbols, strict=True)), levels, file_name
    )
    validation_results = materialize(
        day_files.validate_day_files(
            not_stored(source_files, tick_path, stored_elsewhere)
        ),
        "day-files",
    )
    record_failures(
        validation_results.withColumnRenamed("uri", "file_name"), ledger_path, once=True
    )
    table.add(
        table.balance(
            day_files.read_ticks(validation_results.where(col("reason").isNull()))
        )
    )
    return validation_results


def adopt_bars(
    spark: SparkSession, source_path: str, symbol: str, bar_path: str
) -> None:
    """Import a symbol's bars into the bar table, widening float columns to double."""
    table = bar_table(spark, bar_path)
    _overwrite_symbol_partitions(table, _scan(table, source_path), symbol)


def adopt_training_rows(
    spark: SparkSession, source_path: str, symbol: str, training_path: str
) -> None:
    """Import a symbol's labelled feature rows into the training table."""
    table = training_table(spark, training_path)
    _overwrite_symbol_partitions(table, _scan(table, source_path), symbol)


def _scan(table: Table, source_path: str) -> DataFrame:
    return table.spark.read.schema(table.schema).parquet(source_path)


def _overwrite_symbol_partitions(table: Table, df: DataFrame, symbol: str) -> None:
    """Overwrite the symbol's rows in the partitions covered by `df`, which makes the import idempotent."""
    with_symbol = df.withColumn("symbol", lit(symbol))
    table.upsert(
        with_symbol,
        with_symbol.select("symbol", col(table.date_column).cast("date")).distinct(),
        on=["symbol"],
    )
