"""Queries that build, maintain and validate bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import HOUR_MS
from tickloom.functions.trades import is_late
from tickloom.operators import bar_quality, bars, months
from tickloom.operators import volume_bars as by_volume
from tickloom.operators.gapfill import densify
from tickloom.plans import bars as jobs
from tickloom.plans import verification
from tickloom.queries import create_working_copy
from tickloom.sources.dataset import load, get_table_path
from tickloom.sources.folders import materialize, new_work_dir
from tickloom.sources.tables import bar_table, repaired_bar_table


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into 100 ms OHLCV bars, omitting intervals with no ticks."""
    return bars.ohlcv_bars(load(spark, data_dir, "trade_ticks"))


def build_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and verify gap-filled 100 ms bars from all ticks; return one row per bar."""
    table = bar_table(spark, new_work_dir(spark, "bars"))
    jobs.build_bars(spark, get_table_path(data_dir, "trade_ticks"), table.path)
    return table.read()


def resume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append bars for the months after each symbol's latest stored month; return one row per added bar."""
    table = create_working_copy(
        bar_table, load(spark, data_dir, "stored_bars"), "resumed-bars"
    )
    added_months = jobs.resume_bars(
        spark, get_table_path(data_dir, "trade_ticks"), table.path
    )
    return months.within_months(table.read(), added_months)


def backfill_bar_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing months and rebuild each symbol's latest stored month; return one row per symbol and month."""
    table = create_working_copy(
        bar_table, load(spark, data_dir, "stored_bars"), "backfilled-bars"
    )
    report = jobs.backfill_bars(
        spark, get_table_path(data_dir, "trade_ticks"), table.path
    )
    month_actions = report.select(*months.MONTH_KEYS, "action")
    return month_actions.join(
        months.month_totals(table.read()), months.MONTH_KEYS, "right"
    ).fillna({"action": "kept"})


def merge_late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bars built from on-time ticks, then merge in late-arriving ticks; return one row per changed bar."""
    ticks = load(spark, data_dir, "trade_ticks")
    table = create_working_copy(
        bar_table, bars.ohlcv_bars(ticks.where(~is_late())), "traded-bars"
    )
    changes = jobs.merge_late_trades(ticks.where(is_late()), ticks, table.path)
    return changes.join(table.read(), bars.BAR_KEYS)


def repair_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the stored bars to a gap-free time grid with filled prices; return one row per repaired bar."""
    work_dir = new_work_dir(spark, "repair")
    jobs.repair_bars(
        spark,
        get_table_path(data_dir, "stored_bars"),
        f"{work_dir}/bars",
        f"{work_dir}/quarantine",
    )
    return repaired_bar_table(spark, f"{work_dir}/bars").read()


def aligned_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all symbols to a common gap-free hourly grid for cross-symbol comparison."""
    hourly_bars = materialize(
        bars.ohlcv_bars(load(spark, data_dir, "trade_ticks"), HOUR_MS), "hourly-bars"
    )
    return densify(hourly_bars, HOUR_MS, scope="table").drop("was_missing")


def rollup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored bars to second, minute, hour and day intervals."""
    return bars.rollup_bars(
        load(spark, data_dir, "stored_bars"), widths_seconds=(1, 60, 3_600, 86_400)
    )


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build volume bars of 100 times the median trade quantity; idle periods produce no empty bars."""
    return by_volume.volume_bars(load(spark, data_dir, "trade_ticks"))


def verify_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored bars and return one result per symbol and month."""
    return verification.verify_bars(spark, get_table_path(data_dir, "stored_bars"))


def month_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the state carried between stored months and flag the month after which a restart would resume."""
    return months.month_handover(load(spark, data_dir, "stored_bars"))


def bar_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the defects in each stored bar, to trace a month's validation failures or warnings to specific rows."""
    return bar_quality.bar_defects(load(spark, data_dir, "stored_bars"))


def idle_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long runs of gap-filled bars, which indicate trading halts or missing data."""
    return bar_quality.idle_stretches(load(spark, data_dir, "stored_bars"))
