"""Tests for partitioned tables: layout, partition pruning, overwrites, upserts and crash recovery."""

from dataclasses import replace
from datetime import date, datetime
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.samples import (
    MS,
    NEW_YEAR,
    make_bar,
    snapshot_data_files,
    make_tick,
    write_rows,
)
from tickloom.schemas import BARS_SCHEMA, TICKS_SCHEMA
from tickloom.session import create_small_dataframe
from tickloom.sources import folders
from tickloom.sources.tables import HOURLY_PARTITIONS, bar_table, tick_table

JANUARY = make_bar(NEW_YEAR, 1.0)
FEBRUARY = make_bar(datetime(2024, 2, 29, 23), 2.0)
OTHER_SYMBOL_BAR = make_bar(NEW_YEAR, 3.0, symbol="BBB")


@pytest.fixture
def table(spark, folder):
    bars = bar_table(spark, f"{folder}/with blank")
    bars.add(
        create_small_dataframe(
            spark, [JANUARY, FEBRUARY, OTHER_SYMBOL_BAR], BARS_SCHEMA
        )
    )
    return bars


def test_ticks_are_partitioned_by_archive_date_and_sorted_by_trade_time(spark, folder):
    late_archive = {"archive_date": date(2024, 1, 3)}
    rows = [
        make_tick(1, NEW_YEAR + 9 * MS, **late_archive),
        make_tick(2, None, timestamp=1_704_067_200_000_500, **late_archive),
    ]
    ticks = tick_table(spark, folder)
    ticks.add(ticks.balance(create_small_dataframe(spark, rows, TICKS_SCHEMA)))

    (file,) = snapshot_data_files(folder)
    assert file.parent == Path(folder, "year=2024/month=1/day=3")
    assert pq.ParquetFile(file).read()["agg_trade_id"].to_pylist() == [2, 1]
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
    assert_same_rows(ticks.read([date(2024, 1, 3)]), rows)


def test_reading_one_month_prunes_other_partitions(table):
    february_df = table.read([date(2024, 2, 1), date(2024, 5, 1)])
    assert all("/month=2/" in file for file in february_df.inputFiles())
    assert_same_rows(february_df, [FEBRUARY])
    assert table.read_years((2022, 2024)).count() == 3


def test_missing_tables_and_partitions_read_as_empty(spark, folder, table):
    for df in (
        bar_table(spark, f"{folder}/absent").read(),
        table.read([]),
        table.read_years((2017, 2019)),
    ):
        assert df.columns == BARS_SCHEMA.names
        assert df.isEmpty()


def test_hourly_reads_work_on_partitioned_and_unpartitioned_tables(spark, folder):
    dst_gap_bar = make_bar(datetime(2024, 3, 10, 2, 30), 4.0)
    flat_table = replace(
        bar_table(
            spark, write_rows(f"{folder}/flat", [JANUARY, dst_gap_bar], BARS_SCHEMA)
        ),
        partitions=HOURLY_PARTITIONS,
    )
    hourly_table = replace(flat_table, path=f"{folder}/hourly")
    hourly_table.replace(flat_table.read())
    assert hourly_table.periods_of(flat_table.read()) == [
        NEW_YEAR,
        datetime(2024, 3, 10, 2),
    ]
    for source_table in (flat_table, hourly_table):
        assert_same_rows(source_table.read([datetime(2024, 3, 10, 2)]), [dst_gap_bar])


def test_writing_to_unpartitioned_table_raises(spark, folder):
    write_rows(f"{folder}/bars.parquet", [JANUARY], BARS_SCHEMA)
    with pytest.raises(ValueError, match="flat table"):
        bar_table(spark, folder).add(
            create_small_dataframe(spark, [FEBRUARY], BARS_SCHEMA)
        )


def test_upsert_preserves_other_symbols_and_partitions(spark, table):
    february_files = snapshot_data_files(f"{table.path}/year=2024/month=2")
    new_bar = make_bar(datetime(2024, 1, 20), 9.0)
    updates_df = create_small_dataframe(spark, [new_bar], BARS_SCHEMA)
    table.upsert(updates_df, updates_df, on=["symbol"])
    assert_same_rows(table.read(), [new_bar, OTHER_SYMBOL_BAR, FEBRUARY])
    assert snapshot_data_files(f"{table.path}/year=2024/month=2") == february_files


def test_upsert_rewrites_only_files_with_changed_rows(spark, table):
    initial_files = snapshot_data_files(table.path)
    unrelated_bar = make_bar(NEW_YEAR, 4.0, symbol="CCC")
    table.add(create_small_dataframe(spark, [unrelated_bar], BARS_SCHEMA))
    unrelated_files = snapshot_data_files(table.path).items() - initial_files.items()
    updates_df = create_small_dataframe(spark, [JANUARY | {"close": 9.0}], BARS_SCHEMA)
    table.upsert(updates_df, updates_df, on=["symbol", "datetime"])
    assert unrelated_files <= snapshot_data_files(table.path).items()
    assert_same_rows(
        table.read(),
        [JANUARY | {"close": 9.0}, FEBRUARY, OTHER_SYMBOL_BAR, unrelated_bar],
    )


def test_upsert_and_replace_can_empty_a_partition(spark, table):
    table.upsert(
        create_small_dataframe(spark, [], BARS_SCHEMA),
        create_small_dataframe(spark, [FEBRUARY], BARS_SCHEMA),
        on=["symbol"],
    )
    assert_same_rows(table.read(), [JANUARY, OTHER_SYMBOL_BAR])
    assert table.replace(
        create_small_dataframe(spark, [FEBRUARY], BARS_SCHEMA),
        emptied=[date(2024, 1, 1)],
    ) == [date(2024, 2, 1)]
    assert_same_rows(table.read(), [FEBRUARY])


@pytest.mark.parametrize("moves_made", range(5))
def test_upsert_is_atomic_when_any_move_fails(spark, table, monkeypatch, moves_made):
    def move_or_fail(*args):
        if next(counter) >= moves_made:
            raise RuntimeError("staged stop")
        original_move(*args)

    counter = count()
    original_move = folders.move
    new_bars = [
        make_bar(datetime(2024, 1, 20), 5.0),
        make_bar(datetime(2025, 1, 1), 6.0),
    ]
    updates_df = create_small_dataframe(spark, new_bars, BARS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="staged stop"
    ):
        patch.setattr(folders, "move", move_or_fail)
        table.upsert(updates_df, updates_df, on=["symbol"])
    assert_same_rows(
        table.read(),
        [FEBRUARY, OTHER_SYMBOL_BAR, *(new_bars if moves_made else [JANUARY])],
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert folders.get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
