"""Tests for building, refreshing, splitting and exporting the training table."""

import math
from contextlib import ExitStack
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import plain
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    NEW_YEAR,
    STEP,
    make_archive,
    make_bars,
    snapshot_data_files,
    make_labelled_rows,
    never_read,
    edge_case_archives,
    edge_case_bars,
    write_dataset,
    write_rows,
    make_zip,
)
from tickloom.plans import training_data as jobs
from tickloom.queries import training_data as queries
from tickloom.schemas import (
    BAR_KEY_SCHEMA,
    BARS_SCHEMA,
    TICKS_SCHEMA,
    TRAINING_TABLE_SCHEMA,
)
from tickloom.session import create_small_dataframe
from tickloom.sources.tables import bar_table, training_table


def sparse_archives() -> list[dict]:
    """Return the edge-case archives plus three days of sparse synthetic trades with a one-day gap."""

    def make_daily_archive(day: int) -> dict:
        start_ms = 1_704_067_200_000 + (day - 1) * 86_400_000
        lines = [
            f"{day * 100 + n},{100 + math.sin(n * day):.2f},1.5,1,1,{start_ms + n * 1_700_000},{n % 3 == 0},True"
            for n in range(50)
        ]
        return make_archive(
            f"CCC-trades-2024-01-0{day}.zip", make_zip(("a.csv", "\n".join(lines)))
        )

    return edge_case_archives() + [make_daily_archive(day) for day in (1, 2, 4)]


def expected_training_rows(archives: list[dict]) -> list[dict]:
    ticks = [
        row
        for archive_rows in plain.read_archives(archives).values()
        for row in plain.loaded_ticks(archive_rows)
    ]
    return plain.training_rows(plain.dense_bars(ticks, timedelta(minutes=15)))


def test_archives_to_training_table_end_to_end(spark, folder):
    expected = expected_training_rows(sparse_archives())
    assert len(expected) > 200
    dataset = write_dataset(folder, trade_archives=sparse_archives())
    assert_same_rows(queries.archives_to_training_table(spark, dataset), expected)


def test_corrupt_bar_partition_is_treated_as_missing(spark, folder):
    bars = bar_table(spark, f"{folder}/bars")
    bars.add(create_small_dataframe(spark, edge_case_bars(), BARS_SCHEMA))
    # Simulate a file corrupted in storage.
    Path(bars.path, "year=2023/month=12/damaged.parquet").write_bytes(
        b"this is not Parquet"
    )
    jobs.build_training_table(spark, bars.path, f"{folder}/training")
    expected = plain.training_rows(
        [row for row in edge_case_bars() if row["datetime"] >= NEW_YEAR]
    )
    assert_same_rows(training_table(spark, f"{folder}/training").read(), expected)


def test_refresh_matches_full_build_and_rewrites_only_changed_months(spark, folder):
    closes = [100 + math.sin(index / 9) for index in range(1_200)]
    bars = make_bars(closes[:150], datetime(2023, 11, 9)) + make_bars(
        closes, NEW_YEAR - (len(closes) - 80) * STEP
    )
    table = training_table(spark, f"{folder}/training")
    table.add(
        create_small_dataframe(
            spark, plain.training_rows(bars[:-80]), TRAINING_TABLE_SCHEMA
        )
    )
    november_files = snapshot_data_files(f"{table.path}/year=2023/month=11")
    bar_path = write_rows(f"{folder}/bars", bars, BARS_SCHEMA)

    changed_rows = collect_rows(
        jobs.refresh_training_table(spark, bar_path, table.path)
    )
    by_action = plain.group_by(changed_rows, lambda row: row["action"])
    assert len(by_action["inserted"]) == 80
    assert 0 < len(by_action["updated"]) <= 50
    assert {row["old_target"] for row in by_action["updated"]} == {0}
    assert_same_rows(table.read(), plain.training_rows(bars))

    refreshed_files = snapshot_data_files(table.path)
    assert november_files.items() <= refreshed_files.items()
    assert jobs.refresh_training_table(spark, bar_path, table.path).isEmpty()
    assert snapshot_data_files(table.path) == refreshed_files


def make_sine_bars(
    month: int, count: int, base_price: float = 100.0, **kwargs
) -> list[dict]:
    return make_bars(
        [base_price + math.sin(index / 9) for index in range(count)],
        datetime(2024, month, 9),
        **kwargs,
    )


def test_backfill_propagates_to_affected_months_without_reading_others(spark, folder):
    # April has too few bars to absorb a change, so it propagates into May. June is empty, so July starts a new series.
    initial_bars = (
        make_sine_bars(1, 200)
        + make_sine_bars(2, 20)
        + make_sine_bars(4, 30)
        + make_sine_bars(5, 150)
        + make_sine_bars(7, 120)
        + make_sine_bars(2, 1, symbol="BBB")
    )
    bars = bar_table(spark, f"{folder}/bars")
    table = training_table(spark, f"{folder}/training")
    bars.add(create_small_dataframe(spark, initial_bars, BARS_SCHEMA))
    jobs.build_training_table(spark, bars.path, table.path)
    july_files = snapshot_data_files(f"{table.path}/year=2024/month=7")
    march_bars = make_sine_bars(3, 10, 103) + make_sine_bars(3, 130, 90, symbol="BBB")

    bars.add(create_small_dataframe(spark, march_bars, BARS_SCHEMA))
    with ExitStack() as stack:
        for month in (1, 2):
            stack.enter_context(never_read(f"{bars.path}/year=2024/month={month}"))
        jobs.refresh_training_table(spark, bars.path, table.path)
        assert jobs.refresh_training_table(spark, bars.path, table.path).isEmpty()
    assert_same_rows(table.read(), plain.training_rows(initial_bars + march_bars))
    assert july_files.items() <= snapshot_data_files(table.path).items()

    bars.replace(
        create_small_dataframe(spark, [], BARS_SCHEMA), emptied=[date(2024, 3, 1)]
    )
    assert "deleted" in {
        row["action"]
        for row in collect_rows(
            jobs.refresh_training_table(spark, bars.path, table.path)
        )
    }
    assert_same_rows(table.read(), plain.training_rows(initial_bars))


def test_export_shuffles_training_months_and_keeps_validation_order(spark, folder):
    rows = make_labelled_rows(
        1_800, [date(2019, 10, 1), date(2019, 11, 1), date(2020, 1, 1)]
    )
    source_path = write_rows(f"{folder}/training.parquet", rows, TRAINING_TABLE_SCHEMA)
    exported = collect_rows(
        jobs.export_batches(
            spark, source_path, f"{folder}/batches", batch_size=256
        ).orderBy("datetime")
    )
    expected = sorted(
        (row for row in rows if row["datetime"].year == 2019),
        key=lambda row: row["datetime"],
    )
    np.testing.assert_array_equal(
        [row["features"] for row in exported], plain.clean_features(expected)
    )
    assert [row["target"] for row in exported] == [row["target"] for row in expected]
    assert all(row["batch"] == row["position"] // 256 for row in exported)

    train_positions, validation_positions = (
        [row["position"] for row in split_rows]
        for split_rows in (exported[:600], exported[600:])
    )
    assert sorted(train_positions) == validation_positions == list(range(600))
    assert abs(np.corrcoef(train_positions, validation_positions)[0, 1]) < 0.2
    for file in snapshot_data_files(f"{folder}/batches"):
        positions = pq.ParquetFile(file).read()["position"].to_pylist()
        assert positions == sorted(positions)


def test_export_assigns_contiguous_positions_to_all_rows_in_training_years(
    spark, data_dir
):
    exported = collect_rows(queries.export_training_batches(spark, data_dir))
    assert_same_rows(
        queries.chronological_split(spark, data_dir).drop("crosses_boundary"), exported
    )
    for month_rows in plain.group_by(exported, lambda row: row["month"]).values():
        assert sorted(row["position"] for row in month_rows) == list(
            range(len(month_rows))
        )
