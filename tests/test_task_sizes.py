"""Tests that task count scales with input size while task size stays bounded."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import input_file_name

from tests.compare import assert_same_rows, collect_rows
from tests.samples import edge_case_ticks, write_dataset
from tickloom import session
from tickloom.defaults import HOUR_MS
from tickloom.operators.bars import ohlcv_bars
from tickloom.operators.recurrences import (
    ELEMENTS_PER_SLICE,
    ewma,
    apply_in_slices,
    trailing_mean_square,
)
from tickloom.plans.training_data import build_training_table
from tickloom.schemas import BARS_SCHEMA, DOUBLE, DOUBLE_ARRAY, schema
from tickloom.session import (
    MAX_PARTITION_BYTES_KEY,
    get_shuffle_partitions,
    create_small_dataframe,
)
from tickloom.sources.dataset import load, load_stream, get_table_path
from tickloom.sources.tables import bar_table, training_table
from tickloom.streaming import job
from tickloom.streaming.bars import TradedBars
from tickloom.streaming.ticks import UniqueTicks


def test_large_micro_batch_uses_more_input_and_shuffle_partitions(
    spark, folder, monkeypatch
):
    class UniqueTicksSpy(UniqueTicks):
        def process(self, batch, batch_id):
            partition_counts.append(
                (
                    batch.rdd.getNumPartitions(),
                    get_shuffle_partitions(batch.sparkSession),
                )
            )
            super().process(batch, batch_id)

    ticks = edge_case_ticks()
    partition_counts = []
    original_conf = (
        spark.conf.get(MAX_PARTITION_BYTES_KEY),
        get_shuffle_partitions(spark),
    )
    stream = load_stream(spark, write_dataset(folder, trade_ticks=ticks), "trade_ticks")
    monkeypatch.setattr(job, "SPLIT_BYTES", 1_000)
    result = UniqueTicksSpy(spark, f"{folder}/job").catch_up(stream)
    ((input_partitions, shuffle_partitions),) = partition_counts
    assert shuffle_partitions == input_partitions > get_shuffle_partitions(spark)
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY),
        get_shuffle_partitions(spark),
    ) == original_conf
    trade_keys = {
        (tick["symbol"], tick["agg_trade_id"])
        for tick in ticks
        if tick["timestamp"] is not None
    }
    assert result.count() == len(trade_keys)


def test_partial_bars_are_combined_with_micro_batch_partition_settings(
    spark, folder, monkeypatch
):
    class TradedBarsSpy(TradedBars):
        def combine(self, partials):
            captured_confs.append(
                (
                    partials.sparkSession.conf.get(MAX_PARTITION_BYTES_KEY),
                    get_shuffle_partitions(partials.sparkSession),
                )
            )
            return super().combine(partials)

    dataset = write_dataset(folder, trade_ticks=edge_case_ticks())
    captured_confs = []
    monkeypatch.setattr(job, "SPLIT_BYTES", 1_000)
    result = TradedBarsSpy(spark, f"{folder}/job").catch_up(
        load_stream(spark, dataset, "trade_ticks")
    )
    ((split_bytes, shuffle_partitions),) = captured_confs
    assert split_bytes == "1000" and shuffle_partitions > get_shuffle_partitions(spark)
    assert_same_rows(
        result, collect_rows(ohlcv_bars(load(spark, dataset, "trade_ticks")))
    )


def test_long_arrays_are_processed_in_bounded_slices():
    def record_slice_size(array_slice: pa.Array) -> pa.Array:
        slice_sizes.append(len(array_slice.flatten()))
        return array_slice

    arrays = pa.array(list(np.arange(500_000.0).reshape(-1, 1_000)))
    slice_sizes = []
    assert apply_in_slices(record_slice_size, arrays).equals(arrays)
    assert max(slice_sizes) <= ELEMENTS_PER_SLICE + 1_000


def test_slicing_keeps_arrays_aligned_with_initial_values(spark):
    rows = [
        {"values": np.full(ELEMENTS_PER_SLICE // 2, value), "first": value}
        for value in (1.0, 2.0, 3.0, 4.0, 5.0)
    ]
    df = create_small_dataframe(
        spark, rows, schema(values=DOUBLE_ARRAY, first=DOUBLE)
    ).coalesce(1)
    result = df.select(
        "first", ewma("values", "first", 0.5)[1], trailing_mean_square("values", 2)[1]
    )
    assert list(map(tuple, result.collect())) == [
        (row["first"], row["first"], row["first"] ** 2) for row in rows
    ]


def make_spaced_bars(
    num_symbols: int, bars_per_symbol: int, step: timedelta
) -> list[dict]:
    return [
        {
            "symbol": f"S{symbol}",
            "datetime": datetime(2024, 1, 1) + n * step,
            "close": 100.0 + n % 7,
        }
        for symbol in range(num_symbols)
        for n in range(bars_per_symbol)
    ]


def rows_per_file(spark, path: str) -> list[int]:
    return [
        count
        for _, count in training_table(spark, path)
        .read()
        .groupBy(input_file_name())
        .count()
        .collect()
    ]


def test_write_task_count_scales_with_training_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    dataset = write_dataset(
        folder, stored_bars=make_spaced_bars(1, 5_000, timedelta(minutes=5))
    )
    build_training_table(
        spark, get_table_path(dataset, "stored_bars"), f"{folder}/training"
    )
    row_counts = rows_per_file(spark, f"{folder}/training")
    assert sum(row_counts) == 5_000 - 109
    assert max(row_counts) < 750


def test_long_history_does_not_write_one_file_per_task_per_month(spark, folder):
    bars = bar_table(spark, f"{folder}/bars")
    bars.add(
        create_small_dataframe(
            spark, make_spaced_bars(12, 1_400, timedelta(hours=6)), BARS_SCHEMA
        )
    )
    build_training_table(spark, bars.path, f"{folder}/training", 6 * HOUR_MS)
    row_counts = rows_per_file(spark, f"{folder}/training")
    assert sum(row_counts) == 12 * (1_400 - 109)
    # Adjacent tasks overlap on one month and the first rows of the next, adding up to two files per boundary.
    assert len(row_counts) <= len(bars.period_folders()) + 2 * (
        get_shuffle_partitions(spark) - 1
    )
