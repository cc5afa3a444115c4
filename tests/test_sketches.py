"""Tests that approximate queries stay within their error bounds on edge-case and generated data."""

import math
from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tests import plain
from tests.compare import collect_rows
from tests.samples import (
    EPOCH,
    MS,
    make_labelled_rows,
    edge_case_bars,
    edge_case_ticks,
    write_dataset,
)
from tickloom.defaults import FEATURES
from tickloom.queries.labels import approx_label_threshold
from tickloom.queries.ticks import approx_grid_occupancy, approx_trade_size_quantiles
from tickloom.queries.training_data import approx_feature_quantiles
from tickloom.sources.dataset import load


@pytest.fixture(params=["odd rows", "generated"])
def dataset(request, folder, data_dir) -> str:
    if request.param == "generated":
        return data_dir
    training_rows = [
        row | {FEATURES[-1]: math.nan}
        for row in make_labelled_rows(300, [date(2018, 1, 1)])
    ]
    return write_dataset(
        folder,
        trade_ticks=edge_case_ticks(),
        stored_bars=edge_case_bars(),
        training_rows=training_rows,
    )


def assert_quantiles(
    result,
    values_by_key: dict[str, list[float]],
    levels: list[int],
    denominator: int,
    error: float,
) -> None:
    """Assert that each estimate is a value from its group, within relative `error` of the target rank."""
    rows = result.collect()
    assert sorted(row[:2] for row in rows) == [
        (key, level) for key in sorted(values_by_key) for level in levels
    ]
    for key, level, count, estimate in rows:
        sorted_values = sorted(values_by_key[key])
        assert count == len(sorted_values)
        if not sorted_values:
            assert estimate is None
            continue
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = error * count + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= count * level / denominator <= max_rank + tolerance
        )


def test_trade_size_quantiles_are_within_error_bound(spark, dataset):
    ticks = [
        row
        for row in collect_rows(load(spark, dataset, "trade_ticks"))
        if row["quantity"]
    ]
    by_symbol = plain.group_by(ticks, lambda row: row["symbol"])
    sizes = {
        symbol: [row["quantity"] for row in rows] for symbol, rows in by_symbol.items()
    }
    assert_quantiles(
        approx_trade_size_quantiles(spark, dataset),
        sizes,
        [500, 900, 990, 999],
        1_000,
        error=0.001,
    )


def test_feature_quantiles_are_within_error_bound(spark, dataset):
    rows = collect_rows(load(spark, dataset, "training_rows"))
    finite_values = {
        name: [row[name] for row in rows if math.isfinite(row[name])]
        for name in FEATURES
    }
    assert_quantiles(
        approx_feature_quantiles(spark, dataset),
        finite_values,
        [1, 10, 500, 990, 999],
        1_000,
        error=0.0005,
    )


def test_label_thresholds_are_within_error_bound(spark, dataset):
    abs_returns = {}
    for series in plain.split_into_series(
        collect_rows(load(spark, dataset, "stored_bars"))
    ):
        for bar, future_bar in zip(series, series[50:]):
            if bar["close"] and future_bar["close"]:
                abs_returns.setdefault(bar["symbol"], []).append(
                    abs(future_bar["close"] / bar["close"] - 1)
                )
    assert_quantiles(
        approx_label_threshold(spark, dataset),
        abs_returns,
        [50, 70, 90],
        100,
        error=0.005,
    )


def test_grid_occupancy_is_within_error_bound(spark, dataset):
    slots_by_key = {}
    for tick in plain.sort_ticks(collect_rows(load(spark, dataset, "trade_ticks"))):
        time = plain.trade_time(tick)
        for width_ms in (100, 1_000, 60_000):
            key = tick["symbol"], time.date().replace(day=1), width_ms
            slots_by_key.setdefault(key, set()).add((time - EPOCH) // (width_ms * MS))
    rows = approx_grid_occupancy(spark, dataset).collect()
    assert sorted(row[:3] for row in rows) == sorted(slots_by_key)
    for row in rows:
        traded_slots = slots_by_key[row[:3]]
        assert (
            1
            <= row.traded_slots
            <= row.grid_slots
            == max(traded_slots) - min(traded_slots) + 1
        )
        assert row.traded_slots == pytest.approx(len(traded_slots), rel=0.05, abs=2)
