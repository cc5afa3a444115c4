"""Tests for indicators, features and labels computed in time blocks, compared with a sequential reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.samples import (
    MS,
    NEW_YEAR,
    make_bar,
    make_bars,
    edge_case_bars,
    write_dataset,
)
from tickloom.defaults import HOUR_MS
from tickloom.operators import indicators
from tickloom.operators.correlations import autocorrelation, cross_correlations
from tickloom.operators.labels import forward_labels, single_precision_labels
from tickloom.operators.recurrences import linear_scan
from tickloom.queries.indicators_sql import (
    RETURN_AUTOCORRELATION_SQL,
    RETURN_CORRELATIONS_SQL,
)
from tickloom.schemas import BARS_SCHEMA
from tickloom.session import create_small_dataframe

EXPECTED = plain.indicator_rows(edge_case_bars())
# Block sizes that cover a single bar, less than one rolling window, and a whole session.
BLOCKS_MS = (100, 3_000, HOUR_MS)


@pytest.fixture
def bars(spark):
    return create_small_dataframe(spark, edge_case_bars(), BARS_SCHEMA)


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.floats(0, 1), st.floats(-1e3, 1e3)), min_size=1))
def test_linear_scan_matches_sequential_recurrence(steps):
    expected = [0.0]
    for decay, increment in steps:
        expected.append(decay * expected[-1] + increment)
    np.testing.assert_allclose(linear_scan(*np.array(steps).T), expected[1:], atol=1e-9)


def test_rsi_and_volatility_match_known_values_for_period_two(spark):
    bars_df = create_small_dataframe(
        spark, make_bars([10.0, 11.0, 10.0, 12.0, 12.0, 9.0]), BARS_SCHEMA
    )
    rsi_rows = collect_rows(
        indicators.relative_strength(bars_df, period=2).orderBy("datetime")
    )
    assert [row["avg_gain"] for row in rsi_rows] == [
        None,
        None,
        0.5,
        1.25,
        0.625,
        0.3125,
    ]
    assert [row["rsi"] for row in rsi_rows] == pytest.approx(
        [None, None, 50, 250 / 3, 250 / 3, 50 / 3]
    )
    volatility_rows = collect_rows(
        indicators.rolling_volatility(bars_df, window=2).orderBy("datetime")
    )
    expected = [None, None, 0.009084, 0.021163, 0.016621, 0.041380]
    assert [row["volatility"] for row in volatility_rows] == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("block_ms", BLOCKS_MS[:2])
@pytest.mark.parametrize(
    "operator",
    [
        indicators.bar_returns,
        indicators.relative_strength,
        indicators.rolling_volatility,
    ],
)
def test_indicators_match_reference_across_block_boundaries(bars, operator, block_ms):
    assert_same_rows(operator(bars, block_ms=block_ms), EXPECTED)


@pytest.mark.parametrize("block_ms", BLOCKS_MS[:2])
def test_slow_ema_carries_state_from_all_previous_blocks(bars, block_ms):
    assert_same_rows(
        indicators.smoothed_closes(bars, {"slow": 200}, block_ms), EXPECTED
    )


def test_labels_look_ahead_across_blocks_but_not_across_series(bars):
    assert_same_rows(
        forward_labels(bars, block_ms=500),
        [row for row in EXPECTED if row["future_close"] is not None],
    )


def test_rsi_stays_constant_while_price_is_flat(spark):
    closes = [10.0, 13.0, 12.0] + [12.0] * 4_000
    rsi_df = indicators.relative_strength(
        create_small_dataframe(spark, make_bars(closes), BARS_SCHEMA), block_ms=10_000
    )
    assert_same_rows(
        rsi_df.select("rsi").where("rsi IS NOT NULL"), [(97.5,)] * (len(closes) - 14)
    )


def test_single_symbol_is_distributed_across_partitions(spark):
    bars_df = create_small_dataframe(
        spark, make_bars([1.0 + index for index in range(600)]), BARS_SCHEMA
    )
    partition_ids_df = indicators.relative_strength(bars_df, block_ms=1_000).selectExpr(
        "spark_partition_id() AS task", "rsi"
    )
    assert (
        max(row["count"] for row in partition_ids_df.groupBy("task").count().collect())
        < 300
    )


def test_float32_rounding_can_hide_price_move_and_change_label(spark):
    bars_df = create_small_dataframe(
        spark, make_bars([131_072.01, 131_072.02, 131_072.5]), BARS_SCHEMA
    )
    report_df = single_precision_labels(bars_df, lookahead=1, threshold=1e-8)
    assert_same_rows(
        report_df.select("row_count", "changed_labels", "lost_moves"), [(2, 1, 1)]
    )


def test_autocorrelation_pairs_returns_across_blocks(bars, folder):
    expected = run_sql(
        RETURN_AUTOCORRELATION_SQL, write_dataset(folder, stored_bars=edge_case_bars())
    )
    assert_same_rows(autocorrelation(bars, block_ms=500), expected)


def test_correlations_aggregate_across_tiles_and_are_null_for_constant_returns(
    spark, folder
):
    closes_by_symbol = {
        f"S{n}": [100 + math.sin(second * (n + 1)) for second in range(40)]
        for n in range(5)
    }
    closes_by_symbol |= {
        "DOUBLING": [2.0**second for second in range(40)],
        "SHORT": [1.0, 2.0, 3.0],
    }
    rows = [
        make_bar(NEW_YEAR + second * 1_000 * MS, close, symbol=symbol)
        for symbol, closes in closes_by_symbol.items()
        for second, close in enumerate(closes)
        if (symbol, second) != ("S1", 17)
    ]
    expected = run_sql(RETURN_CORRELATIONS_SQL, write_dataset(folder, stored_bars=rows))
    assert (expected.num_rows, expected["correlation"].null_count) == (15, 5)
    correlations_df = cross_correlations(
        create_small_dataframe(spark, rows, BARS_SCHEMA),
        seconds_per_tile=7,
        symbols_per_tile=2,
    )
    assert_same_rows(correlations_df, expected)
