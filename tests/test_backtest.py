"""Tests for positions, profit and drawdown, compared with a sequential reference implementation."""

import random

import pytest

from tests import plain
from tests.compare import assert_same_rows
from tests.samples import edge_case_bars, make_checkpoint_rows, write_dataset
from tickloom.defaults import FEATURES
from tickloom.operators.positions import take_positions, with_profit
from tickloom.queries.models import backtest_signals
from tickloom.schemas import BYTE, DOUBLE, STRING, TIME, schema
from tickloom.session import create_small_dataframe

SIGNALS = schema(
    symbol=STRING,
    entry_time=TIME,
    exit_time=TIME,
    direction=BYTE,
    entry_price=DOUBLE,
    exit_price=DOUBLE,
)


def reference_signals(bars: list[dict], holding_bars: int) -> list[dict]:
    signals = [
        (
            bar["symbol"],
            bar["datetime"],
            exit_bar["datetime"],
            3 - 2 * bar["prediction"],
            bar["close"],
            exit_bar["close"],
        )
        for series in plain.split_into_series(bars)
        for bar, exit_bar in zip(series, series[holding_bars:])
        if bar.get("prediction") and bar["close"] and exit_bar["close"]
    ]
    return [dict(zip(SIGNALS.names, signal)) for signal in signals]


def traded(signals: list[dict]) -> list[dict]:
    positions = []
    for symbol_signals in plain.group_by(
        signals, lambda signal: signal["symbol"]
    ).values():
        earliest_entry = symbol_signals[0]["entry_time"]
        total_bp = 0.0
        peak_bp = 0.0
        for signal in symbol_signals:
            if signal["entry_time"] >= earliest_entry:
                return_bp = (
                    signal["direction"]
                    * 10_000
                    * (signal["exit_price"] / signal["entry_price"] - 1)
                )
                earliest_entry, total_bp, peak_bp = (
                    signal["exit_time"],
                    total_bp + return_bp,
                    max(peak_bp, total_bp + return_bp),
                )
                positions.append(
                    signal
                    | {
                        "return_bp": return_bp,
                        "total_bp": total_bp,
                        "drawdown_bp": peak_bp - total_bp,
                    }
                )
    return positions


@pytest.mark.parametrize("block_ms", [500, 5_000])
def test_positions_match_reference_across_block_boundaries(spark, block_ms):
    rng = random.Random(0)
    signals = reference_signals(
        [bar | {"prediction": rng.choice([0, 1, 1, 2, 2])} for bar in edge_case_bars()],
        7,
    )
    positions_df = with_profit(
        take_positions(
            create_small_dataframe(spark, signals[::-1], SIGNALS), 7, block_ms
        )
    )
    assert_same_rows(positions_df, traded(signals))


def test_backtests_saved_model_on_all_series(spark, folder):
    bars = plain.indicator_rows(edge_case_bars())
    checkpoint_rows = make_checkpoint_rows(epoch=1, seed=1)
    complete_bars = [
        bar for bar in bars if all(bar[name] is not None for name in FEATURES)
    ]
    for bar, logits in zip(
        complete_bars,
        plain.network_logits(checkpoint_rows, plain.clean_features(complete_bars)),
    ):
        bar["prediction"] = int(logits.argmax())
    expected = traded(reference_signals(bars, 50))
    assert len(expected) > 3
    data_dir = write_dataset(
        folder, stored_bars=edge_case_bars(), model_weights=checkpoint_rows
    )
    assert_same_rows(backtest_signals(spark, data_dir), expected)
