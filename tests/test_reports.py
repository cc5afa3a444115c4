"""Tests for report queries on small synthetic inputs with hand-computed results."""

import math
from datetime import date, datetime

from tests.compare import assert_same_rows
from tests.samples import (
    MS,
    NEW_YEAR,
    STEP,
    make_bar,
    make_bars,
    make_score,
    make_market,
    make_tick,
    write_dataset,
)
from tickloom.queries import bars, labels, scores, ticks

DAY = NEW_YEAR.date()


def test_daily_summary_computes_vwap_and_share_of_quote_asset_volume(spark, folder):
    rows = [
        make_tick(1, NEW_YEAR, 10.0, 3.0, sell=None),
        make_tick(2, NEW_YEAR, 30.0, 1.0, sell=True),
        make_tick(3, NEW_YEAR, 0.0),
    ]
    rows += [
        make_tick(1, NEW_YEAR, 20.0, symbol="BBB", archive_date=date(2024, 1, 3)),
        make_tick(1, NEW_YEAR, symbol="ZZZ"),
    ]
    dataset = write_dataset(
        folder, trade_ticks=rows, markets=[make_market("AAA"), make_market("BBB")]
    )
    expected = [
        ("AAA", DAY, "Q", 2, 4.0, 60.0, 15.0, 0.75, 0.75),
        ("BBB", DAY, "Q", 1, 1.0, 20.0, 20.0, 1.0, 0.25),
    ]
    assert_same_rows(ticks.daily_market_summary(spark, dataset), expected)


def test_quality_report_counts_tick_under_every_failed_check(spark, folder):
    rows = [
        *[make_tick(1, NEW_YEAR, 100.06)] * 3,
        make_tick(2, None, None, 0.0, None),
        make_tick(3, NEW_YEAR, 0.0),
    ]
    rows.append(make_tick(4, NEW_YEAR - MS, 100.125, archive_date=DAY))
    dataset = write_dataset(folder, trade_ticks=rows, markets=[make_market("AAA")])
    assert_same_rows(
        ticks.tick_quality_report(spark, dataset),
        [("AAA", DAY, 6, 2, 1, 1, 2, 1, 1, 3)],
    )


def test_markout_uses_last_price_within_horizon(spark, folder):
    rows = [
        make_tick(1, NEW_YEAR, 100.0, 3.0),
        make_tick(2, NEW_YEAR + 1_000 * MS, 125.0, sell=True),
    ]
    rows.append(make_tick(3, NEW_YEAR + 5_001 * MS, 100.0))
    buys = [
        (100, 2, 0.0, 0.0),
        (1_000, 2, 1_250.0, 1_875.0),
        (5_000, 2, 1_250.0, 1_875.0),
    ]
    sells = [(100, 1, 0.0, 0.0), (1_000, 1, 0.0, 0.0), (5_000, 1, 2_000.0, 2_000.0)]
    expected = [("AAA", "buy", *row) for row in buys] + [
        ("AAA", "sell", *row) for row in sells
    ]
    assert_same_rows(
        ticks.trade_markouts(spark, write_dataset(folder, trade_ticks=rows)), expected
    )


def test_close_is_carried_forward_across_null_close_and_missing_month(spark, folder):
    december_end = NEW_YEAR - STEP
    march = datetime(2024, 3, 1)
    rows = [
        make_bar(december_end, 5.0),
        make_bar(NEW_YEAR, 6.0),
        make_bar(NEW_YEAR + STEP, None),
        make_bar(march, 7.0),
    ]
    expected = [
        ("AAA", date(2023, 12, 1), december_end, december_end, 5.0, None, None, False),
        ("AAA", DAY, NEW_YEAR, NEW_YEAR + STEP, None, 5.0, 100, False),
        ("AAA", march.date(), march, march, 7.0, 5.0, 60 * 86_400_000 - 100, True),
    ]
    assert_same_rows(
        bars.month_handover(spark, write_dataset(folder, stored_bars=rows)), expected
    )


def test_flow_impact_matches_least_squares_fit(spark, folder):
    # Imbalances of -1, 0 and 1 are followed by returns of 0, 30 and 30 basis points.
    rows = make_bars(
        [100.0] * 50
        + [100 * math.exp(return_bps / 10_000) for return_bps in (0, 30, 30)]
    )
    rows[0]["delta_volume"], rows[1]["delta_volume"] = -1.0, 0.0
    result = labels.fit_flow_impact(spark, write_dataset(folder, stored_bars=rows))
    assert_same_rows(result, [("AAA", 3, 15.0, 20.0, 0.75)])


def test_only_signals_with_known_future_price_are_resolved(spark, folder):
    buy, sell = [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    live_scores = [
        make_score(index, logits, None)
        for index, logits in ((0, buy), (0, buy), (1, buy), (9, buy), (10, sell))
    ]
    dataset = write_dataset(
        folder,
        scored_rows=[*live_scores, make_score(2, buy, 1)],
        stored_bars=make_bars([100.0] * 50 + [101.0, 99.5, 100.0]),
    )
    assert_same_rows(
        labels.signal_outcomes(spark, dataset),
        [("m", 1, 3, 0, 1, 1, 25.0), ("m", 2, 1, 0, 0, 0, None)],
    )


def test_higher_confidence_threshold_trades_recall_for_precision(spark, folder):
    # The buy class has a true positive at probability 0.8, a false positive at 0.5 and one false negative.
    logits_and_targets = [
        ([0, math.log(8), 0], 1),
        ([0, math.log(2), 0], 0),
        ([5, 0, 0], 1),
    ]
    dataset = write_dataset(
        folder,
        scored_rows=[
            make_score(index, *row) for index, row in enumerate(logits_and_targets)
        ],
    )
    threshold_metrics = (
        [(2, 1, 0.5, 0.5)] * 2 + [(1, 1, 1.0, 0.5)] * 3 + [(0, 0, 0.0, 0.0)] * 2
    )
    expected = [
        ("m", 1, percent, *row)
        for percent, row in zip(range(35, 100, 10), threshold_metrics)
    ]
    assert_same_rows(
        scores.confidence_sweep(spark, dataset).where("label = 1"), expected
    )
