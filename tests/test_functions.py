"""Edge case tests for row-level column expressions."""

import math
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tickloom.defaults import FEATURES
from tickloom.functions import clock, prices, scores, trades
from tickloom.functions.features import clean_feature
from tickloom.learning.batches import feature_matrix

A, B = "a", "b"


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(schema: str, rows: list[tuple], expression) -> list:
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    return evaluate_expression


def test_timestamp_unit_is_inferred_per_row(evaluate):
    timestamps = [(10**14,), (10**14 + 1,), (1_704_067_200_450_999,), (None,)]
    assert evaluate("a long", timestamps, clock.normalize_epoch(A)) == [
        10**14,
        10**11,
        1_704_067_200_450,
        None,
    ]


def test_time_conversions_ignore_session_time_zone_dst(evaluate):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    epoch_ms = 1_710_037_800_000
    assert evaluate("a long", [(epoch_ms,)], clock.trade_time(A)) == [dst_gap_time]
    assert evaluate("a timestamp_ntz", [(dst_gap_time,)], clock.to_epoch_ms(A)) == [
        epoch_ms
    ]
    assert evaluate("a long", [(epoch_ms,)], clock.trade_date(A)) == [date(2024, 3, 10)]


def test_time_range_filter_handles_milliseconds_and_microseconds(evaluate):
    start = 1_704_067_200_000
    timestamps = [
        (start - 1,),
        (start,),
        (start + 100,),
        (start * 1000 - 1,),
        (start * 1000 + 99_999,),
        (None,),
    ]
    in_range = evaluate(
        "timestamp long", timestamps, trades.traded_between(start, start + 100)
    )
    assert in_range == [False, True, False, False, True, None]


def test_trade_sign_is_negative_only_when_buyer_is_maker(evaluate):
    rows = [(2.0, True), (2.0, False), (2.0, None), (None, True)]
    assert evaluate("a double, b boolean", rows, trades.trade_direction(B)) == [
        -1,
        1,
        1,
        -1,
    ]
    assert evaluate("a double, b boolean", rows, trades.signed_volume(A, B)) == [
        -2,
        2,
        2,
        None,
    ]


def test_zero_prices_give_infinite_returns_instead_of_errors(evaluate):
    rows = [(1.0, math.e), (0.0, 1.0), (1.0, 0.0), (0.0, 0.0), (None, 1.0)]
    returns = evaluate("a double, b double", rows, prices.log_return(col(A), col(B)))
    assert returns == pytest.approx(
        [1, math.inf, -math.inf, math.nan, None], nan_ok=True
    )


def test_flow_imbalance_is_zero_without_volume(evaluate):
    rows = [(-1.0, 4.0), (0.0, 0.0), (1.0, None), (None, 2.0)]
    assert evaluate("a double, b double", rows, prices.flow_imbalance(A, B)) == [
        -0.25,
        0,
        0,
        None,
    ]


def test_direction_label_threshold_is_exclusive(evaluate):
    rows = [
        (100.0, 125.0),
        (125.0, 200.0),
        (200.0, 150.0),
        (150.0, 100.0),
        (100.0, None),
        (0.0, 1.0),
    ]
    assert evaluate("a double, b double", rows, prices.direction_label(A, B, 0.25)) == [
        0,
        1,
        0,
        2,
        0,
        1,
    ]


def test_feature_cleaning_matches_between_spark_and_numpy(evaluate):
    values = [math.nan, math.inf, -math.inf, 7.0, -7.0, 0.25, None, 5.0]
    expected = [0, 5, -5, 5, -5, 0.25, 0, 5]
    assert (
        evaluate("a double", [(value,) for value in values], clean_feature(A))
        == expected
    )
    repeats = len(FEATURES) // len(values)
    np.testing.assert_array_equal(
        feature_matrix(pa.array([values * repeats])), [expected * repeats]
    )


def test_ties_predict_lowest_class_and_loss_is_finite_for_large_logits(evaluate):
    schema = "logit_wait double, logit_buy double, logit_sell double, target tinyint"
    rows = [(1.0, 1.0, 1.0, 2), (-900.0, 900.0, 900.0, 0)]
    assert evaluate(schema, rows, scores.predict_class()) == [0, 1]
    assert evaluate(schema, rows, scores.cross_entropy()) == pytest.approx(
        [math.log(3), 1800 + math.log(2)]
    )
