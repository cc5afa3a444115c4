"""Tests for joins that keep the rows of a time series in the same partition."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from tests.samples import edge_case_bars, write_dataset
from tickloom.operators.bars import BAR_KEYS
from tickloom.operators.joins import join_by_time_range
from tickloom.plans.training_data import refresh_training_table
from tickloom.queries.training_data import refresh_training_month
from tickloom.schemas import BAR_KEY_SCHEMA, INT, schema
from tickloom.session import create_small_dataframe
from tickloom.sources.dataset import load

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 1, 2, 3)


def get_time_join_types(df: DataFrame) -> set[str]:
    """Return the types of the equi-joins on `datetime` in the optimized plan."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return set(re.findall(r"Join (\w+), .*datetime#\d+ = datetime#", plan))


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_anti"])
def test_time_range_join_matches_standard_join_with_duplicate_and_null_keys(spark, how):
    def make_join_input(value_col: str, *unmatched_key) -> DataFrame:
        keys = [
            ("A", EARLY),
            ("A", EARLY),
            ("A", LATE),
            ("A", None),
            (None, EARLY),
            unmatched_key,
        ]
        rows = [
            {"symbol": symbol, "datetime": time, value_col: n or None}
            for n, (symbol, time) in enumerate(keys)
        ]
        return create_small_dataframe(
            spark, rows, schema(BAR_KEY_SCHEMA, **{value_col: INT})
        )

    left_df = make_join_input("x", "B", EARLY)
    right_df = make_join_input("y", "B", LATE)
    result = join_by_time_range(left_df, right_df, BAR_KEYS, how)
    expected = left_df.join(right_df, BAR_KEYS, how)
    assert result.columns == expected.columns
    assert Counter(result.collect()) == Counter(expected.collect())


def test_refresh_reads_changed_rows_without_equi_join_on_datetime(spark, folder):
    changed_df = refresh_training_month(
        spark, write_dataset(folder, stored_bars=edge_case_bars())
    )
    assert not changed_df.isEmpty()
    assert not get_time_join_types(changed_df)
