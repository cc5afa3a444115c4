"""Tests for migrating legacy single-symbol tables. All files are synthetic, and any corruption is intentional."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows
from tests.samples import NEW_YEAR, make_bar, make_labelled_rows, write_rows
from tickloom.plans.adoption import adopt_bars, adopt_ticks, adopt_training_rows
from tickloom.schemas import (
    BARS_SCHEMA,
    INT,
    LONG,
    FLOAT32_TRAINING_TABLE_SCHEMA,
    TICKS_SCHEMA,
    schema,
)
from tickloom.session import create_small_dataframe
from tickloom.sources.tables import bar_table, training_table


def test_adopt_bars_widens_column_types(spark, folder):
    narrow_fields = [
        ("datetime", pa.timestamp("ms")),
        *((name, pa.float32()) for name in BARS_SCHEMA.names[2:-1]),
    ]
    row = make_bar(datetime(2024, 1, 5), 0.5, symbol="CCC")
    table = bar_table(spark, f"{folder}/bars")
    table.add(create_small_dataframe(spark, [make_bar(NEW_YEAR, 1.0)], BARS_SCHEMA))
    pq.write_table(
        pa.Table.from_pylist(
            [row], pa.schema([*narrow_fields, ("count", pa.uint32())])
        ),
        f"{folder}/old.parquet",
    )
    adopt_bars(spark, f"{folder}/old.parquet", "CCC", table.path)
    assert_same_rows(table.read(), [make_bar(NEW_YEAR, 1.0), row])


def test_adopt_training_rows_adds_symbol_and_is_idempotent(spark, folder):
    rows = [
        row | {"symbol": "CCC"}
        for row in make_labelled_rows(20, [date(2018, 1, 1), date(2018, 2, 1)])
    ]
    source_path = write_rows(
        f"{folder}/old.parquet",
        rows,
        StructType(FLOAT32_TRAINING_TABLE_SCHEMA.fields[1:]),
    )
    for _ in range(2):
        adopt_training_rows(spark, source_path, "CCC", f"{folder}/training")
    assert_same_rows(training_table(spark, f"{folder}/training").read(), rows)
