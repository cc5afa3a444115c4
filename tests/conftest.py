"""Spark session and data fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tickloom.session import create_local_session


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving time, to expose time zone dependencies."""
    session = create_local_session(cores=4, memory="4g", shuffle_partitions=3)
    session.sparkContext.setLogLevel("OFF")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a generated dataset with a wide range of data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the datasets sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def folder(tmp_path) -> str:
    """Return an empty temporary directory for the test's tables."""
    return str(tmp_path)


@pytest.fixture
def written_frames(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written during the test so that its query plan can be inspected."""

    def recording_writer(df: DataFrame) -> DataFrameWriter:
        captured_dfs.append(df)
        return DataFrameWriter(df)

    captured_dfs = []
    monkeypatch.setattr(type(spark.range(0)), "write", property(recording_writer))
    return captured_dfs
