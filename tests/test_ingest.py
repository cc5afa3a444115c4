"""Tests for downloading, extracting and loading archives, compared with a pure Python reference parser."""

import io
import urllib.error
from datetime import date, datetime
from pathlib import Path

import pytest

from tests import plain
from tests.compare import assert_same_rows
from tests.samples import make_market, edge_case_archives, make_tick, write_dataset
from tickloom.queries.streams import stream_archive_ingest
from tickloom.sources.dataset import load
from tickloom.sources.tables import Table

PARSED_ARCHIVES = plain.read_archives(edge_case_archives())
STORED_TICKS = [
    make_tick(7, datetime(2024, 1, 2), quantity=None),
    make_tick(8, datetime(2024, 1, 3), quantity=4.0),
    make_tick(7, datetime(2024, 1, 2), symbol="BBB"),
]
STORED_DAYS = {(row["symbol"], row["archive_date"]) for row in STORED_TICKS}


def request(symbol: str | None, start_day: int | None, end_day: int) -> dict:
    return {
        "symbol": symbol,
        "start_date": start_day and date(2024, 1, start_day),
        "end_date": date(2024, 1, end_day),
    }


@pytest.fixture(scope="module")
def dataset(tmp_path_factory) -> str:
    valid_requests = [request("AAA", 1, 15), request("AAA", 14, 14)]
    invalid_requests = [
        request("BBB", 2, 1),
        request("BBB", None, 1),
        request("aaa", 1, 1),
        request(None, 1, 1),
    ]
    return write_dataset(
        str(tmp_path_factory.mktemp("dataset")),
        trade_archives=edge_case_archives(),
        trade_ticks=STORED_TICKS,
        download_requests=valid_requests + invalid_requests,
        markets=[make_market("AAA"), make_market("BBB")],
    )


def test_sample_archives_cover_every_status():
    statuses = [archive["status"] for archive in PARSED_ARCHIVES.values()]
    assert statuses == [
        *["loaded"] * 2,
        *["convert_error"] * 4,
        "no_csv",
        *["extract_error"] * 6,
        "loaded",
    ]


def test_streaming_ingest_reports_every_validly_named_archive(spark, dataset):
    assert_same_rows(
        stream_archive_ingest(spark, dataset),
        [plain.summarize_archive(archive) for archive in PARSED_ARCHIVES.values()],
    )


class BrokenStream(io.BytesIO):
    def read(self, *_):
        raise ConnectionResetError("connection reset")
