"""Small test datasets. All symbols, trades and files are synthetic, and some are intentionally corrupt."""

import io
import math
import os
import random
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.defaults import FEATURES
from tickloom.learning.network import TENSOR_SHAPES
from tickloom.sources.dataset import TABLE_SCHEMAS, get_table_path

EPOCH = datetime(1970, 1, 1)
NEW_YEAR = datetime(2024, 1, 1)
MS = timedelta(milliseconds=1)
STEP = 100 * MS


def make_tick(
    trade_id: int, time: datetime | None, price=100.0, quantity=1.0, sell=False, **other
) -> dict:
    """Build a tick for symbol AAA whose archive date is its trade date."""
    return {
        "symbol": "AAA",
        "archive_date": (time or NEW_YEAR).date(),
        "agg_trade_id": trade_id,
        "price": price,
        "quantity": quantity,
        "first_trade_id": trade_id,
        "last_trade_id": trade_id,
        "timestamp": time and (time - EPOCH) // MS,
        "is_buyer_maker": sell,
        "is_best_match": True,
    } | other


def make_bar(time: datetime, close: float | None, **other) -> dict:
    """Build a bar for symbol AAA with equal OHLC prices and one unit of buy volume."""
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    return {
        "symbol": "AAA",
        "datetime": time,
        **prices,
        "volume": 1.0,
        "delta_volume": 1.0,
        "count": 1,
    } | other


def make_bars(closes, start: datetime = NEW_YEAR, **other) -> list[dict]:
    """Build consecutive bars with the given close prices."""
    return [
        make_bar(start + index * STEP, close, **other)
        for index, close in enumerate(closes)
    ]


def edge_case_ticks() -> list[dict]:
    """Build shuffled ticks around a year end and a DST change, with ties, nulls, zeros, duplicates, ID gaps and late data."""
    rng, rows = random.Random(1), []
    sessions = [("AAA", NEW_YEAR), ("AAA", datetime(2024, 3, 10, 2)), ("BBB", NEW_YEAR)]
    for session_index, (symbol, midpoint) in enumerate(sessions):
        time = midpoint - 12_000 * MS
        for trade_id in sorted(rng.sample(range(200), 150)):
            time += rng.choice([0, 0, -30, 7, 60, 250, 1_000, 1_001]) * MS
            row = make_tick(
                trade_id + 200 * (session_index % 2),
                time if rng.random() < 0.97 else None,
                rng.choice(
                    [None, 0.0, *[100 + rng.randrange(20) / 16 for _ in range(18)]]
                ),
                rng.choice(
                    [None, 0.0, 512.0, *[rng.randrange(1, 16) / 8 for _ in range(17)]]
                ),
                rng.choice([None, True, True, False, False]),
                symbol=symbol,
            )
            if row["timestamp"] and rng.random() < 0.5:
                row["timestamp"] = row["timestamp"] * 1_000 + rng.randrange(1_000)
            if rng.random() < 0.1:
                row["archive_date"] += timedelta(days=2)
            rows += [row] * rng.choice([1] * 18 + [2, 9])
    rows.append(make_tick(1, NEW_YEAR, price=None, symbol="CCC"))
    rng.shuffle(rows)
    return rows


def edge_case_bars() -> list[dict]:
    """Build shuffled bars across a year end and a missing month, with flat prices, gaps, nulls, zeros and duplicates."""
    rng, rows = random.Random(2), []
    sessions = [
        ("AAA", NEW_YEAR, 500),
        ("AAA", datetime(2024, 3, 10, 2), 260),
        ("BBB", NEW_YEAR, 130),
    ]
    for symbol, midpoint, count in sessions:
        close = 100.0
        for index in range(count):
            is_idle = index < 20 or 200 < index < 300
            close += 0 if is_idle else rng.randrange(-3, 4) / 64
            volume = 0.0 if is_idle else rng.randrange(1, 9) / 4
            order_flow = {
                "volume": volume,
                "delta_volume": volume * rng.randrange(-4, 5) / 4,
                "count": int(not is_idle),
            }
            rows.append(
                make_bar(
                    midpoint + (index - count // 2) * STEP,
                    close,
                    symbol=symbol,
                    **order_flow,
                )
            )
    for index, overrides in {
        40: {"close": None},
        150: {"delta_volume": None},
        160: {"volume": None},
        170: {"datetime": rows[170]["datetime"] + 37 * MS},
        330: {"close": 0.0},
        331: {"close": 0.0},
        640: {"close": 0.0},
        700: {"delta_volume": 99.0},
    }.items():
        rows[index] |= overrides
    del rows[60:75]
    rows += [*rows[100:110], *[rows[5]] * 300, make_bar(NEW_YEAR, 7.0, symbol="CCC")]
    rng.shuffle(rows)
    return rows


def make_labelled_rows(count: int, months: list[date], seed: int = 0) -> list[dict]:
    """Build feature rows whose label depends on the latest order flow imbalance, with some NaN, infinite and extreme values."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(count, len(FEATURES))).astype(np.float32)
    signal = features[:, FEATURES.index("ofi_norm_lag_0")] + rng.normal(
        scale=0.4, size=count
    )
    targets = np.select([signal > 1.2, signal < -1.2], [1, 2])
    features[::50, 0], features[1::50, 5], features[2::50, 6], features[3::50, 9] = (
        np.nan,
        np.inf,
        -np.inf,
        1e9,
    )
    start_times = [datetime(month.year, month.month, 15) for month in months]
    return [
        {
            "symbol": "AAA" if index % 7 else "BBB",
            "datetime": start_times[index % len(start_times)] + index * STEP,
            **dict(zip(FEATURES, features[index].tolist())),
            "target": int(targets[index]),
        }
        for index in range(count)
    ]


def make_checkpoint_rows(epoch: int, seed: int) -> list[dict]:
    """Build a model checkpoint with random weights, one row per tensor."""
    rng = np.random.default_rng(seed)
    return [
        {
            "epoch": epoch,
            "tensor_name": name,
            "shape": list(shape),
            "weights": rng.uniform(
                *((0.5, 1.5) if "var" in name else (-0.6, 0.6)), math.prod(shape)
            ).astype("f4"),
        }
        for name, shape in TENSOR_SHAPES.items()
    ]


def make_score(index: int, logits, target: int | None, **other) -> dict:
    """Build a logged output of model `m` for one bar of symbol AAA."""
    key = {"model_name": "m", "symbol": "AAA", "datetime": NEW_YEAR + index * STEP}
    return key | {"logits": logits, "target": target} | other


def edge_case_scores() -> list[dict]:
    """Build shuffled outputs of two models for `edge_case_bars`, with duplicates, ties and invalid or extreme logits."""
    rng, rows = random.Random(3), []
    edge_case_logits = [
        None,
        [math.nan, 0, 0],
        [0, math.inf, 0],
        [0, None, 0],
        [1, 1, 1],
        [900, 899, -900],
    ]
    for index in range(-200, 200):
        logits = (
            rng.choice(edge_case_logits)
            if rng.random() < 0.15
            else [rng.randrange(-8, 9) / 4 for _ in range(3)]
        )
        row = make_score(
            index,
            logits,
            rng.choice([None, None, 0, 0, 1, 2]),
            model_name=rng.choice("mn"),
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def make_zip(*members: tuple[str, str]) -> bytes:
    """Build an uncompressed ZIP file from (name, text) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members:
            archive.writestr(name, text)
    return buffer.getvalue()


def make_archive(file_name: str, content: bytes | None) -> dict:
    """Build a row of the archive table."""
    return {
        "file_name": file_name,
        "published_at": datetime(2024, 2, 1, 6),
        "content": content,
    }


def edge_case_archives() -> list[dict]:
    """Build one archive per valid or corrupt case, dated 1 to 13 January 2024, plus some with invalid file names."""
    first_line = "1,100.5,2,10,11,1704067200500,False,True"
    second_line = "2,,.5,12,12,1704067200100999,,True"
    header = "agg_trade_id,price,quantity,first_trade_id,last_trade_id,timestamp,is_buyer_maker,is_best_match"
    contents = [
        make_zip(("a.csv", f"{first_line}\n{second_line}\n{second_line}\n")),
        make_zip(
            ("notes.txt", "hello"),
            ("b.csv", f"\r\n{first_line}\r\n\r\n{second_line}"),
            ("a.csv", "never read"),
        ),
        make_zip(("a.csv", f"{header}\n{first_line}\n")),
        make_zip(
            (
                "a.csv",
                f"{first_line}\n\n1,2,3\n1,2,3\n{first_line},\n{first_line.replace('False', 'no')}\n \n{second_line}",
            )
        ),
        make_zip(("a.csv", f"{'9' * 30}{first_line}")),
        make_zip(("a.csv", "\n\n")),
        make_zip(("a.CSV", first_line)),
        make_zip(("a.csv", first_line))[:-9],
        make_zip(("a.csv", first_line)).replace(b"100.5", b"100.6"),
        make_zip(("a.csv", first_line), ("notes.txt", "hello")).replace(
            b"hello", b"jello"
        ),
        b"<html>not an archive</html>",
        b"",
        None,
    ]
    invalid_names = [
        "aaa-trades-2024-01-01.zip",
        "AAA-trades-2024-02-30.zip",
        "AAA-trades-2024-01-01.zip.part",
        "a b",
    ]
    daily_archives = [
        make_archive(f"AAA-trades-2024-01-{day:02d}.zip", content)
        for day, content in enumerate(contents, start=1)
    ]
    return daily_archives + [
        make_archive(name, contents[0])
        for name in ["BBB-trades-2024-01-01.zip", *invalid_names]
    ]


def make_market(symbol: str, base_url: str = "https://exchange.invalid/") -> dict:
    """Build a row of the markets table."""
    return {
        "symbol": symbol,
        "base_asset": symbol,
        "quote_asset": "Q",
        "tick_size": 0.125,
        "base_url": base_url,
    }


def write_rows(path: str, rows: list[dict], schema: StructType) -> str:
    """Write rows to a single Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return path


def write_dataset(folder: str, **tables: list[dict]) -> str:
    """Write the given tables to a dataset directory and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(get_table_path(folder, name), tables.get(name, []), schema)
    return folder


def snapshot_data_files(path: str) -> dict[Path, bytes]:
    """Map a table's non-hidden Parquet files to their contents, so tests can detect modifications."""
    data_files = (
        file
        for file in Path(path).rglob("*.parquet")
        if "/_" not in str(file).removeprefix(path)
    )
    return {file: file.read_bytes() for file in data_files}


def corrupt_parquet_file(file: Path) -> None:
    """Corrupt the first page of a Parquet file, leaving its footer intact."""
    file.write_bytes(b"PAR1" + bytes(60) + file.read_bytes()[64:])


@contextmanager
def never_read(folder: str) -> Iterator[None]:
    """Temporarily zero out a directory's data files so reads fail, preserving file names, sizes and timestamps."""

    def overwrite_preserving_times(file: Path, content: bytes) -> None:
        original_stat = file.stat()
        file.write_bytes(content)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    snapshot = snapshot_data_files(folder)
    assert snapshot
    for file, content in snapshot.items():
        overwrite_preserving_times(file, bytes(len(content)))
    yield
    for file, content in snapshot.items():
        overwrite_preserving_times(file, content)
