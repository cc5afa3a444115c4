"""Brute-force reference implementations that compute expected results with Python loops, without Spark."""

import io
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np

from tests.samples import EPOCH, MS, STEP
from tickloom.defaults import FEATURES
from tickloom.schemas import TICK_CSV_SCHEMA

PRICES = ("open", "high", "low", "close")


def group_by(rows, key) -> dict:
    """Group rows by key, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_month(row: dict) -> date:
    return row["datetime"].date().replace(day=1)


def parse_archive_name(file_name: str) -> tuple[str, date] | None:
    """Parse the symbol and date from an archive file name, or return None if the name is invalid."""
    match = re.fullmatch(r"([A-Z0-9]+)-trades-(\d{4}-\d\d-\d\d)\.zip", file_name)
    try:
        return match and (match[1], date.fromisoformat(match[2]))
    except ValueError:
        return None


def parse_line(line: str) -> dict | str:
    """Parse a CSV line into a dict of fields, or return an error code if it is malformed."""
    fields = line.split(",")
    parse_bool = {"True": True, "False": False}.__getitem__
    if len(fields) != len(TICK_CSV_SCHEMA):
        return "field_count"
    try:
        parsers = (int, float, float, int, int, int, parse_bool, parse_bool)
        values = [
            parser(field) if field else None for parser, field in zip(parsers, fields)
        ]
    except (ValueError, KeyError):
        return "field_type"
    return (
        "field_type"
        if any(value and value >= 2**63 for value in values)
        else dict(zip(TICK_CSV_SCHEMA.names, values))
    )


def read_archive(file: dict) -> dict:
    """Parse a validly named archive into its `status`, CSV `members`, well-formed `ticks` and `bad_lines`."""
    symbol, archive_date = parse_archive_name(file["file_name"])
    key = {"symbol": symbol, "archive_date": archive_date}
    result = key | {"ticks": [], "bad_lines": []}
    try:
        with zipfile.ZipFile(io.BytesIO(file["content"] or b"")) as zip_file:
            members = [
                (member.filename, zip_file.read(member))
                for member in zip_file.infolist()
            ]
    except Exception:
        return result | {"status": "extract_error"}
    csv_members = [
        (name, content) for name, content in members if name.endswith(".csv")
    ]
    if not csv_members:
        return result | {"status": "no_csv"}
    for line_number, line in enumerate(
        csv_members[0][1].decode().replace("\r\n", "\n").split("\n"), start=1
    ):
        if line and isinstance(parsed := parse_line(line), dict):
            result["ticks"].append(key | parsed)
        elif line:
            result["bad_lines"].append((file["file_name"], line_number, parsed, line))
    status = (
        "loaded" if result["ticks"] and not result["bad_lines"] else "convert_error"
    )
    return result | {"status": status, "members": [name for name, _ in csv_members]}


def read_archives(files: list[dict]) -> dict[tuple[str, date], dict]:
    """Apply `read_archive` to every validly named file and key the results by symbol and date."""
    return {
        key: read_archive(file)
        for file in files
        if (key := parse_archive_name(file["file_name"]))
    }


def loaded_ticks(archive: dict) -> list[dict]:
    return archive["ticks"] if archive["status"] == "loaded" else []


def summarize_archive(archive: dict) -> tuple:
    """Return the archive's symbol, date, status, loaded tick count and total loaded quantity."""
    ticks = loaded_ticks(archive)
    return (
        archive["symbol"],
        archive["archive_date"],
        archive["status"],
        len(ticks),
        total_quantity(ticks),
    )


def total_quantity(ticks: list[dict]) -> float:
    return float(sum(tick["quantity"] or 0 for tick in ticks))


def trade_time(tick: dict) -> datetime:
    timestamp = tick["timestamp"]
    return EPOCH + (timestamp // 1000 if timestamp > 10**14 else timestamp) * MS


def sort_ticks(ticks: list[dict]) -> list[dict]:
    """Drop ticks with a null timestamp and sort the rest by trade time and ID."""
    valid_ticks = [tick for tick in ticks if tick["timestamp"] is not None]
    return sorted(
        valid_ticks, key=lambda tick: (trade_time(tick), tick["agg_trade_id"])
    )


def aggregate_bar(ticks: list[dict]) -> dict:
    """Aggregate sorted ticks into OHLC prices, volume, volume delta and tick count."""
    prices = [tick["price"] for tick in ticks if tick["price"] is not None]
    sell_volume = total_quantity([tick for tick in ticks if tick["is_buyer_maker"]])
    return {
        "open": ticks[0]["price"] if ticks else None,
        "high": max(prices, default=None),
        "low": min(prices, default=None),
        "close": ticks[-1]["price"] if ticks else None,
        "volume": total_quantity(ticks),
        "delta_volume": total_quantity(ticks) - 2 * sell_volume,
        "count": len(ticks),
    }


def traded_bars(ticks: list[dict], interval: timedelta = STEP) -> list[dict]:
    buckets = group_by(
        sort_ticks(ticks),
        lambda tick: (tick["symbol"], (trade_time(tick) - EPOCH) // interval),
    )
    return [
        {
            "symbol": symbol,
            "datetime": EPOCH + bucket * interval,
            **aggregate_bar(bucket_ticks),
        }
        for (symbol, bucket), bucket_ticks in buckets.items()
    ]


def dense_bars(ticks: list[dict], interval: timedelta = STEP) -> list[dict]:
    """Return a bar for every interval from each symbol's first to last trade of a month, filling missing prices."""
    result, last_close = [], {}
    for (symbol, _), month_bars in group_by(
        traded_bars(ticks, interval), lambda bar: (bar["symbol"], get_month(bar))
    ).items():
        bars_by_time = {bar["datetime"]: bar for bar in month_bars}
        first_close = next(
            (bar["close"] for bar in month_bars if bar["close"] is not None), None
        )
        for bucket in range((max(bars_by_time) - min(bars_by_time)) // interval + 1):
            time = month_bars[0]["datetime"] + bucket * interval
            bar = bars_by_time.get(time) or {
                "symbol": symbol,
                "datetime": time,
                **aggregate_bar([]),
            }
            if bar["close"] is not None:
                last_close[symbol] = bar["close"]
            result.append(
                bar
                | {
                    name: last_close.get(symbol, first_close)
                    for name in PRICES
                    if bar[name] is None
                }
            )
    return result


def split_into_series(bars: list[dict]) -> list[list[dict]]:
    """Deduplicate bars with a non-null close and split them into time-ordered series by symbol and at missing months."""
    unique_bars = {
        (bar["symbol"], bar["datetime"]): bar
        for bar in bars
        if bar["close"] is not None
    }
    series, previous = [], (None, None)
    for symbol, time in sorted(unique_bars):
        month = time.year * 12 + time.month
        if symbol != previous[0] or month > previous[1] + 1:
            series.append([])
        series[-1].append(dict(unique_bars[symbol, time]))
        previous = symbol, month
    return series


@np.errstate(all="ignore")
def indicator_rows(bars: list[dict], slow_period: int = 200) -> list[dict]:
    """Return the bars of every series with their indicators, 40 features and label. Unavailable values are None."""
    result = []
    for series in split_into_series(bars):
        avg_gain = avg_loss = None
        slow_ema = series[0]["close"]
        for index, bar in enumerate(series):
            close = np.float64(bar["close"])
            bar |= dict.fromkeys(
                [
                    "log_return",
                    "gain",
                    "loss",
                    "avg_gain",
                    "avg_loss",
                    "rsi",
                    "volatility",
                ]
            )
            if index:
                prev_close = series[index - 1]["close"]
                gain = np.maximum(close - prev_close, 0)
                loss = np.maximum(prev_close - close, 0)
                avg_gain, avg_loss = (
                    (gain, loss)
                    if index == 1
                    else ((13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14)
                )
                slow_ema += (close - slow_ema) / slow_period
                bar |= {
                    "log_return": np.log(close / prev_close),
                    "gain": gain,
                    "loss": loss,
                }
            if index >= 14:
                bar |= {
                    "avg_gain": avg_gain,
                    "avg_loss": avg_loss,
                    "rsi": 100 * avg_gain / (avg_gain + avg_loss),
                }
            if index >= 100:
                bar["volatility"] = (
                    sum(
                        past_bar["log_return"] ** 2
                        for past_bar in series[index - 99 : index + 1]
                    )
                    / 100
                )
            bar["slow"] = slow_ema if index >= slow_period - 1 else None
            bar["ofi"] = (
                (bar["delta_volume"] and bar["delta_volume"] / bar["volume"])
                if bar["volume"]
                else 0.0
            )
            bar["future_close"] = (
                series[index + 50]["close"] if index + 50 < len(series) else None
            )
            bar["target"] = label(close, bar["future_close"])
            scales = {"rsi": 0.01, "log_return": 1e3, "volatility": 1e6, "ofi": 1}
            lagged_bars = [
                series[index - lag] if lag <= index else {} for lag in range(10)
            ]
            bar |= zip(
                FEATURES,
                [
                    past_bar.get(name) and past_bar[name] * scales[name]
                    for past_bar in lagged_bars
                    for name in scales
                ],
            )
        result += series
    return result


def training_rows(bars: list[dict]) -> list[dict]:
    return [
        row
        for row in indicator_rows(bars)
        if all(row[name] is not None for name in FEATURES)
    ]


def label(close: float, future_close: float | None) -> int:
    if future_close is None:
        return 0
    return (
        1
        if future_close > close * 1.0005
        else 2 if future_close < close * 0.9995 else 0
    )


def clean_features(rows: list[dict]) -> np.ndarray:
    return np.clip(
        np.nan_to_num([[row[name] for name in FEATURES] for row in rows]), -5, 5
    )


def network_logits(checkpoint_rows: list[dict], x: np.ndarray) -> np.ndarray:
    """Run a forward pass with the weights of one checkpoint and return the logits."""
    tensors = {
        row["tensor_name"]: np.array(row["weights"], float).reshape(row["shape"])
        for row in checkpoint_rows
    }
    for k in (1, 2, 3):
        hidden = x @ tensors[f"layer{k}.weight"].T + tensors[f"layer{k}.bias"]
        normalized = (hidden - tensors[f"bn{k}.running_mean"]) / np.sqrt(
            tensors[f"bn{k}.running_var"] + 1e-5
        )
        x = np.maximum(
            0, normalized * tensors[f"bn{k}.weight"] + tensors[f"bn{k}.bias"]
        )
    return x @ tensors["layer4.weight"].T + tensors["layer4.bias"]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def row_losses(probabilities: np.ndarray, targets) -> np.ndarray:
    return -np.log(np.asarray(probabilities)[np.arange(len(targets)), targets])


def weighted_mean(losses, targets) -> float:
    return np.average(losses, weights=np.take([1, 5, 5], targets))


def weighted_loss(probabilities: np.ndarray, targets) -> float:
    return weighted_mean(row_losses(probabilities, targets), targets)


def best_constant_loss(targets) -> float:
    """Return the class-weighted loss of the best constant predictor, a baseline that ignores the features."""
    weighted_counts = np.bincount(targets, minlength=3) * [1, 5, 5]
    return weighted_loss(
        np.tile(weighted_counts / weighted_counts.sum(), (len(targets), 1)), targets
    )
