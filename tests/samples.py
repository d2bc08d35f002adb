"""Builders for small input tables. All symbols, prices and messages in the tests are synthetic."""

import itertools
import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from candlelake import market, schemas
from candlelake.sources import filesystem
from candlelake.sources.landing import load, load_stream

FIRST_DAY = date(2024, 1, 1)
MARKET_OPEN = datetime(2024, 3, 4, 9, 0)
RUN_TIME = datetime(2025, 1, 1)

_ids = itertools.count(1)


class LandingZone:
    """A directory of landing tables that a test populates with one Parquet file per batch."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, str(folder)

    def add(self, name: str, rows: Iterable[dict] = ()) -> DataFrame:
        """Append rows, filling missing columns with nulls, and return the full table."""
        schema = to_arrow_schema(schemas.LANDING_SCHEMAS[name])
        decimal_columns = {
            field.name for field in schema if pa.types.is_decimal(field.type)
        }
        rows = [
            row
            | {
                key: Decimal(f"{row[key]:.2f}")
                for key in decimal_columns
                if row.get(key) is not None
            }
            for row in rows
        ]
        table_dir = Path(self.folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_file = table_dir / "_partial"
        pq.write_table(pa.Table.from_pylist(rows, schema), temp_file)
        temp_file.rename(table_dir / f"{next(_ids):08}.parquet")
        return load(self.spark, self.folder, name)

    def stream(self, name: str = "market_messages") -> DataFrame:
        """Read the table as a stream with one file per micro-batch."""
        return load_stream(self.spark, self.folder, name, files_per_batch=1)


def at(seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from `MARKET_OPEN`."""
    return MARKET_OPEN + timedelta(days=days, seconds=seconds)


def day(number: int) -> date:
    """Return the date of the sample bar at the given zero-based index."""
    return FIRST_DAY + timedelta(days=int(number))


def make_listing(symbol: str, **fields) -> dict:
    return {
        "symbol": symbol,
        "company_name": f"{symbol} Ltd",
        "exchange": "HOSE",
        **fields,
    }


def make_market_point(
    symbol: str | None = "AAA",
    time: datetime | None = MARKET_OPEN,
    close=100.0,
    **fields,
) -> dict:
    """Build a market point whose defaults pass all data quality rules."""
    return {
        "point_id": next(_ids),
        "batch_id": 1,
        "source": "SSI",
        "ingestion_timestamp": time or MARKET_OPEN,
        "data_timestamp": time,
        "symbol": symbol,
        **dict.fromkeys(schemas.PRICES, close),
        "volume": 100,
        "is_valid": True,
        **fields,
    }


def bars(symbol: str, closes: Sequence[float | None], **fields) -> list[dict]:
    """Build daily bars for consecutive days, skipping days whose close is None."""
    return [
        {
            "symbol": symbol,
            "trade_date": day(day_index),
            **dict.fromkeys(schemas.PRICES, close),
            "volume": 1_000,
            "data_source": "SSI",
            **fields,
        }
        for day_index, close in enumerate(closes)
        if close is not None
    ]


def closes_from_returns(returns: np.ndarray, start: float = 50_000) -> list[float]:
    """Compound simple returns into closing prices, beginning with `start` and rounded to cents."""
    return np.round(start * np.cumprod(np.r_[1, 1 + returns]), 2).tolist()


def make_vendor_bar(
    source: str, symbol: str, number: int | None, close: float = 100.0, **fields
) -> dict:
    return {
        "bar_id": next(_ids),
        "source": source,
        "symbol": symbol,
        "trade_date": None if number is None else day(number),
        **dict.fromkeys(schemas.PRICES, close),
        "volume": 1_000,
        "value": 1.0,
        **fields,
    }


def response(
    source: str, endpoint: str, body: dict | str | None, symbol: str = "aaa", **fields
) -> dict:
    return {
        "payload_id": next(_ids),
        "request_id": 1,
        "source": source,
        "endpoint": endpoint,
        "symbol": symbol,
        "received_at": MARKET_OPEN,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **fields,
    }


def message(
    payload: dict | str | None,
    topic: str = market.TICK_TOPIC,
    arrival: datetime = MARKET_OPEN,
) -> dict:
    return {
        "topic": topic,
        "kafka_partition": 0,
        "kafka_offset": next(_ids),
        "kafka_timestamp": arrival,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def envelope(
    data, message_type: str = "tick", time: datetime = MARKET_OPEN, **fields
) -> dict:
    return {
        "source": "SSI",
        "symbol": "AAA",
        "timestamp": time.isoformat(),
        "message_type": message_type,
        "data": data,
        **fields,
    }


def tick(seconds: float, close: float = 100.0, volume: int = 10, **fields) -> dict:
    """Build a tick message whose arrival time equals its event time."""
    data = {"close_price": close, "volume": volume, "value": close * volume}
    return message(envelope(data, time=at(seconds), **fields), arrival=at(seconds))


def make_position(
    portfolio_id: int,
    symbol: str,
    quantity: int | None = 100,
    number: int = 400,
    **fields,
) -> dict:
    return {
        "portfolio_id": portfolio_id,
        "position_date": day(number),
        "symbol": symbol,
        "quantity": quantity,
        "market_price": 100.0,
        "capital": 100_000.0,
        **fields,
    }


@contextmanager
def power_cut(
    monkeypatch: pytest.MonkeyPatch, after_commit: bool, spared: int = 0
) -> Iterator[None]:
    """Allow `spared` commits, then fail the next just before or after its completion marker is written."""
    original_create_marker = filesystem.create_marker
    commit_counter = itertools.count()

    def failing_create_marker(spark: SparkSession, path: str) -> None:
        should_fail = "_COMPLETE" in path and next(commit_counter) >= spared
        if after_commit or not should_fail:
            original_create_marker(spark, path)
        if should_fail:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(filesystem, "create_marker", failing_create_marker)
        yield


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order, as scalars for one column or tuples for several."""
    rows = df.select(*columns).orderBy(*range(1, len(columns) + 1)).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
