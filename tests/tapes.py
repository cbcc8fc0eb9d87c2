"""Builders for small test inputs. All venues, symbols and values are synthetic."""

import gzip
from collections import defaultdict
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tapemill.sources.tables import SCHEMAS, table_path
from tapemill.sources.tape_files import TAPE_HEADER

# 2022-01-02 00:00:00 UTC
T0 = 1_641_081_600_000_000

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}


class Trade(NamedTuple):
    timestamp: int | None = T0
    side: str | None = "buy"
    amount: float | None = 1.0
    price: float | None = 100.0
    id: int | None = None
    symbol: str | None = "AAA"
    exchange: str | None = "north"
    local_timestamp: int | None = None
    delivery_id: int | None = None

    @property
    def market(self) -> tuple[str | None, str | None]:
        return self.exchange, self.symbol

    @property
    def place(self) -> tuple:
        """Sort key for usable trades within a market."""
        return self.timestamp, self.id is not None, self.id or 0, self.price

    @property
    def sign(self) -> int:
        return 1 if self.side == "buy" else -1

    @property
    def is_usable(self) -> bool:
        return (
            None not in (*self.market, self.timestamp)
            and (self.price or 0) > 0
            and (self.amount or 0) > 0
        )


class Update(NamedTuple):
    update_id: int
    timestamp: int | None
    side: str | None
    price: float | None
    amount: float | None
    is_snapshot: bool | None = False
    symbol: str | None = "AAA"
    exchange: str | None = "north"
    local_timestamp: int | None = None

    @property
    def market(self) -> tuple[str | None, str | None]:
        return self.exchange, self.symbol

    @property
    def is_usable(self) -> bool:
        is_complete = None not in (
            *self.market,
            self.timestamp,
            self.price,
            self.amount,
        )
        return (
            is_complete
            and self.side in ("bid", "ask")
            and self.price > 0
            and self.amount >= 0
        )


def create_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    """Create an Arrow table from dicts, named tuples or tuples, using a DDL schema such as ``a string, b double``."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in (field.split() for field in schema.split(","))
    ]

    def as_dict(row) -> dict:
        if isinstance(row, dict):
            return row
        return (
            row._asdict()
            if hasattr(row, "_asdict")
            else {name: value for (name, _), value in zip(fields, row)}
        )

    return pa.Table.from_pylist([as_dict(row) for row in rows], pa.schema(fields))


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is either a DDL string or a table name."""
    return spark.createDataFrame(create_arrow_table(SCHEMAS.get(schema, schema), rows))


def read_trades(data_dir: str) -> list[Trade]:
    return [
        Trade(**row)
        for row in pq.read_table(table_path(data_dir, "trades")).to_pylist()
    ]


def group_rows(rows: Iterable, key: Callable) -> dict:
    """Group rows by ``key`` and return the groups sorted by key."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(sorted(groups.items()))


def group_usable_rows(rows: Iterable[Trade | Update], key: Callable) -> dict:
    return group_rows((row for row in rows if row.is_usable), key)


class Bar(NamedTuple):
    time_us: int
    size: float | None
    tier: int | None
    flow: float
    trades: list[Trade]

    @property
    def buy_count(self) -> int:
        return sum(trade.sign > 0 for trade in self.trades)


def compute_reference_bars(trades: Iterable[Trade]) -> list[Bar]:
    """Aggregate trades into time-ordered millisecond bars in pure Python."""
    bars = []
    timestamped_trades = (trade for trade in trades if trade.timestamp is not None)
    for time_us, bar_trades in group_rows(
        timestamped_trades, lambda trade: trade.timestamp // 1000 * 1000
    ).items():
        amounts = [trade.amount for trade in bar_trades if trade.amount is not None]
        size = round(sum(amounts), 8) if amounts else None
        tier = (
            None
            if size in (None, 10)
            else 1 + sum(size >= bound for bound in (1, 5, 10))
        )
        majority_sign = max(-1, min(1, sum(trade.sign for trade in bar_trades)))
        bars.append(Bar(time_us, size, tier, majority_sign * (size or 0.0), bar_trades))
    return bars


def write_tape_file(path: Path, lines: Iterable[str]) -> str:
    """Write the header and ``lines`` to a gzipped daily tape file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress("".join(f"{line}\n" for line in (TAPE_HEADER, *lines)).encode())
    )
    return str(path)


def format_tape_line(
    timestamp: int | str = T0,
    amount: float | str = 1.0,
    side: str = "buy",
    symbol: str = "AAA",
) -> str:
    return f"north,{symbol},{timestamp},{timestamp},1,{side},100,{amount}"
