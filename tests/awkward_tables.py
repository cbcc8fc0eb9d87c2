"""Generate test tables with frequent ties, nulls, duplicates and boundary values.

All data, including the malformed text, is synthetic. A third of the trades belong to one market, many
share a timestamp, and timestamps cluster around second, hour and day boundaries and the Unix epoch.
"""

from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tapemill.functions.clock import DAY, HOUR, MINUTE, SECOND
from tapemill.sources.tables import SCHEMAS, table_path
from tapemill.sources.tape_files import TAPE_HEADER
from tests.tapes import T0, Trade, Update, create_arrow_table

LISTINGS = [
    ("north", "AAA", "perpetual", "A", "USD", 0.01),
    ("south", "AAA", "spot", "A", "USD", 0.1),
    ("north", 'A,"B" \\', "spot", "B", "A", 1e-7),
    ("north", "", "spot", "C", "B", None),
    ("south", " 雲\r\n鯉 ", "future", None, "USD", 0.0),
    ("south", "A/C", "spot", "A", "C", 0.005),
]
MARKETS = [listing[:2] for listing in LISTINGS] + [
    ("west", "unlisted"),
    (None, "AAA"),
    ("north", None),
]

_EXPIRIES = {
    "A-JUN": date(2022, 6, 24),
    "A-MAR": date(2022, 3, 25),
    "A-MAR2": date(2022, 3, 25),
    "A-OPEN": None,
}
_FUTURES = [
    ("east", symbol, "future", "A", "USD", 0.5, expiry)
    for symbol, expiry in _EXPIRIES.items()
]
_ANCHOR_TIMESTAMPS = (
    0,
    T0,
    T0 + HOUR,
    T0 + 2 * HOUR + 15 * MINUTE,
    T0 + DAY,
    T0 + 3 * DAY + 5 * MINUTE,
)
_TIME_STEPS = (0, 0, 1000, SECOND, 2 * SECOND, 10 * SECOND, MINUTE, 5 * MINUTE)
_EDGE_CASE_NUMBER_STRINGS = (
    *(
        "",
        " ",
        " 7 ",
        "+3",
        "-0",
        "1e2",
        "1.5E-1",
        ".5",
        "5.",
        "NaN",
        "1e999",
        "n/a",
        "$12.5",
        "1d",
        "0x10",
        "٣",
    ),
    *("\t4", "9223372036854775808", "1.2.3", '"8"'),
)


def _generate_timestamp(rng: Random) -> int:
    base_timestamp = rng.choice(_ANCHOR_TIMESTAMPS) + rng.choice(
        _TIME_STEPS
    ) * rng.randint(-2, 2)
    return base_timestamp + rng.choice((0, 0, 0, -1, 1, 999, rng.randrange(SECOND)))


def _maybe_inject_edge_case(rng: Random, value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.12 else value


def _generate_trade(rng: Random) -> Trade:
    exchange, symbol = MARKETS[0] if rng.random() < 1 / 3 else rng.choice(MARKETS)
    timestamp = _generate_timestamp(rng)
    return Trade(
        timestamp=_maybe_inject_edge_case(rng, timestamp, None, T0, T0),
        side=_maybe_inject_edge_case(
            rng, rng.choice(("buy", "buy", "sell")), None, "BUY", "buy ", "unknown", ""
        ),
        amount=_maybe_inject_edge_case(
            rng,
            rng.choice((0.1, 0.2, 0.7, 1.0, 2.5, 5.0, 10.0, 12.25, 260.0)),
            None,
            0.0,
            -1.5,
        ),
        price=_maybe_inject_edge_case(
            rng,
            rng.choice((99.95, 99.995, 100.0, 100.0, 100.05, 105.0)),
            None,
            0.0,
            1000.0,
        ),
        id=_maybe_inject_edge_case(rng, rng.randint(-70, 200), None, 2**40, -(2**40)),
        symbol=symbol,
        exchange=exchange,
        local_timestamp=_maybe_inject_edge_case(
            rng,
            timestamp + rng.choice((5, 10 * SECOND, 10 * SECOND + 1, 2 * DAY, -1)),
            None,
        ),
    )


def _add_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def generate_edge_case_trades(seed: int, count: int = 1500) -> list[Trade]:
    rng = Random(seed)
    return _add_duplicates(rng, [_generate_trade(rng) for _ in range(count)])


def generate_edge_case_updates(seed: int, count: int = 900) -> list[Update]:
    """Generate book updates with few price levels, large messages, and snapshot rows anywhere in a message."""
    rng = Random(seed)
    timestamps = [_generate_timestamp(rng) for _ in range(count // 12)]
    snapshot_timestamps = set(timestamps[::9])

    def generate_update(update_id: int) -> Update:
        timestamp, (exchange, symbol) = rng.choice(timestamps), _maybe_inject_edge_case(
            rng, MARKETS[0], *MARKETS[1:3], MARKETS[-1]
        )
        return Update(
            update_id=update_id,
            timestamp=_maybe_inject_edge_case(
                rng, timestamp, None, timestamp, timestamp
            ),
            side=_maybe_inject_edge_case(
                rng, rng.choice(("bid", "ask")), None, "unknown"
            ),
            price=_maybe_inject_edge_case(rng, float(rng.randint(92, 108)), None, 0.0),
            amount=_maybe_inject_edge_case(
                rng, rng.choice((0.0, 0.0, 1.0, 2.5, 4.0)), None, -1.0
            ),
            is_snapshot=_maybe_inject_edge_case(
                rng, timestamp in snapshot_timestamps and rng.random() < 0.4, None
            ),
            symbol=symbol,
            exchange=exchange,
            local_timestamp=_generate_timestamp(rng),
        )

    return _add_duplicates(
        rng, [generate_update(update_id) for update_id in range(count)]
    )


def _generate_tape_lines(rng: Random) -> list[tuple]:
    def generate_line() -> str:
        trade = _generate_trade(rng)
        numbers = (trade.timestamp, trade.local_timestamp, trade.price, trade.amount)
        timestamp, local_timestamp, price, amount = (
            _maybe_inject_edge_case(rng, number, *_EDGE_CASE_NUMBER_STRINGS)
            for number in numbers
        )
        symbol = _maybe_inject_edge_case(
            rng, "AAA", "", " 雲鯉 ", '"open', "back\\slash"
        )
        fields = (
            trade.exchange,
            symbol,
            timestamp,
            local_timestamp,
            trade.id,
            trade.side,
            price,
            amount,
        )
        line = ",".join("" if field is None else str(field) for field in fields)
        return _maybe_inject_edge_case(
            rng,
            line,
            "",
            TAPE_HEADER,
            line[:25],
            line + line,
            f"{line},",
            ",,,,,,,",
            "#error",
        )

    files = {
        "a/day 1.csv.gz": [TAPE_HEADER, *(generate_line() for _ in range(400))],
        "b/day 1.csv.gz": [generate_line() for _ in range(100)],
        "_odd/../[x]*%20.gz": [
            TAPE_HEADER,
            f"north,AAA,{T0},, 12 ,buy,1e2,NaN",
            f"north,AAA,{2**62},,7,buy,1,2",
        ],
        "header only.csv.gz": [TAPE_HEADER],
    }
    return [
        (path, line_number, line)
        for path, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def _micros_to_datetime(micros: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)


def _generate_text_trade(rng: Random) -> dict:
    trade = _generate_trade(rng)
    timestamp = _generate_timestamp(rng)
    formatted_time = _micros_to_datetime(timestamp).strftime("%Y-%m-%d %H:%M:%S.%f")[
        : rng.choice((19, 21, 23, 24, 26, 26))
    ]
    edge_case_times = (
        None,
        "",
        "NaT",
        "2022-02-30 00:00:00",
        "02/01/2022 00:00",
        "2022-01-02 00:00:07.1235",
        "2022-01-02",
    )
    return trade._asdict() | {
        "timestamp": _maybe_inject_edge_case(
            rng,
            str(timestamp),
            None,
            "none",
            "1.641e+15",
            f" {timestamp} ",
            str(-(2**63) + 808),
        ),
        "local_timestamp": None,
        "id": _maybe_inject_edge_case(rng, "17", None, "x" * 5000),
        "amount": _maybe_inject_edge_case(
            rng, str(trade.amount), None, "", "x", "1,25", " 2 ", "5E-1"
        ),
        "time": _maybe_inject_edge_case(rng, formatted_time, *edge_case_times),
    }


def _generate_history_trade(rng: Random) -> dict:
    trade = _generate_trade(rng)
    tz = timezone(timedelta(minutes=rng.choice((0, 0, 330, -300))))
    iso_time = _micros_to_datetime(_generate_timestamp(rng)).astimezone(tz).isoformat()
    return {
        "id": str(trade.id),
        "market": _maybe_inject_edge_case(rng, "AAA", None, "BBB", "BBB"),
        "price": _maybe_inject_edge_case(
            rng, str(trade.price), *_EDGE_CASE_NUMBER_STRINGS
        ),
        "size": _maybe_inject_edge_case(
            rng, str(trade.amount), *_EDGE_CASE_NUMBER_STRINGS
        ),
        "side": trade.side,
        "liquidation": _maybe_inject_edge_case(
            rng, rng.choice(("True", "False")), None, " YES ", "t", "0", "n/a", ""
        ),
        "time": _maybe_inject_edge_case(
            rng,
            iso_time,
            None,
            "",
            iso_time.replace("+00:00", "Z"),
            iso_time[:19],
            "2022-01-02T25:00:00Z",
        ),
    }


def _generate_uncrossed_updates(rng: Random) -> list[Update]:
    """Generate updates for the first market's asset on two venues, each with an uncrossed order book."""

    def generate_update(update_id: int) -> Update:
        side, exchange, amount = map(
            rng.choice, (("bid", "ask"), ("east", "west"), (0.0, 1.0, 2.5))
        )
        price = 100 + rng.choice((0.05, 1.0, 5.0)) * (-1 if side == "bid" else 1)
        return Update(
            update_id,
            _generate_timestamp(rng),
            side,
            price,
            amount,
            rng.random() < 0.05,
            exchange=exchange,
        )

    return [generate_update(update_id) for update_id in range(10_000, 10_200)]


def _generate_futures_trades(rng: Random) -> list[Trade]:
    """Generate sparse trades for a futures chain, so volumes tie and the front contract has days without trades."""
    return [
        _generate_trade(rng)
        ._replace(timestamp=T0 + day * DAY + rng.randrange(3000), amount=1.0)
        ._replace(exchange="east", symbol=symbol)
        for day in (0, 1, 2, 4, 5, 6, 7, 9)
        for _, symbol, *_ in rng.choices(_FUTURES, k=7)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    return {
        "trades": generate_edge_case_trades(seed)
        + _generate_futures_trades(Random(seed)),
        "backfill_trades": [
            _generate_trade(rng)._replace(delivery_id=delivery_id)
            for delivery_id in rng.sample(range(999), 300)
        ],
        "book_updates": generate_edge_case_updates(seed)
        + _generate_uncrossed_updates(Random(seed)),
        "tape_lines": _generate_tape_lines(rng),
        "text_trades": _add_duplicates(
            rng, [_generate_text_trade(rng) for _ in range(500)]
        ),
        "history_trades": _add_duplicates(
            rng, [_generate_history_trade(rng) for _ in range(700)]
        ),
        "instruments": [
            *LISTINGS,
            *_FUTURES,
            *[(venue, *LISTINGS[0][1:]) for venue in ("east", "west")],
        ],
    }


def generate_extreme_value_tables(seed: int) -> dict[str, list]:
    """Generate the edge-case tables with some numeric values at or near the limits of their data types."""
    rng = Random(seed)
    tables = generate_edge_case_tables(seed)
    integers = (
        -(2**63),
        -(2**63) + 808,
        -(2**63) + DAY,
        -(2**62),
        2**62,
        2**63 - 1000,
        2**63 - 1,
    )
    doubles = (5e-324, 1e-200, 1e-9, 1e30, 1e200, 1.7e308)
    extreme_values = {
        "timestamp": integers,
        "local_timestamp": integers,
        "id": integers,
        "price": doubles,
        "amount": doubles,
    }

    def inject_extreme_values(row):
        columns = [name for name in extreme_values if name in row._fields]
        return row._replace(
            **{
                name: _maybe_inject_edge_case(
                    rng, getattr(row, name), *extreme_values[name]
                )
                for name in columns
            }
        )

    return tables | {
        name: list(map(inject_extreme_values, tables[name]))
        for name in ("trades", "backfill_trades", "book_updates")
    }


def write_data_folder(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all tables to the data directory as Parquet, leaving unspecified tables empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
