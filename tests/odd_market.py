"""A small synthetic market dataset that guarantees nothing beyond the tables' data contracts.

The data is skewed: one symbol has over a third of the trades and one key has a tenth. IDs are not
in time order, timestamps fall on every window boundary, and null, zero, negative and non-finite
values appear wherever they are allowed.
"""

import json
import math
import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import by_hand

MIDNIGHT_MS = 1_741_132_800_000
TIMESTAMP = pa.timestamp("us", tz="UTC")
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
TRADE_STRUCT = pa.struct(dict(c=pa.list_(TEXT), p=DOUBLE, s=TEXT, t=LONG, v=DOUBLE))
SYMBOL_MATCH_STRUCT = pa.struct(
    dict(description=TEXT, display_symbol=TEXT, symbol=TEXT, type=TEXT)
)
TABLE_SCHEMAS = {
    "feed_frames": dict(
        frame_id=LONG, connection_id=LONG, received_ts=TIMESTAMP, payload=TEXT
    ),
    "topic_records": dict(
        partition_id=LONG, record_offset=LONG, append_ts=TIMESTAMP, value=pa.binary()
    ),
    "topic_appends": dict(partition_id=LONG, record_offset=LONG, append_ts=TIMESTAMP),
    "trade_messages": dict(
        message_id=LONG, arrival_ts=TIMESTAMP, data=pa.list_(TRADE_STRUCT), type=TEXT
    ),
    "trade_log": dict(
        write_id=LONG, uuid=TEXT, trade_conditions=pa.list_(TEXT), price=DOUBLE
    )
    | dict(
        symbol=TEXT,
        trade_ts=TIMESTAMP,
        ingestion_ts=TIMESTAMP,
        volume=DOUBLE,
        type=TEXT,
    ),
    "avg_snapshots": dict(
        uuid=TEXT, symbol=TEXT, avg_price_x_volume=DOUBLE, ingestion_ts=TIMESTAMP
    ),
    "uuid_lookups": dict(lookup_id=LONG, uuid=TEXT),
    "subscriptions": dict(ticker=TEXT, list_name=TEXT, validate_tickers=INT),
    "symbol_lookups": dict(ticker=TEXT, results=pa.list_(SYMBOL_MATCH_STRUCT)),
    "symbol_aliases": dict(alias=TEXT, symbol=TEXT),
    "chart_requests": dict(
        request_id=LONG, requested_ts=TIMESTAMP, source_table=TEXT, choice=TEXT
    )
    | dict(wait_minutes=INT),
    "panel_targets": dict(
        target_id=LONG, panel_id=LONG, series_name=TEXT, metric=TEXT, symbol=TEXT
    )
    | dict(min_interval_ms=INT, max_points=INT),
}

HOT_SYMBOL = "AX:BTC-USD"
PAIRS = [
    HOT_SYMBOL,
    "BY:BTC-USD",
    "AX:ETH-BTC",
    "BY:ETH-DOG",
    "AX:DOG-CAT",
    "AX:USD-EUR",
    "BY:FOO-BAR",
]
EDGE_CASE_SYMBOLS = [
    "",
    "ax:btc-usd",
    f"{HOT_SYMBOL} ",
    f"{HOT_SYMBOL}\n",
    "ZÉ",
    "ZE\u0301",
    "\U0001f98a",
    "\uff21",
]
SYMBOLS = [*PAIRS, "FLAT", *EDGE_CASE_SYMBOLS, 'a,"b"/\'c\\', "L" * 300]
ALIASES = {
    "BTC": HOT_SYMBOL,
    "Main": HOT_SYMBOL,
    "ÉTH": "AX:ETH-BTC",
    "FLAT": "",
    "GONE": "AX:GONE-USD",
}
CONDITIONS = [
    None,
    [],
    ["1"],
    ["1", "1", None],
    ["", " 2"],
    ['a,"b"', "c\\d", "two\r\nlines"],
]
INVALID_NUMBERS = [None, 0.0, -0.0, -3.0, math.nan, math.inf, -math.inf]
MESSAGE_TYPES = ["trade"] * 12 + ["Trade", "", None]


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build the named capture table from rows with timestamps in epoch milliseconds."""
    schema = pa.schema(TABLE_SCHEMAS[name])
    input_types = [
        pa.timestamp("ms", tz="UTC") if dtype == TIMESTAMP else dtype
        for dtype in schema.types
    ]
    columns = [
        pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(input_types)
    ]
    return pa.table(columns, schema.names).cast(schema)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def write_empty_market(folder: Path) -> str:
    return write_tables(folder)


def write_edge_case_market(folder: Path, seed: int = 7) -> str:
    generator = _MarketDataGenerator(seed)
    log = generator.trade_log()
    return write_tables(
        folder,
        trade_log=log,
        uuid_lookups=generator.uuid_lookups(log),
        trade_messages=generator.trade_messages(),
        feed_frames=generator.feed_frames(),
        topic_records=generator.topic_records(),
        avg_snapshots=generator.avg_snapshots(),
        subscriptions=generator.subscriptions(),
        symbol_lookups=generator.symbol_lookups(),
        symbol_aliases=list(ALIASES.items()),
        chart_requests=generator.chart_requests(),
        panel_targets=generator.panel_targets(),
        topic_appends=[(n % 3, n, generator.moment(minutes=1)) for n in range(3000)],
    )


class _MarketDataGenerator(random.Random):
    def sometimes(self, probability: float, edge_values: list, default):
        return self.choice(edge_values) if self.random() < probability else default

    def moment(self, minutes: int = 25) -> int:
        """Return epoch milliseconds near one of two midnights, often on a five-second boundary."""
        offset_ms = self.randrange(-12 * minutes, 12 * minutes) * 5000
        return (
            MIDNIGHT_MS
            + self.sometimes(0.2, [86_400_000], 0)
            + offset_ms
            + self.choice([0, 0, 0, 1, -1, 777])
        )

    def uuid(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128)))

    def ids(self, count: int) -> list[int]:
        return self.sample(range(-(2**33), 2**33), count)

    def trade(self, base_ms: int, invalid_numbers: list) -> dict:
        symbol = self.choices(SYMBOLS, [45] + [8] * 7 + [1] * (len(SYMBOLS) - 8))[0]
        delays_ms = [
            0,
            0,
            0,
            1,
            5000,
            10_000,
            20_000,
            60_000,
            -10_000,
            -10_001,
            -90_000,
        ]
        trade_ms = self.sometimes(
            0.01,
            [0, 1_741_132_800, base_ms - 7 * 86_400_000],
            base_ms - self.choice(delays_ms),
        )
        wave = math.sin(trade_ms // 60_000 * (1 + SYMBOLS.index(symbol) // 3))
        price = round(100 + 3 * wave + self.choice([-0.5, 0, 0, 0.5]), 1)
        price *= self.sometimes(0.01, [10], 1)
        edge_values = invalid_numbers if symbol != HOT_SYMBOL else [0.0, -3.0]
        return dict(
            c=self.choice(CONDITIONS),
            p=self.sometimes(0.06, edge_values, 0.1 if symbol == "FLAT" else price),
            s=symbol,
            t=trade_ms,
            v=self.sometimes(
                0.06, edge_values, self.choice([1.0, 1.0, 0.25, 40.0, self.random()])
            ),
        )

    def wire_trades(self, base_ms: int, invalid_numbers: list) -> list[dict]:
        trades = [
            self.trade(base_ms, invalid_numbers)
            for _ in range(self.choice([0, 1, 1, 2, 3, 9]))
        ]
        invalid_times = [-1, by_hand.MAX_EPOCH_MS + 1, 2**63 - 1, -(2**63)]
        return [
            trade | {"t": self.sometimes(0.03, invalid_times, trade["t"])}
            for trade in trades
        ]

    def trade_log(self) -> list[tuple]:
        rows, duplicate_uuid = [], self.uuid()
        for write_id in self.ids(2500):
            ingestion_ms = self.moment()
            trade = self.trade(ingestion_ms, INVALID_NUMBERS)
            if self.random() < 0.1:
                trade = trade | {"s": HOT_SYMBOL, "t": MIDNIGHT_MS}
                ingestion_ms = MIDNIGHT_MS + 5000
            row_uuid = self.sometimes(
                0.05, [duplicate_uuid, duplicate_uuid.upper()], self.uuid()
            )
            c, p, s, t, v = trade.values()
            rows.append(
                (
                    write_id,
                    row_uuid,
                    c,
                    p,
                    s,
                    t,
                    ingestion_ms,
                    v,
                    self.choice(MESSAGE_TYPES),
                )
            )
        return rows

    def uuid_lookups(self, log: list[tuple]) -> list[tuple]:
        known_uuids = [self.choice(log)[1] for _ in range(120)]
        lookup_keys = [
            self.sometimes(0.4, [None, u.upper(), u[:8], f" {u}", self.uuid()], u)
            for u in known_uuids
        ]
        return list(enumerate(lookup_keys))

    def trade_messages(self) -> list[tuple]:
        rows = []
        for message_id in self.ids(700):
            arrival_ms = self.moment(minutes=4)
            data = [
                self.sometimes(
                    0.03, [None, trade | {"s": None}, trade | {"t": None}], trade
                )
                for trade in self.wire_trades(arrival_ms, INVALID_NUMBERS)
            ]
            payload = self.sometimes(0.03, [None], data), self.choice(MESSAGE_TYPES)
            if rows and self.random() < 0.3:
                _, original_arrival_ms, *payload = self.choice(rows[:20])
                arrival_ms = original_arrival_ms + self.choice(
                    [0, 1, 9999, 10_000, -10_000, 10_001, 25_000]
                )
            rows.append((message_id, arrival_ms, *payload))
        max_ts_trade = dict(c=None, p=1.0, s="FAR", t=by_hand.MAX_EPOCH_MS, v=1.0)
        rows.append((2**40, MIDNIGHT_MS, [max_ts_trade], "trade"))
        return rows + self.choices(rows, k=40) + [rows[3]] * 60

    def feed_frames(self) -> list[tuple]:
        rows = []
        for frame_id in self.ids(400):
            received_ms = self.moment(minutes=2)
            data = self.wire_trades(received_ms, [None, 0, -3.0, "1", 1e-7])
            message = {"data": data, "type": self.choice(MESSAGE_TYPES)}
            message |= self.sometimes(0.1, [{"seq": 1}], {})
            text = json.dumps(
                message,
                separators=self.sometimes(0.2, [(" , ", " :\n")], (",", ":")),
                ensure_ascii=self.random() < 0.5,
            )
            edge_payloads = [
                None,
                "",
                text[:-3],
                f"{text} x",
                "[]",
                '{"type":"ping"}',
                '{"type":"error"}',
            ]
            rows.append(
                (
                    frame_id,
                    self.choice([1, 1, 2]),
                    received_ms,
                    self.sometimes(0.15, edge_payloads, text),
                )
            )
        return [*rows, (2**40, 9, MIDNIGHT_MS, None)]

    def topic_records(self) -> list[tuple]:
        rows = []
        for offset in self.sample(range(2**31 - 200, 2**31 + 300), 400):
            append_ms = self.moment(minutes=2)
            value = by_hand.encode(
                self.wire_trades(append_ms, INVALID_NUMBERS[1:]),
                self.choice(MESSAGE_TYPES[:-1]),
            )
            value = self.sometimes(
                0.1, [None, b"", value[:-1], value + b"\0", b"\0" * 5 + value], value
            )
            rows.append((self.choice([0, 0, 0, 1, 2]), offset, append_ms, value))
        invalid_ts_value = by_hand.encode(
            [dict(c=None, p=2.0, s="UNSTORED", t=-5, v=3.0)], "trade"
        )
        return [*rows, (7, 0, MIDNIGHT_MS, invalid_ts_value)]

    def avg_snapshots(self) -> list[tuple]:
        return [
            (
                self.uuid(),
                self.choice([HOT_SYMBOL] * 12 + SYMBOLS[:10]),
                self.sometimes(
                    0.15, INVALID_NUMBERS, self.choice([50.0, 50.0, 50.0, 70.5])
                ),
                self.moment(),
            )
            for _ in range(900)
        ]

    def subscriptions(self) -> list[tuple]:
        list_names = ["desk", "Desk", "", "007", "a/b=é", "x" * 300]
        flags = [1] * 8 + [0, 2, None]
        entries = [
            (self.choice([*SYMBOLS, None, "TYPO"]), self.choice(list_names))
            for _ in range(50)
        ]
        return [(HOT_SYMBOL, "desk", 1)] + [
            (*entry, self.choice(flags)) for entry in entries + entries[:10]
        ]

    def symbol_lookups(self) -> list[tuple]:
        def build_responses(ticker: str) -> list:
            near_match = {"symbol": HOT_SYMBOL.lower() + "x", "display_symbol": ticker}
            return [
                None,
                [],
                [None],
                [near_match],
                [None, near_match, {"symbol": ticker}],
            ]

        lookups = [
            (ticker, self.choice(build_responses(ticker))) for ticker in SYMBOLS * 2
        ]
        return [(HOT_SYMBOL, [{"symbol": HOT_SYMBOL}, {"symbol": "TYPO"}]), *lookups]

    def chart_requests(self) -> list[tuple]:
        return [
            (
                request_id,
                self.moment(),
                self.choice(["trades", "aggregates"] * 4 + ["Trades", None]),
                self.choice([*ALIASES, *PAIRS, "btc", "'BTC'", None]),
                self.choice([1, 1, 5, 0, -1, None, 30]),
            )
            for request_id in range(150)
        ]

    def panel_targets(self) -> list[tuple]:
        return [
            (
                target_id,
                target_id // 3,
                self.choice(["price", None]),
                self.choice(
                    ["price", "volume", "avg_price_x_volume"] * 3 + ["Price", None]
                ),
                self.choice([HOT_SYMBOL, HOT_SYMBOL, *SYMBOLS[:9], None]),
                self.choice([1000, 60_000, None, 0, -5]),
                self.choice([2000, 7, None, 0, -1, 2**31 - 1]),
            )
            for target_id in range(60)
        ]
