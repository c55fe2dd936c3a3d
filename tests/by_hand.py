"""Unoptimized reference implementations of both message formats, independent of the library."""

import io
import json
import struct
from typing import Any

MAX_EPOCH_MS = 253_402_300_799_999


def encode_long(number: int) -> bytes:
    remaining = 2 * number if number >= 0 else -2 * number - 1
    varint_bytes = []
    while remaining >= 128:
        remaining, low_bits = divmod(remaining, 128)
        varint_bytes.append(low_bits + 128)
    return bytes([*varint_bytes, remaining])


def text(value: str) -> bytes:
    return encode_long(len(value.encode())) + value.encode()


def array(items: list[bytes]) -> bytes:
    return (encode_long(len(items)) + b"".join(items) if items else b"") + encode_long(
        0
    )


def encode_trade(trade: dict) -> bytes:
    codes = [
        encode_long(0) if code is None else encode_long(1) + text(code)
        for code in trade["c"] or []
    ]
    conditions = encode_long(1) if trade["c"] is None else encode_long(0) + array(codes)
    price, volume = (struct.pack("<d", trade[name]) for name in "pv")
    return conditions + price + text(trade["s"]) + encode_long(trade["t"]) + volume


def encode(trades: list[dict], message_type: str) -> bytes:
    return array([encode_trade(trade) for trade in trades]) + text(message_type)


def decode(
    value: bytes | None, met: list | None = None
) -> tuple[list[dict], str] | None:
    """Decode exactly one message into (trades, type). Append each fully read trade to ``met``."""
    stream, met = io.BytesIO(value), [] if met is None else met

    def read_bytes(count: int) -> bytes:
        chunk = stream.read(min(count, len(value or b"")))
        assert len(chunk) == count
        return chunk

    def read_long() -> int:
        varint_bytes = list(read_bytes(1))
        while varint_bytes[-1] >= 128:
            varint_bytes += read_bytes(1)
        number = sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes))
        assert len(varint_bytes) <= 10 and number < 2**64
        return -(number + 1) // 2 if number % 2 else number // 2

    def read_text() -> str:
        return read_bytes(read_long()).decode()

    def read_double() -> float:
        return struct.unpack("<d", read_bytes(8))[0]

    def read_array(read_item) -> list:
        items = []
        while count := read_long():
            if count < 0:
                read_long()
            items += [read_item() for _ in range(abs(count))]
        return items

    def read_code() -> str | None:
        return {0: lambda: None, 1: read_text}[read_long()]()

    def read_trade() -> dict:
        codes = {0: lambda: read_array(read_code), 1: lambda: None}[read_long()]()
        met.append(
            dict(
                c=codes, p=read_double(), s=read_text(), t=read_long(), v=read_double()
            )
        )
        return met[-1]

    try:
        message = read_array(read_trade), read_text()
    except (AssertionError, KeyError, UnicodeDecodeError):
        return None
    return None if stream.read() else message


class InvalidJson:
    """Sentinel returned by ``load_json`` for input that is not exactly one standard JSON value."""


def load_json(payload: str | None) -> Any:
    try:
        return json.loads(payload, parse_constant=int)
    except (TypeError, ValueError):
        return InvalidJson


def validate_frame(payload: str | None) -> tuple[str, list[dict] | None, str | None]:
    """Return a frame's validation status, its trades (if valid) and its type (if a string)."""
    message = load_json(payload)
    if not isinstance(message, dict):
        return "not_json" if message is InvalidJson else "not_object", None, None
    data = message.get("data")
    message_type = message["type"] if isinstance(message.get("type"), str) else None
    if not isinstance(data, list):
        return "bad_data", None, message_type
    if message_type is None:
        return "bad_type", None, None
    if not all(map(_is_trade, data)):
        return "bad_trade", None, message_type
    trades = [
        dict(c=d.get("c"), p=float(d["p"]), s=d["s"], t=d["t"], v=float(d["v"]))
        for d in data
    ]
    return "valid", trades, message_type


def _is_trade(item: Any) -> bool:
    if not isinstance(item, dict):
        return False
    codes = [] if item.get("c") is None else item["c"]
    return (
        {type(item.get("p")), type(item.get("v"))} <= {int, float}
        and type(item.get("s")) is str
        and type(item.get("t")) is int
        and -(2**63) <= item["t"] < 2**63
        and type(codes) is list
        and all(code is None or type(code) is str for code in codes)
    )
