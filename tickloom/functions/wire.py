"""The topic's binary format: one bare Avro datum per message (``resources/message.avsc``).

Spark's Avro functions are an optional package, and they accept values with bytes left over or
with broken UTF-8. These Arrow functions need no package and hold values to the exact layout.
"""

import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_MAX_COUNT_BYTES = 5
_DOUBLE_BYTES = 8
# Schema registry serializers prefix the datum with a zero magic byte and a four-byte schema ID.
_REGISTRY_HEADER_BYTES = 5
_DECODE_ERRORS = (IndexError, ValueError, struct.error)

_CONDITIONS_TYPE = pa.list_(pa.string())
_TRADE_FIELDS = {
    "c": _CONDITIONS_TYPE,
    "p": pa.float64(),
    "s": pa.string(),
    "t": pa.int64(),
    "v": pa.float64(),
}
_RECOVERED_MESSAGE_TYPE = pa.struct(
    {
        "repair": pa.string(),
        "data": pa.list_(pa.struct(_TRADE_FIELDS)),
        "type": pa.string(),
    }
)


def decode_message(value: Column | str, fields: str = "cpstv") -> Column:
    """Decode a value into a (data, type) struct, or null unless it is exactly one valid message.

    All trade fields are validated, but only those listed in ``fields`` are returned.
    """
    trade_struct = pa.struct({name: _TRADE_FIELDS[name] for name in fields})
    message_struct = pa.struct({"data": pa.list_(trade_struct), "type": pa.string()})

    def decode(values: pa.Array) -> pa.Array:
        values = values.cast(pa.large_binary()).fill_null(b"")
        fast_indices, fast_messages = _decode_fast_path(values, fields)
        slow_indices = np.setdiff1d(
            np.arange(len(values)), fast_indices, assume_unique=True
        )
        parsed = map(_read_message, values.take(slow_indices).to_pylist())
        slow_messages = [
            None if msg_type is None else {"data": data, "type": msg_type}
            for data, msg_type in parsed
        ]
        messages = pa.concat_arrays(
            [fast_messages, pa.array(slow_messages, message_struct)]
        )
        return messages.take(
            np.argsort(np.concatenate([fast_indices, slow_indices]), kind="stable")
        )

    return F.arrow_udf(decode, from_arrow_type(message_struct))(value)


def recover_message(value: Column | str) -> Column:
    """Recover a (repair, data, type) struct from a value that failed to decode.

    ``repair`` is ``header`` if the value decodes after stripping a schema registry header,
    ``partial`` if it starts with at least one complete trade, and ``lost`` otherwise. ``type`` is
    set only for ``header`` repairs.
    """

    def recover_payload(payload: bytes) -> tuple:
        if payload.startswith(b"\0"):
            data, message_type = _read_message(payload[_REGISTRY_HEADER_BYTES:])
            if message_type is not None:
                return "header", data, message_type
        data, _ = _read_message(payload)
        return "partial" if data else "lost", data, None

    def recover(values: pa.Array) -> pa.Array:
        return pa.array(
            [recover_payload(payload or b"") for payload in values.to_pylist()],
            _RECOVERED_MESSAGE_TYPE,
        )

    return F.arrow_udf(recover, from_arrow_type(_RECOVERED_MESSAGE_TYPE))(value)


def encode_message(data: Column | str, message_type: Column | str) -> Column:
    """Encode a message as Avro bytes. Only conditions and their codes may be null."""
    return F.arrow_udf(_encode, "binary")(data, message_type)


def trade_count(value: Column | str) -> Column:
    """Read the trade count from the leading varint of a value produced by ``encode_message``."""
    zigzag = F.lit(0)
    for position in range(_MAX_COUNT_BYTES, 0, -1):
        byte = F.conv(F.hex(F.substring(value, position, 1)), 16, 10).cast("bigint")
        zigzag = F.when(byte < 0x80, byte).otherwise(
            byte - 0x80 + F.shiftleft(zigzag, 7)
        )
    return F.shiftright(zigzag, 1)


def _read_long(value: bytes, at: int) -> tuple[int, int]:
    zigzag, shift = value[at] & 0x7F, 0
    while value[at] > 0x7F:
        at, shift = at + 1, shift + 7
        if value[at] << shift >> 64:
            raise ValueError("more than 64 bits")
        zigzag |= (value[at] & 0x7F) << shift
    return (zigzag >> 1) ^ -(zigzag & 1), at + 1


def _read_string(value: bytes, at: int) -> tuple[str, int]:
    length, at = _read_long(value, at)
    if length < 0:
        raise ValueError("negative length")
    return value[at : at + length].decode(), at + length


def _read_block_size(value: bytes, at: int) -> tuple[int, int]:
    """Read an Avro array block's item count, skipping the byte size after a negative count."""
    count, at = _read_long(value, at)
    return (count, at) if count >= 0 else (-count, _read_long(value, at)[1])


def _read_union_branch(value: bytes, at: int) -> tuple[int, int]:
    branch, at = _read_long(value, at)
    if branch not in (0, 1):
        raise ValueError("no such union branch")
    return branch, at


def _read_conditions(value: bytes, at: int) -> tuple[list | None, int]:
    is_null, at = _read_union_branch(value, at)
    if is_null:
        return None, at
    codes = []
    count, at = _read_block_size(value, at)
    while count:
        for _ in range(count):
            is_string, at = _read_union_branch(value, at)
            code, at = _read_string(value, at) if is_string else (None, at)
            codes.append(code)
        count, at = _read_block_size(value, at)
    return codes, at


def _read_double(value: bytes, at: int) -> tuple[float, int]:
    return struct.unpack_from("<d", value, at)[0], at + _DOUBLE_BYTES


def _read_message(value: bytes) -> tuple[list[dict], str | None]:
    """Return the leading complete trades and the type (None unless exactly one valid message)."""
    readers = _read_conditions, _read_double, _read_string, _read_long, _read_double
    trades = []
    try:
        count, at = _read_block_size(value, 0)
        while count:
            for _ in range(count):
                trade = {}
                for name, reader in zip(_TRADE_FIELDS, readers):
                    trade[name], at = reader(value, at)
                trades.append(trade)
            count, at = _read_block_size(value, at)
        message_type, at = _read_string(value, at)
    except _DECODE_ERRORS:
        return trades, None
    return trades, message_type if at == len(value) else None


def _decode_fast_path(values: pa.Array, fields: str) -> tuple[np.ndarray, pa.Array]:
    """Decode messages with a single trade block and no oversized varints, using vectorized reads.

    Field offsets are located speculatively. The strict readers then parse each distinct string and
    conditions list once, and a value is accepted only if all its offsets are confirmed.

    Returns the indices of the accepted values and their decoded messages.
    """
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(values.buffers()[2].to_pybytes() + bytes(8), np.uint8)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    row_indices, counts, field_positions, type_pos = _locate_fields(
        data, words, offsets
    )
    trade_pos, symbol_pos, time_pos, volume_pos = field_positions
    price_pos = symbol_pos - _DOUBLE_BYTES

    types, is_valid = _read_distinct(
        data, type_pos, offsets[row_indices + 1], _read_string, pa.string()
    )
    codes, codes_valid = _read_distinct(
        data, trade_pos, price_pos, _read_conditions, _CONDITIONS_TYPE
    )
    symbols, symbols_valid = _read_distinct(
        data, symbol_pos, time_pos, _read_string, pa.string()
    )
    trades_valid = codes_valid & symbols_valid & (data[volume_pos - 1] < 0x80)
    is_valid[np.repeat(np.arange(len(row_indices)), counts)[~trades_valid]] = False

    column_decoders = {
        "c": codes.dictionary_decode,
        "p": lambda: words[price_pos].view("<f8"),
        "s": symbols.dictionary_decode,
        "t": lambda: _decode_varints(words[time_pos], volume_pos - time_pos),
        "v": lambda: words[volume_pos].view("<f8"),
    }
    trades = pa.StructArray.from_arrays(
        [column_decoders[name]() for name in fields], list(fields)
    )
    trade_lists = pa.ListArray.from_arrays(np.append(0, counts.cumsum()), trades)
    messages = pa.StructArray.from_arrays(
        [trade_lists, types.dictionary_decode()], ["data", "type"]
    )
    return row_indices[is_valid], (
        messages if is_valid.all() else messages.filter(is_valid)
    )


def _locate_fields(data: np.ndarray, words: np.ndarray, offsets: np.ndarray) -> tuple:
    """Find field offsets by advancing through all values in lockstep, one trade at a time.

    Returns the indices of the values that appear well formed, their trade counts, the start
    offsets of each trade and its symbol, time and volume, and the offset of each message type.
    """
    field_positions = _find_candidate_trades(data, words)
    trade_ends = field_positions[-1] + _DOUBLE_BYTES
    candidate_by_pos = np.full(len(words), len(trade_ends) - 1, np.int32)
    candidate_by_pos[field_positions[0]] = np.arange(len(trade_ends))

    (zigzag, cursors), value_ends = (
        _read_short_varints(words, offsets[:-1]),
        offsets[1:],
    )
    is_plausible = (
        (zigzag % 2 == 0)
        & (zigzag < 1 << 14)
        & (cursors + _DOUBLE_BYTES * zigzag < value_ends)
    )
    counts = zigzag // 2 * is_plausible
    list_starts, trade_indices = counts.cumsum() - counts, np.empty(
        counts.sum(), np.intp
    )
    active = np.flatnonzero(counts)
    for step in range(counts.max(initial=0)):
        active = active[counts[active] > step]
        trade_indices[list_starts[active] + step] = candidates = candidate_by_pos.take(
            cursors[active], mode="clip"
        )
        cursors[active] = trade_ends.take(candidates)

    type_pos = cursors + (counts > 0)
    is_plausible &= (type_pos < value_ends) & (
        data.take(type_pos - 1, mode="clip") == 0
    )
    row_indices, trade_indices = (
        np.flatnonzero(is_plausible),
        trade_indices[np.repeat(is_plausible, counts)],
    )
    return (
        row_indices,
        counts[row_indices],
        [pos[trade_indices] for pos in field_positions],
        type_pos[row_indices],
    )


def _find_candidate_trades(data: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """Return every possible trade start offset, with its symbol, time and volume offsets.

    Trades and condition codes start with a union branch byte, 0 or 2. The last candidate is a
    sentinel in the padding, past the end of all values.
    """
    is_branch = data | 2 == 2
    is_branch[len(words) :] = False
    trade_pos = np.flatnonzero(is_branch)
    has_conditions = data[trade_pos] == 0
    zigzag_count, list_pos = _read_short_varints(words, trade_pos + 1)
    code_counts = (zigzag_count >> 1) * has_conditions
    cursors = np.where(has_conditions, list_pos, trade_pos + 1)
    active = np.flatnonzero(code_counts)
    codes_read = 0
    while len(active):
        active = active[is_branch.take(cursors[active], mode="clip")]
        code_pos = cursors[active]
        zigzag_size, string_pos = _read_short_varints(words, code_pos + 1)
        is_string = data.take(code_pos, mode="clip")
        cursors[active] = np.where(
            is_string, string_pos + (zigzag_size >> 1), code_pos + 1
        )
        codes_read += 1
        active = active[code_counts[active] > codes_read]

    symbol_pos = cursors + (code_counts > 0) + _DOUBLE_BYTES
    zigzag_size, string_pos = _read_short_varints(words, symbol_pos)
    time_pos = np.minimum(string_pos + (zigzag_size >> 1), len(words) - 1)
    stop_bits = ~words[time_pos] & np.uint64(0x8080808080808080)
    volume_pos = time_pos + (np.bitwise_count(stop_bits ^ (stop_bits - 1)) >> 3)
    return [trade_pos, symbol_pos, time_pos, volume_pos]


def _read_short_varints(
    words: np.ndarray, at: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Read one- or two-byte varints, returning their zigzag-encoded values and the next offsets."""
    word = words[np.minimum(at, len(words) - 1)].view(np.int64)
    has_second_byte = word >> 7 & 1
    return (
        word & 0x7F | (word >> 1 & 0x7F80) * has_second_byte,
        at + 1 + has_second_byte,
    )


def _read_distinct(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    reader: Callable,
    data_type: pa.DataType,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Parse each distinct field once. The byte ranges must be in ascending order.

    Returns the dictionary-encoded values and a mask of the fields that ``reader`` consumed exactly.
    """

    def try_read(field: bytes) -> tuple[object, bool]:
        try:
            value, end = reader(field, 0)
        except _DECODE_ERRORS:
            return None, False
        return value, end == len(field)

    offsets = np.append(0, np.stack([starts, ends], axis=1))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    gaps_and_fields = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    )
    encoded = gaps_and_fields.take(np.arange(1, len(offsets), 2)).dictionary_encode()
    results = [
        try_read(field) for field in encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    values = pa.array([value for value, _ in results], data_type)
    is_valid = np.array([valid for _, valid in results], bool)
    return (
        pa.DictionaryArray.from_arrays(encoded.indices, values),
        is_valid[encoded.indices.to_numpy()],
    )


def _decode_varints(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decode the zigzag varint in the first ``sizes`` bytes of each 64-bit word."""
    payload_bits = sum(words >> i & 0x7F << 7 * i for i in range(8)).view(np.int64)
    zigzag = payload_bits & (1 << 7 * sizes) - 1
    return (zigzag >> 1) ^ -(zigzag & 1)


def _encode_longs(numbers: pa.Array) -> pa.Array:
    """Encode integers as zigzag varints, least significant seven-bit group first."""
    signed = numbers.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    width = max(1, -(-int(zigzag.max(initial=0)).bit_length() // 7))
    shifted = zigzag[:, None] >> (7 * np.arange(width, dtype=np.uint64))
    varint_bytes = (shifted & 0x7F).astype(np.uint8) | (
        (shifted > 0x7F).astype(np.uint8) << 7
    )
    is_used = (shifted > 0) | (np.arange(width) == 0)
    offsets = np.concatenate(([0], is_used.sum(axis=1).cumsum())).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(varint_bytes[is_used])]
    return pa.Array.from_buffers(pa.binary(), len(signed), buffers)


def _encode_doubles(numbers: pa.Array) -> pa.Array:
    buffers = [None, pa.py_buffer(numbers.to_numpy().astype("<f8"))]
    return pa.Array.from_buffers(pa.binary(8), len(numbers), buffers).cast(pa.binary())


def _concat_binary(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _encode_strings(strings: pa.Array) -> pa.Array:
    return _concat_binary(
        _encode_longs(pc.binary_length(strings)), strings.cast(pa.binary())
    )


def _encode_arrays(lists: pa.ListArray, encoded_items: pa.Array) -> pa.Array:
    """Encode each list as a single Avro block followed by a terminator, preserving nulls."""
    counts = lists.value_lengths()
    offsets = np.concatenate(([0], counts.fill_null(0).to_numpy().cumsum())).astype(
        np.int32
    )
    blocks = pc.binary_join(pa.ListArray.from_arrays(offsets, encoded_items), b"")
    return _concat_binary(
        _encode_longs(counts), blocks, pc.if_else(pc.equal(counts, 0), b"", b"\x00")
    )


def _encode(data: pa.Array, types: pa.Array) -> pa.Array:
    first_branch, second_branch = b"\x00", b"\x02"
    conditions, prices, symbols, times, volumes = data.flatten().flatten()
    codes = _concat_binary(
        second_branch, _encode_strings(conditions.flatten())
    ).fill_null(first_branch)
    trades = _concat_binary(
        _concat_binary(first_branch, _encode_arrays(conditions, codes)).fill_null(
            second_branch
        ),
        _encode_doubles(prices),
        _encode_strings(symbols),
        _encode_longs(times),
        _encode_doubles(volumes),
    )
    return _concat_binary(_encode_arrays(data, trades), _encode_strings(types))
