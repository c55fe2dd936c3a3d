"""Test the Avro wire format against a pure-Python reference codec.

All values are synthetic, and many are deliberately corrupted.
"""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.by_hand import array, encode, encode_trade, encode_long, text
from tests.compare import assert_same_rows, records
from tests.odd_market import CONDITIONS, SYMBOLS, table
from tickloom.functions.wire import encode_message, trade_count
from tickloom.jobs.intake import decode_dump
from tickloom.operators.messages import decode_records, flatten
from tickloom.plans.feed import decode_topic_records
from tickloom.runtime import session_settings
from tickloom.sources.captures import read_capture

SAMPLE_TRADE = dict(c=["1", None], p=7.5, s="A", t=1_741_132_779_535, v=2.0)


@pytest.fixture(scope="module")
def messages() -> list[tuple[list[dict], str]]:
    rng = random.Random(5)
    doubles = [0.0, -0.0, 0.1, 5e-324, 1.7e308, math.inf, -math.inf, math.nan]
    timestamps = [0, -1, 63, 64, -64, -65, 8191, 8192, 2**62, 2**63 - 1, -(2**63)]

    def make_trade() -> dict:
        field_choices = (
            [*CONDITIONS, ["x"] * 200],
            doubles,
            SYMBOLS,
            timestamps,
            doubles,
        )
        return dict(zip("cpstv", map(rng.choice, field_choices)))

    sizes = [0, 0, 1, 2, 3, 64, 400]
    return [
        ([make_trade() for _ in range(rng.choice(sizes))], rng.choice(SYMBOLS))
        for _ in range(60)
    ]


def reference_decode(topic_df) -> list[tuple]:
    rows = [(row, by_hand.decode(row["value"])) for row in records(topic_df)]
    return [
        (
            row["partition_id"],
            row["record_offset"],
            bool(message),
            *(message or (None, None)),
        )
        for row, message in rows
    ]


def assert_decode_matches_reference(spark, values: list[bytes | None]) -> None:
    topic_df = spark.createDataFrame(
        table("topic_records", [(0, i, 0, v) for i, v in enumerate(values)])
    )
    decoded = decode_records(topic_df).drop("append_ts", "value")
    assert_same_rows(decoded, reference_decode(topic_df), tolerance=0)


def test_reference_encoding_matches_avro_binary_layout():
    expected = (
        "02 00 04 02 02 31 00 00 0000000000001e40 02 41 02 0000000000000040 00 02 74"
    )
    assert encode([SAMPLE_TRADE | {"t": 1}], "t") == bytes.fromhex(expected)


@pytest.mark.parametrize("batch_size", ["1", "7", "10000"])
def test_encoded_bytes_match_reference(spark, messages, batch_size):
    rows = table(
        "trade_messages", [(i, 0, *message) for i, message in enumerate(messages)]
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    ):
        encoded = spark.createDataFrame(rows).select(
            "message_id", encode_message("data", "type")
        )
        assert_same_rows(
            encoded, [(i, encode(*message)) for i, message in enumerate(messages)]
        )


def test_decoded_values_match_reference(spark, messages):
    values = [encode(*message) for message in messages]
    assert repr([by_hand.decode(value) for value in values]) == repr(messages)
    assert_decode_matches_reference(spark, values)


def test_decodes_multi_block_and_size_prefixed_arrays(spark):
    item = encode_trade(SAMPLE_TRADE)
    value = (
        encode_long(1)
        + item
        + encode_long(-2)
        + encode_long(2 * len(item))
        + 2 * item
        + encode_long(0)
        + text("trade")
    )
    assert by_hand.decode(value) == ([SAMPLE_TRADE] * 3, "trade")
    assert_decode_matches_reference(spark, [value])


def test_decoding_requires_exactly_one_valid_datum(spark):
    valid = encode([SAMPLE_TRADE], "trade")
    malformed = [
        None,
        *(valid[:length] for length in range(len(valid))),
        valid + b"\0",
        b"\0\0\0\0\1" + valid,
        b'{"data":[],"type":"trade"}',
        array([]) + encode_long(2) + b"\xc3\x28",
        array([]) + encode_long(3) + b"\xed\xa0\x80",
        array([]) + encode_long(-1),
        array([encode_long(2) + encode_trade(SAMPLE_TRADE)[1:]]) + text("trade"),
        encode_long(2**62) + valid,
        valid.replace(encode_long(SAMPLE_TRADE["t"]), b"\xff" * 9 + b"\x02"),
        valid.replace(text("A"), encode_long(1) + b"\xff"),
        valid.replace(text("1"), encode_long(1) + b"\x80"),
        b"\x80" * 11 + valid,
    ]
    assert not any(map(by_hand.decode, malformed))
    assert_decode_matches_reference(
        spark, [v for invalid in malformed for v in (invalid, valid)]
    )


def test_decoding_randomly_corrupted_records_matches_reference(spark):
    rng, values = random.Random(11), []
    for _ in range(4000):
        value = bytearray(encode([SAMPLE_TRADE, SAMPLE_TRADE | {"c": None}], "trade"))
        value[rng.randrange(len(value))] = rng.choice(
            [0, 1, 2, 3, 4, 128, rng.randrange(256)]
        )
        values.append(bytes(value))
    assert_decode_matches_reference(spark, values)


def test_decoded_capture_matches_reference(spark, data_dir):
    expected = reference_decode(read_capture(spark, data_dir, "topic_records"))
    assert_same_rows(decode_topic_records(spark, data_dir), expected, tolerance=0)


def test_dead_letters_preserve_raw_bytes(spark, odd_market, tmp_path):
    topic_df = read_capture(spark, odd_market, "topic_records")
    decode_dump(topic_df, str(tmp_path / "dump"))
    dead_letters_df = spark.read.parquet(str(tmp_path / "dump" / "outcome=dead_letter"))
    expected = [
        row.values() for row in records(topic_df) if not by_hand.decode(row["value"])
    ]
    assert_same_rows(dead_letters_df.select(*topic_df.columns), expected)


def test_flattening_decodes_each_record_once(spark, capture, capsys):
    trades_df = flatten(
        decode_records(read_capture(spark, capture, "topic_records")), "type"
    )
    trades_df.where(F.col("type") == "trade").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_trade_count_is_read_without_decoding(spark):
    counts = [0, 1, 63, 64, 400, 8191, 8192, 2**31 - 1]
    df = spark.createDataFrame(
        [(encode_long(count) + b"\xff" * 9,) for count in counts], ["value"]
    )
    assert_same_rows(df.select(trade_count("value")), zip(counts))
