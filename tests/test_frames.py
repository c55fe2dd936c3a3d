"""Tests comparing frame validation and schema drift detection with Python's JSON parser.

All payloads here are synthetic, and many are intentionally malformed.
"""

import random
from collections import defaultdict

import pytest

from tests import by_hand
from tests.compare import assert_same_rows, records
from tests.odd_market import table
from tickloom.analytics.feed_health import detect_schema_drift
from tickloom.jobs.intake import split_frames
from tickloom.operators.frames import validate_frames
from tickloom.plans.feed import feed_schema_drift
from tickloom.sources.captures import read_capture


def make_payload(c="null", p="7.5", s='"A"', t="1741132779535", v="2", more="") -> str:
    return (
        f'{{"data":[{{"c":{c},"p":{p},"s":{s},"t":{t},"v":{v}{more}}}],"type":"trade"}}'
    )


NUMBER_CASES = """0 -0.0 1.0 1e3 1E-2 8.8933e-06 1e999 -1e999 1e-999 01 +1 .5 1. 0x10 1d NaN Infinity
-Infinity 0.1234567890123456789012345678901234567890123 9223372036854775807 9223372036854775808
-9223372036854775808 -9223372036854775809 9007199254740993 100000000000000000000000000""".split()
STRING_CASES = r""" "" "1" "NaN" "Infinity" "null" "'" "[]" "{}" "\"" "\\" "\u00e9\n" "\ud83e\udd8a" "é"
"\x" 'a' "a\"b\\" "'x" """.split()
OTHER_VALUE_CASES = [
    "null",
    "true",
    "[]",
    "{}",
    '["1",null]',
    "[1]",
    '[["1"]]',
    '["1",]',
    '"a\tb"',
    "[true]",
]
ENVELOPE_CASES = [
    None,
    *["", " ", "null", "1", '"text"', "true", "[]", "{}", "1 2", "1,2", "1]"],
    *["{},{}", "{} x", "{}]"],
    *[
        '{"type":"ping"}',
        '{"type":1}',
        '{"data":[]}',
        '{"data":[],"type":null}',
        '"unclosed',
    ],
    *['{"data":"[]","type":"t"}', '{"data":{},"type":"t"}', '{"Data":[],"type":"t"}'],
    *[
        '{"data":[],"type":"t",}',
        '{"data":[null],"type":"t"}',
        '{"data":[[]],"type":"t"}',
    ],
    *[
        '{"data":[],"type":""}',
        '{"d\\u0061ta":[],"type":"t"}',
        '{"data":[],"TYPE":"t"}',
    ],
    *['{"data":1,"data":[],"type":"t"}', '{"data":[],"data":null,"type":"t"}'],
    *[
        '{"data":[],"type":"t","meta":{"type":1,"data":[2]}}',
        '{"":1,"\'a":2,"a":3,"a":null}',
    ],
    *[
        f" \r\n\t{make_payload()}\n",
        "\N{BOM}" + make_payload(),
        make_payload() * 2,
        f"{make_payload()} // note",
    ],
    *[
        f"[{make_payload()}]",
        make_payload(more=',"p":"x"'),
        make_payload(p='"x"', more=',"p":1'),
    ],
    make_payload(more=',"P":"x","x":{"p":null}'),
    '{"data":['
    + ",".join(['{"p":1,"s":"A","t":1,"v":1}'] * 5000)
    + '],"type":"trade"}',
    make_payload(s='"' + "x\\n" * 20_000 + '"'),
]


@pytest.fixture(scope="module")
def payloads() -> list[str | None]:
    values = NUMBER_CASES + STRING_CASES + OTHER_VALUE_CASES
    field_variants = [
        make_payload(**{field: value}) for field in "cpstv" for value in values
    ]
    rng = random.Random(3)
    mutated = []
    for _ in range(3000):
        chars = list(make_payload(c='["1",null]'))
        for _ in range(rng.choice([1, 1, 2])):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randrange(2)] = rng.choice(
                ["", *"\"\\,:[]{} 0e-.'\n"]
            )
        mutated.append("".join(chars))
    return (
        ENVELOPE_CASES
        + field_variants
        + [f" {text}" for text in field_variants]
        + mutated
    )


@pytest.fixture(scope="module")
def frames(spark, payloads):
    rows = [(i, 1, i, payload) for i, payload in enumerate(payloads)]
    return spark.createDataFrame(table("feed_frames", rows)).repartition(4)


def reference_schema_drift(frames) -> list[tuple]:
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    occurrences = defaultdict(list)
    for frame in records(frames):
        root = by_hand.load_json(frame["payload"])
        if not isinstance(root, dict):
            continue
        data = root["data"] if isinstance(root.get("data"), list) else []
        objects = [("message", root)] + [
            ("trade", item) for item in data if isinstance(item, dict)
        ]
        for scope, fields in objects:
            for key, value in fields.items():
                json_type = json_types.get(type(value), "number")
                occurrences[scope, key, json_type].append(
                    (frame["received_ts"], frame["frame_id"])
                )
    return [
        (*key, len(entries), len(set(entries)), min(entries)[0], max(entries)[0])
        for key, entries in occurrences.items()
    ]


def test_verdicts_and_values_match_strict_parser(frames, payloads):
    validated_df = validate_frames(frames).select(
        "frame_id", "payload", "verdict", "data", "type"
    )
    expected = [
        (i, payload, *by_hand.validate_frame(payload))
        for i, payload in enumerate(payloads)
    ]
    assert {row[2] for row in expected} == set(
        "valid not_json not_object bad_data bad_type bad_trade".split()
    )
    assert_same_rows(validated_df, expected, tolerance=0)


def test_schema_drift_key_counts_match_strict_parser(frames):
    assert_same_rows(detect_schema_drift(frames), reference_schema_drift(frames))


def test_schema_drift_on_capture_matches_reference(spark, data_dir):
    expected = reference_schema_drift(read_capture(spark, data_dir, "feed_frames"))
    assert_same_rows(feed_schema_drift(spark, data_dir), expected)


def test_each_frame_is_written_to_exactly_one_partition(
    spark, frames, payloads, tmp_path
):
    split_frames(frames, str(tmp_path / "frames"))
    valid = records(spark.read.parquet(str(tmp_path / "frames" / "outcome=valid")))
    rejected = records(
        spark.read.parquet(str(tmp_path / "frames" / "outcome=rejected"))
    )
    assert sorted(row["frame_id"] for row in valid + rejected) == list(
        range(len(payloads))
    )
    assert all(row["payload"] is None and row["data"] is not None for row in valid)
    assert all(row["payload"] == payloads[row["frame_id"]] for row in rejected)
    assert all(row["verdict"] != "valid" for row in rejected)


def test_verdict_filter_does_not_parse_twice(spark, capture, capsys):
    validated_df = validate_frames(read_capture(spark, capture, "feed_frames"))
    validated_df.where("verdict = 'valid'").select("data", "type").explain()
    assert capsys.readouterr().out.count("RLIKE") == 1
