"""Validate raw feed frames against the message schema.

A message is one JSON object with a string ``type`` and an array ``data`` of trades. A trade is an
object with numbers ``p`` and ``v``, a string ``s``, a 64-bit integer ``t``, and ``c`` absent, null
or an array of strings and nulls. Other keys are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import json_text as js
from tickloom.functions.sharing import bind, expand_once
from tickloom.schemas import MESSAGE_SCHEMA, WIRE_TRADE_TYPE

VALID = "valid"

# Fast path: a payload matching the feed's standard format is known to be valid and parsed directly.
_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_INTEGER_PATTERN = r"-?+(?:0|[1-9][0-9]{0,17}+)"
_NUMBER_PATTERN = (
    rf"{_INTEGER_PATTERN}(?:\.[0-9]{{1,30}}+)?+(?:[eE][-+]?+[0-9]{{1,2}}+)?+"
)
_CONDITION_PATTERN = rf"(?:{_STRING_PATTERN}|null)"
_CONDITIONS_PATTERN = rf"\[(?:{_CONDITION_PATTERN}(?:,{_CONDITION_PATTERN})*+)?+\]"
_REQUIRED_FIELDS_PATTERN = rf'"p":{_NUMBER_PATTERN},"s":{_STRING_PATTERN},"t":{_INTEGER_PATTERN},"v":{_NUMBER_PATTERN}'
_TRADE_PATTERN = (
    rf'\{{(?:"c":(?:null|{_CONDITIONS_PATTERN}),)?+{_REQUIRED_FIELDS_PATTERN}\}}'
)
_STANDARD_MESSAGE_PATTERN = rf'\A\{{"data":\[(?:{_TRADE_PATTERN}(?:,{_TRADE_PATTERN})*+)?+\],"type":{_STRING_PATTERN}\}}\z'


def validate_frames(frames: DataFrame) -> DataFrame:
    """Add ``verdict``, ``data`` and ``type`` to a batch or streaming DataFrame with a ``payload``.

    The verdict is the first match among not_json, not_object, bad_data, bad_type, bad_trade
    and valid. ``data`` is set for valid frames only. ``type`` is set for every object with a string
    type, which distinguishes pings and error notices from malformed frames.
    """
    payload = F.col("payload")
    fast_path_result = bind(
        F.from_json(payload, MESSAGE_SCHEMA),
        lambda message: _validation_result(
            F.lit(VALID), message["data"], message["type"]
        ),
    )
    result = F.when(
        payload.rlike(_STANDARD_MESSAGE_PATTERN), fast_path_result
    ).otherwise(bind(js.parse(payload), _validate_json_value))
    return frames.select("*", expand_once(result))


def is_valid() -> Column:
    return F.col("verdict") == VALID


def blank_values(payload: Column) -> Column:
    """Blank the trade values of standard-format payloads, preserving keys and JSON types."""
    without_conditions = F.regexp_replace(
        payload, rf'"c":{_CONDITIONS_PATTERN}', '"c":[]'
    )
    blanked = F.regexp_replace(
        without_conditions, _REQUIRED_FIELDS_PATTERN, '"p":0,"s":"","t":0,"v":0'
    )
    return F.when(payload.rlike(_STANDARD_MESSAGE_PATTERN), blanked).otherwise(payload)


def _validation_result(verdict: Column, data: Column, message_type: Column) -> Column:
    return F.struct(
        verdict.alias("verdict"), data.alias("data"), message_type.alias("type")
    )


def _validate_json_value(value: Column) -> Column:
    def validate_envelope(envelope: Column) -> Column:
        data = envelope["data"]
        message_type = js.text(envelope["type"])

        def build_result(trades: Column) -> Column:
            verdict = (
                F.when(value.isNull(), "not_json")
                .when(~js.is_object(value), "not_object")
                .when(trades.isNull(), "bad_data")
                .when(message_type.isNull(), "bad_type")
                .when(F.exists(trades, F.isnull), "bad_trade")
                .otherwise(VALID)
            )
            return _validation_result(
                verdict, F.when(verdict == VALID, trades), message_type
            )

        return bind(
            F.when(js.is_array(data), F.transform(js.elements(data), _parse_trade)),
            build_result,
        )

    return bind(js.fields(value, "data", "type"), validate_envelope)


def _parse_trade(element: Column) -> Column:
    """Parse an element of ``data`` into a trade struct, or null if it does not match the schema."""

    def build_trade(fields: Column) -> Column:
        condition_codes = F.when(js.is_array(fields["c"]), js.elements(fields["c"]))
        required_fields = [
            js.as_double(fields["p"]),
            js.text(fields["s"]),
            js.as_long(fields["t"]),
            js.as_double(fields["v"]),
        ]
        matches_schema = fields["c"].isNull() | F.forall(
            condition_codes, lambda code: code.isNull() | js.is_string(code)
        )
        for field in required_fields:
            matches_schema &= field.isNotNull()
        return F.when(
            matches_schema,
            F.struct(F.transform(condition_codes, js.text), *required_fields).cast(
                WIRE_TRADE_TYPE
            ),
        )

    return bind(js.fields(element, "c", "p", "s", "t", "v"), build_trade)
