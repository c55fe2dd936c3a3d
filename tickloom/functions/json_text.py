"""Strict parsing of JSON with an unknown schema, using Spark's built-in parser.

``from_json`` is too permissive for schema validation in two ways: it ignores trailing content
after the first value, and it cannot distinguish ``1`` from ``"1"`` when reading them as strings.
``parse`` fixes both. It returns a *node*: the text of a value, with a marker prefixed to every
string and key. Use ``json_type``, ``object_entries``, ``elements`` and ``text`` to inspect nodes.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.sharing import bind

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_MARKER = "'"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
# Random so that no payload can forge it: it directly follows the first value only if there is no
# trailing content.
_END_SENTINEL = uuid.uuid4().hex


def parse(payload: Column) -> Column:
    """Parse a payload into a node, or null unless it is exactly one standard JSON value."""
    marked = F.regexp_replace(payload, _STRING_TOKEN, f'"{_STRING_MARKER}$1')
    return bind(
        elements(F.concat(F.lit("["), marked, F.lit(f',"{_END_SENTINEL}"]'))),
        lambda items: F.when(
            (F.size(items) == 2) & (F.get(items, 1) == _END_SENTINEL),
            F.coalesce(F.get(items, 0), F.lit("null")),
        ),
    )


def is_string(node: Column) -> Column:
    return node.startswith(_STRING_MARKER)


def is_array(node: Column) -> Column:
    return node.startswith("[")


def is_object(node: Column) -> Column:
    return node.startswith("{")


def json_type(node: Column) -> Column:
    """Return the JSON type of a node."""
    return (
        F.when(node.isNull() | (node == "null"), "null")
        .when(is_string(node), "string")
        .when(is_array(node), "array")
        .when(is_object(node), "object")
        .when(node.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def text(node: Column) -> Column:
    """Return the unescaped text of a string node, or null for other types."""
    return F.when(is_string(node), F.substr(node, F.lit(2)))


def as_double(node: Column) -> Column:
    """Cast a number node to the nearest double. Other types return null."""
    # The parser serializes a number that overflows a double as the quoted string "Infinity".
    return F.btrim(node, F.lit('"')).try_cast("double")


def as_long(node: Column) -> Column:
    """Cast a node to a long, or null unless it is a 64-bit integer with no fraction or exponent."""
    return node.try_cast("bigint")


def elements(node: Column) -> Column:
    """Return an array's element nodes, with JSON null as SQL null."""
    return F.from_json(node, "array<string>", STRICT_JSON_OPTIONS)


def fields(node: Column, *names: str) -> Column:
    """Extract an object's named fields as a struct of nodes. Duplicate keys take the last value."""
    marked_schema = ", ".join(f"`{_STRING_MARKER}{name}` string" for name in names)
    output_schema = ",".join(f"{name}:string" for name in names)
    return F.when(
        is_object(node), F.from_json(node, marked_schema, STRICT_JSON_OPTIONS)
    ).cast(f"struct<{output_schema}>")


def object_entries(node: Column) -> Column:
    """Return an object's (key, value) nodes, keeping the last value for duplicate keys."""

    def deduplicate_keys(mapping: Column) -> Column:
        keys = F.map_keys(mapping)
        has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
        return F.when(has_unique_keys, F.map_entries(mapping)).otherwise(
            F.filter(
                F.map_entries(mapping),
                lambda pair, i: ~F.array_contains(
                    F.slice(keys, i + 2, F.size(keys)), pair["key"]
                ),
            )
        )

    return bind(
        F.from_json(node, "map<string,string>", STRICT_JSON_OPTIONS), deduplicate_keys
    )
