"""The processor's settings file. ``resources/processor.ini`` explains every key."""

import configparser
import json
import re
from collections.abc import Mapping
from dataclasses import MISSING, dataclass, field, fields
from importlib.resources import files
from pathlib import Path
from typing import Any, TypeVar

from tickloom.functions.times import HOUR, MILLISECOND, MINUTE, SECOND

RESOURCES = files("tickloom") / "resources"
TEMPLATE = RESOURCES / "processor.ini"

_UNITS = {"millisecond": MILLISECOND, "second": SECOND, "minute": MINUTE, "hour": HOUR}

Section = TypeVar("Section")


class SettingsError(ValueError):
    """Raised when a setting is missing, unknown or invalid."""


def parse_duration(interval: str) -> int:
    """Convert an interval such as ``5 seconds`` to microseconds."""
    match = re.fullmatch(rf"(\d+) ({'|'.join(_UNITS)})s?", interval)
    if not match:
        raise SettingsError(
            f"[triggers] needs an interval like '5 seconds': {interval}"
        )
    return int(match[1]) * _UNITS[match[2]]


@dataclass(frozen=True)
class TopicSettings:
    folder: str = ""
    servers: str = ""
    name: str = "trades"
    starting_offsets: str = "latest"
    min_partitions: int = 1
    deprecated_offset_fetching: bool = False
    max_records_per_batch: int = 1000
    records_per_file: int = 100
    ordered_by_offset: bool = False
    format: str = "kafka"

    def __post_init__(self) -> None:
        if bool(self.folder) == bool(self.servers):
            raise SettingsError("[topic] needs exactly one of folder and servers")
        if (
            self.max_records_per_batch < 0
            or min(self.records_per_file, self.min_partitions) < 1
        ):
            raise SettingsError("[topic] limits must be positive")
        if 0 < self.max_records_per_batch < self.records_per_file:
            object.__setattr__(self, "records_per_file", self.max_records_per_batch)


@dataclass(frozen=True)
class MessageSettings:
    schema_file: str
    strict: bool = False


@dataclass(frozen=True)
class TableSettings:
    folder: str
    trades: str = "trades"
    averages: str = "running_averages"
    stamp_by_append_time: bool = False


@dataclass(frozen=True)
class TriggerSettings:
    trades: str = "5 seconds"
    averages: str = "10 seconds"
    panels: str = "5 seconds"

    def __post_init__(self) -> None:
        for interval in (self.trades, self.averages, self.panels):
            parse_duration(interval)


@dataclass(frozen=True)
class ProducerSettings:
    tickers: tuple[str, ...]
    validate_tickers: bool = False
    lookups: str = ""

    def __post_init__(self) -> None:
        if self.validate_tickers and not self.lookups:
            raise SettingsError("missing setting: [producer] lookups")


@dataclass(frozen=True)
class Settings:
    topic: TopicSettings
    messages: MessageSettings
    tables: TableSettings
    triggers: TriggerSettings = TriggerSettings()
    producer: ProducerSettings | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)
    store: Mapping[str, str] = field(default_factory=dict, repr=False)
    spark: Mapping[str, str] = field(default_factory=dict, repr=False)


def load_settings(
    path: str | Path, overrides: Mapping[str, Mapping[str, Any]] | None = None
) -> Settings:
    """Load a settings file and validate it and its message schema before any job starts.

    Values in ``overrides``, keyed by section, take precedence over those in the file.
    """
    path = Path(path)
    parser = configparser.ConfigParser(interpolation=None)
    parser.optionxform = str
    try:
        parser.read_string(path.read_text(encoding="utf-8"), source=str(path))
    except (OSError, configparser.Error) as error:
        raise SettingsError(f"cannot read the settings: {error}") from error
    parser.read_dict(overrides or {})
    sections = {
        name: {k: v for k, v in parser[name].items() if v} for name in parser.sections()
    }
    has_producer = "producer" in sections
    settings = Settings(
        topic=_parse_section(TopicSettings, "topic", sections),
        messages=_parse_section(MessageSettings, "messages", sections),
        tables=_parse_section(TableSettings, "tables", sections),
        triggers=_parse_section(TriggerSettings, "triggers", sections),
        producer=(
            _parse_section(ProducerSettings, "producer", sections)
            if has_producer
            else None
        ),
        aliases=sections.pop("aliases", {}),
        store=sections.pop("store", {}),
        spark=sections.pop("spark", {}),
    )
    if sections:
        raise SettingsError(f"unknown sections: {', '.join(sections)}")
    if parser.has_section("store") and "keyspace" not in settings.store:
        raise SettingsError("missing setting: [store] keyspace")
    if settings.store and settings.tables.stamp_by_append_time:
        raise SettingsError(
            "[tables] stamp_by_append_time needs Parquet tables, not a [store]"
        )
    validate_message_schema(path.parent / settings.messages.schema_file)
    return settings


def validate_message_schema(path: Path) -> None:
    """Check that an Avro schema file matches the binary layout the decoder expects.

    A raw Avro datum has no embedded schema, so with any other layout values would be decoded
    incorrectly or all rejected. Record names, namespaces, defaults and comments are ignored.
    """
    expected = _describe_layout(
        json.loads((RESOURCES / "message.avsc").read_text(encoding="utf-8"))
    )
    try:
        actual = _describe_layout(json.loads(path.read_text(encoding="utf-8")))
    except (OSError, ValueError, KeyError, TypeError) as error:
        raise SettingsError(
            f"cannot read the message schema {path}: {error}"
        ) from error
    if actual != expected:
        raise SettingsError(
            f"the message schema {path} describes {actual}, not {expected}"
        )


def _describe_layout(schema: Any) -> str:
    if isinstance(schema, str):
        return schema
    if isinstance(schema, list):
        return "|".join(map(_describe_layout, schema))
    if schema["type"] == "record":
        return (
            "{"
            + ", ".join(
                f"{f['name']}: {_describe_layout(f['type'])}" for f in schema["fields"]
            )
            + "}"
        )
    return (
        f"[{_describe_layout(schema['items'])}]"
        if schema["type"] == "array"
        else _describe_layout(schema["type"])
    )


def _parse_string_list(json_list: str) -> tuple[str, ...]:
    values = json.loads(json_list)
    if not isinstance(values, list) or not all(
        isinstance(value, str) for value in values
    ):
        raise ValueError("not a list of strings")
    return tuple(values)


def _parse_section(
    section_cls: type[Section], name: str, sections: dict[str, dict[str, str]]
) -> Section:
    """Pop a section from ``sections`` and parse it into its dataclass, converting field types."""
    raw_values, values = sections.pop(name, {}), {}
    for setting in fields(section_cls):
        if setting.name not in raw_values:
            if setting.default is MISSING:
                raise SettingsError(f"missing setting: [{name}] {setting.name}")
            continue
        raw = raw_values.pop(setting.name)
        try:
            if setting.type is bool:
                values[setting.name] = configparser.ConfigParser.BOOLEAN_STATES[
                    raw.lower()
                ]
            elif setting.type == tuple[str, ...]:
                values[setting.name] = _parse_string_list(raw)
            else:
                values[setting.name] = setting.type(raw)
        except (KeyError, ValueError) as error:
            raise SettingsError(
                f"bad value for [{name}] {setting.name}: {raw}"
            ) from error
    if raw_values:
        raise SettingsError(f"unknown settings in [{name}]: {', '.join(raw_values)}")
    return section_cls(**values)
