"""Tests for the processor's calls to the broker and the store, using fake connectors.

The fakes are file-backed Spark data sources. Host names are placeholders and never contacted.
"""

import json
import pickle
import sys
import uuid
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
)
from pyspark.sql.datasource import WriterCommitMessage as Done

from tests import by_hand
from tests.compare import assert_same_rows, to_tuples
from tests.test_processor import reference_process
from tickloom.settings import TEMPLATE, TopicSettings, load_settings
from tickloom.sources.captures import read_capture
from tickloom.sources.store import STORED_AVERAGES, STORED_TRADES
from tickloom.sources.topic import OFFSET_FETCHING, publish, stream_topic
from tickloom.streaming.intake import consume_topic
from tickloom.streaming.job import StreamJob, all_started
from tickloom.streaming.processor import build_processor_jobs, run_processor, start_jobs
from tickloom.streaming.recovery import CrashAfterWrite, await_crashes

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.fixture
def connector(spark, tmp_path) -> Path:
    """Register the ``stand_in`` format, which reads the ``topic`` file and records its calls."""

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {"next": 0}

        def read(self, start: dict):
            rows = pickle.loads((tmp_path / "topic").read_bytes())
            return iter(rows[start["next"] :]), {"next": len(rows)}

    class FakeWriter(DataSourceWriter):
        def __init__(self, options: dict) -> None:
            self.options = options

        def write(self, rows) -> Done:
            recorded_write = self.options, [row.asDict() for row in rows]
            (tmp_path / f"{uuid.uuid4()}.write").write_bytes(
                pickle.dumps(recorded_write)
            )
            return Done()

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "stand_in"

        def schema(self) -> str:
            return "partition int, offset bigint, timestamp timestamp, value binary"

        def simpleStreamReader(self, schema) -> FakeStreamReader:
            (tmp_path / "subscription").write_text(json.dumps(dict(self.options)))
            return FakeStreamReader()

        def writer(self, schema, overwrite: bool) -> FakeWriter:
            assert not overwrite
            return FakeWriter(dict(self.options))

    spark.dataSource.register(FakeDataSource)
    return tmp_path


def read_recorded_writes(folder: Path) -> list[tuple[dict, list[dict]]]:
    return [pickle.loads(file.read_bytes()) for file in folder.glob("*.write")]


def test_subscription_passes_rate_limit_and_partition_options(
    spark, odd_market, connector
):
    records = read_capture(spark, odd_market, "topic_records")
    (connector / "topic").write_bytes(
        pickle.dumps([tuple(row) for row in records.collect()])
    )
    topic = TopicSettings(
        servers="broker.invalid:9092", min_partitions=4, format="stand_in"
    )
    query = stream_topic(spark, topic).writeStream.start(
        format="memory", queryName="subscribed"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.table("subscribed").dtypes == records.dtypes
    assert records.exceptAll(spark.table("subscribed")).isEmpty()
    assert json.loads((connector / "subscription").read_text()) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "trades",
        "startingoffsets": "latest",
        "minpartitions": "4",
        "maxoffsetspertrigger": "1000",
    }


def test_publish_to_broker_sends_only_value_column(spark, odd_market, connector):
    records = read_capture(spark, odd_market, "topic_records")
    publish(
        records,
        TopicSettings(servers="broker.invalid:9092", format="stand_in"),
        "batch0",
    )
    ((options, rows),) = read_recorded_writes(connector)
    assert options["topic"] == "trades"
    assert_same_rows(records.select("value"), [row.values() for row in rows])


def test_offset_fetching_mode_applies_to_query_not_session(spark, connector):
    modes = []

    class RecordingJob(StreamJob):
        every = "100 milliseconds"

        def write(self, batch_df, token) -> None:
            modes.append(
                (batch_df.count(), batch_df.sparkSession.conf.get(OFFSET_FETCHING))
            )

    (connector / "topic").write_bytes(pickle.dumps([(0, 0, None, b"")]))
    topic = TopicSettings(
        servers="b.invalid", deprecated_offset_fetching=True, format="stand_in"
    )
    job = RecordingJob(spark, str(connector / "job"))
    with all_started(consume_topic(topic, [job], job.folder, live=True)) as (query,):
        query.processAllAvailable()
    assert modes == [(1, "true")] and spark.conf.get(OFFSET_FETCHING) == "false"


def test_writes_both_store_tables_once_per_key(spark, odd_market, connector):
    overrides = {
        "topic": {"folder": f"{odd_market}/topic_records*"},
        "tables": {"folder": connector / "progress"},
        "store": {"keyspace": "market", "format": "stand_in", "host": "store.invalid"},
    }
    settings = load_settings(TEMPLATE, overrides)
    ingest_job, average_job = build_processor_jobs(spark, settings)
    await_crashes(
        start_jobs(
            settings, [CrashAfterWrite(ingest_job), CrashAfterWrite(average_job)], False
        )
    )
    run_processor(spark, settings, live=False)
    rows_by_table = {"trades": [], "running_averages": []}
    for options, rows in read_recorded_writes(connector):
        assert (options["keyspace"], options["host"]) == ("market", "store.invalid")
        assert options.get("writetime") == (
            "write_time" if rows and "price" in rows[0] else None
        )
        rows_by_table[options["table"]] += rows

    topic_df = read_capture(spark, odd_market, "topic_records")
    expected_trades, expected_averages = reference_process(topic_df)
    assert (
        len(rows_by_table["trades"])
        == sum(row[0] != "" for row in expected_trades)
        < len(expected_trades)
    )
    assert len(rows_by_table["running_averages"]) == len(expected_averages)
    assert list(rows_by_table["trades"][0]) == [*STORED_TRADES.columns, "write_time"]
    assert list(rows_by_table["running_averages"][0]) == list(STORED_AVERAGES.columns)

    last_append_ts, expected_dead_letters = {}, []
    for record in sorted(to_tuples(topic_df), key=lambda record: record[2]):
        message = by_hand.decode(record[3])
        keys = [(trade["s"], trade["t"]) for trade in message[0]] if message else []
        last_append_ts |= dict.fromkeys(keys, record[2])
        expected_dead_letters += [record] if not message or "" in dict(keys) else []
    assert_same_rows(ingest_job.dead_letters.read(), expected_dead_letters)
    for row in rows_by_table["trades"]:
        key = row["symbol"], round(row["trade_ts"].timestamp() * 1000)
        assert row["write_time"] == last_append_ts[key]
