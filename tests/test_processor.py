"""Test the producer and processor against a pure-Python reference implementation."""

import json
import time
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand
from tests.compare import assert_same_rows, records, run_sql, to_tuples
from tests.deliveries import FileStreamSource
from tests.odd_market import MIDNIGHT_MS, table
from tickloom.analytics.charts import get_latest_averages
from tickloom.jobs import loading
from tickloom.plans import processing
from tickloom.plans.feed import validate_tickers
from tickloom.plans.sql_views import ACTIVE_SUBSCRIPTIONS_CTE
from tickloom.runtime import session_settings
from tickloom.schemas import TOPIC_RECORDS_SCHEMA
from tickloom.settings import TEMPLATE, TableSettings, TopicSettings, load_settings
from tickloom.sources.captures import read_capture, stream_files
from tickloom.sources.topic import read_topic_folder, stream_topic
from tickloom.streaming.processor import (
    RunningAverage,
    TradeIngest,
    get_parquet_tables,
    run_processor,
)
from tickloom.streaming.producer import Producer
from tickloom.streaming.recovery import simulate_crash

TRADE_COLUMNS = "symbol", "trade_ts", "price", "volume", "trade_conditions", "type"
AVERAGE_COLUMNS = "symbol", "trade_count", "avg_price_x_volume"


def reference_process(topic_df) -> tuple[list[tuple], list[tuple]]:
    """Return the expected trades in key order, and each symbol's count and average notional."""
    trades, notionals = {}, defaultdict(list)
    sort_cols = "append_ts", "partition_id", "record_offset"
    for record in sorted(
        records(topic_df), key=lambda record: [record[col] for col in sort_cols]
    ):
        data, message_type = by_hand.decode(record["value"]) or ([], None)
        for c, p, s, t, v in map(dict.values, data):
            notionals[s].append(p * v)
            if 0 <= t <= by_hand.MAX_EPOCH_MS:
                trades[s, t] = s, 1000 * t, p, v, c, message_type
    averages = [
        (symbol, len(xs), sum(xs) / len(xs)) for symbol, xs in notionals.items()
    ]
    return [trades[key] for key in sorted(trades)], averages


def reference_publish(spark, data_dir) -> list[tuple]:
    active_tickers = {
        ticker
        for _, ticker in to_tuples(
            run_sql(f"with {ACTIVE_SUBSCRIPTIONS_CTE} from in_force", data_dir)
        )
    }
    published = []
    for frame in records(read_capture(spark, data_dir, "feed_frames")):
        verdict, data, message_type = by_hand.validate_frame(frame["payload"])
        if verdict == "valid":
            subscribed = [trade for trade in data if trade["s"] in active_tickers]
            published.append(
                (
                    frame["frame_id"],
                    len(subscribed),
                    by_hand.encode(subscribed, message_type).hex(),
                )
            )
    return published


def assert_ingestion_metadata(df) -> None:
    metadata = to_tuples(df.select("uuid", "ingestion_ts"))
    assert len({str(uuid.UUID(row_id)) for row_id, _ in metadata}) == len(metadata)
    assert all(
        micros % 1000 == 0 and abs(micros / 1e6 - time.time()) < 3600
        for _, micros in metadata
    )


def make_settings(inbox, tmp_path, **overrides):
    folders = {
        "topic": {"folder": inbox.folder},
        "tables": {"folder": tmp_path / "tables"},
    }
    return load_settings(TEMPLATE, folders | overrides)


@pytest.fixture
def inbox(odd_market, tmp_path) -> FileStreamSource:
    return FileStreamSource(odd_market, "topic_records", tmp_path)


def test_published_records_match_reference(spark, data_dir, any_limits):
    assert_same_rows(
        processing.publish_feed_to_topic(spark, data_dir),
        reference_publish(spark, data_dir),
    )


def test_output_tables_match_reference(spark, data_dir):
    expected_trades, averages = reference_process(
        read_capture(spark, data_dir, "topic_records")
    )
    trades_df = processing.ingest_trades_stream(spark, data_dir)
    assert_same_rows(trades_df.select(*TRADE_COLUMNS), expected_trades, tolerance=0)
    assert_ingestion_metadata(trades_df)
    history_df = processing.running_average_stream(spark, data_dir)
    assert_same_rows(history_df.select(*AVERAGE_COLUMNS), averages)
    assert_ingestion_metadata(history_df)


def test_midstream_restart_matches_uninterrupted_run(spark, data_dir):
    expected_trades, averages = reference_process(
        read_capture(spark, data_dir, "topic_records")
    )
    expected = []
    for symbol, _, average in averages:
        ticks = [row[1:3] for row in expected_trades if row[0] == symbol]
        expected.append(
            (symbol, len(ticks), *(ticks[-1] if ticks else (None, None)), average)
        )
    assert_same_rows(processing.stream_processor(spark, data_dir), expected)


def test_deployment_dry_run_writes_sink_column_types(spark, data_dir):
    trades, _ = reference_process(read_capture(spark, data_dir, "topic_records"))
    sink_df = processing.broker_to_store_stream(spark, data_dir)
    assert dict(sink_df.dtypes)["trade_conditions"] == "string"
    columns = [
        *TRADE_COLUMNS[:4],
        "from_json(trade_conditions, 'array<string>')",
        "type",
    ]
    assert_same_rows(
        sink_df.selectExpr(*columns), [row for row in trades if row[0]], tolerance=0
    )


def test_producer_handles_frames_exactly_once_across_crashes(
    spark, odd_market, tmp_path, caplog
):
    frames = FileStreamSource(odd_market, "feed_frames", tmp_path)
    topic = TopicSettings(
        str(tmp_path / "topic"), max_records_per_batch=100, records_per_file=50
    )
    while frames.waiting:
        frames.deliver()
        producer = Producer(
            spark, str(tmp_path / "job"), topic, validate_tickers(spark, odd_market)
        )
        simulate_crash(producer, frames.stream(spark))
        producer.catch_up(frames.stream(spark))
    published = reference_publish(spark, odd_market)
    expected = [(frame_id, bytes.fromhex(value)) for frame_id, _, value in published]
    assert_same_rows(
        read_topic_folder(spark, topic.folder).select("record_offset", "value"),
        expected,
    )
    rejected = [row for row in to_tuples(frames.rows) if row[0] not in dict(expected)]
    assert_same_rows(producer.quarantine.read().drop("verdict"), rejected)
    assert "invalid tickers" in caplog.text

    batch_sizes = []
    writer = stream_topic(spark, topic).writeStream.trigger(availableNow=True)
    writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    writer.start().awaitTermination()
    assert sum(batch_sizes) == len(expected) and max(batch_sizes) <= 100


def test_ingest_is_idempotent_and_independent_of_batch_order(spark, inbox, tmp_path):
    while inbox.waiting:
        inbox.deliver()
        trades, _ = get_parquet_tables(spark, TableSettings(str(tmp_path)))
        job = TradeIngest(spark, str(tmp_path / "job"), trades)
        simulate_crash(job, inbox.stream(spark))
        before_replay = to_tuples(trades.read())
        job.catch_up(inbox.stream(spark))
        assert_same_rows(trades.read(), before_replay, tolerance=0)
    assert_same_rows(
        trades.read().select(*TRADE_COLUMNS),
        reference_process(inbox.rows)[0],
        tolerance=0,
    )
    expected_dead_letters = [
        row for row in to_tuples(inbox.rows) if not by_hand.decode(row[-1])
    ]
    assert_same_rows(job.dead_letters.read(), expected_dead_letters)


def test_batches_from_new_checkpoint_are_not_treated_as_replays(spark, inbox, tmp_path):
    trades, _ = get_parquet_tables(spark, TableSettings(str(tmp_path)))
    for folder in ("first", "second", "third"):
        inbox.deliver()
        stream_df = stream_files(spark, str(inbox.folder), TOPIC_RECORDS_SCHEMA)
        TradeIngest(spark, str(tmp_path / folder), trades).catch_up(stream_df)
    assert_same_rows(
        trades.read().select(*TRADE_COLUMNS), reference_process(inbox.rows)[0]
    )


def test_history_appends_one_row_per_updated_symbol_per_batch(spark, inbox, tmp_path):
    expected_count = 0
    while inbox.waiting:
        expected_count += len(reference_process(inbox.deliver())[1])
        _, history = get_parquet_tables(spark, TableSettings(str(tmp_path)))
        job = RunningAverage(spark, str(tmp_path / "job"), history)
        simulate_crash(job, inbox.stream(spark))
        job.catch_up(inbox.stream(spark))
        assert history.read().count() == expected_count
    latest_df = get_latest_averages(history.read()).select(*AVERAGE_COLUMNS)
    assert_same_rows(latest_df, reference_process(inbox.rows)[1])
    assert_ingestion_metadata(history.read())


@pytest.mark.parametrize("live", [True, False])
def test_strict_mode_raises_and_stops_queries_on_undecodable_record(
    spark, inbox, tmp_path, live
):
    inbox.deliver()
    settings = make_settings(inbox, tmp_path, messages={"strict": True})
    with pytest.raises(StreamingQueryException, match="UndecodableRecord"):
        run_processor(spark, settings, live)
    assert not spark.streams.active
    assert get_parquet_tables(spark, settings.tables)[0].read().isEmpty()


def test_live_queries_run_until_one_is_stopped(spark, inbox, tmp_path):
    triggers = {"trades": "100 milliseconds", "averages": "200 milliseconds"}
    settings = make_settings(inbox, tmp_path, triggers=triggers)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run_processor, spark, settings)
        while len(spark.streams.active) < 3 and not future.done():
            time.sleep(0.05)
        queries = sorted(
            spark.streams.active, key=lambda query: not query.name.endswith("intake")
        )
        try:
            inbox.deliver_all()
            for query in queries:
                query.processAllAvailable()
            assert not future.done()
        finally:
            queries[0].stop()
        future.result(timeout=60)
    assert not spark.streams.active
    trades, history = get_parquet_tables(spark, settings.tables)
    expected_trades, averages = reference_process(inbox.rows)
    assert_same_rows(trades.read().select(*TRADE_COLUMNS), expected_trades, tolerance=0)
    assert_same_rows(
        get_latest_averages(history.read()).select(*AVERAGE_COLUMNS), averages
    )


def test_large_file_is_ingested_in_order_within_batch_size_limit(
    spark, capture, monkeypatch
):
    batches, original_write = [], TradeIngest.write

    def spy_write(self, batch_df, token) -> None:
        batches.append(sorted(ts for (ts,) in to_tuples(batch_df.select("append_ts"))))
        original_write(self, batch_df, token)

    monkeypatch.setattr(TradeIngest, "write", spy_write)
    with session_settings(spark, {processing.MAX_RECORDS_PER_BATCH: "400"}):
        trades_df = processing.ingest_trades_stream(spark, capture)
    topic_df = read_capture(spark, capture, "topic_records")
    timestamps = sorted(ts for (ts,) in to_tuples(topic_df.select("append_ts")))
    assert batches == [
        timestamps[start : start + 400] for start in range(0, len(timestamps), 400)
    ]
    assert_same_rows(
        trades_df.select(*TRADE_COLUMNS), reference_process(topic_df)[0], tolerance=0
    )


@pytest.mark.parametrize("ordered_by_offset", [False, True])
def test_last_write_wins_across_stream_merge_and_backfill(
    spark, inbox, ordered_by_offset
):
    folder = inbox.folder.parent
    trades, _ = get_parquet_tables(spark, TableSettings(str(folder)))

    def make_data(price: float) -> list[dict]:
        return [dict(c=None, p=price, s="A", t=MIDNIGHT_MS, v=1.0)]

    def stream(price: float) -> None:
        record = (
            0,
            int(price),
            MIDNIGHT_MS + int(price),
            by_hand.encode(make_data(price), "trade"),
        )
        inbox.deliver(table("topic_records", [record]))
        job = TradeIngest(
            spark, f"{folder}/job", trades, ordered_by_offset=ordered_by_offset
        )
        job.catch_up(inbox.stream(spark))

    def merge(price: float) -> None:
        messages = table(
            "trade_messages", [(1, MIDNIGHT_MS, make_data(price), "trade")]
        )
        loading.merge_delivery(
            spark.createDataFrame(messages), trades, f"delivery{price:.0f}"
        )

    def backfill(price: float) -> None:
        frame = (
            1,
            1,
            2 * MIDNIGHT_MS,
            json.dumps({"data": make_data(price), "type": "trade"}),
        )
        frames_df = spark.createDataFrame(table("feed_frames", [frame]))
        loading.archive_frames(frames_df, f"{folder}/old")
        loading.backfill(spark, f"{folder}/old", trades, f"{folder}/checked")

    for price, write in enumerate([merge, stream, merge, stream, backfill, stream]):
        write(float(price))
        assert_same_rows(trades.read().select("price"), [(float(price),)])


def reference_recover(topic_df) -> tuple[list[tuple], list[tuple]]:
    """Return the expected dead-letter report and trades table rows after recovery."""
    dead_letters, repaired, source_by_key = {}, [], {}
    for partition, offset, append_ts, value in sorted(
        to_tuples(topic_df), key=lambda r: (r[2], *r[:2])
    ):
        message = by_hand.decode(value, decoded_trades := [])
        if not message:
            message = by_hand.decode(value[5:]) if value and value[0] == 0 else None
            repair_type = (
                "header" if message else "partial" if decoded_trades else "lost"
            )
            message = message or (decoded_trades, "")
            dead_letters[partition, offset] = repair_type, message[0]
        repaired.append(
            (partition, offset, append_ts // 1000, by_hand.encode(*message))
        )
        valid_trades = [
            trade for trade in message[0] if 0 <= trade["t"] <= by_hand.MAX_EPOCH_MS
        ]
        source_by_key |= {
            (trade["s"], trade["t"]): (partition, offset) for trade in valid_trades
        }
    report = [
        (*pos, *entry, [*source_by_key.values()].count(pos))
        for pos, entry in dead_letters.items()
    ]
    return report, reference_process(table("topic_records", repaired))[0]


def test_recovers_complete_trades_from_dead_letters(spark, data_dir):
    report, _ = reference_recover(read_capture(spark, data_dir, "topic_records"))
    assert {row[2] for row in report} == {"header", "partial", "lost"}
    assert_same_rows(
        processing.recover_dead_letters(spark, data_dir), report, tolerance=0
    )


def test_recovery_preserves_newer_trades_and_is_idempotent(spark, inbox, tmp_path):
    inbox.deliver_all()
    trades, _ = get_parquet_tables(spark, TableSettings(str(tmp_path)))
    job = TradeIngest(spark, str(tmp_path / "job"), trades)
    job.catch_up(inbox.stream(spark))
    report, expected = reference_recover(inbox.rows)
    loading.recover_dead_letters(job)
    assert_same_rows(
        trades.read().select(*TRADE_COLUMNS[:-1]), [row[:-1] for row in expected]
    )
    recovered = to_tuples(trades.read())
    assert_same_rows(loading.recover_dead_letters(job), report, tolerance=0)
    assert_same_rows(trades.read(), recovered, tolerance=0)
