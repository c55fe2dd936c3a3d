"""Tests that streaming jobs match batch results despite out-of-order data, restarts and crashes."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import by_hand
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    records,
    run_sql,
    to_tuples,
)
from tests.deliveries import FileStreamSource
from tests.odd_market import MIDNIGHT_MS, table, write_tables
from tickloom.functions.times import HOUR
from tickloom.operators.messages import topic_messages
from tickloom.plans import live
from tickloom.plans.sql_views import RECEIVED_CTE
from tickloom.sources.captures import read_capture
from tickloom.streaming.alerts import PriceJumpAlerts
from tickloom.streaming.bursts import TradingBursts
from tickloom.streaming.deduplicate import MessageDeduplicator
from tickloom.streaming.freshness import AverageFreshness
from tickloom.streaming.history import time_spans
from tickloom.streaming.recovery import simulate_crash
from tickloom.streaming.symbol_state import FrequentLotSizes, LastPrices
from tickloom.streaming.trade_log import TradeLog
from tickloom.streaming.windows import (
    LiveCandles,
    SlidingVwap,
    TumblingAverage,
    WatermarkedAverage,
)


@pytest.fixture
def inbox(odd_market, tmp_path) -> FileStreamSource:
    return FileStreamSource(odd_market, "trade_messages", tmp_path)


def fail_before_last_table(job, *sources) -> None:
    def raise_write_error(df, token):
        raise OSError("made-up outage")

    job.sinks[-1].add = raise_write_error
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        job.catch_up(*sources)


def run_with_failures(spark, job_factory, source):
    """Run all batches, failing the second between sink writes and again before its commit."""
    source.deliver()
    job_factory().catch_up(source.stream(spark))
    source.deliver()
    fail_before_last_table(job_factory(), source.stream(spark))
    simulate_crash(job_factory(), source.stream(spark))
    source.deliver_all()
    job = job_factory()
    job.catch_up(source.stream(spark))
    return job


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        pytest.param(TradeLog, live.RESUME_TRADE_LOG_STREAM_SQL, id="log"),
        pytest.param(SlidingVwap, live.SLIDING_VWAP_STREAM_SQL, id="vwap"),
        pytest.param(LiveCandles, live.CANDLES_STREAM_SQL, id="candles"),
        pytest.param(TradingBursts, live.TRADING_BURSTS_STREAM_SQL, id="bursts"),
    ],
)
def test_output_matches_batch_sql_after_failures(
    spark, odd_market, inbox, tmp_path, kind, sql
):
    job = run_with_failures(spark, lambda: kind(spark, str(tmp_path / "job")), inbox)
    assert_matches_sql(job.read(), sql, odd_market)


def test_tumbling_average_aggregates_each_trade_or_marks_it_late(
    spark, odd_market, inbox, tmp_path
):
    job = run_with_failures(
        spark, lambda: TumblingAverage(spark, str(tmp_path / "job")), inbox
    )
    assert_matches_sql(job.read(), live.TUMBLING_AVERAGE_STREAM_SQL, odd_market)
    late_sql = f"""with {RECEIVED_CTE} select message_id, trade_index from received
        where epoch_ms(arrival_ts) >= t // 10000 * 10000 + 20000"""
    assert_matches_sql(
        job.late_trades.read().select("message_id", "trade_index"), late_sql, odd_market
    )


def test_last_prices(spark, odd_market, inbox, tmp_path):
    aliases = read_capture(spark, odd_market, "symbol_aliases")
    job = run_with_failures(
        spark, lambda: LastPrices(spark, str(tmp_path / "job"), aliases), inbox
    )
    assert_matches_sql(job.read(), live.LAST_PRICE_STREAM_SQL, odd_market)


def test_deduplication_preserves_full_messages(spark, odd_market, inbox, tmp_path):
    job = run_with_failures(
        spark, lambda: MessageDeduplicator(spark, str(tmp_path / "job")), inbox
    )
    expected_sql = f"""select distinct * from trade_messages
        where message_id in (select message_id from ({live.DEDUPLICATE_MESSAGES_STREAM_SQL}))"""
    assert_matches_sql(job.read(), expected_sql, odd_market)


def test_alerts_ignore_redeliveries_in_later_batches(
    spark, odd_market, inbox, tmp_path
):
    sorted_messages = inbox.rows.sort_by("message_id")
    inbox.waiting = [
        sorted_messages[:250],
        sorted_messages[200:500],
        pa.concat_tables([sorted_messages[500:], sorted_messages]),
    ]
    job = run_with_failures(
        spark, lambda: PriceJumpAlerts(spark, str(tmp_path / "job")), inbox
    )
    assert_matches_sql(job.read(), live.PRICE_JUMP_ALERTS_STREAM_SQL, odd_market)


@pytest.mark.parametrize("turns", ["LLSS", "SSLL", "LSSL"])
def test_freshness_is_independent_of_stream_arrival_order(
    spark, odd_market, tmp_path, turns
):
    log, snapshots = (
        FileStreamSource(odd_market, name, tmp_path, 2)
        for name in ("trade_log", "avg_snapshots")
    )
    for source_id in turns:
        (log if source_id == "L" else snapshots).deliver()
        job = AverageFreshness(spark, str(tmp_path / "job"))
        simulate_crash(job, log.stream(spark), snapshots.stream(spark))
        job.catch_up(log.stream(spark), snapshots.stream(spark))
    assert_matches_sql(job.read(), live.AVERAGE_FRESHNESS_STREAM_SQL, odd_market)


def make_message(
    message_id: int, *trades: tuple[str, int, float], arrival: int = 0
) -> tuple:
    data = [
        dict(c=None, p=1.0, s=s, t=MIDNIGHT_MS + time, v=volume)
        for s, time, volume in trades
    ]
    return message_id, MIDNIGHT_MS + arrival, data, "trade"


def run_batches(spark, job, source, *batches: list[tuple]) -> None:
    for batch in batches:
        source.deliver(table("trade_messages", batch))
        job.catch_up(source.stream(spark))


def test_late_trade_merges_two_bursts_across_midnight(spark, inbox, tmp_path):
    job = TradingBursts(spark, str(tmp_path / "job"))
    initial_trades = [
        ("A", time, 1.0)
        for time in (-50_001, -40_000, -30_000, -20_000, 0, 10_000, 20_000)
    ]
    run_batches(spark, job, inbox, [make_message(1, *initial_trades)])
    assert sorted(row.trade_count for row in job.read().collect()) == [1, 3, 3]
    run_batches(
        spark,
        job,
        inbox,
        [make_message(2, ("A", -10_000, 1.0))],
        [make_message(3, ("A", -9000, 1.0))],
    )
    assert sorted(row.trade_count for row in job.read().collect()) == [1, 8]


def test_late_original_message_retracts_its_duplicate(spark, inbox, tmp_path):
    job = MessageDeduplicator(spark, str(tmp_path / "job"))
    first_batch = [
        make_message(2, ("A", 0, 0.0), arrival=5000),
        make_message(3, ("A", 0, 0.0), arrival=-15_001),
    ]
    run_batches(
        spark, job, inbox, first_batch, [make_message(1, ("A", 0, -0.0), arrival=-5000)]
    )
    assert_same_rows(job.read().select("message_id"), [(1,), (3,)])


def test_watermark_closes_windows_and_drops_late_trades(spark, inbox, tmp_path):
    job = WatermarkedAverage(spark, str(tmp_path / "job"))
    run_batches(
        spark,
        job,
        inbox,
        [make_message(1, ("A", 0, 10.0), ("B", 0, 5.0), ("WRONG CLOCK", 10**9, 1.0))],
        [make_message(2, ("A", 100_000, 20.0), arrival=100_000)],
        [make_message(3, ("A", 200_000, 30.0), arrival=200_000)],
        [make_message(4, ("B", 1, 7.0), arrival=200_000)],
    )
    actual_df = job.read().select(
        "symbol", F.unix_millis("window_start") - MIDNIGHT_MS, "avg_price_x_volume"
    )
    assert_same_rows(actual_df, [("A", 0, 10.0), ("B", 0, 5.0), ("A", 100_000, 20.0)])
    assert_same_rows(
        job.early_trades.read().select("message_id", "symbol"), [(1, "WRONG CLOCK")]
    )


def test_watermarked_replay_drops_trade_arriving_one_hour_late(spark, tmp_path):
    on_time_messages = [
        make_message(n, ("A", 600_000 * n, 1.0), arrival=600_000 * n) for n in range(7)
    ]
    late_message = make_message(-1, ("A", 1, 99.0), arrival=3_600_001)
    data_dir = write_tables(tmp_path, trade_messages=[late_message, *on_time_messages])
    actual_df = live.watermarked_average_stream(spark, data_dir)
    assert_same_rows(
        actual_df.select("trade_count", "avg_price_x_volume"), [(1, 1.0)] * 6
    )


@pytest.mark.parametrize("batch_size", [20, 7, 1])
def test_alerts_on_skewed_partitions_with_any_batch_size(
    spark, odd_market, tmp_path, batch_size
):
    """Every fourth record goes to a low-traffic partition and doubles the price."""

    def make_record(n: int) -> tuple:
        partition_offset = (1, n // 4) if n % 4 == 3 else (0, 1000 + n)
        trade = dict(
            c=None, p=2.0 ** ((n + 1) // 4), s="A", t=MIDNIGHT_MS + n // 2, v=1.0
        )
        return *partition_offset, MIDNIGHT_MS + n, by_hand.encode([trade], "trade")

    topic = FileStreamSource(odd_market, "topic_records", tmp_path)
    for start in range(0, 20, batch_size):
        topic.deliver(
            table(
                "topic_records",
                [*map(make_record, range(20)[start : start + batch_size])],
            )
        )
    job = PriceJumpAlerts(spark, str(tmp_path / "job"))
    job.catch_up(topic_messages(topic.stream(spark)))
    expected = [(1.0, 2.0), (2.0, 4.0), (4.0, 8.0), (8.0, 16.0), (16.0, 32.0)]
    assert_same_rows(job.read().select("previous_price", "price"), expected)


def test_trade_dated_1970_reads_only_its_burst_partition(spark, inbox, tmp_path):
    job = TradingBursts(spark, str(tmp_path / "job"))
    scanned_partitions = []
    times = (-MIDNIGHT_MS, -1, 0, 86_400_000)
    run_batches(
        spark, job, inbox, [make_message(1, *[("A", time, 1.0) for time in times])]
    )
    original_read = job.bursts.read

    def spy_read(*args):
        scanned_partitions.extend(
            Path(file).parent.name for file in original_read(*args).inputFiles()
        )
        return original_read(*args)

    job.bursts.read = spy_read
    run_batches(spark, job, inbox, [make_message(2, ("A", 5 - MIDNIGHT_MS, 1.0))])
    assert scanned_partitions == ["day=1970-01-01"]
    assert sorted(row.trade_count for row in job.read().collect()) == [1, 2, 2]


def assert_lot_sizes_within_bounds(actual_df, data_dir) -> None:
    lot_sizes_sql = f"""with {RECEIVED_CTE}
        select s, v from elements where s is not null and isfinite(v) and v > 0"""
    counts = Counter(to_tuples(run_sql(lot_sizes_sql, data_dir)))
    totals = Counter(symbol for symbol, _ in counts.elements())
    estimates = {(row["symbol"], row["lot_size"]): row for row in records(actual_df)}
    frequent_keys = {key for key, n in counts.items() if 50 <= totals[key[0]] < 50 * n}
    assert frequent_keys and frequent_keys <= estimates.keys()
    for (symbol, size), row in estimates.items():
        assert row["symbol_trades"] == totals[symbol] >= 50
        assert counts[symbol, size] >= 0.01 * totals[symbol]
        assert (
            abs(row["count_estimate"] - counts[symbol, size]) <= 0.01 * totals[symbol]
        )


def test_lot_size_estimates_within_bounds_on_capture(spark, data_dir):
    assert_lot_sizes_within_bounds(
        live.frequent_lot_sizes_stream(spark, data_dir), data_dir
    )


def test_lot_size_estimates_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    volumes = (
        [0.5] * 620 + [0.25] * 290 + [0.75] * 6000 + [1.0 + i for i in range(23_090)]
    )
    messages = [
        make_message(i, *[("A", 0, v) for v in volumes[i::300]]) for i in range(300)
    ]
    data_dir = write_tables(tmp_path, trade_messages=messages)
    source = FileStreamSource(data_dir, "trade_messages", tmp_path, pieces=5)
    job = run_with_failures(
        spark, lambda: FrequentLotSizes(spark, str(tmp_path / "job")), source
    )
    assert_lot_sizes_within_bounds(job.read(), data_dir)


@pytest.mark.parametrize("hours", [0, 1, 40, 12_000])
def test_bounded_number_of_time_spans_covers_all_timestamps(spark, hours):
    times = spark.range(hours).select(
        F.timestamp_micros(F.col("id") * 3 * HOUR + 5).alias("time")
    )
    spans = time_spans(times, "time")
    assert len(spans) <= min(hours, 16)
    assert all(
        any(start <= time <= end for start, end in spans)
        for (time,) in to_tuples(times)
    )
