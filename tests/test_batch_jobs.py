"""Test the on-disk output and idempotency of the batch jobs."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests import by_hand
from tests.compare import assert_matches_sql, assert_same_rows, records, to_tuples
from tests.odd_market import INVALID_NUMBERS, MIDNIGHT_MS, table
from tickloom.functions.times import DAY, MINUTE
from tickloom.jobs import exports, intake, loading, maintenance
from tickloom.plans.feed import validate_tickers
from tickloom.plans.tables import RETIRE_OLD_TRADES_SQL
from tickloom.sources.captures import read_capture, read_log
from tickloom.sources.market_tables import TRADES
from tickloom.sources.table import Table


@pytest.fixture
def log(spark, odd_market):
    return read_log(spark, odd_market)


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    trades = Table(spark, str(tmp_path / "trades"), TRADES)

    def run_backfill(run_id: str, *timestamps: int) -> list[int]:
        data = [{"p": 1, "s": "A", "t": ts, "v": 1} for ts in timestamps]
        frames = [
            (1, 1, 0, json.dumps({"data": data, "type": "trade"})),
            (2, 1, 0, "cut\noff"),
        ]
        archive_dir = str(tmp_path / run_id / "archive")
        validated_dir = str(tmp_path / run_id / "checked")
        loading.archive_frames(
            spark.createDataFrame(table("feed_frames", frames)), archive_dir
        )
        loading.backfill(spark, archive_dir, trades, validated_dir)
        assert (
            spark.read.parquet(f"{validated_dir}/outcome=rejected").first().payload
            == "cut\noff"
        )
        return sorted(row["trade_ts"] // 1000 for row in records(trades.read()))

    assert run_backfill("first", MIDNIGHT_MS - 1, MIDNIGHT_MS) == [
        MIDNIGHT_MS - 1,
        MIDNIGHT_MS,
    ]
    assert run_backfill("again", MIDNIGHT_MS - 1, MIDNIGHT_MS) == [
        MIDNIGHT_MS - 1,
        MIDNIGHT_MS,
    ]
    assert run_backfill("one day", MIDNIGHT_MS + 5) == [
        MIDNIGHT_MS - 1,
        MIDNIGHT_MS + 5,
    ]


def test_merge_delivery_is_idempotent(spark, odd_market, log, tmp_path):
    trades = Table(spark, str(tmp_path), TRADES)
    messages_df = read_capture(spark, odd_market, "trade_messages")
    loading.load_from_log(log, trades)
    loading.merge_delivery(messages_df, trades, "monday")
    merged = to_tuples(trades.read().drop("write_order"))
    for delivery_id in ("monday", "monday_resent"):
        loading.merge_delivery(messages_df, trades, delivery_id)
        assert_same_rows(trades.read().drop("write_order"), merged, tolerance=0)


def test_compacted_log_is_partitioned_by_date_and_sorted_within_files(log, tmp_path):
    compacted = to_tuples(maintenance.compact_log(log, str(tmp_path)))
    files = list(tmp_path.glob("commit=*/trade_date=*/*.parquet"))
    assert sum(pq.read_metadata(file).num_rows for file in files) == len(compacted)
    for file in files:
        keys = to_tuples(pq.ParquetFile(file).read(["symbol", "trade_ts"]))
        assert keys == sorted(keys) and len({ts // DAY for _, ts in keys}) == 1
    assert_same_rows(
        maintenance.compact_log(log, str(tmp_path)), compacted, tolerance=0
    )


def test_replay_averages_is_idempotent(log, tmp_path):
    first_run_df = maintenance.replay_averages(log, str(tmp_path))
    assert first_run_df.select("uuid").distinct().count() == first_run_df.count()
    assert_same_rows(
        maintenance.replay_averages(log, str(tmp_path)), to_tuples(first_run_df)
    )


def test_retention_moves_expired_rows_out_of_raw_tier(spark, log, tmp_path):
    retention = maintenance.Retention(spark, str(tmp_path))
    is_early = F.unix_millis("ingestion_ts") < MIDNIGHT_MS
    retention.take_in(log.where(is_early), "early")
    retention.take_in(log.where(~is_early), "late")
    log_rows = records(log.select("trade_ts", "ingestion_ts"))
    cutoff = (max(row["ingestion_ts"] for row in log_rows) - DAY) // MINUTE * MINUTE
    recent_df = log.where(F.unix_micros("trade_ts") >= cutoff)
    assert_same_rows(
        retention.raw.read().drop("trade_date"), to_tuples(recent_df), tolerance=0
    )
    assert retention.minutes().agg(F.sum("trade_count")).first()[0] == len(log_rows)


def test_retention_is_idempotent_across_failure_and_retries(
    spark, odd_market, log, tmp_path
):
    def fail_write(rows, token):
        raise OSError("made-up outage")

    even_df, odd_df = (
        log.where(F.pmod("write_id", F.lit(2)) == parity) for parity in (0, 1)
    )
    failing_retention = maintenance.Retention(spark, str(tmp_path))
    failing_retention.take_in(even_df, "even")
    rows_before_failure = to_tuples(failing_retention.minutes())
    failing_retention.raw.replace = fail_write
    with pytest.raises(OSError):
        failing_retention.take_in(odd_df, "odd")

    retention = maintenance.Retention(spark, str(tmp_path))
    assert_same_rows(retention.minutes(), rows_before_failure)
    with pytest.raises(RuntimeError, match="stopped midway"):
        retention.take_in(odd_df, "another")
    for batch_df, delivery_id in [(odd_df, "odd"), (odd_df, "odd"), (even_df, "even")]:
        retention.take_in(batch_df, delivery_id)
    assert_matches_sql(retention.minutes(), RETIRE_OLD_TRADES_SQL, odd_market)


def test_split_ticks_writes_each_row_unchanged_to_one_partition(spark, log, tmp_path):
    intake.split_ticks(log, str(tmp_path / "ticks"))
    paths = [
        str(tmp_path / "ticks" / f"outcome={outcome}")
        for outcome in ("clean", "rejected")
    ]
    assert_same_rows(
        spark.read.parquet(*paths).select(*log.columns), to_tuples(log), tolerance=0
    )


def test_export_writes_one_partition_per_list_for_any_name(
    spark, odd_market, log, tmp_path
):
    exports.export_by_subscription_list(
        log, validate_tickers(spark, odd_market), str(tmp_path / "lists")
    )
    paths = list((tmp_path / "lists").glob("list=*"))
    names = [set(pq.read_table(path)["list_name"].to_pylist()) for path in paths]
    assert len(paths) == 6 == len(set.union(*names)) and all(len(n) == 1 for n in names)
    assert tmp_path / "lists" / "list=desk" in paths


def test_exported_lines_are_valid_feed_messages(log, tmp_path):
    exports.export_messages(log, str(tmp_path / "lines"))
    files = (tmp_path / "lines").glob("*.json")
    results = [
        by_hand.validate_frame(line)
        for file in files
        for line in file.read_bytes().splitlines()
    ]
    assert {verdict for verdict, _, _ in results} == {"valid"}
    assert max(len(data) for _, data, _ in results) == 25


def test_csv_round_trip_preserves_edge_case_strings_and_doubles(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        *"\",\\\n\r \t#\0'a",
        "\r\n",
        '""',
        "null",
        "\\N",
        "é",
        "\U0001f98a",
        "\N{BOM}",
    ]
    doubles = [*INVALID_NUMBERS, 5e-324, 1.7976931348623157e308, 0.1 + 0.2, 2e23]

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    rows = [
        (
            i,
            make_text(),
            [make_text(), None],
            rng.choice(doubles),
            make_text(),
            -1,
            MIDNIGHT_MS,
            1.0,
            make_text() or None,
        )
        for i in range(3000)
    ]
    log = spark.createDataFrame(table("trade_log", rows))
    round_trip_df = exports.export_csv(log, str(tmp_path / "csv")).withColumn(
        "trade_conditions", F.from_json("conditions_text", "array<string>")
    )
    assert_same_rows(round_trip_df.select(*log.columns), to_tuples(log), tolerance=0)


def test_export_does_not_overwrite_existing_directory(log, tmp_path):
    existing_file = Path(tmp_path, "notes.txt")
    existing_file.write_text("mine")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        exports.export_csv(log, str(tmp_path))
    assert existing_file.read_text() == "mine"
