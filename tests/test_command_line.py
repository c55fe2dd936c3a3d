"""Tests for settings, CLI commands, the serving entry point and the shared folder."""

import re
import shutil
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import by_hand
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.odd_market import MIDNIGHT_MS, table
from tickloom.analytics.charts import ChartSource
from tickloom.cli import main
from tickloom.jobs.loading import archive_frames
from tickloom.operators.trades import deduplicate_trades
from tickloom.plans.catalog import PLANS
from tickloom.plans.feed import VALIDATE_TICKERS_SQL
from tickloom.plans.live import CANDLES_STREAM_SQL
from tickloom.plans.sql_views import FRAME_KEYS_CTE
from tickloom.runtime import CHECKPOINT_DIR, session_settings, shared_folder
from tickloom.settings import RESOURCES, SettingsError, load_settings
from tickloom.sources.captures import read_capture
from tickloom.streaming.processor import get_parquet_tables


@pytest.fixture
def settings_file(tmp_path) -> Path:
    shutil.copy(RESOURCES / "message.avsc", tmp_path / "schema.avsc")
    path = tmp_path / "processor.ini"
    path.write_text(
        f"[topic]\nfolder = {tmp_path}/topic\nordered_by_offset = yes\n"
        "[messages]\nschema_file = schema.avsc\n"
        f"[tables]\nfolder = {tmp_path}/tables\n"
    )
    return path


def test_default_streaming_settings(settings_file):
    settings = load_settings(settings_file)
    assert (settings.triggers.trades, settings.triggers.averages) == (
        "5 seconds",
        "10 seconds",
    )
    assert settings.topic.max_records_per_batch == 1000 and not settings.messages.strict


@pytest.mark.parametrize(
    ("overrides", "complaint"),
    [
        ({"tables": {"folder": ""}}, r"missing setting: \[tables\] folder"),
        (
            {"messages": {"schema_file": ""}},
            r"missing setting: \[messages\] schema_file",
        ),
        (
            {"messages": {"schema_file": "absent.avsc"}},
            "cannot read the message schema",
        ),
        ({"messages": {"strict": "perhaps"}}, "bad value"),
        ({"topic": {"folder": ""}}, "exactly one of"),
        ({"topic": {"servers": "broker.invalid:9092"}}, "exactly one of"),
        ({"topic": {"max_records_per_batch": "-1"}}, "positive"),
        ({"topic": {"max_record_per_batch": "5"}}, "unknown settings"),
        ({"triggers": {"averages": "often"}}, "interval"),
        ({"store": {}}, r"missing setting: \[store\] keyspace"),
        ({"producer": {"tickers": "A, B"}}, "bad value"),
        (
            {"producer": {"tickers": "[]", "validate_tickers": "1"}},
            r"\[producer\] lookups",
        ),
        ({"tabels": {}}, "unknown sections"),
    ],
)
def test_rejects_invalid_settings(settings_file, overrides, complaint):
    with pytest.raises(SettingsError, match=complaint):
        load_settings(settings_file, overrides)


def test_schema_validation_allows_record_rename_but_rejects_layout_change(
    settings_file,
):
    schema_path = settings_file.with_name("schema.avsc")
    schema_path.write_text(schema_path.read_text().replace('"Trade"', '"Tick"'))
    load_settings(settings_file)
    schema_path.write_text(
        schema_path.read_text().replace('["null", "string"]', '["string", "null"]')
    )
    with pytest.raises(SettingsError, match="describes"):
        load_settings(settings_file)


def test_missing_setting_fails_before_any_write(settings_file, capsys):
    settings_file.write_text(
        settings_file.read_text().replace("schema_file = schema.avsc", "")
    )
    with pytest.raises(SystemExit):
        main(["process", "--settings", str(settings_file)])
    assert "missing setting" in capsys.readouterr().err
    assert not settings_file.with_name("tables").exists()


def test_publish_process_compact_and_serve(
    spark, odd_market, settings_file, tmp_path, capsys
):
    settings_args = ["--settings", str(settings_file)]
    output = str(tmp_path / "recent")
    frames_glob = f"{odd_market}/feed_frames*"
    main(
        [
            "publish",
            *settings_args,
            "--catch-up",
            "--frames",
            frames_glob,
            "--tickers",
            odd_market,
        ]
    )
    main(["process", *settings_args, "--catch-up"])
    main(["compact", *settings_args])
    main(
        [
            "recent",
            *settings_args,
            "trades",
            "AX:BTC-USD",
            "--minutes",
            "99999999",
            "--output",
            output,
        ]
    )
    expected_sql = f"""with {FRAME_KEYS_CTE}
        select trade_ts, p as price from frame_keys where s = 'AX:BTC-USD'"""
    assert_matches_sql(
        spark.read.parquet(output).select("trade_ts", "price"), expected_sql, odd_market
    )
    main(["recent", *settings_args, "aggregates", "AX:BTC-USD", "--minutes", "10"])
    assert "AX:BTC-USD" in capsys.readouterr().out


def test_pipeline_and_panels_with_configured_tickers_and_aliases(
    spark, odd_market, settings_file
):
    extra_config = (
        '[producer]\ntickers = ["AX:BTC-USD", "TYPO"]\n[aliases]\nBTC = AX:BTC-USD\n'
    )
    settings_file.write_text(settings_file.read_text() + extra_config)
    settings_args = ["--settings", str(settings_file)]
    folder = settings_file.parent
    panel_args = ["--panels", f"{odd_market}/panel_targets.parquet"]
    main(
        [
            "publish",
            *settings_args,
            "--catch-up",
            "--frames",
            f"{odd_market}/feed_frames*",
        ]
    )
    main(["process", *settings_args, "--catch-up", *panel_args])
    main(["recover", *settings_args])
    main(
        [
            "recent",
            *settings_args,
            "trades",
            "BTC",
            "--minutes=99999999",
            f"--output={folder}/recent",
        ]
    )
    main(["panels", *settings_args, *panel_args, f"--output={folder}/points"])

    expected_trades_sql = f"""with {FRAME_KEYS_CTE}
        select s as symbol, trade_ts from frame_keys where s = 'AX:BTC-USD'"""
    trades, _ = get_parquet_tables(spark, load_settings(settings_file).tables)
    for actual_df in (trades.read(), spark.read.parquet(f"{folder}/recent")):
        assert_matches_sql(
            actual_df.select("symbol", "trade_ts"), expected_trades_sql, odd_market
        )
    expected_targets_sql = """select target_id from panel_targets
        where symbol = 'AX:BTC-USD' and metric in ('price', 'volume', 'avg_price_x_volume')"""
    points = spark.read.parquet(f"{folder}/points")
    assert_matches_sql(
        points.select("target_id").distinct(), expected_targets_sql, odd_market
    )


def test_watch_and_show_commands_output_candles(spark, odd_market, tmp_path):
    job_args = ["candles", "--folder", str(tmp_path / "job")]
    output = str(tmp_path / "result")
    main(
        [
            "watch",
            *job_args,
            "--catch-up",
            "--messages",
            f"{odd_market}/trade_messages*",
        ]
    )
    main(["show", *job_args, "--output", output])
    assert_matches_sql(spark.read.parquet(output), CANDLES_STREAM_SQL, odd_market)


def test_streaming_job_reads_from_topic(spark, odd_market, settings_file, tmp_path):
    records = read_capture(spark, odd_market, "topic_records")
    records.write.parquet(str(tmp_path / "topic"))
    job_args = ["trade-log", "--folder", str(tmp_path / "job")]
    output = str(tmp_path / "result")
    main(["watch", *job_args, "--catch-up", "--settings", str(settings_file)])
    main(["show", *job_args, "--output", output])
    messages = filter(None, (by_hand.decode(row.value) for row in records.collect()))
    trades = [(trade["s"], trade["t"]) for data, _ in messages for trade in data]
    expected = [(s, 1000 * t) for s, t in trades if 0 <= t <= by_hand.MAX_EPOCH_MS]
    assert_same_rows(spark.read.parquet(output).select("symbol", "trade_ts"), expected)


def test_capture_exports_tables_as_write_log(
    spark, odd_market, settings_file, any_limits
):
    folder = settings_file.parent
    read_capture(spark, odd_market, "topic_records").repartition(2).write.parquet(
        f"{folder}/topic"
    )
    main(["process", "--settings", str(settings_file), "--catch-up"])
    main(["capture", "--settings", str(settings_file), f"{folder}/capture"])
    trades, history = get_parquet_tables(spark, load_settings(settings_file).tables)
    log = read_capture(spark, f"{folder}/capture", "trade_log")
    assert_same_rows(
        log.select("write_id"), zip(range(1, trades.versions().count() + 1))
    )
    assert_same_rows(
        deduplicate_trades(log).select("uuid"), trades.read().select("uuid").collect()
    )
    snapshots = read_capture(spark, f"{folder}/capture", "avg_snapshots")
    assert_same_rows(snapshots, to_tuples(history.read().select(*snapshots.columns)))


def test_single_day_backfill_and_partition_pruning(
    spark, odd_market, settings_file, capsys
):
    archive = str(settings_file.with_name("archive"))
    archive_frames(read_capture(spark, odd_market, "feed_frames"), archive)
    main(
        [
            "backfill",
            "--settings",
            str(settings_file),
            "--archive",
            archive,
            "--days=2025-03-05",
        ]
    )
    trades, history = get_parquet_tables(spark, load_settings(settings_file).tables)
    expected_sql = f"""with {FRAME_KEYS_CTE}
        select s as symbol, trade_ts from frame_keys where trade_ts::date = '2025-03-05'"""
    assert_matches_sql(
        trades.read().select("symbol", "trade_ts"), expected_sql, odd_market
    )

    source = ChartSource(trades.versions(), history.read(), ["write_order"])
    source.recent("trades", "A", 1, datetime(2025, 3, 5, 12, tzinfo=UTC)).explain(
        "formatted"
    )
    assert re.search(
        r"PartitionFilters: .*trade_date#\d+ >= 2025-03-05", capsys.readouterr().out
    )


def test_list_describe_and_run_plans(spark, odd_market, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(PLANS)
    main(["describe", "validate_tickers"])
    assert "One row per list and ticker" in capsys.readouterr().out
    main(["run", "validate_tickers", odd_market, "--output", str(tmp_path / "result")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), VALIDATE_TICKERS_SQL, odd_market
    )


def test_store_schema_ddl_is_non_destructive(settings_file, capsys):
    main(["store-schema", "--settings", str(settings_file)])
    statements = capsys.readouterr().out.splitlines()
    assert len(statements) == 4 and all(
        "IF NOT EXISTS" in statement for statement in statements
    )
    assert "PRIMARY KEY ((symbol), trade_ts)" in statements[0]


def test_chart_query_is_point_in_time_with_start_truncated_to_second(spark):
    now_ms = MIDNIGHT_MS + 30_900
    start_ms = MIDNIGHT_MS - 30_000
    symbol = "A' or ''='"
    writes = [
        (1, start_ms - 1, now_ms),
        (2, start_ms, now_ms - 1),
        (3, start_ms, now_ms),
        (4, start_ms, now_ms + 1),
    ]
    log = [
        (i, str(i), None, 1.0, symbol, trade_ms, ingestion_ms, 1.0, "")
        for i, trade_ms, ingestion_ms in writes
    ]
    averages = [
        (str(i), symbol, 1.0, time)
        for i, time in enumerate([start_ms - 1, start_ms, now_ms, now_ms + 1])
    ]
    source = ChartSource(
        spark.createDataFrame(table("trade_log", log)),
        spark.createDataFrame(table("avg_snapshots", averages)),
    )
    as_of = datetime(2025, 3, 5, 0, 0, 30, 900_000, UTC)
    assert_same_rows(
        source.recent("trades", symbol, 1, as_of).select("write_id"), [(3,)]
    )
    assert_same_rows(
        source.recent("aggregates", symbol, 1, as_of).select("uuid"), ["1", "2"]
    )
    assert source.recent("trades", "A", 1, as_of).isEmpty()
    with pytest.raises(ValueError, match="unknown table"):
        source.recent("Trades", symbol, 1, as_of)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR: "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_config_is_restored(spark, odd_market):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ):
        raise KeyError
    PLANS["feed_to_ticker_board"](spark, odd_market)
    assert spark.conf.getAll == original_conf


def test_session_settings_contexts_can_exit_in_any_order(spark):
    conf_key = "spark.sql.parquet.outputTimestampType"
    first, second = (
        session_settings(spark, {conf_key: "TIMESTAMP_MICROS"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "TIMESTAMP_MICROS"
    assert conf_key not in spark.conf.getAll
