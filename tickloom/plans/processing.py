"""Plans that run the producer and the processor over a capture until it is fully consumed."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics import charts
from tickloom.functions.wire import trade_count
from tickloom.jobs import loading
from tickloom.operators.keyed import last_per_key
from tickloom.operators.tickers import add_published_counts
from tickloom.operators.trades import TRADE_KEY
from tickloom.plans.feed import validate_tickers
from tickloom.plans.sql_views import (
    FRAME_KEYS_CTE,
    FRAMES_CTE,
    ACTIVE_SUBSCRIPTIONS_CTE,
)
from tickloom.runtime import int_setting, new_run_folder
from tickloom.settings import TEMPLATE, Settings, TopicSettings, load_settings
from tickloom.sources.captures import capture_glob, read_capture, stream_capture
from tickloom.sources.topic import read_topic_folder
from tickloom.streaming.job import await_queries
from tickloom.streaming.processor import (
    get_parquet_tables,
    build_processor_jobs,
    run_processor,
    start_jobs,
    get_store_tables,
)
from tickloom.streaming.producer import Producer, load_checked_tickers
from tickloom.streaming.recovery import CrashAfterWrite, await_crashes
from tickloom.streaming.serving import Dashboard

DEPLOYMENT_FILE = "spark.tickloom.settingsFile"
MAX_RECORDS_PER_BATCH = "spark.tickloom.catchUp.maxRecordsPerBatch"


def _catch_up_settings(
    spark: SparkSession, topic_folder: str, folder: str, **sections: dict[str, Any]
) -> Settings:
    """Build catch-up settings. Batches are sized to the cluster unless the session sets a limit."""
    limit = int_setting(spark, MAX_RECORDS_PER_BATCH, 0)
    sections.setdefault("topic", {}).update(
        folder=topic_folder, max_records_per_batch=limit
    )
    sections.setdefault("tables", {}).update(folder=folder)
    return load_settings(TEMPLATE, sections)


def _replay_settings(
    spark: SparkSession, data_dir: str, name: str, **sections: dict[str, Any]
) -> Settings:
    topic_glob = capture_glob(data_dir, "topic_records")
    return _catch_up_settings(
        spark, topic_glob, new_run_folder(spark, name), **sections
    )


def _publish_feed(spark: SparkSession, data_dir: str, folder: str) -> str:
    topic = TopicSettings(folder=f"{folder}/topic", max_records_per_batch=0)
    producer = Producer(
        spark, f"{folder}/producer", topic, validate_tickers(spark, data_dir)
    )
    producer.catch_up(stream_capture(spark, data_dir, "feed_frames"))
    return topic.folder


def publish_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer over the raw frames and return the records it published.

    One row per valid frame, with its bytes in hex. Trades for unsubscribed tickers are filtered
    out, but the frame is published even if no trades remain. Invalid frames and tickers are
    reported in the run's folder.
    """
    topic_folder = _publish_feed(spark, data_dir, new_run_folder(spark, "producer"))
    return read_topic_folder(spark, topic_folder).select(
        F.col("record_offset").alias("frame_id"),
        trade_count("value").alias("trade_count"),
        F.lower(F.hex("value")).alias("value_hex"),
    )


def feed_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's symbols using a settings file, with and without ticker validation.

    One row per validation setting and ticker, with its outcome and the record and trade counts in
    that run's topic. Shows how much data validation drops for each ticker.
    """
    aliases = read_capture(spark, data_dir, "symbol_aliases")
    base_config = {
        "tickers": json.dumps(
            [row.symbol for row in aliases.select("symbol").collect()]
        ),
        "lookups": f"{data_dir}/symbol_lookups.parquet",
    }

    def build_producer(validate: int) -> Producer:
        folder = new_run_folder(spark, "producer")
        config = base_config | {"validate_tickers": validate}
        settings = _catch_up_settings(spark, f"{folder}/topic", folder, producer=config)
        tickers = load_checked_tickers(spark, settings.producer)
        return Producer(spark, f"{folder}/producer", settings.topic, tickers)

    def summarize_run(validate: int) -> DataFrame:
        job = producers[validate]
        records = read_topic_folder(spark, job.topic.folder)
        counts = add_published_counts(
            job.ticker_report.read().select("ticker", "outcome"), records
        )
        return counts.select(F.lit(validate).alias("validate_tickers"), "*")

    producers = [build_producer(0), build_producer(1)]
    frames = stream_capture(spark, data_dir, "feed_frames")
    await_queries((job.start(frames, live=False) for job in producers), live=False)
    return summarize_run(0).union(summarize_run(1))


FEED_PRODUCER_SQL = f"""
with {FRAMES_CTE}, {ACTIVE_SUBSCRIPTIONS_CTE},
outcomes as (
    select distinct flag as validate_tickers, symbol as ticker,
           case when flag = 0 then 'unchecked'
                when symbol in (select ticker from listed) then 'subscribed'
                else 'invalid' end as outcome
    from (select symbol, unnest([0, 1]) as flag from symbol_aliases)
)
select outcomes.*, count(distinct frame_id) as record_count, count(frame_id) as trade_count
from outcomes left join frame_trades on s = ticker and outcome <> 'invalid' group by all
"""


def ingest_trades_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the keyed trades table and return that table.

    One row per symbol and millisecond: the trade appended last, with ties broken by the highest
    partition, offset and index in the message. Undecodable records become dead letters.
    """
    settings = _replay_settings(spark, data_dir, "ingest")
    ingest_job, _ = build_processor_jobs(spark, settings)
    await_queries(start_jobs(settings, [ingest_job], live=False), live=False)
    return ingest_job.trades.read().drop("write_order", "trade_date")


def recover_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, then recover trades from the records that failed to decode.

    One row per dead letter: how it was repaired, its recovered trades, and how many of them are in
    the table. A recovered trade never overwrites one that was appended after it.
    """
    settings = _replay_settings(spark, data_dir, "recovery")
    ingest_job, _ = build_processor_jobs(spark, settings)
    await_queries(start_jobs(settings, [ingest_job], live=False), live=False)
    return loading.recover_dead_letters(ingest_job)


def running_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the average history and return each symbol's latest row.

    The mean covers every decoded trade since the first record, so a single NaN propagates to all
    later averages for that symbol.
    """
    settings = _replay_settings(spark, data_dir, "running-average")
    _, average_job = build_processor_jobs(spark, settings)
    await_queries(start_jobs(settings, [average_job], live=False), live=False)
    return charts.get_latest_averages(average_job.history.read()).drop("ingestion_date")


def stream_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both queries, inject a crash, restart them to completion, and return per-symbol status.

    The crash occurs after a batch is written to the tables but before its progress is committed.
    One row per symbol, read from the two tables. Shows that a restart does not affect the results.
    """
    settings = _replay_settings(spark, data_dir, "processor")
    crashing_jobs = [
        CrashAfterWrite(job) for job in build_processor_jobs(spark, settings)
    ]
    await_crashes(start_jobs(settings, crashing_jobs, live=False))
    run_processor(spark, settings, live=False)
    trades, history = get_parquet_tables(spark, settings.tables)
    return charts.get_symbol_status(trades.read(), history.read()).drop("last_volume")


def feed_to_ticker_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and the processor end to end, from raw frames to the ticker board.

    One row per dashboard alias, with its stored trade count, latest trade and running average.
    """
    folder = new_run_folder(spark, "ticker-board")
    topic_folder = _publish_feed(spark, data_dir, folder)
    settings = _catch_up_settings(
        spark, topic_folder, folder, topic={"ordered_by_offset": True}
    )
    run_processor(spark, settings, live=False)
    trades, history = get_parquet_tables(spark, settings.tables)
    aliases = read_capture(spark, data_dir, "symbol_aliases")
    return charts.build_ticker_board(aliases, trades.read(), history.read())


FEED_TO_TICKER_BOARD_SQL = f"""
with {FRAME_KEYS_CTE}, {ACTIVE_SUBSCRIPTIONS_CTE},
stored as (
    select s, count(*) as trades, max(trade_ts) as last_trade_ts,
           last(p order by t) as last_price, last(v order by t) as last_volume
    from frame_keys group by s
),
averages as (
    select s, avg(p * v) as avg_price_x_volume from frame_trades
    where s in (select ticker from in_force) group by s
)
select alias, symbol, coalesce(trades, 0) as stored_trades, last_trade_ts, last_price, last_volume,
       avg_price_x_volume
from symbol_aliases left join (averages left join stored using (s)) on s = symbol
"""


def topic_to_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic, refresh the panels as the tables are updated, and return the last refresh.

    One row per series and point in the last 30 minutes. Rows are timestamped with the first trigger
    after their record was appended, which simulates a processor with no consumer lag.
    """
    settings = _replay_settings(
        spark, data_dir, "dashboard", tables={"stamp_by_append_time": True}
    )
    dashboard = Dashboard(settings, read_capture(spark, data_dir, "panel_targets"))
    dashboard.run_with_processor(live=False)
    return dashboard.panels.read()


def broker_to_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor through its external connectors and return the store's trades.

    The broker and the store come from the settings file named in ``spark.tickloom.settingsFile``.
    Without one this is a dry run: the captured topic replaces the broker, and Parquet folders with
    the store's column types replace the store. The store rejects empty symbols, so records that
    contain one are dead-lettered.
    """
    if settings_file := spark.conf.get(DEPLOYMENT_FILE, None):
        settings = load_settings(settings_file)
    else:
        store_config = {"keyspace": "market", "folder": new_run_folder(spark, "store")}
        settings = _replay_settings(spark, data_dir, "deployment", store=store_config)
    run_processor(spark, settings, live=False)
    trades, _ = get_store_tables(spark, settings)
    return last_per_key(trades.read(), TRADE_KEY, ["ingestion_ts"])
