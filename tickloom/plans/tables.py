"""Plans that load, rebuild and export tables in batch."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import exports, loading, maintenance
from tickloom.operators.averages import running_average
from tickloom.operators.messages import flatten
from tickloom.plans.feed import validate_tickers
from tickloom.plans.sql_views import (
    FRAME_KEYS_CTE,
    ACTIVE_SUBSCRIPTIONS_CTE,
    LAST_PRICE,
    RECEIVED_CTE,
    STORED_CTE,
    slot,
)
from tickloom.runtime import new_run_folder
from tickloom.sources.captures import read_capture, read_log
from tickloom.sources.market_tables import TRADES
from tickloom.sources.table import Table


def running_average_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running averages in batch, to validate or rebuild the streaming state.

    One row per symbol. As in the stream, redeliveries are counted again and event time is ignored.
    """
    return running_average(flatten(read_capture(spark, data_dir, "trade_messages")))


RUNNING_AVERAGE_BATCH_SQL = f"""
with {RECEIVED_CTE}
select s as symbol, count(*) as trade_count, sum(p * v) as sum_price_x_volume,
       avg(p * v) as avg_price_x_volume
from elements where p is not null and s is not null and v is not null group by s
"""


def replay_average_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the average history from the write log.

    One row per symbol and 10-second ingestion window with trades, timestamped at the window end.
    Writes with a non-finite price or volume are excluded.
    """
    folder = new_run_folder(spark, "average-history")
    return maintenance.replay_averages(read_log(spark, data_dir), folder).drop(
        "uuid", "day"
    )


REPLAY_AVERAGE_HISTORY_SQL = f"""
with slots as (
    select symbol, {slot("ingestion_ts", 10)} + interval 10 second as snapshot_ts,
           count(*) as new_trades, sum(price * volume) as new_value
    from trade_log where isfinite(price) and isfinite(volume) group by all
)
select symbol, snapshot_ts, new_trades, (sum(new_trades) over w)::bigint as trade_count,
       sum(new_value) over w / sum(new_trades) over w as avg_price_x_volume
from slots window w as (partition by symbol order by snapshot_ts)
"""


def average_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the average history into validity periods (SCD Type 2).

    One row per run of consecutive equal finite averages. Each period ends where the next begins;
    the last is open-ended.
    """
    snapshots = read_capture(spark, data_dir, "avg_snapshots")
    return maintenance.compact_averages(
        snapshots, new_run_folder(spark, "average-periods")
    )


AVERAGE_VALIDITY_PERIODS_SQL = """
with shown as (
    select symbol, ingestion_ts, last(avg_price_x_volume order by uuid) as average
    from avg_snapshots where isfinite(avg_price_x_volume) group by all
),
marked as (
    select *, average is distinct from lag(average) over (partition by symbol order by ingestion_ts)
        as starts
    from shown
),
numbered as (
    select *, sum(starts::int) over (partition by symbol order by ingestion_ts) as run from marked
)
select symbol, min(ingestion_ts) as valid_from,
       lead(min(ingestion_ts)) over (partition by symbol order by run) as valid_to,
       min(average) as avg_price_x_volume, count(*) as snapshot_count
from numbered group by symbol, run
"""


def backfill_trades_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw frames as text files, then backfill the trades table's daily partitions.

    One row per symbol and millisecond, taken from the latest frame. Tickers are not filtered here.
    """
    folder = new_run_folder(spark, "backfill")
    trades = Table(spark, f"{folder}/trades", TRADES)
    loading.archive_frames(
        read_capture(spark, data_dir, "feed_frames"), f"{folder}/archive"
    )
    loading.backfill(spark, f"{folder}/archive", trades, f"{folder}/checked-frames")
    return trades.read().drop("uuid", "write_order")


BACKFILL_TRADES_FROM_FILES_SQL = f"""
with {FRAME_KEYS_CTE}
select s as symbol, trade_ts, p as price, v as volume, c as trade_conditions, type,
       received_ts as ingestion_ts, trade_ts::date as trade_date
from frame_keys
"""


def merge_messages_into_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trades table from the log, then upsert the captured messages into it.

    One row per key, marked ``kept``, ``updated`` or ``inserted``. An incoming trade replaces the
    entire stored row.
    """
    trades = Table(spark, new_run_folder(spark, "merged-trades"), TRADES)
    loading.load_from_log(read_log(spark, data_dir), trades)
    loading.merge_delivery(
        read_capture(spark, data_dir, "trade_messages"), trades, "capture"
    )
    return loading.get_merge_outcomes(trades, "capture").select(
        "symbol", "trade_ts", "price", "volume", "trade_conditions", "type", "outcome"
    )


MERGE_MESSAGES_INTO_TRADES_SQL = f"""
with {STORED_CTE}, {RECEIVED_CTE}
select s as symbol, r.trade_ts, p as price, v as volume, c as trade_conditions, r.type,
       if(write_id is null, 'inserted', 'updated') as outcome
from received_last r left join stored on symbol = s and stored.trade_ts = r.trade_ts
union all
select symbol, trade_ts, price, volume, trade_conditions, type, 'kept'
from stored anti join received_last r on symbol = s and stored.trade_ts = r.trade_ts
"""


def compact_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the write log into a table optimized for reads by date, symbol and time.

    One row per key, with its latest write and its write count.
    """
    table = maintenance.compact_log(
        read_log(spark, data_dir), new_run_folder(spark, "compacted-log")
    )
    return table.select(
        "symbol",
        "trade_ts",
        "write_id",
        "uuid",
        "trade_conditions",
        "price",
        "volume",
        "type",
        "ingestion_ts",
        "trade_date",
        "write_count",
    )


COMPACT_TRADE_LOG_SQL = """
select symbol, trade_ts, write_id, uuid, trade_conditions, price, volume, type, ingestion_ts,
       trade_ts::date as trade_date, count(*) over (partition by symbol, trade_ts) as write_count
from trade_log qualify write_id = max(write_id) over (partition by symbol, trade_ts)
"""


def retire_old_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain the last 24 hours of raw trades and roll up older ones by minute to save space.

    One row per symbol and minute, read from the raw and summary tiers. Volume and notional include
    only priced trades; the count and the last price include all trades.
    """
    retention = maintenance.Retention(spark, new_run_folder(spark, "retention"))
    retention.take_in(read_log(spark, data_dir), "capture")
    return retention.minutes()


RETIRE_OLD_TRADES_SQL = f"""
with marked as (
    select *, isfinite(price) and price > 0 and isfinite(volume) and volume > 0 as is_priced,
           (select {slot("max(ingestion_ts)", 60)} - interval 24 hour from trade_log) as cutoff
    from trade_log
)
select symbol, {slot("trade_ts", 60)} as minute_start,
       if(trade_ts >= cutoff, 'raw', 'summary') as tier, count(*) as trade_count,
       sum(if(is_priced, volume, 0)) as volume, sum(if(is_priced, price * volume, 0)) as notional,
       {LAST_PRICE} as last_price
from marked group by all
"""


def distinct_key_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of the keys and symbols written to the keyed table.

    One row per ingestion hour, per day and for all time. Longer periods merge the stored hourly
    sketches, so a key that is written twice counts once. The error is about 1%.
    """
    hourly_sketches = maintenance.write_key_sketches(
        read_log(spark, data_dir), new_run_folder(spark, "key-sketches")
    )
    return maintenance.estimate_distinct_keys(hourly_sketches)


def route_trades_to_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each subscription list's trades to a separate folder.

    One row per list and write for a ticker that the list subscribes to, including writes that were
    later overwritten.
    """
    tickers = validate_tickers(spark, data_dir)
    folder = new_run_folder(spark, "deliveries")
    return exports.export_by_subscription_list(
        read_log(spark, data_dir), tickers, folder
    ).drop("list")


ROUTE_TRADES_TO_LISTS_SQL = f"""
with {ACTIVE_SUBSCRIPTIONS_CTE}
select list_name, write_id, symbol, trade_ts, price, volume
from trade_log join in_force on ticker = symbol
"""


def reassemble_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild feed messages from the write log, as JSON lines that the producer can replay.

    One row per message: up to 25 trades of the same batch and type, in write order.
    """
    messages = exports.export_messages(
        read_log(spark, data_dir), new_run_folder(spark, "messages")
    )
    return messages.select("ingestion_ts", "type", "message_no", "data")


REASSEMBLE_MESSAGES_SQL = """
with numbered as (
    select *, (row_number() over (partition by ingestion_ts, type order by write_id) - 1) // 25
        as message_no
    from trade_log where type is not null and isfinite(price) and isfinite(volume)
)
select ingestion_ts, type, message_no,
       list({c: trade_conditions, p: price, s: symbol, t: epoch_ms(trade_ts), v: volume}
            order by write_id) as data
from numbered group by all
"""


def export_trades_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as CSV for loading into the wide-column store, and read it back intact.

    One row per write, with timestamps truncated to milliseconds and conditions serialized as JSON.
    """
    return exports.export_csv(
        read_log(spark, data_dir), new_run_folder(spark, "csv-export")
    )


EXPORT_TRADES_AS_TEXT_SQL = """
select write_id, uuid, symbol, price, volume, type, date_trunc('millisecond', trade_ts) as trade_ts,
       date_trunc('millisecond', ingestion_ts) as ingestion_ts,
       to_json(trade_conditions)::varchar as conditions_text
from trade_log
"""
