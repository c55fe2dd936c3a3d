"""Plans for the ingestion layer: tickers, raw frames and the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics import capacity, feed_health
from tickloom.jobs import intake
from tickloom.operators.tickers import active_symbols, check_tickers
from tickloom.plans.sql_views import FRAMES_CTE, ACTIVE_SUBSCRIPTIONS_CTE, millis, slot
from tickloom.runtime import new_run_folder
from tickloom.sources.captures import read_capture


def validate_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each subscription list's tickers to catch typos before they cause data loss.

    One row per list and ticker. The outcome is ``subscribed`` if the symbol lookup returned an
    exact match, ``invalid`` if it did not, and ``unchecked`` if the list disables validation.
    """
    return check_tickers(
        read_capture(spark, data_dir, "subscriptions"),
        read_capture(spark, data_dir, "symbol_lookups"),
    )


VALIDATE_TICKERS_SQL = f"""
with {ACTIVE_SUBSCRIPTIONS_CTE}
select list_name, ticker, ticker in (select ticker from listed) as listed,
       case when bool_or(validate_tickers is distinct from 1) then 'unchecked'
            when ticker in (select ticker from listed) then 'subscribed'
            else 'invalid' end as outcome
from subscriptions where ticker is not null group by list_name, ticker
"""


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare active subscriptions and dashboard aliases against the symbols in the trade log.

    One row per symbol: ``live`` if subscribed with trades, ``silent`` if subscribed without trades,
    ``unsolicited`` if it has trades but no subscription, and ``dead_alias`` if only a dashboard
    alias references it.
    """
    return feed_health.compute_subscription_coverage(
        active_symbols(validate_tickers(spark, data_dir)),
        read_capture(spark, data_dir, "symbol_aliases"),
        read_capture(spark, data_dir, "trade_log"),
    )


SUBSCRIPTION_COVERAGE_SQL = f"""
with {ACTIVE_SUBSCRIPTIONS_CTE},
symbols as (
    select ticker as symbol from in_force
    union select symbol from trade_log union select symbol from symbol_aliases
),
counted as (
    select symbol, symbol in (select ticker from in_force) as is_active,
           (select count(*) from symbol_aliases a where a.symbol = s.symbol) as alias_count,
           (select count(*) from trade_log l where l.symbol = s.symbol) as write_count,
           (select max(ingestion_ts) from trade_log l where l.symbol = s.symbol)
               as last_ingestion_ts
    from symbols s
)
select *, case when is_active then if(write_count > 0, 'live', 'silent')
               else if(write_count > 0, 'unsolicited', 'dead_alias') end as coverage
from counted
"""


def quarantine_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw frames and quarantine invalid ones so that none are silently dropped.

    One row per frame. Invalid frames report their first failed check as the verdict; valid frames
    include their trade count.
    """
    frames = read_capture(spark, data_dir, "feed_frames")
    classified_frames = intake.split_frames(
        frames, new_run_folder(spark, "checked-frames")
    )
    trade_count = F.array_size("data").cast("bigint")
    return classified_frames.select(
        "frame_id", "verdict", trade_count.alias("trade_count")
    )


QUARANTINE_FRAMES_SQL = (
    f"with {FRAMES_CTE} select frame_id, verdict, trade_count from frames"
)


def feed_connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the health of each socket connection to help diagnose data gaps.

    One row per connection, with counts of valid, ping, error and malformed frames, and the longest
    gap between consecutive frames.
    """
    return feed_health.summarize_connection_health(
        read_capture(spark, data_dir, "feed_frames")
    )


FEED_CONNECTION_HEALTH_SQL = f"""
with {FRAMES_CTE},
kinds as (
    select *, case when verdict = 'valid' then 'valid' when type in ('ping', 'error') then type
                   else 'broken' end as kind,
           lag(received_ts) over (partition by connection_id order by received_ts) as before_ts
    from frames
)
select connection_id, min(received_ts) as first_ts, max(received_ts) as last_ts,
       count(*) as frame_count, count(*) filter (kind = 'valid') as valid_count,
       coalesce(sum(trade_count), 0)::bigint as trade_count,
       count(*) filter (kind = 'ping') as ping_count,
       count(*) filter (kind = 'error') as error_count,
       count(*) filter (kind = 'broken') as broken_count,
       max({millis("before_ts", "received_ts")}) as longest_silence_ms
from kinds group by connection_id
"""


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's keys and JSON types to detect upstream schema drift.

    One row per level (message or trade), key and type, with how often and when it was seen. Invalid
    messages are included as long as they are JSON objects.
    """
    return feed_health.detect_schema_drift(read_capture(spark, data_dir, "feed_frames"))


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize a topic dump into nested messages.

    One row per record. If a value does not decode to exactly one message, ``decoded`` is false and
    the raw bytes are written to a dead-letter directory.
    """
    records = read_capture(spark, data_dir, "topic_records")
    decode_results = intake.decode_dump(
        records, new_run_folder(spark, "decoded-records")
    )
    return decode_results.select(
        "partition_id", "record_offset", "decoded", "data", "type"
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing records from gaps in each partition's offsets.

    One row per gap, with the append timestamps on either side to narrow down when it occurred.
    """
    return feed_health.find_offset_gaps(read_capture(spark, data_dir, "topic_records"))


TOPIC_OFFSET_GAPS_SQL = """
select partition_id, lag(record_offset) over w + 1 as first_missing,
       record_offset - 1 as last_missing,
       record_offset - lag(record_offset) over w - 1 as missing_count,
       lag(append_ts) over w as before_ts, append_ts as after_ts
from topic_records
window w as (partition by partition_id order by record_offset)
qualify missing_count > 0
"""


def topic_intake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare topic throughput with the processor's rate limit of 1000 records per batch.

    One row per hour, with the busiest partition's share of records and the peak record counts over
    5-second and 10-second windows.
    """
    return feed_health.compute_ingestion_load(
        read_capture(spark, data_dir, "topic_records")
    )


TOPIC_INTAKE_LOAD_SQL = f"""
with counted as (
    select *, {slot("append_ts", 3600)} as hour_start,
           count(*) over (partition by {slot("append_ts", 3600)}, partition_id) as in_partition,
           count(*) over (partition by {slot("append_ts", 5)}) as in_5s,
           count(*) over (partition by {slot("append_ts", 10)}) as in_10s
    from topic_records
)
select hour_start, count(*) as record_count,
       coalesce(sum(octet_length(value)), 0)::bigint as byte_count,
       count(distinct partition_id) as partition_count,
       max(in_partition) / count(*) as top_partition_share,
       max(in_5s) as peak_5s, max(in_10s) as peak_10s, max(in_10s) / 1000 as limit_use
from counted group by hour_start
"""


def intake_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each query's backlog at 10, 100 and 1000 records per batch to tune the rate limit.

    One row per trigger interval, limit and hour with new records or a carried-over backlog. Reads
    the appends of the high-throughput topic, whose traffic spikes exceed the deployed limit.
    """
    return capacity.simulate_ingestion_backlog(
        read_capture(spark, data_dir, "topic_appends")
    )
