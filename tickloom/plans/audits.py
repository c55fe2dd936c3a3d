"""Plans that audit the write log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics import capacity, log_quality
from tickloom.jobs import intake
from tickloom.plans.sql_views import (
    TRADE_WINDOW_SPEC,
    RECEIVED_CTE,
    STORED_CTE,
    millis,
    slot,
)
from tickloom.runtime import new_run_folder
from tickloom.sources.captures import read_capture, read_log


def upsert_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data loss caused by upserting trades on symbol and millisecond.

    One row per symbol. An overwritten write counts as a repeat if its price and volume match the
    stored row, and as lost otherwise. The received and stored averages explain the discrepancy
    between the table and the running average.
    """
    return log_quality.compute_upsert_losses(read_log(spark, data_dir))


UPSERT_LOSS_REPORT_SQL = f"""
with {STORED_CTE},
writes as (
    select symbol, l.write_id = s.write_id as is_stored,
           l.price is not distinct from s.price and l.volume is not distinct from s.volume
               as is_alike,
           if(isfinite(l.price) and isfinite(l.volume), l.price * l.volume, null) as value
    from trade_log l join stored s using (symbol, trade_ts)
)
select symbol, count(*) as write_count, count(*) filter (is_stored) as stored_count,
       count(*) filter (is_alike and not is_stored) as repeat_count,
       count(*) filter (not is_alike) as lost_count,
       avg(value) as received_avg, avg(value) filter (is_stored) as stored_avg
from writes group by symbol
"""


def trade_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change data capture (CDC) feed for consumers that replicate the keyed table.

    One row per write, classified as ``insert``, ``update`` or ``repeat``, with the full before and
    after images of the row.
    """
    return log_quality.build_change_feed(read_log(spark, data_dir))


TRADE_CHANGE_FEED_SQL = """
select write_id, symbol, trade_ts,
       case when row_number() over w = 1 then 'insert'
            when lag(content) over w is not distinct from content then 'repeat'
            else 'update' end as change,
       price, volume, trade_conditions, type, uuid, ingestion_ts,
       lag(price) over w as old_price, lag(volume) over w as old_volume,
       lag(trade_conditions) over w as old_trade_conditions, lag(type) over w as old_type,
       lag(uuid) over w as old_uuid, lag(ingestion_ts) over w as old_ingestion_ts
from (select *, struct_pack(price, volume, trade_conditions, type) as content from trade_log)
window w as (partition by symbol, trade_ts order by write_id)
"""


def reconcile_messages_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile received messages against stored trades.

    One row per symbol and day, counting the keys whose price and volume match, those that differ,
    and those present on only one side.
    """
    messages = read_capture(spark, data_dir, "trade_messages")
    return log_quality.reconcile(messages, read_log(spark, data_dir))


RECONCILE_MESSAGES_WITH_LOG_SQL = f"""
with {STORED_CTE}, {RECEIVED_CTE}
select coalesce(symbol, s) as symbol, coalesce(stored.trade_ts, r.trade_ts)::date as trade_date,
       count(*) filter (price = p and volume = v) as same_count,
       count(*) filter (symbol = s and (price = p and volume = v) is not true) as different_count,
       count(*) filter (symbol is null) as only_received, count(*) filter (s is null) as only_stored
from stored full join received_last r on symbol = s and stored.trade_ts = r.trade_ts
group by 1, 2
"""


def ingestion_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the lag between trade time and ingestion time.

    One row per symbol and ingestion day. Percentiles use the nearest-rank method, without
    interpolation. A write is late if its lag exceeds 10 seconds.
    """
    return log_quality.compute_lag_percentiles(read_log(spark, data_dir))


INGESTION_LAG_PERCENTILES_SQL = f"""
with days as (
    select symbol, ingestion_ts::date as ingestion_date, count(*) as n,
           list_sort(list({millis("trade_ts", "ingestion_ts")})) as lags
    from trade_log group by all
)
select symbol, ingestion_date, n as write_count, lags[1] as min_ms,
       lags[(50 * n + 99) // 100] as p50_ms, lags[(95 * n + 99) // 100] as p95_ms,
       lags[(99 * n + 99) // 100] as p99_ms, lags[n] as max_ms,
       len(list_filter(lags, lambda lag: lag > 10000)) as late_count
from days
"""


def watermark_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much late data a watermark would drop before enabling one.

    One row per symbol and watermark delay (0, 10, 60 or 600 seconds), counting the writes whose
    10-second window would already have been closed by earlier batches.
    """
    return log_quality.simulate_watermark_losses(read_log(spark, data_dir))


WATERMARK_LOSS_REPORT_SQL = f"""
with fronts as (
    select ingestion_ts, max(max(trade_ts)) over (
        order by ingestion_ts rows between unbounded preceding and 1 preceding
    ) as front
    from trade_log group by ingestion_ts
),
trials as (
    select symbol, front, {slot("trade_ts", 10)} + interval 10 second as window_end,
           unnest([0, 10, 60, 600]) as delay_seconds
    from trade_log join fronts using (ingestion_ts)
)
select symbol, delay_seconds, count(*) as write_count,
       count(*) filter (window_end <= front - to_seconds(delay_seconds)) as lost_count,
       count(distinct window_end) filter (window_end <= front - to_seconds(delay_seconds))
           as windows_hit
from trials group by all
"""


def symbol_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five minutes between a symbol's trades.

    One row per gap. A gap with no writes for any other symbol indicates a feed outage.
    """
    return log_quality.symbol_silences(read_log(spark, data_dir))


SYMBOL_SILENCES_SQL = f"""
with counted as (
    select distinct symbol, trade_ts, rank() over (order by trade_ts) - 1 as earlier,
           count(*) over (order by trade_ts) as so_far
    from trade_log
)
select symbol, lag(trade_ts) over w as silent_from, trade_ts as silent_until,
       {millis("lag(trade_ts) over w", "trade_ts")} as silent_ms,
       earlier - lag(so_far) over w as market_writes
from counted window w as (partition by symbol order by trade_ts)
qualify silent_until > silent_from + interval 5 minute
"""


def screen_bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trades into valid and rejected rows, and return the rejected ones.

    One row per rejected trade. A trade is rejected if its price or volume is not finite and
    positive, its timestamp is more than a week before or 10 seconds after ingestion, or its price
    is more than double or less than half the centered 11-trade rolling median.
    """
    ticks = intake.split_ticks(
        read_log(spark, data_dir), new_run_folder(spark, "screened-ticks")
    )
    return ticks.where(F.col("outcome") == "rejected").select(
        "write_id", "symbol", "trade_ts", "price", "reason", "median_price"
    )


SCREEN_BAD_TICKS_SQL = f"""
with tested as (
    select write_id, symbol, trade_ts, price,
        case when (isfinite(price) and price > 0) is not true then 'bad_price'
             when (isfinite(volume) and volume > 0) is not true then 'bad_volume'
             when trade_ts < ingestion_ts - interval 168 hour
               or trade_ts > ingestion_ts + interval 10 second then 'bad_time' end as reason
    from trade_log
)
select *, null::double as median_price from tested where reason is not null
union all
select * replace ('spike' as reason), quantile_disc(price, 0.5) over (
    {TRADE_WINDOW_SPEC} rows between 5 preceding and 5 following
) as median_price
from tested where tested.reason is null qualify price > 2 * median_price or price < median_price / 2
"""


def batch_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between the trade query's batches and classify each as a stall or an idle feed.

    One row per gap longer than 12 seconds, with write counts for the batch that follows it.
    """
    return capacity.batch_stalls(read_log(spark, data_dir))


BATCH_STALLS_SQL = f"""
with pauses as (
    select lag(ingestion_ts) over (order by ingestion_ts) as paused_ts, ingestion_ts as resumed_ts
    from (select distinct ingestion_ts from trade_log)
    qualify resumed_ts > paused_ts + interval 12 second
)
select paused_ts, resumed_ts, {millis("paused_ts", "resumed_ts")} as pause_ms,
       count(*) as write_count, count(*) filter (trade_ts > paused_ts) as new_count,
       count(*) filter (trade_ts > paused_ts and trade_ts < resumed_ts - interval 5 second)
           as waited_count,
       if(2 * waited_count > new_count, 'held_up', 'idle') as cause
from pauses join trade_log on ingestion_ts = resumed_ts group by paused_ts, resumed_ts
"""


def store_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's wide-column partition size and the days until it exceeds 100 MB.

    One row per symbol. A partition with few days left needs a time bucket in its partition key or
    a retention policy.
    """
    return capacity.estimate_partition_sizes(read_log(spark, data_dir))


STORE_PARTITION_SIZES_SQL = f"""
with {STORED_CTE},
days as (
    select symbol, count(*) as trades,
           sum(48 + strlen(concat(to_json(trade_conditions), type)))::bigint as bytes
    from stored group by symbol, trade_ts::date
)
select symbol, sum(trades)::bigint as stored_trades, sum(bytes)::bigint as stored_bytes,
       max(bytes) as busiest_day_bytes,
       greatest(104857600 - stored_bytes, 0) // busiest_day_bytes as days_left
from days group by symbol
"""
