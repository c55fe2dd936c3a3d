"""Plans that replay captured messages through one streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.plans.sql_views import RECEIVED_CTE, slot
from tickloom.runtime import new_run_folder
from tickloom.sources.captures import read_capture, stream_capture
from tickloom.streaming.alerts import PriceJumpAlerts
from tickloom.streaming.bursts import TradingBursts
from tickloom.streaming.deduplicate import MessageDeduplicator
from tickloom.streaming.freshness import AverageFreshness
from tickloom.streaming.intake import replay_in_order
from tickloom.streaming.recovery import simulate_crash
from tickloom.streaming.symbol_state import FrequentLotSizes, LastPrices
from tickloom.streaming.trade_log import TradeLog
from tickloom.streaming.windows import (
    LiveCandles,
    SlidingVwap,
    TumblingAverage,
    WatermarkedAverage,
)

_WATERMARK_BATCHES = 8


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_capture(spark, data_dir, "trade_messages")


def resume_trade_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every trade exactly once, despite a simulated crash between a batch's write and commit.

    One row per message and trade index, with a deterministic UUID. Redeliveries are deduplicated,
    and distinct trades in the same millisecond are all retained.
    """
    job = TradeLog(spark, new_run_folder(spark, "trade-log"))
    simulate_crash(job, _stream_messages(spark, data_dir))
    restarted_job = TradeLog(spark, job.folder)
    restarted_job.catch_up(_stream_messages(spark, data_dir))
    return restarted_job.read()


RESUME_TRADE_LOG_STREAM_SQL = f"""
with {RECEIVED_CTE},
logged as (
    select distinct *, md5(concat_ws('|', 'message', message_id, trade_index)) as h from received
)
select message_id, trade_index, s as symbol, trade_ts, p as price, v as volume,
       c as trade_conditions, type,
       concat_ws('-', h[1:8], h[9:12], '3' || h[14:16], '8' || h[18:20], h[21:32]) as uuid
from logged
"""


def deduplicate_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages so that they are not double-counted in the averages.

    One row per retained message. A message is a duplicate if it repeats an ID, or has the same
    content as a message with a lower ID that arrived within 10 seconds of it.
    """
    job = MessageDeduplicator(spark, new_run_folder(spark, "deduplicate"))
    job.catch_up(_stream_messages(spark, data_dir))
    element_count = F.array_size("data").cast("bigint").alias("element_count")
    return job.read().select("message_id", "arrival_ts", "type", element_count)


DEDUPLICATE_MESSAGES_STREAM_SQL = """
with messages as (select distinct * from trade_messages)
select message_id, arrival_ts, type, len(data) as element_count
from messages m
where not exists (
    select 1 from messages o
    where len(m.data) > 0 and o.message_id < m.message_id
      and o.data is not distinct from m.data and o.type is not distinct from m.type
      and abs(epoch_us(o.arrival_ts) - epoch_us(m.arrival_ts)) <= 10000000
)
"""


def tumbling_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price times volume over 10-second tumbling event-time windows.

    One row per symbol and window. Trades that arrive 10 seconds or more after their window ends are
    routed to a separate late-data table.
    """
    job = TumblingAverage(spark, new_run_folder(spark, "tumbling-average"))
    job.catch_up(_stream_messages(spark, data_dir))
    return job.read()


TUMBLING_AVERAGE_STREAM_SQL = f"""
with {RECEIVED_CTE}
select s as symbol, {slot("trade_ts", 10)} as window_start, count(*) as trade_count,
       avg(p * v) as avg_price_x_volume
from received where arrival_ts < window_start + interval 20 second group by all
"""


def watermarked_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit finalized 10-second averages for append-only consumers.

    One row per symbol and window closed by a 10-second watermark; the latest windows remain open.
    Messages are replayed in arrival order, in at least eight batches. Trades behind the watermark
    are dropped, and those timestamped more than a minute after arrival go to a separate table.
    """
    job = WatermarkedAverage(spark, new_run_folder(spark, "watermarked-average"))
    messages = read_capture(spark, data_dir, "trade_messages")
    order = ["arrival_ts", "message_id"]
    job.catch_up(
        replay_in_order(messages, order, f"{job.folder}/inbox", _WATERMARK_BATCHES)
    )
    return job.read()


# Batch N drops late rows using the watermark of batch N-1, which is based on trades up to N-2.
WATERMARKED_AVERAGE_STREAM_SQL = f"""
with trade_messages as (
    select * replace (
        (row_number() over (order by arrival_ts, message_id) - 1)
            // ceil(count(*) over () / {_WATERMARK_BATCHES})::bigint as message_id
    )
    from main.trade_messages
),
{RECEIVED_CTE},
timely as (
    select *, max(trade_ts) over (
        order by message_id range between unbounded preceding and 2 preceding
    ) as newest_before
    from received where trade_ts <= arrival_ts + interval 1 minute
)
select s as symbol, {slot("trade_ts", 10)} as window_start, count(*) as trade_count,
       avg(p * v) as avg_price_x_volume
from timely
where window_start + interval 20 second <= (select max(trade_ts) from timely)
  and (window_start + interval 20 second <= newest_before) is not true
group by all
"""


def sliding_vwap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted average price over one-minute windows sliding every 10 seconds.

    One row per symbol and window with a priced trade. Each trade contributes to six windows,
    regardless of how late it arrives.
    """
    job = SlidingVwap(spark, new_run_folder(spark, "sliding-vwap"))
    job.catch_up(_stream_messages(spark, data_dir))
    return job.read()


SLIDING_VWAP_STREAM_SQL = f"""
with {RECEIVED_CTE}
select s as symbol, {slot("trade_ts", 10)} - to_seconds(back) as window_start,
       count(*) as trade_count, sum(v) as volume, sum(p * v) / sum(v) as vwap
from (select *, unnest(range(0, 60, 10)) as back from received_priced) group by all
"""


def candles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update one-minute OHLCV candles incrementally as messages arrive.

    One row per symbol and minute with a priced trade. A late trade updates its candle and can
    change the open price; redeliveries have no effect.
    """
    job = LiveCandles(spark, new_run_folder(spark, "live-candles"))
    job.catch_up(_stream_messages(spark, data_dir))
    return job.read()


CANDLES_STREAM_SQL = f"""
with {RECEIVED_CTE}
select s as symbol, {slot("trade_ts", 60)} as minute_start,
       first(p order by t, message_id, trade_index) as open_price,
       max(p) as high_price, min(p) as low_price,
       last(p order by t, message_id, trade_index) as close_price,
       sum(v) as volume, count(*) as trade_count
from (select distinct * from received_priced) group by all
"""


def trading_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades into bursts of continuous activity.

    One row per burst. A gap longer than 10 seconds ends a burst, and a late trade that falls in the
    gap can merge two bursts.
    """
    job = TradingBursts(spark, new_run_folder(spark, "trading-bursts"))
    job.catch_up(_stream_messages(spark, data_dir))
    return job.read()


TRADING_BURSTS_STREAM_SQL = f"""
with {RECEIVED_CTE},
paused as (
    select *, coalesce(t - lag(t) over (partition by s order by t) > 10000, true) as starts
    from received_priced
),
numbered as (select *, sum(starts::int) over (partition by s order by t) as burst from paused)
select s as symbol, min(trade_ts) as first_ts, max(trade_ts) as last_ts, count(*) as trade_count,
       sum(p * v) as notional
from numbered group by s, burst
"""


def price_jump_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on price jumps of 2% or more, replaying the messages in order across a restart.

    One row per alert. Trades are compared in arrival order; out-of-order trades older than their
    symbol's latest trade are ignored.
    """
    run_dir = new_run_folder(spark, "price-jumps")
    messages = read_capture(spark, data_dir, "trade_messages")
    replay_stream = replay_in_order(
        messages, ["message_id"], f"{run_dir}/inbox", min_batches=2
    )
    simulate_crash(PriceJumpAlerts(spark, run_dir), replay_stream)
    PriceJumpAlerts(spark, run_dir).catch_up(replay_stream)
    return PriceJumpAlerts(spark, run_dir).read()


PRICE_JUMP_ALERTS_STREAM_SQL = f"""
with {RECEIVED_CTE},
fresh as (
    select * from (select distinct * from received where isfinite(p) and p > 0)
    qualify t = max(t) over (partition by s order by message_id, trade_index)
)
select message_id, trade_index, s as symbol, trade_ts, p as price,
       lag(p) over (partition by s order by message_id, trade_index) as previous_price
from fresh qualify p / previous_price >= 1.02 or p / previous_price <= 0.98
"""


def last_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a quote board with each symbol's latest trade and that day's high and low.

    One row per symbol, with its alias if it has one. Late trades can update the high or low but
    never overwrite a newer price.
    """
    aliases = read_capture(spark, data_dir, "symbol_aliases")
    job = LastPrices(spark, new_run_folder(spark, "last-prices"), aliases)
    job.catch_up(_stream_messages(spark, data_dir))
    return job.read()


LAST_PRICE_STREAM_SQL = f"""
with {RECEIVED_CTE}
select s as symbol, trade_ts, p as price, v as volume,
       max(p) over (partition by s, trade_ts::date) as day_high,
       min(p) over (partition by s, trade_ts::date) as day_low,
       (select min(alias) from symbol_aliases a where a.symbol = s) as alias
from received where isfinite(p) and p > 0
qualify row_number() over (partition by s order by t desc, message_id desc, trade_index desc) = 1
"""


def frequent_lot_sizes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect round lots and repeated orders with a fixed-size heavy-hitters sketch per symbol.

    One row per symbol and frequent lot size, for symbols with at least 50 trades. Every size with a
    frequency above 2% of the symbol's trades is included, and none below 1%.
    """
    job = FrequentLotSizes(spark, new_run_folder(spark, "lot-sizes"))
    job.catch_up(_stream_messages(spark, data_dir))
    return job.read()


def average_freshness_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of the average query's output relative to the trade query.

    One row per symbol and write batch, joined to the first average snapshot written within the next
    30 seconds. Rows with no matching snapshot are flagged as stale.
    """
    job = AverageFreshness(spark, new_run_folder(spark, "average-freshness"))
    job.catch_up(
        stream_capture(spark, data_dir, "trade_log"),
        stream_capture(spark, data_dir, "avg_snapshots"),
    )
    return job.read()


AVERAGE_FRESHNESS_STREAM_SQL = """
with writes as (select symbol, ingestion_ts, count(*) as write_count from trade_log group by all)
select w.*, s.ingestion_ts as snapshot_ts, s.avg_price_x_volume, s.uuid is null as is_stale
from writes w left join (select * from avg_snapshots where avg_price_x_volume is not null) s
  on s.symbol = w.symbol
 and s.ingestion_ts between w.ingestion_ts and w.ingestion_ts + interval 30 second
qualify row_number() over (
    partition by w.symbol, w.ingestion_ts order by s.ingestion_ts, s.uuid desc
) = 1
"""
