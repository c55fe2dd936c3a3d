"""Plans over each symbol's price series: bars, window aggregates and indicators."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import backtests, bars, indicators, trade_context
from tickloom.plans.sql_views import (
    CLOSES_CTE,
    FIRST_PRICE,
    TRADE_WINDOW_SPEC,
    LAST_PRICE,
    PRICED_CTE,
    slot,
)
from tickloom.sources.captures import read_capture, read_trades


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLCV bars at intervals from 10 seconds to one day.

    One row per symbol, interval and bar with a priced trade. Late trades are assigned to bars by
    event time.
    """
    return bars.candles(read_trades(spark, data_dir))


CANDLES_SQL = f"""
with {PRICED_CTE}
select symbol, width_seconds, {slot("trade_ts", "width_seconds")} as bar_start,
       {FIRST_PRICE} as open_price, max(price) as high_price, min(price) as low_price,
       {LAST_PRICE} as close_price, count(*) as trade_count, sum(volume) as volume,
       sum(notional) / sum(volume) as vwap, avg(notional) as avg_price_x_volume
from (select *, unnest([10, 60, 300, 3600, 86400]) as width_seconds from priced) group by all
"""


def notional_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build notional bars, starting a new bar for every 10,000 units of traded value.

    One row per symbol and bar. Trades are not split across bars, so a large trade leaves a gap in
    the bar numbers.
    """
    return bars.notional_bars(read_trades(spark, data_dir))


NOTIONAL_BARS_SQL = f"""
with {PRICED_CTE},
summed as (
    select *, ceil(notional)::hugeint as units,
           sum(ceil(notional)::hugeint) over ({TRADE_WINDOW_SPEC}) as so_far
    from priced
)
select symbol, ((so_far - units) // 10000)::bigint as bar_no, min(trade_ts) as first_ts,
       max(trade_ts) as last_ts, {FIRST_PRICE} as open_price, max(price) as high_price,
       min(price) as low_price, {LAST_PRICE} as close_price, count(*) as trade_count,
       sum(units)::bigint as amount
from summed group by all
"""


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP), which is robust to bursts of trades.

    One row per symbol and hour with a priced trade. The last price before each hour is carried
    forward to its start.
    """
    return bars.compute_time_weighted_prices(read_trades(spark, data_dir))


TIME_WEIGHTED_PRICE_SQL = f"""
with {PRICED_CTE},
holds as (
    select symbol, price, epoch_us(trade_ts) as since,
           lead(epoch_us(trade_ts), 1, 9000000000000000000) over ({TRADE_WINDOW_SPEC}) as until
    from priced
),
hours as (select distinct symbol, epoch_us({slot("trade_ts", 3600)}) as opens from priced),
overlaps_hour as (
    select hours.symbol, opens, price,
           least(until, opens + 3600000000) - greatest(since, opens) as held
    from hours join holds
      on holds.symbol = hours.symbol and since < opens + 3600000000 and until > opens
)
select symbol, make_timestamp(opens) as hour_start, (sum(held) // 1000)::bigint as covered_ms,
       sum(price * held) / sum(held) as twap
from overlaps_hour group by all
"""


def filled_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol to one price per minute, for tools that need evenly spaced series.

    Minutes without trades are forward-filled from the last close for up to 30 minutes;
    ``age_minutes`` is the age of that close.
    """
    return bars.filled_price_grid(read_trades(spark, data_dir))


FILLED_PRICE_GRID_SQL = f"""
with {CLOSES_CTE},
carried as (
    select symbol, minute_start + to_minutes(age) as minute_start, close_price as price,
           age::int as age_minutes, if(age = 0, trade_count, 0) as trade_count
    from (select *, unnest(range(31)) as age from closes)
)
select * from carried where minute_start <= (select max(minute_start) from closes)
qualify age_minutes = min(age_minutes) over (partition by symbol, minute_start)
"""


def order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate buy and sell volume per minute using the tick rule.

    One row per symbol and minute. An uptick is a buy, a downtick is a sell, and an unchanged price
    inherits the previous trade's side.
    """
    return bars.order_flow(read_trades(spark, data_dir))


ORDER_FLOW_SQL = f"""
with {PRICED_CTE},
ticks as (
    select *, nullif(sign(price - lag(price) over ({TRADE_WINDOW_SPEC})), 0) as tick from priced
),
sided as (select *, last_value(tick ignore nulls) over ({TRADE_WINDOW_SPEC}) as side from ticks)
select symbol, {slot("trade_ts", 60)} as minute_start, count(*) filter (side > 0) as buy_count,
       count(*) filter (side < 0) as sell_count, count(*) filter (side is null) as unsigned_count,
       sum(if(side > 0, volume, 0)) as buy_volume, sum(if(side < 0, volume, 0)) as sell_volume,
       buy_volume / nullif(buy_volume + sell_volume, 0) as buy_share
from sided group by 1, 2
"""


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running daily volume-weighted average price (VWAP) at each trade.

    One row per priced trade. The cumulative sums include the current trade and reset at midnight
    UTC.
    """
    return trade_context.running_vwap(read_trades(spark, data_dir))


RUNNING_VWAP_SQL = f"""
with {PRICED_CTE}
select write_id, symbol, trade_ts, price, sum(volume) over w as day_volume,
       sum(notional) over w / sum(volume) over w as vwap
from priced window w as (partition by symbol, trade_ts::date order by trade_ts, write_id)
"""


def trailing_average_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics over a trailing 60-second window for each trade.

    One row per priced trade, with the count, mean notional and price range of its symbol's trades
    in the window. Both bounds are inclusive.
    """
    return trade_context.compute_trailing_average(read_trades(spark, data_dir))


TRAILING_AVERAGE_NOTIONAL_SQL = f"""
with {PRICED_CTE}
select write_id, symbol, trade_ts, count(*) over w as span_count,
       avg(notional) over w as avg_price_x_volume,
       max(price) over w as high_price, min(price) over w as low_price
from priced
window w as (partition by symbol order by epoch_us(trade_ts) range 60000000 preceding)
"""


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute markouts at 1, 10 and 60 seconds to measure each trade's price impact.

    One row per priced trade. If no later trade falls within a horizon, the last price in the
    trade's own millisecond is used.
    """
    return trade_context.compute_markouts(read_trades(spark, data_dir))


TRADE_MARKOUTS_SQL = f"""
with {PRICED_CTE},
instants as (
    select symbol, trade_ts, {LAST_PRICE} as price,
           sum(count(*)) over (partition by symbol order by trade_ts) as so_far
    from priced group by symbol, trade_ts
)
select t.write_id, t.symbol, t.trade_ts, t.price, a.price as price_1s, b.price as price_10s,
       c.price as price_60s, (c.so_far - own.so_far)::bigint as later_count
from priced t
join instants own on own.symbol = t.symbol and own.trade_ts = t.trade_ts
asof join instants a on a.symbol = t.symbol and t.trade_ts + interval 1 second >= a.trade_ts
asof join instants b on b.symbol = t.symbol and t.trade_ts + interval 10 second >= b.trade_ts
asof join instants c on c.symbol = t.symbol and t.trade_ts + interval 60 second >= c.trade_ts
"""


def trades_against_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's notional with the running average shown on the dashboard at the time.

    One row per priced trade, as-of joined to the latest finite snapshot at or before it, if any.
    """
    snapshots = read_capture(spark, data_dir, "avg_snapshots")
    return trade_context.asof_join_averages(read_trades(spark, data_dir), snapshots)


TRADES_AGAINST_AVERAGE_SQL = f"""
with {PRICED_CTE},
shown as (
    select symbol, ingestion_ts as snapshot_ts, last(avg_price_x_volume order by uuid) as average
    from avg_snapshots where isfinite(avg_price_x_volume) group by all
)
select write_id, t.symbol, trade_ts, notional, snapshot_ts, average as avg_price_x_volume,
       if(average > 0, notional / average, null) as size_ratio
from priced t asof left join shown s on s.symbol = t.symbol and trade_ts >= snapshot_ts
"""


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the mean of 20 closes, plus or minus two standard deviations.

    One row per symbol and traded minute from the 20th on. Minutes without trades are skipped.
    """
    return indicators.price_bands(read_trades(spark, data_dir))


PRICE_BANDS_SQL = f"""
with {CLOSES_CTE}
select symbol, minute_start, close_price, avg(close_price) over w as middle_band,
       middle_band + 2 * stddev_pop(close_price) over w as upper_band,
       middle_band - 2 * stddev_pop(close_price) over w as lower_band
from closes window w as (partition by symbol order by minute_start rows 19 preceding)
qualify count(*) over w = 20
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown.

    One row per symbol: the peak, the subsequent trough, and the time of recovery, if any.
    """
    return indicators.max_drawdown(read_trades(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
with {PRICED_CTE},
falls as (
    select *, row_number() over w as trade_no, max(price) over w as peak
    from priced window w as ({TRADE_WINDOW_SPEC})
),
troughs as (
    select * from falls
    qualify row_number() over (partition by symbol order by price / peak, trade_no) = 1
)
select symbol,
       (select min(trade_ts) from falls f where f.symbol = t.symbol and f.price = t.peak)
           as peak_ts,
       peak as peak_price, trade_ts as trough_ts, price as trough_price,
       1 - price / peak as drawdown,
       (select min(trade_ts) from falls f
        where f.symbol = t.symbol and f.trade_no > t.trade_no and f.price >= t.peak
          and t.price < t.peak) as recovered_ts
from troughs t
"""


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price EMAs with spans of 12 and 26 trades, whose crossovers signal trend changes.

    One row per priced trade. Both EMAs are seeded with the symbol's first price and never reset.
    """
    return indicators.compute_emas(read_trades(spark, data_dir))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI, 0 to 100) from one-minute closes.

    One row per symbol and traded minute from the 15th on. The RSI is 50 if the price has not moved.
    """
    return indicators.compute_rsi(read_trades(spark, data_dir))


def price_move_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price moves of 1% or more from an anchor price.

    One row per trade that reaches the threshold; its price becomes the new anchor. The initial
    anchor is the symbol's first price.
    """
    return indicators.detect_price_moves(read_trades(spark, data_dir))


def backtest_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a breakout strategy on every symbol with lookbacks of 5, 20 and 60 traded minutes.

    One row per position, entered at the close after a new high and exited at the close after a new
    low, with the compounded equity to date. Open positions have no exit and no equity.
    """
    return backtests.backtest_breakout_positions(read_trades(spark, data_dir))
