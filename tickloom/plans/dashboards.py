"""Plans that serve the live charts and the dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import charts
from tickloom.plans.sql_views import STORED_CTE, millis, slot
from tickloom.sources.captures import read_capture, read_log

_REQUESTS = f"""requests as (
    select request_id, requested_ts, source_table, coalesce(symbol, choice) as symbol,
           {slot("requested_ts - to_minutes(coalesce(wait_minutes, 1))", 1)} as bound
    from chart_requests left join symbol_aliases on alias = choice
)"""


def live_chart_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured requests for the price and volume chart.

    One row per request and data point, numbered in time order. Each request specifies an alias or
    a symbol and reads the table as of its request time, reproducing the original response.
    """
    return charts.answer_trade_requests(
        read_capture(spark, data_dir, "chart_requests"),
        read_capture(spark, data_dir, "symbol_aliases"),
        read_log(spark, data_dir),
    )


LIVE_CHART_TRADES_SQL = f"""
with {_REQUESTS},
points as (
    select * from requests join trade_log using (symbol)
    where source_table = 'trades' and ingestion_ts <= requested_ts and trade_ts >= bound
    qualify write_id = max(write_id) over (partition by request_id, trade_ts)
)
select request_id, trade_ts, symbol, ingestion_ts, price, volume, trade_conditions, type, uuid,
       row_number() over (partition by request_id order by trade_ts) as point_no,
       symbol || ' Live' as price_series, symbol || ' Volume' as volume_series
from points
"""


def live_chart_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured requests for the running-average chart.

    One row per request and snapshot written within the request's lookback window, numbered in time
    order.
    """
    return charts.answer_average_requests(
        read_capture(spark, data_dir, "chart_requests"),
        read_capture(spark, data_dir, "symbol_aliases"),
        read_capture(spark, data_dir, "avg_snapshots"),
    )


LIVE_CHART_AVERAGES_SQL = f"""
with {_REQUESTS}
select request_id, uuid, symbol, ingestion_ts, avg_price_x_volume,
       symbol || ' Aggregated' as series_name,
       row_number() over (partition by request_id order by ingestion_ts, uuid) as point_no
from requests join avg_snapshots using (symbol)
where source_table = 'aggregates' and ingestion_ts between bound and requested_ts
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data for all dashboard panels as of the log's latest write.

    One row per series and data point in the last 30 minutes. Panels with a maximum point count or
    a minimum interval are downsampled to the latest point per interval.
    """
    return charts.refresh_panels(
        read_capture(spark, data_dir, "panel_targets"),
        read_log(spark, data_dir),
        read_capture(spark, data_dir, "avg_snapshots"),
    )


DASHBOARD_REFRESH_SQL = f"""
with {STORED_CTE},
points as (
    select symbol, 'price' as metric, ingestion_ts, write_id, '' as uuid, price as value from stored
    union all select symbol, 'volume', ingestion_ts, write_id, '', volume from stored
    union all select symbol, 'avg_price_x_volume', ingestion_ts, 0, uuid, avg_price_x_volume
    from avg_snapshots
),
drawn as (
    select *, {millis("ingestion_ts", "(select max(ingestion_ts) from trade_log)")} as age,
           greatest(1, min_interval_ms, if(max_points > 0, ceil(1800000 / max_points), 1))::bigint
               as width
    from panel_targets join points using (symbol, metric) where value is not null
)
select target_id, ingestion_ts as point_ts, panel_id, series_name, value as point_value
from drawn where age >= 0 and age < 1800000
qualify row_number() over (
    partition by target_id, age // width order by ingestion_ts desc, write_id desc, uuid desc
) = 1
"""


def price_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each alias's stored trades into named price and volume series for a dual-axis chart.

    Two rows per alias and stored trade. Nulls are preserved to keep the two series aligned.
    """
    aliases = read_capture(spark, data_dir, "symbol_aliases")
    return charts.price_volume_series(aliases, read_log(spark, data_dir))


PRICE_VOLUME_SERIES_SQL = f"""
with {STORED_CTE}
select alias, metric, trade_ts, ingestion_ts, metric || '_' || lower(alias) as series_name,
       if(metric = 'price', price, volume) as point_value
from (
    select *, unnest(['price', 'volume']) as metric from symbol_aliases join stored using (symbol)
)
"""


def average_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alias's full running-average history as a named series.

    One row per alias and snapshot, including snapshots from retried batches.
    """
    aliases = read_capture(spark, data_dir, "symbol_aliases")
    return charts.build_average_series(
        aliases, read_capture(spark, data_dir, "avg_snapshots")
    )


AVERAGE_SERIES_SQL = """
select alias, 'avg_price_x_volume' as metric, uuid, ingestion_ts,
       'avg_price_x_volume_' || lower(alias) as series_name, avg_price_x_volume as point_value
from symbol_aliases join avg_snapshots using (symbol)
"""


def downsample_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's full price history for charting.

    One row per symbol and ingestion-time bucket, with at most 2000 buckets per symbol. Each bucket
    keeps its minimum, maximum and last price, so spikes stay visible.
    """
    return charts.downsample_prices(read_log(spark, data_dir))


DOWNSAMPLE_PRICE_HISTORY_SQL = f"""
with {STORED_CTE},
placed as (
    select *, (select epoch_us(min(ingestion_ts)) from trade_log) as origin,
           1000 * greatest(1000, (
               select {millis("min(ingestion_ts)", "max(ingestion_ts)")} // 2000 + 1 from trade_log
           )) as width
    from stored where isfinite(price)
)
select symbol, make_timestamp(origin + (epoch_us(ingestion_ts) - origin) // width * width)
           as bucket_start,
       count(*) as point_count, min(price) as min_price, max(price) as max_price,
       last(price order by ingestion_ts, write_id) as last_price
from placed group by all
"""


def lookup_trades_by_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up trades and their storage status by UUID.

    One row per lookup: ``stored``, ``overwritten`` by a later write to the same key, or
    ``unknown``. Matching is case-insensitive and requires the full UUID.
    """
    lookups = read_capture(spark, data_dir, "uuid_lookups")
    return charts.look_up_uuids(lookups, read_log(spark, data_dir))


LOOKUP_TRADES_BY_UUID_SQL = """
with writes as (
    select *, translate(uuid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as id,
           write_id = max(write_id) over (partition by symbol, trade_ts) as is_stored
    from trade_log
)
select lookup_id,
       case is_stored when true then 'stored' when false then 'overwritten' else 'unknown' end
           as outcome,
       write_id, symbol, trade_ts, price, volume
from uuid_lookups l left join writes
  on id = translate(l.uuid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
qualify row_number() over (partition by lookup_id order by write_id desc) = 1
"""


def trade_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each symbol's stored trades with sequence numbers for pagination.

    One row per stored trade, numbered from 1 by trade time, with the previous trade's price and
    the time elapsed since that trade.
    """
    return charts.trade_tape(read_log(spark, data_dir))


TRADE_TAPE_SQL = f"""
with {STORED_CTE}
select symbol, trade_ts, price, volume, row_number() over w as trade_no,
       lag(price) over w as previous_price, {millis("lag(trade_ts) over w", "trade_ts")} as gap_ms
from stored window w as (partition by symbol order by trade_ts)
"""
