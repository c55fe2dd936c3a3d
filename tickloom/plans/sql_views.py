"""Common table expressions shared by the plans' DuckDB queries. They assume a UTC session."""


def slot(ts: str, seconds: int | str) -> str:
    """Return SQL for the start of the epoch-aligned time bucket containing ``ts``."""
    width = f"({seconds} * 1000000::bigint)"
    return f"make_timestamp(epoch_us({ts}) - (epoch_us({ts}) % {width} + {width}) % {width})"


def millis(start: str, end: str) -> str:
    """Return SQL for the milliseconds from ``start`` to ``end``, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) * 0.001)::bigint"


STORED_CTE = """stored as (
    select * from trade_log
    qualify row_number() over (partition by symbol, trade_ts order by write_id desc) = 1
)"""

PRICED_CTE = """priced as (
    select *, price * volume as notional from trade_log
    where isfinite(price) and price > 0 and isfinite(volume) and volume > 0
)"""

TRADE_WINDOW_SPEC = "partition by symbol order by trade_ts, write_id"
FIRST_PRICE = "first(price order by trade_ts, write_id)"
LAST_PRICE = "last(price order by trade_ts, write_id)"

CLOSES_CTE = f"""{PRICED_CTE},
closes as (
    select symbol, {slot("trade_ts", 60)} as minute_start, {LAST_PRICE} as close_price,
           count(*) as trade_count
    from priced group by all
)"""

RETURNS_CTE = f"""{CLOSES_CTE},
returns as (
    select a.symbol, a.minute_start, ln(a.close_price / b.close_price) as r
    from closes a join closes b
      on a.symbol = b.symbol and a.minute_start = b.minute_start + interval 1 minute
    where abs(r) <= 0.5
)"""

PAIR_PATTERN = "'([A-Z0-9]+):([A-Z0-9]+)-([A-Z0-9]+)'"

ACTIVE_SUBSCRIPTIONS_CTE = """listed as (
    select distinct ticker from (select ticker, unnest(results) as result from symbol_lookups)
    where result.symbol = ticker
),
in_force as (
    select distinct list_name, ticker from subscriptions
    where ticker is not null
      and (validate_tickers is distinct from 1 or ticker in (select ticker from listed))
)"""

VALID_TIMESTAMP_FILTER = "t between 0 and 253402300799999"

RECEIVED_CTE = f"""elements as (
    select message_id, arrival_ts, type, (generate_subscripts(data, 1) - 1)::int as trade_index,
           unnest(data, max_depth := 2)
    from trade_messages
),
received as (
    select *, make_timestamp(t * 1000) as trade_ts from elements
    where p is not null and s is not null and v is not null and {VALID_TIMESTAMP_FILTER}
),
received_priced as (
    select * from received where isfinite(p) and p > 0 and isfinite(v) and v > 0
),
received_last as (
    select * from received
    qualify row_number() over (partition by s, t order by message_id desc, trade_index desc) = 1
)"""

# DuckDB accepts NaN and trailing commas as valid JSON, so tests for those use Python's parser.
FRAMES_CTE = """documents as (
    select *, case when json_valid(payload) then payload::json end as document from feed_frames
),
frame_items as (
    select frame_id, generate_subscripts(items, 1) - 1 as trade_index, unnest(items) as item
    from (select frame_id, json_extract(document, '$.data[*]') as items from documents)
),
misfits as (
    select frame_id from frame_items
    where (
        json_type(item, '$.p') in ('BIGINT', 'UBIGINT', 'DOUBLE')
        and json_type(item, '$.v') in ('BIGINT', 'UBIGINT', 'DOUBLE')
        and json_type(item, '$.s') = 'VARCHAR'
        and json_type(item, '$.t') in ('BIGINT', 'UBIGINT')
        and try_cast(item ->> '$.t' as bigint) is not null
        and coalesce(json_type(item, '$.c'), 'NULL') in ('NULL', 'ARRAY')
        and list_has_all(['NULL', 'VARCHAR'], json_type(item, '$.c[*]'))
    ) is not true
),
verdicts as (
    select *,
        case when document is null then 'not_json'
             when json_type(document) <> 'OBJECT' then 'not_object'
             when json_type(document, '$.data') is distinct from 'ARRAY' then 'bad_data'
             when json_type(document, '$.type') is distinct from 'VARCHAR' then 'bad_type'
             when frame_id in (select frame_id from misfits) then 'bad_trade'
             else 'valid' end as verdict
    from documents
),
frames as (
    select *,
        case when verdict = 'valid' then json_array_length(document, '$.data')::bigint end
            as trade_count,
        case when json_type(document, '$.type') = 'VARCHAR' then document ->> '$.type' end as type
    from verdicts
),
frame_trades as (
    select frame_id, received_ts, type, trade_index, item ->> '$.s' as s,
           try_cast(item ->> '$.t' as bigint) as t, try_cast(item ->> '$.p' as double) as p,
           try_cast(item ->> '$.v' as double) as v,
           case when json_type(item, '$.c') = 'ARRAY' then item ->> '$.c[*]' end as c
    from frames join frame_items using (frame_id) where verdict = 'valid'
)"""

FRAME_KEYS_CTE = f"""{FRAMES_CTE},
frame_keys as (
    select *, make_timestamp(t * 1000) as trade_ts from frame_trades where {VALID_TIMESTAMP_FILTER}
    qualify row_number() over (partition by s, t order by frame_id desc, trade_index desc) = 1
)"""
