"""Schemas for feed messages and for the data captured at each pipeline stage."""

WIRE_TRADE_TYPE = "struct<c:array<string>,p:double,s:string,t:bigint,v:double>"
MESSAGE_SCHEMA = f"data array<{WIRE_TRADE_TYPE}>, type string"

FEED_FRAMES_SCHEMA = (
    "frame_id bigint, connection_id bigint, received_ts timestamp, payload string"
)
TOPIC_APPENDS_SCHEMA = "partition_id bigint, record_offset bigint, append_ts timestamp"
TOPIC_RECORDS_SCHEMA = f"{TOPIC_APPENDS_SCHEMA}, value binary"
TRADE_MESSAGES_SCHEMA = f"message_id bigint, arrival_ts timestamp, {MESSAGE_SCHEMA}"
TRADE_LOG_SCHEMA = (
    "write_id bigint, uuid string, trade_conditions array<string>, price double, symbol string, "
    "trade_ts timestamp, ingestion_ts timestamp, volume double, type string"
)
AVG_SNAPSHOTS_SCHEMA = (
    "uuid string, symbol string, avg_price_x_volume double, ingestion_ts timestamp"
)

CAPTURE_SCHEMAS = {
    "feed_frames": FEED_FRAMES_SCHEMA,
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "topic_appends": TOPIC_APPENDS_SCHEMA,
    "trade_messages": TRADE_MESSAGES_SCHEMA,
    "trade_log": TRADE_LOG_SCHEMA,
    "avg_snapshots": AVG_SNAPSHOTS_SCHEMA,
    "uuid_lookups": "lookup_id bigint, uuid string",
    "subscriptions": "ticker string, list_name string, validate_tickers int",
    "symbol_lookups": (
        "ticker string, "
        "results array<struct<description:string,display_symbol:string,symbol:string,type:string>>"
    ),
    "symbol_aliases": "alias string, symbol string",
    "chart_requests": (
        "request_id bigint, requested_ts timestamp, source_table string, choice string, "
        "wait_minutes int"
    ),
    "panel_targets": (
        "target_id bigint, panel_id bigint, series_name string, metric string, symbol string, "
        "min_interval_ms int, max_points int"
    ),
}
