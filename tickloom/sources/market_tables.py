"""Specs for the trades and averages tables, written by the processor and read by dashboards."""

from dataclasses import replace

from tickloom.operators.trades import TRADE_KEY
from tickloom.sources.table import TableSpec

# Trades are deduplicated by symbol and millisecond, keeping the highest `write_order`: the trade's
# position in the topic (append time, partition, offset and index within its message).
# A batch-loaded row inherits the position of the row it replaces, if any. It therefore supersedes
# that row as the later commit, and is itself superseded by the key's next trade in the topic.
TRADES = TableSpec(
    "symbol string, trade_ts timestamp, price double, volume double, "
    "trade_conditions array<string>, type string, uuid string, ingestion_ts timestamp, "
    "write_order array<bigint>",
    keys=TRADE_KEY,
    version=("write_order",),
    time="trade_ts",
    date="trade_date",
    sort=("symbol", "trade_ts"),
    keeps_versions=True,
)

AVERAGE_HISTORY = TableSpec(
    "symbol string, trade_count bigint, avg_price_x_volume double, uuid string, "
    "ingestion_ts timestamp",
    time="ingestion_ts",
    date="ingestion_date",
    sort=("symbol", "ingestion_ts"),
)

# Average history by append-time interval. A late record updates its own interval and all later
# ones, so each row stores its interval's sum and the preceding cumulative totals.
INTERVAL_HISTORY = replace(
    AVERAGE_HISTORY,
    schema=f"{AVERAGE_HISTORY.schema}, own_sum double, count_before bigint, sum_before double",
    keys=("ingestion_ts", "symbol"),
)
