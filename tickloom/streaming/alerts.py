"""Alerts on price jumps between consecutive live trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.values import is_positive
from tickloom.operators.keyed import last_per_key
from tickloom.operators.messages import extract_complete_trades
from tickloom.operators.series import Series, running_max
from tickloom.runtime import cached
from tickloom.sources.table import TableSpec
from tickloom.streaming.history import SEEN_MESSAGES, filter_unseen_messages
from tickloom.streaming.job import StreamJob

_TICK_SCHEMA = "message_id bigint, trade_index int, symbol string, trade_ts timestamp, price double"
_ARRIVAL_ORDER = ("sequence", "trade_index")

ALERTS = TableSpec(f"{_TICK_SCHEMA}, previous_price double", time="trade_ts")
LAST_TICKS = TableSpec(_TICK_SCHEMA, keys=("symbol",), version=("trade_ts",))


class PriceJumpAlerts(StreamJob):
    """Emit an alert when a price is at least ``up`` or at most ``down`` times the previous price.

    Each message is processed once, in the batch where it first arrives. Within a batch, messages
    are ordered by the ``sequence`` column if present, otherwise by message ID.

    A trade older than one already seen for its symbol is stale and ignored. The previous trade is
    therefore a running maximum over event time and arrival order. Unlike per-symbol state, this
    can be distributed across tasks for a hot symbol.
    """

    every = "5 seconds"

    def __init__(
        self, spark: SparkSession, folder: str, up: float = 1.02, down: float = 0.98
    ) -> None:
        super().__init__(spark, folder)
        self.up, self.down = up, down
        self.alerts = self.table("alerts", ALERTS)
        self.last_ticks = self.table("last_ticks", LAST_TICKS)
        self.seen = self.table("seen_messages", SEEN_MESSAGES)

    def prepare(self, messages: DataFrame) -> DataFrame:
        if "sequence" in messages.columns:
            return messages
        return messages.withColumn("sequence", F.array("message_id"))

    def write(self, batch: DataFrame, token: str) -> None:
        ticks = (
            extract_complete_trades(
                filter_unseen_messages(batch, self.seen), "message_id", "sequence"
            )
            .where(is_positive("price"))
            .select("message_id", *_ARRIVAL_ORDER, "symbol", "trade_ts", "price")
        )
        with cached(ticks):
            if not self.alerts.has(token):
                self.alerts.add(self._jumps(ticks), token)
            latest_ticks = last_per_key(
                ticks, ["symbol"], ["trade_ts", *_ARRIVAL_ORDER]
            )
            self.last_ticks.add(latest_ticks, token)
        self.seen.add(
            filter_unseen_messages(batch.select("message_id", "arrival_ts"), self.seen),
            token,
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("day")

    def _jumps(self, ticks: DataFrame) -> DataFrame:
        # An empty sequence sorts first, placing stored ticks before those in this batch.
        stored_ticks = self.last_ticks.read().withColumn(
            "sequence", F.array().cast("array<bigint>")
        )
        previous_tick = running_max(
            F.struct("trade_ts", *_ARRIVAL_ORDER, "price"), inclusive=False
        )
        price_ratio = F.col("price") / F.col("before.price")
        return (
            Series.of(
                ticks.unionByName(stored_ticks),
                ["symbol"],
                _ARRIVAL_ORDER,
                spread_like=ticks,
            )
            .scan(before=previous_tick)
            .rows.where(F.col("trade_ts") >= F.col("before.trade_ts"))
            .where((price_ratio >= self.up) | (price_ratio <= self.down))
            .withColumn("previous_price", F.col("before.price"))
        )
