"""Event-time window aggregations over a message stream: averages, VWAP and candles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, SECOND, add_micros, slot_end, slot_start
from tickloom.functions.values import notional
from tickloom.operators.messages import extract_complete_trades
from tickloom.operators.trades import filter_priced_trades
from tickloom.runtime import cached
from tickloom.sources.table import TableSpec
from tickloom.streaming.history import (
    SEEN_MESSAGES,
    upsert_aggregates,
    filter_unseen_messages,
)
from tickloom.streaming.job import StreamJob, write_aggregates


def _build_window_table_spec(start_col: str, value_schema: str) -> TableSpec:
    schema = f"symbol string, {start_col} timestamp, {value_schema}"
    return TableSpec(
        schema, keys=(start_col, "symbol"), time=start_col, sort=(start_col, "symbol")
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


_TICK_SCHEMA = (
    "struct<trade_ts:timestamp,message_id:bigint,trade_index:int,price:double>"
)

WINDOW_TOTALS = _build_window_table_spec(
    "window_start", "trade_count bigint, volume double, notional double"
)
CLOSED_WINDOWS = TableSpec(
    "symbol string, window_start timestamp, trade_count bigint, avg_price_x_volume double",
    time="window_start",
)
CANDLES = _build_window_table_spec(
    "minute_start",
    f"first_tick {_TICK_SCHEMA}, last_tick {_TICK_SCHEMA}, high_price double, low_price double, volume double, "
    "trade_count bigint",
)
REJECTED_TRADES = TableSpec(
    "message_id bigint, trade_index int, arrival_ts timestamp, symbol string, trade_ts timestamp, "
    "price double, volume double, trade_conditions array<string>"
)

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _compute_window_totals(trades: DataFrame, width: int) -> DataFrame:
    return trades.groupBy(
        slot_start("trade_ts", width).alias("window_start"), "symbol"
    ).agg(
        F.count("*").alias("trade_count"),
        F.sum("volume").alias("volume"),
        F.sum(notional()).alias("notional"),
    )


class TumblingAverage(StreamJob):
    """Compute the average notional (price times volume) per symbol and tumbling window.

    A trade is rejected as late if its message arrived ``allowed_lateness`` or more after the
    window end. Unlike a watermark, this per-record check is independent of micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width: int = 10 * SECOND,
        allowed_lateness: int = 10 * SECOND,
    ) -> None:
        super().__init__(spark, folder)
        self.width = width
        self.lateness = allowed_lateness
        self.windows = self.table("windows", WINDOW_TOTALS)
        self.late_trades = self.table("late_trades", REJECTED_TRADES)

    def write(self, batch: DataFrame, token: str) -> None:
        trades = extract_complete_trades(batch, "message_id", "arrival_ts")
        is_late = F.col("arrival_ts") >= add_micros(
            slot_end("trade_ts", self.width), self.lateness
        )
        self.late_trades.add(trades.where(is_late), token)
        totals = _compute_window_totals(trades.where(~is_late), self.width)
        upsert_aggregates(
            self.windows,
            totals,
            _sum_columns("trade_count", "volume", "notional"),
            token,
        )

    def read(self) -> DataFrame:
        avg_notional = F.col("notional") / F.col("trade_count")
        return self.windows.read().select(
            "symbol",
            "window_start",
            "trade_count",
            avg_notional.alias("avg_price_x_volume"),
        )


class WatermarkedAverage(StreamJob):
    """Emit each window's average notional per symbol once, after the watermark passes its end.

    Only open windows are kept in state and results are never updated; trades behind the watermark
    are dropped. Trades timestamped more than ``max_clock_skew`` after their arrival are routed to
    the ``early_trades`` table so that one bad timestamp cannot close every open window.
    """

    aggregate_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width: int = 10 * SECOND,
        allowed_lateness: int = 10 * SECOND,
        max_clock_skew: int = MINUTE,
    ) -> None:
        super().__init__(spark, folder)
        self.width = width
        self.lateness = allowed_lateness
        self.max_lead = max_clock_skew
        self.windows = self.table("windows", CLOSED_WINDOWS)
        self.early_trades = self.table("early_trades", REJECTED_TRADES)

    def state_partitions(self, cores: int) -> int:
        """Use one state partition per core, since a catch-up batch can open many windows."""
        return cores

    def state_settings(self) -> dict[str, str]:
        return super().state_settings() | _ROCKSDB_STATE_CONF

    def prepare(self, messages: DataFrame) -> DataFrame:
        trades = extract_complete_trades(messages, "message_id", "arrival_ts")
        is_early = F.col("trade_ts") > add_micros("arrival_ts", self.max_lead)
        windows = (
            trades.where(~is_early)
            .withWatermark("trade_ts", f"{self.lateness} microseconds")
            .groupBy(F.window("trade_ts", f"{self.width} microseconds"), "symbol")
            .agg(
                F.count("*").alias("trade_count"),
                F.avg(notional()).alias("avg_price_x_volume"),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )
        return windows.unionByName(trades.where(is_early), allowMissingColumns=True)

    def write(self, batch: DataFrame, token: str) -> None:
        is_aggregate = F.col("window_start").isNotNull()
        with cached(batch):
            write_aggregates(self.windows, batch.where(is_aggregate), token)
            if not batch.where(~is_aggregate).isEmpty():
                self.early_trades.add(batch.where(~is_aggregate), token)

    def read(self) -> DataFrame:
        return self.windows.read().drop("day")


class SlidingVwap(StreamJob):
    """Compute VWAP per symbol over windows of ``width`` that slide by ``step``.

    Late trades are always included. Trades are pre-aggregated per step, and only those partial
    sums are exploded into the overlapping windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width: int = MINUTE,
        step: int = 10 * SECOND,
    ) -> None:
        if width % step:
            raise ValueError("the width must be a whole number of steps")
        super().__init__(spark, folder)
        self.width, self.step = width, step
        self.windows = self.table("windows", WINDOW_TOTALS)

    def write(self, batch: DataFrame, token: str) -> None:
        agg_exprs = _sum_columns("trade_count", "volume", "notional")
        totals = (
            _compute_window_totals(
                filter_priced_trades(extract_complete_trades(batch)), self.step
            )
            .withColumn("back", F.explode(F.lit(list(range(0, self.width, self.step)))))
            .groupBy(
                add_micros("window_start", -F.col("back")).alias("window_start"),
                "symbol",
            )
            .agg(*agg_exprs)
        )
        upsert_aggregates(self.windows, totals, agg_exprs, token)

    def read(self) -> DataFrame:
        vwap = F.col("notional") / F.col("volume")
        return self.windows.read().select(
            "symbol", "window_start", "trade_count", "volume", vwap.alias("vwap")
        )


class LiveCandles(StreamJob):
    """Maintain one-minute OHLCV candles, merging late trades and ignoring redelivered messages."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.candles = self.table("candles", CANDLES)
        self.seen = self.table("seen_messages", SEEN_MESSAGES)

    def write(self, batch: DataFrame, token: str) -> None:
        unseen_messages = filter_unseen_messages(batch, self.seen)
        tick = F.struct("trade_ts", "message_id", "trade_index", "price")
        agg_exprs = [
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            *_sum_columns("volume", "trade_count"),
        ]
        per_trade_candles = filter_priced_trades(
            extract_complete_trades(unseen_messages, "message_id")
        ).select(
            slot_start("trade_ts", MINUTE).alias("minute_start"),
            "symbol",
            tick.alias("first_tick"),
            tick.alias("last_tick"),
            F.col("price").alias("high_price"),
            F.col("price").alias("low_price"),
            "volume",
            F.lit(1).alias("trade_count"),
        )
        upsert_aggregates(
            self.candles,
            per_trade_candles.groupBy(*CANDLES.keys).agg(*agg_exprs),
            agg_exprs,
            token,
        )
        self.seen.add(
            filter_unseen_messages(batch.select("message_id", "arrival_ts"), self.seen),
            token,
        )

    def read(self) -> DataFrame:
        return self.candles.read().select(
            "symbol",
            "minute_start",
            F.col("first_tick.price").alias("open_price"),
            "high_price",
            "low_price",
            F.col("last_tick.price").alias("close_price"),
            "volume",
            "trade_count",
        )
