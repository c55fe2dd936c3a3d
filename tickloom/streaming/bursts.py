"""Sessionize each symbol's trades into bursts separated by gaps of inactivity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import SECOND, add_micros, slot_index, utc_date
from tickloom.functions.values import notional
from tickloom.operators.messages import extract_complete_trades
from tickloom.operators.series import Series, running_max
from tickloom.operators.trades import filter_priced_trades
from tickloom.runtime import cached
from tickloom.sources.table import REMOVED, TableSpec
from tickloom.streaming.history import read_around_batch
from tickloom.streaming.job import StreamJob

BURSTS = TableSpec(
    "symbol string, first_ts timestamp, last_ts timestamp, trade_count bigint, notional double, "
    f"{REMOVED} boolean",
    keys=("first_ts", "symbol", "trade_count"),
    time="last_ts",
    sort=("last_ts",),
)


class TradingBursts(StreamJob):
    """Incrementally update the bursts table. A late trade may extend a burst or merge two.

    Spark's session windows require a watermark and send all of a symbol's trades to one task.
    Instead, each batch is pre-aggregated into time buckets of width ``max_gap``, which cannot span
    two bursts, and the buckets are merged with nearby stored bursts. Bursts are stored as one
    segment per day, so a batch reads only the date partitions of its own trades.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: int = 10 * SECOND
    ) -> None:
        super().__init__(spark, folder)
        self.pause = max_gap
        self.bursts = self.table("bursts", BURSTS)

    def write(self, batch: DataFrame, token: str) -> None:
        buckets = (
            filter_priced_trades(extract_complete_trades(batch))
            .withColumn("day", utc_date("trade_ts"))
            .groupBy("symbol", "day", slot_index("trade_ts", self.pause).alias("cell"))
            .agg(
                F.min("trade_ts").alias("first_ts"),
                F.max("trade_ts").alias("last_ts"),
                F.count("*").alias("trade_count"),
                F.sum(notional()).alias("notional"),
            )
            .drop("day", "cell")
        )
        with cached(buckets):
            stored_bursts = read_around_batch(
                self.bursts, buckets, "first_ts", 2 * self.pause, since="first_ts"
            )
            self.bursts.add(self._changes(stored_bursts, buckets), token)

    def read(self) -> DataFrame:
        """Return all bursts, merging the daily segments of those that span midnight."""
        segments = self.bursts.read().drop("day")
        session_end = add_micros("last_ts", self.pause)
        near_midnight = utc_date(add_micros("first_ts", -self.pause)) != utc_date(
            session_end
        )
        symbol_window = Window.partitionBy("symbol").orderBy("first_ts")
        merged_bursts = (
            segments.where(near_midnight)
            .withColumn(
                "begins", F.col("first_ts") > F.lag(session_end).over(symbol_window)
            )
            .withColumn("burst", F.count_if("begins").over(symbol_window))
            .groupBy("symbol", "burst")
            .agg(*_burst_aggregations())
        )
        return segments.where(~near_midnight).unionByName(merged_bursts.drop("burst"))

    def _changes(self, stored_bursts: DataFrame, buckets: DataFrame) -> DataFrame:
        """Return new and updated bursts, plus tombstones for the stored bursts they replace."""
        segments = buckets.withColumn("is_new", F.lit(True)).unionByName(
            stored_bursts.withColumn("is_new", F.lit(False))
        )
        same_day = utc_date("first_ts") == utc_date("reach")
        continues_burst = same_day & (
            F.col("first_ts") <= add_micros("reach", self.pause)
        )
        sessionized = (
            Series.of(segments, ["symbol"], ["first_ts", "is_new"])
            .scan(reach=running_max("last_ts", inclusive=False))
            .scan(
                burst=running_max(
                    F.when(continues_burst, None).otherwise(F.col("first_ts"))
                )
            )
            .rows
        )
        changes = (
            sessionized.groupBy("symbol", "burst")
            .agg(*_burst_aggregations(), F.bool_or("is_new").alias("is_new"))
            .where("is_new")
        )
        if not self.bursts.is_empty():
            superseded_bursts = sessionized.where(~F.col("is_new")).join(
                changes, ["symbol", "burst"], "left_semi"
            )
            changes = changes.unionByName(superseded_bursts.drop("reach"))
        return changes.withColumn(REMOVED, ~F.col("is_new"))


def _burst_aggregations() -> list[Column]:
    return [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("trade_count").alias("trade_count"),
        F.sum("notional").alias("notional"),
    ]
