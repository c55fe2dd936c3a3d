"""Streaming aggregations with small, bounded per-symbol state in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.functions.values import is_positive
from tickloom.operators.messages import extract_complete_trades, flatten
from tickloom.sources.table import TableSpec
from tickloom.streaming.job import StreamJob, write_aggregates

LAST_PRICES = TableSpec(
    "symbol string, trade_ts timestamp, price double, volume double, day_high double, "
    "day_low double, alias string",
    keys=("symbol",),
)
LOT_SIZES = TableSpec(
    "symbol string, symbol_trades bigint, sizes array<struct<item:double,count:bigint>>",
    keys=("symbol",),
)

# A sketch tracking 768 sizes has a count error below 0.35% of a symbol's trades. A 1.5% threshold
# therefore reports every size above 2% and none below 1%, so fewer than 100 sizes qualify.
_MAX_TRACKED_SIZES = 768
_MIN_REPORTED_SHARE = 0.015
_MAX_REPORTED_SIZES = 100


class LastPrices(StreamJob):
    """Tracks each symbol's latest trade, that day's high and low, and its first alias by name."""

    every = "5 seconds"
    aggregate_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, aliases: DataFrame) -> None:
        super().__init__(spark, folder)
        self.labels = aliases.groupBy("symbol").agg(F.min("alias").alias("alias"))
        self.prices = self.table("last_prices", LAST_PRICES)

    def prepare(self, messages: DataFrame) -> DataFrame:
        day = utc_date("trade_ts").alias("day")
        price = F.col("price")
        tick = F.struct("trade_ts", "message_id", "trade_index", price, "volume")
        return (
            extract_complete_trades(messages, "message_id")
            .where(is_positive("price"))
            .groupBy("symbol")
            .agg(
                F.max(tick).alias("last"),
                F.max(F.struct(day, price))["price"].alias("day_high"),
                (-F.max(F.struct(day, (-price).alias("price")))["price"]).alias(
                    "day_low"
                ),
            )
        )

    def write(self, batch: DataFrame, token: str) -> None:
        with_aliases = batch.select("*", "last.*").join(self.labels, "symbol", "left")
        write_aggregates(self.prices, with_aliases, token)

    def read(self) -> DataFrame:
        return self.prices.read()


class FrequentLotSizes(StreamJob):
    """Uses a top-k sketch to find lot sizes that make up over about 1.5% of a symbol's trades."""

    aggregate_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.sizes = self.table("lot_sizes", LOT_SIZES)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            flatten(messages)
            .where(F.col("symbol").isNotNull() & is_positive("volume"))
            .groupBy("symbol")
            .agg(
                F.count("*").alias("symbol_trades"),
                F.expr(
                    f"approx_top_k(volume, {_MAX_REPORTED_SIZES}, {_MAX_TRACKED_SIZES})"
                ).alias("sizes"),
            )
        )

    def write(self, batch: DataFrame, token: str) -> None:
        write_aggregates(self.sizes, batch, token)

    def read(self, min_trades: int = 50) -> DataFrame:
        return (
            self.sizes.read()
            .where(F.col("symbol_trades") >= min_trades)
            .select(
                "symbol",
                "symbol_trades",
                F.inline("sizes").alias("lot_size", "count_estimate"),
            )
            .where(
                F.col("count_estimate") >= _MIN_REPORTED_SHARE * F.col("symbol_trades")
            )
            .select("symbol", "lot_size", "symbol_trades", "count_estimate")
        )
