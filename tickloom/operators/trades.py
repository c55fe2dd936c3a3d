"""Base views over the write log, shared by most reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, MINUTE, add_micros, slot_index, slot_start
from tickloom.functions.values import is_positive
from tickloom.operators.keyed import last_per_key
from tickloom.operators.series import Series
from tickloom.runtime import materialize

# Primary key of the trades table. The timestamp is first because Spark sorts it faster than strings.
TRADE_KEY = ("trade_ts", "symbol")
TRADE_ORDER = ("trade_ts", "write_id")

# An absolute one-minute log return above this is treated as a bad tick, not a real price move.
MAX_RETURN = 0.5


def deduplicate_trades(write_log: DataFrame) -> DataFrame:
    """Keep the latest write per symbol and trade time, matching the keyed table's contents."""
    return last_per_key(write_log, TRADE_KEY, ["write_id"])


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Keep trades whose price and volume are both finite and positive."""
    return trades.where(is_positive("price") & is_positive("volume"))


def trade_series(trades: DataFrame) -> Series:
    """Build a per-symbol series ordered by trade time and write id."""
    return Series.of(trades, ["symbol"], TRADE_ORDER)


def first_price() -> Column:
    return F.min_by("price", F.struct(*TRADE_ORDER))


def last_price() -> Column:
    return F.max_by("price", F.struct(*TRADE_ORDER))


def minute_closes(trades: DataFrame) -> DataFrame:
    """Compute the close price, trade count and volume for each symbol and minute with trades."""
    return trades.groupBy(
        slot_start("trade_ts", MINUTE).alias("minute_start"), "symbol"
    ).agg(
        last_price().alias("close_price"),
        F.count("*").alias("trade_count"),
        F.sum("volume").alias("volume"),
    )


def minute_series(minute_bars: DataFrame) -> Series:
    """Build a per-symbol series of minute bars, materialized as they are far fewer than trades."""
    return Series.of(materialize(minute_bars), ["symbol"], ["minute_start"])


def minute_moves(trades: DataFrame) -> DataFrame:
    """Return the minute closes with their ``log_return`` from the previous minute.

    The return is null if the previous minute has no trades or its magnitude exceeds ``MAX_RETURN``.
    Windows are partitioned by symbol and day, so each day's last minute is also copied into the
    next day's partition.
    """
    day_index = slot_index("minute_start", DAY)
    partition_days = F.sequence(
        day_index, slot_index(add_micros("minute_start", MINUTE), DAY)
    )
    window = Window.partitionBy("symbol", "day").orderBy("minute_start")
    is_adjacent = F.lag("minute_start").over(window) == add_micros(
        "minute_start", -MINUTE
    )
    log_return = F.log(F.col("close_price") / F.lag("close_price").over(window))
    is_plausible = F.abs(log_return) <= MAX_RETURN
    return (
        minute_closes(trades)
        .withColumn("day", F.explode(partition_days))
        .withColumn("log_return", F.when(is_adjacent & is_plausible, log_return))
        .where(F.col("day") == day_index)
    )


def minute_returns(trades: DataFrame) -> DataFrame:
    """Return (symbol, minute_start, log_return) for every minute with a non-null log return."""
    returns = minute_moves(trades).where(F.col("log_return").isNotNull())
    return returns.select("symbol", "minute_start", "log_return")
