"""Bar aggregation and resampling of trades. All functions take ``filter_priced_trades`` output."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_div,
    add_micros,
    slot_index,
    slot_start,
)
from tickloom.functions.values import notional, sum_where
from tickloom.operators.series import lead, last_non_null, previous, running_sum
from tickloom.operators.trades import (
    first_price,
    last_price,
    minute_closes,
    minute_series,
    trade_series,
)


def candles(
    trades: DataFrame, widths_seconds: Sequence[int] = (10, 60, 300, 3600, 86400)
) -> DataFrame:
    """Build OHLCV bars at several widths by rolling up a single set of fine-grained bars."""
    base_bars = trades.groupBy(
        slot_start("trade_ts", math.gcd(*widths_seconds) * SECOND).alias("start"),
        "symbol",
    ).agg(
        first_price().alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        last_price().alias("close"),
        F.count("*").alias("trades"),
        F.sum("volume").alias("units"),
        F.sum(notional()).alias("value"),
    )
    bar_start = slot_start("start", F.col("width_seconds").cast("bigint") * SECOND)
    return (
        base_bars.withColumn("width_seconds", F.explode(F.lit(list(widths_seconds))))
        .groupBy("symbol", "width_seconds", bar_start.alias("bar_start"))
        .agg(
            F.min_by("open", "start").alias("open_price"),
            F.max("high").alias("high_price"),
            F.min("low").alias("low_price"),
            F.max_by("close", "start").alias("close_price"),
            F.sum("trades").alias("trade_count"),
            F.sum("units").alias("volume"),
            (F.sum("value") / F.sum("units")).alias("vwap"),
            (F.sum("value") / F.sum("trades")).alias("avg_price_x_volume"),
        )
    )


def notional_bars(trades: DataFrame, bar_size: int = 10_000) -> DataFrame:
    """Build bars that close when a symbol's cumulative notional reaches a multiple of ``bar_size``.

    Each trade's notional is rounded up to a whole unit.
    """
    amount = F.ceil(notional())
    cumulative = (
        trade_series(trades).scan(so_far=running_sum(amount.cast("decimal(38,0)"))).rows
    )
    bar_no = F.call_function("div", F.col("so_far") - amount, F.lit(bar_size))
    return cumulative.groupBy("symbol", bar_no.alias("bar_no")).agg(
        F.min("trade_ts").alias("first_ts"),
        F.max("trade_ts").alias("last_ts"),
        first_price().alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        last_price().alias("close_price"),
        F.count("*").alias("trade_count"),
        F.sum(amount).alias("amount"),
    )


def compute_time_weighted_prices(trades: DataFrame) -> DataFrame:
    """Compute hourly TWAP, weighting each price by the time until the symbol's next trade."""
    hour_start = slot_start("trade_ts", HOUR)
    lagged = trade_series(trades).scan(
        held=previous("price"), held_since=previous("trade_ts")
    )
    duration_us = F.unix_micros("trade_ts") - F.unix_micros(
        F.greatest("held_since", hour_start)
    )
    hourly = lagged.rows.groupBy("symbol", hour_start.alias("hour_start")).agg(
        F.sum(F.when(F.col("held").isNotNull(), duration_us).otherwise(0)).alias(
            "time"
        ),
        sum_where(F.col("held").isNotNull(), F.col("held") * duration_us).alias("area"),
        F.max("trade_ts").alias("last_ts"),
        last_price().alias("last_price"),
    )
    remaining_us = F.unix_micros("hour_start") + HOUR - F.unix_micros("last_ts")
    covered_us = F.col("time") + remaining_us
    return hourly.select(
        "symbol",
        "hour_start",
        floor_div(covered_us, MILLISECOND).alias("covered_ms"),
        ((F.col("area") + F.col("last_price") * remaining_us) / covered_us).alias(
            "twap"
        ),
    )


def filled_price_grid(trades: DataFrame, max_age_minutes: int = 30) -> DataFrame:
    """Forward-fill minute closes for at most ``max_age_minutes``, up to the data's last minute."""
    closes = minute_series(minute_closes(trades))
    minute = slot_index("minute_start", MINUTE)
    last_minute = closes.rows.agg(F.max(minute)).scalar()
    fill_limit = F.least(
        F.lit(max_age_minutes), F.col("next") - minute - 1, last_minute - minute
    )
    return (
        closes.scan(next=lead(minute))
        .rows.withColumn("oldest", fill_limit.cast("int"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), "oldest")))
        .select(
            "symbol",
            add_micros("minute_start", F.col("age").cast("bigint") * MINUTE).alias(
                "minute_start"
            ),
            F.col("close_price").alias("price"),
            F.col("age").alias("age_minutes"),
            F.when(F.col("age") == 0, F.col("trade_count"))
            .otherwise(0)
            .alias("trade_count"),
        )
    )


def order_flow(trades: DataFrame) -> DataFrame:
    """Compute buy and sell counts and volumes per symbol and minute.

    Trades are classified by the tick rule, using the sign of the latest nonzero price change.
    """
    tick = F.nullif(F.signum(F.col("price") - F.col("before")), F.lit(0.0))
    # Only the sign is used. Multiplying by volume makes both scans read the same columns,
    # so Spark can reuse a single shuffle.
    signed_volume = tick * F.col("volume")
    classified = (
        trade_series(trades)
        .scan(before=previous("price"))
        .scan(side=last_non_null(signed_volume))
    )
    is_buy = F.col("side") > 0
    is_sell = F.col("side") < 0
    return (
        classified.rows.groupBy(
            "symbol", slot_start("trade_ts", MINUTE).alias("minute_start")
        )
        .agg(
            F.count_if(is_buy).alias("buy_count"),
            F.count_if(is_sell).alias("sell_count"),
            F.count_if(F.col("side").isNull()).alias("unsigned_count"),
            sum_where(is_buy, "volume").alias("buy_volume"),
            sum_where(is_sell, "volume").alias("sell_volume"),
        )
        .withColumn(
            "buy_share",
            F.try_divide("buy_volume", F.col("buy_volume") + F.col("sell_volume")),
        )
    )
