"""Backtests of trading strategies over each symbol's full history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.series import Series, lead, previous, row_number, running_sum
from tickloom.operators.trades import minute_closes, minute_series
from tickloom.runtime import materialize


def backtest_breakout_positions(
    trades: DataFrame, lookbacks: Sequence[int] = (5, 20, 60)
) -> DataFrame:
    """Backtest a breakout strategy on priced trades and return its positions.

    The strategy buys above the highest close of the lookback window and sells below the lowest.
    Orders fill at the next close. A position is open exactly when the latest signal was a buy, so
    entries and exits follow from signal changes without iterating over the closes.
    """
    close = F.col("close_price")

    def build_signal_columns(window: WindowSpec) -> dict[str, Column]:
        def build_signal(lookback: int) -> Column:
            trailing = window.rowsBetween(-lookback, -1)
            above = close > F.max(close).over(trailing)
            below = close < F.min(close).over(trailing)
            is_buy = F.when(
                F.lag(close, lookback).over(window).isNotNull() & (above | below), above
            )
            return F.struct(F.lit(lookback).alias("lookback"), is_buy.alias("buys"))

        fill = F.lead(F.struct("minute_start", "close_price")).over(window)
        return {"signals": F.array(*map(build_signal, lookbacks)), "fill": fill}

    closes = minute_series(
        minute_closes(trades).select("symbol", "minute_start", "close_price")
    )
    orders = (
        closes.rolling(max(lookbacks), 1, build_signal_columns)
        .rows.select("symbol", "minute_start", "fill", F.inline("signals"))
        .dropna(subset=["buys", "fill"])
    )
    log_return = F.log("exit.close_price") - F.log("fill.close_price")
    positions = (
        Series.of(materialize(orders), ["symbol", "lookback"], ["minute_start"])
        .scan(was_in=previous("buys"))
        .where(F.col("buys") != F.coalesce("was_in", F.lit(False)))
        .scan(exit=lead("fill"))
        .where(F.col("buys"))
        .scan(position_no=row_number(), growth=running_sum(F.zeroifnull(log_return)))
    )
    return positions.rows.select(
        "symbol",
        "lookback",
        "position_no",
        F.col("fill.minute_start").alias("entry_minute"),
        F.col("fill.close_price").alias("entry_price"),
        F.col("exit.minute_start").alias("exit_minute"),
        F.col("exit.close_price").alias("exit_price"),
        F.when(F.col("exit").isNotNull(), F.exp("growth")).alias("equity"),
    )
