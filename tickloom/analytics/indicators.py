"""Per-symbol technical indicators. All functions take ``filter_priced_trades`` output."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.joins import join_lookup
from tickloom.operators.recurrences import AnchoredMoves, ExponentialSmoothing
from tickloom.operators.series import previous, row_number, running_max, running_sum
from tickloom.operators.trades import (
    TRADE_ORDER,
    minute_closes,
    minute_series,
    trade_series,
)

_TRADE_SCHEMA = "symbol string, trade_ts timestamp, write_id bigint, price double"


def compute_emas(
    trades: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute fast and slow exponential moving averages of price at every trade, with no resets."""
    smoothing = ExponentialSmoothing(
        {
            "ema_fast": ("price", 2 / (fast_span + 1)),
            "ema_slow": ("price", 2 / (slow_span + 1)),
        }
    )
    return (
        trade_series(trades)
        .fold(
            smoothing, ["price"], f"{_TRADE_SCHEMA}, ema_fast double, ema_slow double"
        )
        .select("write_id", "symbol", "trade_ts", "price", "ema_fast", "ema_slow")
    )


def detect_price_moves(
    trades: DataFrame, up_ratio: float = 1.01, down_ratio: float = 0.99
) -> DataFrame:
    """Find trades whose price reaches ``up_ratio`` or ``down_ratio`` times the anchor price.

    The price of each matching trade becomes the new anchor.
    """
    direction = F.when(F.col("price") > F.col("anchor_price"), "up").otherwise("down")
    return (
        trade_series(trades)
        .fold(
            AnchoredMoves(up_ratio, down_ratio),
            ["price"],
            f"{_TRADE_SCHEMA}, event_no bigint, anchor_price double",
        )
        .select("symbol", "event_no", "write_id", "trade_ts", "price", "anchor_price")
        .withColumn("direction", direction)
    )


def compute_rsi(trades: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's RSI over minute closes, starting once ``periods`` changes are available."""
    change = F.col("close_price") - F.col("before")
    change_count = F.col("close_no") - 1
    moves = {
        "gain": F.greatest(change, F.lit(0.0)),
        "loss": F.greatest(-change, F.lit(0.0)),
    }
    # Smoothing starts from its first input, so seed it with the mean of the first full window.
    seeded_moves = {
        name: F.when(change_count == periods, F.col(f"{name}_sum") / periods).otherwise(
            move
        )
        for name, move in moves.items()
    }
    smoothed = (
        minute_series(minute_closes(trades))
        .scan(before=previous("close_price"), close_no=row_number())
        .scan(**{f"{name}_sum": running_sum(move) for name, move in moves.items()})
        .where(change_count >= periods)
        .with_columns(**seeded_moves)
        .fold(
            ExponentialSmoothing(
                {"gains": ("gain", 1 / periods), "losses": ("loss", 1 / periods)}
            ),
            ["close_price", "gain", "loss"],
            "symbol string, minute_start timestamp, close_price double, "
            "gain double, loss double, gains double, losses double",
        )
    )
    gain_share = F.try_divide("gains", F.col("gains") + F.col("losses"))
    rsi = 100 * F.coalesce(gain_share, F.lit(0.5))
    return smoothed.select("symbol", "minute_start", "close_price", rsi.alias("rsi"))


def price_bands(
    trades: DataFrame, periods: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute a moving average of minute closes with bands at ``num_std`` standard deviations."""

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        trailing = window.rowsBetween(1 - periods, 0)
        return {
            "closes": F.count("*").over(trailing),
            "mean": F.avg("close_price").over(trailing),
            "deviation": F.stddev_pop("close_price").over(trailing),
        }

    # When all closes are equal, use the close itself to avoid floating-point error in the mean.
    middle = F.when(F.col("deviation") == 0, F.col("close_price")).otherwise(
        F.col("mean")
    )
    return (
        minute_series(minute_closes(trades))
        .rolling(periods - 1, 0, compute_rolling_stats)
        .rows.where(F.col("closes") == periods)
        .select(
            "symbol",
            "minute_start",
            "close_price",
            middle.alias("middle_band"),
            (middle + num_std * F.col("deviation")).alias("upper_band"),
            (middle - num_std * F.col("deviation")).alias("lower_band"),
        )
    )


def max_drawdown(trades: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and when the price first recovered to its peak."""
    price = F.col("price")
    sort_key = F.struct(*TRADE_ORDER)
    drawdown = F.struct(
        (price / F.col("peak_price")).alias("ratio"),
        sort_key.alias("trough"),
        price.alias("trough_price"),
        "peak_price",
    )
    troughs = (
        trade_series(trades)
        .scan(peak_price=running_max(price))
        .rows.groupBy("symbol")
        .agg(F.min(drawdown).alias("fall"))
        .select("symbol", "fall.*")
    )
    is_recovery = (sort_key > F.col("trough")) & (F.col("ratio") < 1)
    return (
        join_lookup(trades, troughs, ["symbol"])
        .where(price >= F.col("peak_price"))
        .groupBy(*troughs.columns)
        .agg(
            F.min("trade_ts").alias("peak_ts"),
            F.min(F.when(is_recovery, F.col("trade_ts"))).alias("recovered_ts"),
        )
        .select(
            "symbol",
            "peak_ts",
            "peak_price",
            F.col("trough.trade_ts").alias("trough_ts"),
            "trough_price",
            (1 - F.col("ratio")).alias("drawdown"),
            "recovered_ts",
        )
    )
