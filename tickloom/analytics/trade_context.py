"""Per-trade window metrics. All functions take the output of ``filter_priced_trades``."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, SECOND, add_micros, slot_index, utc_date
from tickloom.functions.values import is_finite, notional
from tickloom.operators.averages import deduplicate_snapshots
from tickloom.operators.joins import salted_join
from tickloom.operators.series import Series, last_non_null, running_sum
from tickloom.operators.skew import KeySizes
from tickloom.operators.trades import TRADE_KEY, TRADE_ORDER

_HORIZONS_PER_BLOCK = 10

# A per-trade input expression and the aggregate function that merges its values.
_PartialAggregate = tuple[Column, Callable[[Column], Column]]


def running_vwap(trades: DataFrame) -> DataFrame:
    """Compute cumulative daily volume and VWAP per symbol, up to and including each trade."""
    daily = Series.of(
        trades.withColumn("day", utc_date("trade_ts")), ["symbol", "day"], TRADE_ORDER
    )
    running = daily.scan(
        day_volume=running_sum("volume"), day_value=running_sum(notional())
    )
    vwap = F.col("day_value") / F.col("day_volume")
    return running.rows.select(
        "write_id", "symbol", "trade_ts", "price", "day_volume", vwap.alias("vwap")
    )


def compute_trailing_average(trades: DataFrame, window_size: int = MINUTE) -> DataFrame:
    """Compute trade count, mean notional and price range over each trade's trailing window.

    A sliding frame would be re-aggregated for every row. Instead, time is split into buckets of
    ``window_size``, so each window is a prefix of the current bucket plus a suffix of the previous
    one and needs only two running aggregates.
    """
    partials = {
        "trades": (F.lit(1), F.sum),
        "value": (notional(), F.sum),
        "high": (F.col("price"), F.max),
        "low": (F.col("price"), F.min),
    }
    bucket_window = Window.partitionBy("cell", "symbol")
    is_current_bucket = F.col("step") == 0
    asc_window = bucket_window.orderBy("phase")
    desc_window = bucket_window.orderBy(F.desc("phase"))
    prefix, suffix = (
        {
            name: agg(F.when(cond, F.col(name))).over(window)
            for name, (_, agg) in partials.items()
        }
        for cond, window in [
            (is_current_bucket, asc_window),
            (~is_current_bucket, desc_window),
        ]
    )
    metrics = {
        "span_count": prefix["trades"] + F.zeroifnull(suffix["trades"]),
        "span_value": prefix["value"] + F.zeroifnull(suffix["value"]),
        "high_price": F.greatest(prefix["high"], suffix["high"]),
        "low_price": F.least(prefix["low"], suffix["low"]),
    }

    def add_trailing_metrics(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("step", F.explode(F.lit([0, 1])))
            .withColumn("cell", slot_index("trade_ts", window_size) + F.col("step"))
            .withColumn("phase", F.pmod(F.unix_micros("trade_ts"), F.lit(window_size)))
            .withColumns(metrics)
            .where(is_current_bucket)
        )

    return _apply_trade_windows(
        trades, window_size, partials, add_trailing_metrics
    ).select(
        "write_id",
        "symbol",
        "trade_ts",
        "span_count",
        (F.col("span_value") / F.col("span_count")).alias("avg_price_x_volume"),
        "high_price",
        "low_price",
    )


def compute_markouts(
    trades: DataFrame, horizons_seconds: Sequence[int] = (1, 10, 60)
) -> DataFrame:
    """Compute each trade's markout prices and count the later trades within the longest horizon.

    A markout price is the last price as of a horizon after the trade. Windows are partitioned into
    time blocks, each padded with copies of the rows up to the longest horizon past its end.
    """
    max_horizon = max(horizons_seconds) * SECOND
    block_width = _HORIZONS_PER_BLOCK * max_horizon
    trade_block = slot_index("trade_ts", block_width)
    blocks = F.sequence(
        slot_index(add_micros("trade_ts", -max_horizon), block_width), trade_block
    )
    block_window = Window.partitionBy("block", "symbol").orderBy("micros")

    def as_of(agg_expr: Column, horizon: int) -> Column:
        return agg_expr.over(
            block_window.rangeBetween(Window.unboundedPreceding, horizon)
        )

    partials = {
        "trades": (F.lit(1), F.sum),
        "last": (F.struct(*TRADE_ORDER, "price"), F.max),
    }
    metrics = {
        f"price_{h}s": as_of(F.max("last"), h * SECOND)["price"]
        for h in horizons_seconds
    }
    metrics["later_count"] = as_of(F.sum("trades"), max_horizon) - as_of(
        F.sum("trades"), 0
    )

    def add_markouts(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("block", F.explode(blocks))
            .withColumn("micros", F.unix_micros("trade_ts"))
            .withColumns(metrics)
            .where(F.col("block") == trade_block)
        )

    return _apply_trade_windows(trades, block_width, partials, add_markouts).select(
        "write_id", "symbol", "trade_ts", "price", *metrics
    )


def asof_join_averages(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each trade's notional to the latest finite running average at or before its timestamp.

    The as-of join unions both sides in time order and forward-fills the latest snapshot.
    """
    deduped = deduplicate_snapshots(snapshots.where(is_finite("avg_price_x_volume")))

    def build_timeline(averages: DataFrame) -> DataFrame:
        return trades.select(
            "symbol",
            *TRADE_ORDER,
            F.lit(True).alias("is_trade"),
            notional().alias("value"),
        ).unionByName(
            averages.select(
                "symbol",
                F.col("ingestion_ts").alias("trade_ts"),
                F.lit(0).alias("write_id"),
                F.lit(False).alias("is_trade"),
                F.col("avg_price_x_volume").alias("value"),
            )
        )

    order = ["trade_ts", "is_trade", "write_id"]
    is_snapshot = ~F.col("is_trade")
    joined = Series.of(
        build_timeline(deduped),
        ["symbol"],
        order,
        spread_like=build_timeline(snapshots),
    ).scan(
        snapshot_ts=last_non_null(F.when(is_snapshot, F.col("trade_ts"))),
        avg_price_x_volume=last_non_null(F.when(is_snapshot, F.col("value"))),
    )
    average = F.col("avg_price_x_volume")
    return joined.rows.where("is_trade").select(
        "write_id",
        "symbol",
        "trade_ts",
        F.col("value").alias("notional"),
        "snapshot_ts",
        average,
        F.when(average > 0, F.col("value") / average).alias("size_ratio"),
    )


def _apply_trade_windows(
    trades: DataFrame,
    bucket_width: int,
    partials: Mapping[str, _PartialAggregate],
    add_metrics: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply window functions partitioned by symbol and time bucket, handling skew.

    The windows must treat trades with the same timestamp as peers. They normally run directly on
    the trades, in one shuffle. If any partition is too large for a task, trades are pre-aggregated
    by timestamp, which bounds the partition size by ``bucket_width``, and the results joined back.
    """
    if KeySizes.of(trades, ["symbol", slot_index("trade_ts", bucket_width)]).all_fit:
        return add_metrics(
            trades.withColumns({name: expr for name, (expr, _) in partials.items()})
        )
    agg_cols = [agg(expr).alias(name) for name, (expr, agg) in partials.items()]
    return salted_join(
        trades, add_metrics(trades.groupBy(*TRADE_KEY).agg(*agg_cols)), TRADE_KEY
    )
