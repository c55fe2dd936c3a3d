"""Trading activity rankings and breakdowns. All functions take ``filter_priced_trades`` output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, slot_start, utc_date
from tickloom.functions.values import notional
from tickloom.operators.keyed import top_n_per_key
from tickloom.operators.trades import first_price, last_price


def find_top_movers(trades: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top gaining and losing symbols for each hour."""
    ratio = F.col("price_ratio")
    hourly = (
        trades.groupBy(slot_start("trade_ts", HOUR).alias("hour_start"), "symbol")
        .agg(
            first_price().alias("open_price"),
            last_price().alias("close_price"),
            (last_price() / first_price()).alias("price_ratio"),
            F.count("*").alias("trade_count"),
        )
        .where(ratio != 1)
    )
    movers = hourly.withColumn("direction", F.when(ratio > 1, "up").otherwise("down"))
    sort_key = F.when(ratio > 1, -ratio).otherwise(ratio)
    ranked = top_n_per_key(
        movers, ["hour_start", "direction"], [sort_key, "symbol"], limit
    )
    return ranked.select("hour_start", "direction", "place", *hourly.columns[1:])


def find_largest_trades(trades: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top trades by notional per symbol and day, with their share of the daily total."""
    group_keys = ["symbol", "trade_date"]
    enriched = trades.withColumns(
        {"trade_date": utc_date("trade_ts"), "notional": notional()}
    )
    daily_totals = enriched.groupBy(*group_keys).agg(
        F.sum("notional").alias("day_notional")
    )
    return (
        top_n_per_key(enriched, group_keys, [F.desc("notional"), "write_id"], limit)
        .join(daily_totals, group_keys)
        .select(
            *group_keys,
            "place",
            "write_id",
            "trade_ts",
            "price",
            "volume",
            "notional",
            F.try_divide("notional", "day_notional").alias("day_share"),
        )
    )


def compute_notional_quantiles(
    trades: DataFrame, relative_error: float = 0.0002
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum of trade notional per symbol."""
    quantiles = F.percentile_approx(
        notional(), [0.5, 0.9, 0.99], int(1 / relative_error)
    )
    return trades.groupBy("symbol").agg(
        F.count("*").alias("trade_count"),
        F.max(notional()).alias("max_notional"),
        *[quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def compute_volume_profile(
    trades: DataFrame, levels_per_log_unit: int = 1000
) -> DataFrame:
    """Aggregate volume by logarithmic price level per symbol and day.

    Window functions run on the aggregated levels rather than on individual trades.
    """
    daily_window = Window.partitionBy("symbol", "trade_date")
    activity_window = daily_window.orderBy(F.desc("trade_count"), "price_level")
    return (
        trades.groupBy(
            "symbol",
            utc_date("trade_ts").alias("trade_date"),
            F.floor(levels_per_log_unit * F.log("price")).alias("price_level"),
        )
        .agg(
            F.count("*").alias("trade_count"),
            F.sum("volume").alias("volume"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .withColumn(
            "volume_share", F.col("volume") / F.sum("volume").over(daily_window)
        )
        .withColumn("is_busiest", F.row_number().over(activity_window) == 1)
    )


def summarize_condition_usage(trades: DataFrame) -> DataFrame:
    """Aggregate trading activity by symbol and condition code."""
    # Add a null code to every trade so the same aggregation also yields the per-symbol total.
    codes = F.array_union(
        F.coalesce("trade_conditions", F.array()), F.array(F.lit(None))
    )
    symbol_trade_count = F.max("trade_count").over(Window.partitionBy("symbol"))
    return (
        trades.withColumn("condition_code", F.explode(codes))
        .groupBy("symbol", "condition_code")
        .agg(
            F.count("*").alias("trade_count"),
            F.sum("volume").alias("volume"),
            F.avg(notional()).alias("avg_price_x_volume"),
        )
        .withColumn("trade_share", F.col("trade_count") / symbol_trade_count)
        .where(F.col("condition_code").isNotNull())
    )
