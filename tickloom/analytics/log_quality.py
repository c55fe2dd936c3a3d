"""Data quality checks on the write log: overwrites, missing and late data, gaps and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    millis_between,
    add_micros,
    slot_end,
    slot_index,
    utc_date,
)
from tickloom.functions.values import is_finite, is_positive, notional
from tickloom.operators.joins import join_lookup
from tickloom.operators.keyed import last_per_key
from tickloom.operators.messages import extract_complete_trades
from tickloom.operators.series import Series, previous, running_max, running_sum, total
from tickloom.operators.trades import TRADE_KEY, deduplicate_trades, trade_series
from tickloom.runtime import materialize


def compute_upsert_losses(log: DataFrame) -> DataFrame:
    """Count writes overwritten by upserts per symbol, with the mean notional before and after."""
    finite_notional = F.when(is_finite("price") & is_finite("volume"), notional())
    variants = log.groupBy(*TRADE_KEY, "price", "volume").agg(
        F.count("*").alias("writes"), F.max("write_id").alias("write_id")
    )
    key_stats = variants.groupBy(*TRADE_KEY).agg(
        F.sum("writes").alias("writes"),
        F.max_by("writes", "write_id").alias("like_stored"),
        F.max_by(finite_notional, "write_id").alias("stored_value"),
        F.sum(finite_notional * F.col("writes")).alias("received_value"),
        F.sum(F.when(finite_notional.isNotNull(), F.col("writes"))).alias(
            "valued_writes"
        ),
    )
    return key_stats.groupBy("symbol").agg(
        F.sum("writes").alias("write_count"),
        F.count("*").alias("stored_count"),
        F.sum(F.col("like_stored") - 1).alias("repeat_count"),
        F.sum(F.col("writes") - F.col("like_stored")).alias("lost_count"),
        (F.sum("received_value") / F.sum("valued_writes")).alias("received_avg"),
        F.avg("stored_value").alias("stored_avg"),
    )


def build_change_feed(log: DataFrame) -> DataFrame:
    """Build a change data feed with each write's change type and the row it replaced.

    The first write for a key is an ``insert``. A later write is a ``repeat`` if price, volume,
    conditions and type are unchanged, and an ``update`` otherwise.
    """
    value_cols = ["price", "volume", "trade_conditions", "type"]
    metadata_cols = ["uuid", "ingestion_ts"]
    row_cols = [*value_cols, *metadata_cols]
    writes = (
        Series.of(log, TRADE_KEY, ["write_id"])
        .scan(old=previous(F.struct(*row_cols)))
        .rows
    )
    change = (
        F.when(F.col("old").isNull(), "insert")
        .when(
            F.col("old").dropFields(*metadata_cols) == F.struct(*value_cols), "repeat"
        )
        .otherwise("update")
    )
    old_cols = [F.col("old")[name].alias(f"old_{name}") for name in row_cols]
    return writes.select(
        "write_id", "symbol", "trade_ts", change.alias("change"), *row_cols, *old_cols
    )


def reconcile(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Count matching, differing and missing keys in received vs. stored trades per symbol and day."""
    values = F.struct("price", "volume")
    received = last_per_key(
        extract_complete_trades(messages, "message_id"),
        TRADE_KEY,
        ["message_id", "trade_index"],
    ).select(*TRADE_KEY, values.alias("received"))
    stored = deduplicate_trades(log).select(*TRADE_KEY, values.alias("stored"))
    return (
        received.join(stored, list(TRADE_KEY), "full")
        .groupBy("symbol", utc_date("trade_ts").alias("trade_date"))
        .agg(
            F.count_if(F.col("received") == F.col("stored")).alias("same_count"),
            F.count_if(F.col("received") != F.col("stored")).alias("different_count"),
            F.count_if(F.col("stored").isNull()).alias("only_received"),
            F.count_if(F.col("received").isNull()).alias("only_stored"),
        )
    )


def compute_lag_percentiles(
    log: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    late_after_ms: int = 10_000,
) -> DataFrame:
    """Compute exact ingestion lag percentiles per symbol and day from a histogram."""
    keys = ["symbol", "ingestion_date"]
    lag = F.col("lag")
    lags = log.select(
        "symbol",
        utc_date("ingestion_ts").alias("ingestion_date"),
        millis_between("trade_ts", "ingestion_ts").alias("lag"),
    )
    histogram = Series.of(
        lags.groupBy(*keys, lag).count(), keys, ["lag"], spread_like=lags
    ).scan(at_or_below=running_sum("count"), writes=total("count"))
    percentile_cols = [
        F.min(F.when(100 * F.col("at_or_below") >= p * F.col("writes"), lag)).alias(
            f"p{p}_ms"
        )
        for p in percentiles
    ]
    return histogram.rows.groupBy(*keys).agg(
        F.sum("count").alias("write_count"),
        F.min(lag).alias("min_ms"),
        *percentile_cols,
        F.max(lag).alias("max_ms"),
        F.sum(F.when(lag > late_after_ms, F.col("count")).otherwise(0)).alias(
            "late_count"
        ),
    )


def simulate_watermark_losses(
    log: DataFrame,
    delays_seconds: Sequence[int] = (0, 10, 60, 600),
    window_size: int = 10 * SECOND,
) -> DataFrame:
    """Replay the batches to count dropped writes and affected windows for each watermark delay."""
    batches = log.groupBy("ingestion_ts").agg(F.max("trade_ts").alias("newest"))
    prior_max_event_times = (
        Series.of(materialize(batches), [], ["ingestion_ts"])
        .scan(front=running_max("newest", inclusive=False))
        .rows.select("ingestion_ts", "front")
    )
    window_end = slot_end("trade_ts", window_size)
    losses = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.count_if(window_end <= add_micros("front", -delay * SECOND)).alias(
                "lost"
            ),
        )
        for delay in delays_seconds
    ]
    return (
        join_lookup(log, prior_max_event_times, ["ingestion_ts"])
        .groupBy("symbol", window_end.alias("window_end"))
        .agg(F.count("*").alias("writes"), F.array(*losses).alias("losses"))
        .select("symbol", "writes", F.inline("losses"))
        .groupBy("symbol", "delay_seconds")
        .agg(
            F.sum("writes").alias("write_count"),
            F.sum("lost").alias("lost_count"),
            F.count_if(F.col("lost") > 0).alias("windows_hit"),
        )
    )


def symbol_silences(log: DataFrame, gap_threshold: int = 5 * MINUTE) -> DataFrame:
    """Find each symbol's gaps over ``gap_threshold`` and count the market-wide writes in each.

    Time buckets are one threshold wide, so no gap fits inside a bucket and only each bucket's first
    and last timestamps are compared. The market-wide count is the difference in a single running
    count between the start and end of the gap.
    """
    buckets = log.groupBy(
        "symbol", slot_index("trade_ts", gap_threshold).alias("cell")
    ).agg(F.min("trade_ts").alias("silent_until"), F.max("trade_ts").alias("last_ts"))
    gaps = (
        Series.of(materialize(buckets), ["symbol"], ["cell"])
        .scan(silent_from=previous("last_ts"))
        .rows.where(F.col("silent_until") > add_micros("silent_from", gap_threshold))
    )

    def boundary(time_col: str, side: int) -> Column:
        return F.struct(F.col(time_col).alias("trade_ts"), F.lit(side).alias("side"))

    # On timestamp ties, a gap's end sorts before the writes and a gap's start sorts after them.
    boundaries = gaps.select(
        "symbol",
        "cell",
        F.inline(F.array(boundary("silent_until", -1), boundary("silent_from", 1))),
    ).withColumn("count", F.lit(0))
    writes = (
        log.groupBy("trade_ts")
        .count()
        .withColumns({"side": F.lit(0), "symbol": F.lit("")})
    )
    timeline = Series.of(
        writes.unionByName(boundaries, allowMissingColumns=True),
        [],
        ["trade_ts", "side", "symbol"],
        spread_like=log.select("trade_ts"),
    )
    return (
        timeline.scan(so_far=running_sum("count"))
        .rows.where(F.col("side") != 0)
        .groupBy("symbol", "cell")
        .agg(
            F.min("trade_ts").alias("silent_from"),
            F.max("trade_ts").alias("silent_until"),
            millis_between(F.min("trade_ts"), F.max("trade_ts")).alias("silent_ms"),
            F.sum(-F.col("side") * F.col("so_far")).alias("market_writes"),
        )
        .drop("cell")
    )


def validate_ticks(
    log: DataFrame,
    max_age: int = 7 * DAY,
    max_clock_skew: int = 10 * SECOND,
    half_window: int = 5,
    spike_factor: float = 2.0,
) -> DataFrame:
    """Add a rejection ``reason`` to each write (null if valid) and a ``median_price`` for spikes.

    A price is a spike if it differs by more than a factor of ``spike_factor`` from the lower median
    of a centred window with ``half_window`` rows on each side. The window only includes writes
    with a valid price, volume and timestamp.
    """
    has_valid_time = F.col("trade_ts").between(
        add_micros("ingestion_ts", -max_age), add_micros("ingestion_ts", max_clock_skew)
    )
    checked = log.withColumn(
        "reason",
        F.when(~is_positive("price").eqNullSafe(True), "bad_price")
        .when(~is_positive("volume").eqNullSafe(True), "bad_volume")
        .when(~has_valid_time, "bad_time"),
    )

    def collect_window_prices(window: WindowSpec) -> dict[str, Column]:
        offsets = range(-half_window, half_window + 1)
        return {
            "nearby": F.array(
                *[F.lag("price", offset).over(window) for offset in offsets]
            )
        }

    # Missing neighbours are null and sort first, so offset the median by the minimum's position.
    prices = F.col("nearby")
    price = F.col("price")
    median = F.col("median")
    median_index = (
        F.array_position(prices, F.array_min(prices)) + 2 * half_window + 1
    ) / 2
    is_spike = (price > median * spike_factor) | (price < median / spike_factor)
    spike_checked = (
        trade_series(checked.where(F.col("reason").isNull()))
        .rolling(half_window, half_window, collect_window_prices)
        .rows.withColumn("nearby", F.sort_array(prices))
        .withColumn("median", F.element_at(prices, median_index.cast("int")))
        .select(
            *log.columns,
            F.when(is_spike, "spike").alias("reason"),
            F.when(is_spike, median).alias("median_price"),
        )
    )
    return spike_checked.unionByName(
        checked.where(F.col("reason").isNotNull()), allowMissingColumns=True
    )
