"""Running average: the cumulative mean of price times volume for each symbol.

The average is neither volume-weighted nor windowed. It includes every trade received, even those
overwritten by upserts in the keyed table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import SECOND, slot_end
from tickloom.functions.values import is_finite, notional
from tickloom.operators.series import (
    Series,
    lead,
    previous,
    row_number,
    running_sum,
    total,
)
from tickloom.runtime import materialize


def running_average(trades: DataFrame) -> DataFrame:
    """Compute count, sum and mean per symbol (batch or streaming). NaN and infinities propagate."""
    return (
        trades.where(F.col("symbol").isNotNull() & notional().isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("trade_count"),
            F.sum(notional()).alias("sum_price_x_volume"),
        )
        .withColumn(
            "avg_price_x_volume", F.col("sum_price_x_volume") / F.col("trade_count")
        )
    )


def average_history(log: DataFrame, interval: int = 10 * SECOND) -> DataFrame:
    """Return the running average at the end of each ingestion-time slot where the symbol traded."""
    slot_totals = (
        log.where(is_finite("price") & is_finite("volume"))
        .groupBy("symbol", slot_end("ingestion_ts", interval).alias("snapshot_ts"))
        .agg(F.count("*").alias("new_trades"), F.sum(notional()).alias("new_value"))
    )
    running_totals = Series.of(
        materialize(slot_totals), ["symbol"], ["snapshot_ts"]
    ).scan(trade_count=running_sum("new_trades"), value=running_sum("new_value"))
    return running_totals.rows.select(
        "symbol",
        "snapshot_ts",
        "new_trades",
        "trade_count",
        (F.col("value") / F.col("trade_count")).alias("avg_price_x_volume"),
    )


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop duplicates from batch retries, keeping the highest uuid per symbol and snapshot time."""
    return snapshots.groupBy("ingestion_ts", "symbol").agg(
        F.max("uuid").alias("uuid"),
        F.max_by("avg_price_x_volume", "uuid").alias("avg_price_x_volume"),
    )


def validity_periods(snapshots: DataFrame) -> DataFrame:
    """Merge consecutive equal finite averages into [valid_from, valid_to) periods.

    Each symbol's last period is open-ended.
    """
    average = F.col("avg_price_x_volume")
    deduplicated = deduplicate_snapshots(
        snapshots.where(is_finite("avg_price_x_volume"))
    )
    period_starts = (
        Series.of(deduplicated, ["symbol"], ["ingestion_ts"], spread_like=snapshots)
        .scan(earlier=previous(average), first_no=row_number(), last_no=total(F.lit(1)))
        .where(~average.eqNullSafe(F.col("earlier")))
        .scan(valid_to=lead("ingestion_ts"), next_no=lead("first_no"))
    )
    return period_starts.rows.select(
        "symbol",
        F.col("ingestion_ts").alias("valid_from"),
        "valid_to",
        average,
        (F.coalesce("next_no", F.col("last_no") + 1) - F.col("first_no")).alias(
            "snapshot_count"
        ),
    )
