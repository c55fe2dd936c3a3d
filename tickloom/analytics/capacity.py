"""Capacity planning: ingestion backlog, batch stalls and storage partition growth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    HOUR,
    SECOND,
    floor_div,
    millis_between,
    add_micros,
    slot_index,
    utc_date,
)
from tickloom.operators.joins import join_lookup
from tickloom.operators.series import Series, lead, previous, running_max, running_sum
from tickloom.operators.trades import TRADE_KEY, deduplicate_trades
from tickloom.runtime import materialize

# Two timestamps, a price and a volume (8 bytes each), plus a 16-byte UUID.
_FIXED_ROW_BYTES = 4 * 8 + 16


def simulate_ingestion_backlog(
    records: DataFrame,
    batch_limits: Sequence[int] = (10, 100, 1000),
    triggers_seconds: Sequence[int] = (5, 10),
) -> DataFrame:
    """Simulate the peak record backlog per hour, trigger interval and batch limit.

    A batch at the end of each interval consumes pending records, up to the limit. The backlog is
    the maximum excess of arrivals over capacity since any earlier interval, computed with a running
    sum and a running maximum. An hour without records is included if a backlog carries into it.
    ``drain_seconds`` is the time needed to process the peak backlog.
    """
    trigger = F.col("trigger_seconds")
    slot = F.col("slot")
    arrived = F.col("arrived")
    width = trigger.cast("bigint") * SECOND
    limit = F.col("batch_limit")
    backlog = F.col("waiting")
    slot_counts = materialize(
        records.withColumn("trigger_seconds", F.explode(F.lit(list(triggers_seconds))))
        .groupBy(trigger, slot_index("append_ts", width).alias("slot"))
        .agg(F.count("*").alias("records"))
    )
    unused_capacity = {
        f"unused_{size}": running_max(size * slot - (arrived - F.col("records")))
        for size in batch_limits
    }

    def compute_backlog(size: int) -> Column:
        excess = F.greatest(
            arrived - size * (slot + 1) + F.col(f"unused_{size}"), F.lit(0)
        )
        return F.struct(F.lit(size).alias("batch_limit"), excess.alias("waiting"))

    # The backlog only shrinks until the next arrival, so each later hour peaks in its first slot.
    last_slot = F.least(slot + floor_div(backlog - 1, limit), F.col("next_slot") - 1)
    hours = F.sequence(
        *(floor_div(s * width, HOUR) for s in (slot, F.greatest(slot, last_slot)))
    )
    elapsed_batches = F.greatest(
        -floor_div(-F.col("hour") * HOUR, width) - slot, F.lit(0)
    )
    return (
        Series.of(slot_counts, ["trigger_seconds"], ["slot"])
        .scan(arrived=running_sum("records"), next_slot=lead("slot"))
        .scan(**unused_capacity)
        .rows.select("*", F.inline(F.array(*map(compute_backlog, batch_limits))))
        .withColumn("hour", F.explode(hours))
        .groupBy(
            F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"), trigger, limit
        )
        .agg(
            F.sum(F.when(elapsed_batches == 0, F.col("records")).otherwise(0)).alias(
                "record_count"
            ),
            F.max(backlog - limit * elapsed_batches).alias("peak_backlog"),
        )
        .withColumn(
            "drain_seconds", -floor_div(-F.col("peak_backlog"), limit) * trigger
        )
    )


def batch_stalls(
    log: DataFrame,
    stall_threshold: int = 12 * SECOND,
    trigger_interval: int = 5 * SECOND,
) -> DataFrame:
    """Find long gaps between the trade query's batches and summarize the batch after each gap.

    In that batch, ``new_count`` counts trades executed after the stall began, and ``waited_count``
    counts the subset executed more than one ``trigger_interval`` before it ended. If most new
    trades waited, the feed was active while the processor stalled and the cause is ``held_up``;
    otherwise it is ``idle``. Late-arriving trades from before the stall do not affect the cause.

    Batch times jitter, so ``stall_threshold`` should not be a multiple of ``trigger_interval``.
    """
    writes = log.select("trade_ts", F.col("ingestion_ts").alias("resumed_ts"))
    stalls = (
        Series.of(
            materialize(writes.select("resumed_ts").distinct()), [], ["resumed_ts"]
        )
        .scan(paused_ts=previous("resumed_ts"))
        .rows.where(F.col("resumed_ts") > add_micros("paused_ts", stall_threshold))
    )
    is_new = F.col("trade_ts") > F.col("paused_ts")
    is_delayed = is_new & (
        add_micros("trade_ts", trigger_interval) < F.col("resumed_ts")
    )
    pause_ms = millis_between("paused_ts", "resumed_ts").alias("pause_ms")
    cause = F.when(2 * F.col("waited_count") > F.col("new_count"), "held_up").otherwise(
        "idle"
    )
    return (
        join_lookup(writes, stalls, ["resumed_ts"])
        .groupBy("paused_ts", "resumed_ts", pause_ms)
        .agg(
            F.count("*").alias("write_count"),
            F.count_if(is_new).alias("new_count"),
            F.count_if(is_delayed).alias("waited_count"),
        )
        .withColumn("cause", cause)
    )


def estimate_partition_sizes(log: DataFrame, limit_bytes: int = 100 << 20) -> DataFrame:
    """Estimate partition sizes in the wide-column store, excluding overhead and compression.

    The partition key is the symbol alone, so partitions grow without bound. ``days_left`` is the
    number of days that still fit under ``limit_bytes`` at the symbol's peak daily growth.
    """
    text_cols = F.to_json("trade_conditions"), F.col("type")
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(c)) for c in text_cols), F.lit(_FIXED_ROW_BYTES)
    )
    remaining_bytes = F.greatest(limit_bytes - F.col("stored_bytes"), F.lit(0))
    return (
        deduplicate_trades(log.select(*TRADE_KEY, "write_id", row_bytes.alias("bytes")))
        .groupBy("symbol", utc_date("trade_ts"))
        .agg(F.count("*").alias("trades"), F.sum("bytes").alias("bytes"))
        .groupBy("symbol")
        .agg(
            F.sum("trades").alias("stored_trades"),
            F.sum("bytes").alias("stored_bytes"),
            F.max("bytes").alias("busiest_day_bytes"),
        )
        .withColumn("days_left", floor_div(remaining_bytes, F.col("busiest_day_bytes")))
    )
