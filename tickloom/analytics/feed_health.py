"""Ingestion health metrics for feed connections, feed schema, the topic and subscriptions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import json_text as js
from tickloom.functions.sharing import bind
from tickloom.functions.times import (
    HOUR,
    SECOND,
    floor_div,
    millis_between,
    slot_index,
    slot_start,
)
from tickloom.operators.frames import blank_values, validate_frames, is_valid
from tickloom.operators.series import Series, previous


def summarize_connection_health(frames: DataFrame) -> DataFrame:
    """Summarize each connection's lifetime, frame counts by category and longest idle gap."""
    category = (
        F.when(is_valid(), "valid")
        .when(F.col("type").isin("ping", "error"), F.col("type"))
        .otherwise("broken")
    )
    counts = {
        name: F.count_if(category == name).alias(f"{name}_count")
        for name in ("valid", "ping", "error", "broken")
    }
    traffic = (
        validate_frames(frames)
        .groupBy("connection_id")
        .agg(
            F.min("received_ts").alias("first_ts"),
            F.max("received_ts").alias("last_ts"),
            F.count("*").alias("frame_count"),
            counts.pop("valid"),
            F.coalesce(F.sum(F.array_size("data")), F.lit(0)).alias("trade_count"),
            *counts.values(),
        )
    )
    max_gaps = (
        Series.of(frames, ["connection_id"], ["received_ts", "frame_id"])
        .scan(previous_ts=previous("received_ts"))
        .rows.groupBy("connection_id")
        .agg(
            F.max(millis_between("previous_ts", "received_ts")).alias(
                "longest_silence_ms"
            )
        )
    )
    return traffic.join(max_gaps, "connection_id")


def detect_schema_drift(frames: DataFrame) -> DataFrame:
    """Report every key and JSON type observed in the feed, at message level and trade level.

    Most frames differ only in their values, so they are grouped by structure and each distinct
    structure is parsed once.
    """

    def extract_keys(node: Column, scope: str) -> Column:
        key_structs = F.transform(
            js.object_entries(node),
            lambda entry: F.struct(
                F.lit(scope).alias("key_scope"),
                js.text(entry["key"]).alias("key_name"),
                js.json_type(entry["value"]).alias("json_type"),
            ),
        )
        return F.when(js.is_object(node), key_structs).otherwise(F.array())

    def extract_all_keys(message: Column) -> Column:
        elements = bind(
            js.fields(message, "data")["data"],
            lambda data: F.when(js.is_array(data), js.elements(data)).otherwise(
                F.array()
            ),
        )
        trade_keys = F.flatten(
            F.transform(elements, lambda element: extract_keys(element, "trade"))
        )
        return F.concat(extract_keys(message, "message"), trade_keys)

    def flag_first_occurrences(keys: Column) -> Column:
        return F.transform(
            keys,
            lambda key, i: key.withField(
                "is_first", ~key.eqNullSafe(F.get(keys, i - 1))
            ),
        )

    # Flag each key's first occurrence within a frame to avoid a distinct count over frames.
    keys = bind(
        F.sort_array(bind(js.parse(F.col("payload")), extract_all_keys)),
        flag_first_occurrences,
    )
    return (
        frames.groupBy(blank_values(F.col("payload")).alias("payload"))
        .agg(
            F.count("*").alias("frames"),
            F.min("received_ts").alias("first_seen"),
            F.max("received_ts").alias("last_seen"),
        )
        .select("frames", "first_seen", "last_seen", F.inline(keys))
        .groupBy("key_scope", "key_name", "json_type")
        .agg(
            F.sum("frames").alias("occurrences"),
            F.sum(F.when(F.col("is_first"), F.col("frames"))).alias("frame_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records in each topic partition."""
    offset = F.col("record_offset")
    lagged = Series.of(records, ["partition_id"], ["record_offset"]).scan(
        before=previous(offset), before_ts=previous("append_ts")
    )
    return lagged.rows.where(offset - F.col("before") > 1).select(
        "partition_id",
        (F.col("before") + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - F.col("before") - 1).alias("missing_count"),
        "before_ts",
        F.col("append_ts").alias("after_ts"),
    )


def compute_ingestion_load(records: DataFrame, batch_limit: int = 1000) -> DataFrame:
    """Compute hourly topic load, partition skew and peak counts per 5s and 10s trigger interval."""
    slot_stats = records.groupBy(
        slot_start("append_ts", HOUR).alias("hour_start"),
        slot_index("append_ts", 5 * SECOND).alias("slot"),
        "partition_id",
    ).agg(F.count("*").alias("records"), F.sum(F.octet_length("value")).alias("bytes"))

    def sum_records_by(group_key: Column | str) -> Column:
        return F.sum("records").over(Window.partitionBy("hour_start", group_key))

    # Each hour has at most 720 rows per topic partition regardless of traffic. Repartitioning by
    # hour lets all three window sums share one shuffle.
    return (
        slot_stats.repartition("hour_start")
        .withColumns(
            {
                "in_partition": sum_records_by("partition_id"),
                "in_5s": sum_records_by("slot"),
                "in_10s": sum_records_by(floor_div(F.col("slot"), 2)),
            }
        )
        .groupBy("hour_start")
        .agg(
            F.sum("records").alias("record_count"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("byte_count"),
            F.count_distinct("partition_id").alias("partition_count"),
            (F.max("in_partition") / F.sum("records")).alias("top_partition_share"),
            F.max("in_5s").alias("peak_5s"),
            F.max("in_10s").alias("peak_10s"),
            (F.max("in_10s") / batch_limit).alias("limit_use"),
        )
    )


def compute_subscription_coverage(
    active: DataFrame, aliases: DataFrame, log: DataFrame
) -> DataFrame:
    """Reconcile active, aliased and traded symbols and assign each a coverage status."""
    combined = (
        log.select("symbol", "ingestion_ts")
        .unionByName(aliases, allowMissingColumns=True)
        .unionByName(active.withColumn("active", F.lit(True)), allowMissingColumns=True)
    )
    has_writes = F.col("write_count") > 0
    coverage = (
        F.when(F.col("is_active") & has_writes, "live")
        .when(F.col("is_active"), "silent")
        .when(has_writes, "unsolicited")
        .otherwise("dead_alias")
    )
    return (
        combined.groupBy("symbol")
        .agg(
            (F.count("active") > 0).alias("is_active"),
            F.count("alias").alias("alias_count"),
            F.count("ingestion_ts").alias("write_count"),
            F.max("ingestion_ts").alias("last_ingestion_ts"),
        )
        .withColumn("coverage", coverage)
    )
