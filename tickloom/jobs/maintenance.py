"""Batch jobs that rebuild derived tables. Each write is a single commit, so reruns are safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.ids import row_uuid
from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_lit,
    add_micros,
    slot_start,
)
from tickloom.functions.values import is_positive, notional, sum_where
from tickloom.operators.averages import average_history, validity_periods
from tickloom.operators.trades import TRADE_KEY, TRADE_ORDER
from tickloom.schemas import TRADE_LOG_SCHEMA
from tickloom.sources.table import Collapse, Table, TableSpec

_DAY_SYMBOL_LAYOUT = {
    "time": "trade_ts",
    "date": "trade_date",
    "sort": ("symbol", "trade_ts"),
}

COMPACTED_LOG = TableSpec(
    f"{TRADE_LOG_SCHEMA}, write_count bigint", keys=TRADE_KEY, **_DAY_SYMBOL_LAYOUT
)
RECENT_LOG = TableSpec(TRADE_LOG_SCHEMA, time="trade_ts", date="trade_date")
MINUTE_SUMMARIES = TableSpec(
    "symbol string, minute_start timestamp, trade_count bigint, volume double, notional double, "
    "last struct<trade_ts:timestamp,write_id:bigint,price:double>",
    time="minute_start",
)
REPLAYED_AVERAGES = TableSpec(
    "symbol string, snapshot_ts timestamp, new_trades bigint, trade_count bigint, "
    "avg_price_x_volume double, uuid string",
    time="snapshot_ts",
    sort=("symbol", "snapshot_ts"),
)
AVERAGE_PERIODS = TableSpec(
    "symbol string, valid_from timestamp, valid_to timestamp, avg_price_x_volume double, "
    "snapshot_count bigint"
)
KEY_SKETCHES = TableSpec(
    "period_start timestamp, write_count bigint, keys binary, symbols binary"
)

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _rebuild_table(
    df: DataFrame, path: str, spec: TableSpec, collapse: Collapse | None = None
) -> DataFrame:
    table = Table(df.sparkSession, path, spec)
    table.replace(df, collapse=collapse)
    return table.read()


def compact_log(trade_log: DataFrame, path: str) -> DataFrame:
    """Write the latest row and write count for each key, ordered by date, symbol and time."""
    value_struct = F.struct(
        *[name for name in trade_log.columns if name not in TRADE_KEY]
    )

    def deduplicate_with_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        latest = F.max_by(value_struct, "write_id").alias("last")
        count = F.count("*").alias("write_count")
        return df.groupBy(*keys).agg(latest, count).select("*", "last.*")

    return _rebuild_table(trade_log, path, COMPACTED_LOG, deduplicate_with_count)


def replay_averages(trade_log: DataFrame, path: str) -> DataFrame:
    """Write the average history that the processor would have emitted for the logged trades."""
    uuid = row_uuid("replay", F.unix_millis("snapshot_ts"), "symbol")
    return _rebuild_table(
        average_history(trade_log).withColumn("uuid", uuid), path, REPLAYED_AVERAGES
    )


def compact_averages(snapshots: DataFrame, path: str) -> DataFrame:
    """Write the average history as validity periods."""
    return _rebuild_table(validity_periods(snapshots), path, AVERAGE_PERIODS)


class Retention:
    """Two-tier log retention: raw rows for recent trades, per-minute summaries for older ones.

    Each delivery commits once to each tier, summaries first. A summary commit becomes visible only
    when the raw tier has the same commit number, so a failure in between cannot double-count.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.raw = Table(spark, f"{folder}/raw", RECENT_LOG)
        self.summaries = Table(spark, f"{folder}/summaries", MINUTE_SUMMARIES)

    def take_in(
        self, new_writes: DataFrame, delivery_id: str, retention_micros: int = DAY
    ) -> None:
        """Ingest new writes and roll up expired minutes into the summary tier.

        A minute expires once it ended at least ``retention_micros`` before the latest ingestion
        time. Reads only the delivery and the raw tier. Already ingested deliveries are skipped.
        """
        summary_commit_no = self.summaries.commit_no(delivery_id)
        raw_commit_no = self.raw.last_commit_no()
        if summary_commit_no is not None and summary_commit_no <= raw_commit_no:
            return
        if (
            summary_commit_no is None
            and self.summaries.last_commit_no() > raw_commit_no
        ):
            raise RuntimeError(
                "the last delivery stopped midway; take it in again first"
            )
        trade_log = new_writes.unionByName(self.raw.read().drop(RECENT_LOG.date))
        last_write_ts = (
            trade_log.agg(F.max(F.unix_micros("ingestion_ts"))).first()[0] or 0
        )
        is_recent = F.col("trade_ts") >= slot_start(
            add_micros(timestamp_lit(last_write_ts), -retention_micros), MINUTE
        )
        self.summaries.add(
            self._summarize(trade_log.where(~is_recent)), delivery_id, fold=False
        )
        self.raw.replace(trade_log.where(is_recent), delivery_id)

    def minutes(self) -> DataFrame:
        """Return per-minute summaries of both tiers, merging late trades into rolled-up minutes."""
        committed_summaries = self.summaries.versions().where(
            F.col("commit_no") <= self.raw.last_commit_no()
        )
        tier = F.when(F.count("commit_no") > 0, "summary").otherwise("raw")
        return (
            self._summarize(self.raw.read())
            .unionByName(committed_summaries, allowMissingColumns=True)
            .groupBy("symbol", "minute_start")
            .agg(
                tier.alias("tier"),
                *[
                    F.sum(name).alias(name)
                    for name in ("trade_count", "volume", "notional")
                ],
                F.max("last")["price"].alias("last_price"),
            )
        )

    @staticmethod
    def _summarize(trade_log: DataFrame) -> DataFrame:
        has_price_and_volume = is_positive("price") & is_positive("volume")
        return trade_log.groupBy(
            slot_start("trade_ts", MINUTE).alias("minute_start"), "symbol"
        ).agg(
            F.count("*").alias("trade_count"),
            sum_where(has_price_and_volume, "volume").alias("volume"),
            sum_where(has_price_and_volume, notional()).alias("notional"),
            F.max(F.struct(*TRADE_ORDER, "price")).alias("last"),
        )


def write_key_sketches(trade_log: DataFrame, path: str) -> DataFrame:
    """Write mergeable HyperLogLog sketches of distinct keys and symbols per ingestion hour."""

    def build_sketch(*cols: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*cols), _HLL_LG_CONFIG_K)

    hourly_sketches = trade_log.groupBy(
        slot_start("ingestion_ts", HOUR).alias("period_start")
    ).agg(
        F.count("*").alias("write_count"),
        build_sketch(*TRADE_KEY).alias("keys"),
        build_sketch("symbol").alias("symbols"),
    )
    return _rebuild_table(hourly_sketches, path, KEY_SKETCHES)


def estimate_distinct_keys(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate hourly, daily and overall distinct key and symbol counts from hourly sketches."""
    day_start = slot_start("period_start", DAY)
    agg_exprs = [
        F.sum("write_count").alias("write_count"),
        F.hll_union_agg("keys").alias("keys"),
        F.hll_union_agg("symbols").alias("symbols"),
    ]
    daily = hourly_sketches.groupBy(
        F.lit("day").alias("grain"), day_start.alias("period_start")
    ).agg(*agg_exprs)
    overall = hourly_sketches.groupBy(F.lit("all").alias("grain")).agg(
        F.min(day_start).alias("period_start"), *agg_exprs
    )
    all_sketches = (
        hourly_sketches.withColumn("grain", F.lit("hour"))
        .unionByName(daily)
        .unionByName(overall)
    )
    return all_sketches.select(
        "grain",
        "period_start",
        "write_count",
        F.hll_sketch_estimate("keys").alias("key_estimate"),
        F.hll_sketch_estimate("symbols").alias("symbol_estimate"),
    )
