"""Monitor freshness by checking that a new average follows each of the processor's trade writes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import SECOND, add_micros, slot_index
from tickloom.runtime import cached
from tickloom.sources.table import TableSpec
from tickloom.streaming.history import read_around_batch
from tickloom.streaming.job import StreamJob

_SNAPSHOT_TYPE = "struct<uuid:string,ingestion_ts:timestamp,avg_price_x_volume:double>"
_TIMELINE_KEY = ("ingestion_ts", "symbol")
_TIMEOUTS_PER_BLOCK = 20

# One row per symbol and timestamp with writes, a snapshot or both; `answer` is the first snapshot
# at or after the writes, within the timeout.
TIMELINE = TableSpec(
    "symbol string, ingestion_ts timestamp, write_count bigint, "
    f"snapshot {_SNAPSHOT_TYPE}, answer {_SNAPSHOT_TYPE}",
    keys=_TIMELINE_KEY,
    time="ingestion_ts",
    sort=_TIMELINE_KEY,
)


class AverageFreshness(StreamJob):
    """Matches each batch of a symbol's writes to its next snapshot within ``timeout``.

    A stream-stream join would match every write to every snapshot in range and drop rows when one
    stream lags. Instead, both streams upsert into one timeline table, and a match is updated when a
    closer snapshot arrives.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: int = 30 * SECOND
    ) -> None:
        super().__init__(spark, folder)
        self.patience = timeout
        self.timeline = self.table("timeline", TIMELINE)

    def prepare(self, write_log: DataFrame, snapshots: DataFrame) -> DataFrame:
        writes = write_log.select(*_TIMELINE_KEY, F.lit(1).alias("write_count"))
        averages = snapshots.where(F.col("avg_price_x_volume").isNotNull()).select(
            *_TIMELINE_KEY,
            F.lit(0).alias("write_count"),
            F.struct("uuid", "ingestion_ts", "avg_price_x_volume").alias("snapshot"),
        )
        return writes.unionByName(averages, allowMissingColumns=True)

    def write(self, batch: DataFrame, token: str) -> None:
        agg_exprs = F.sum("write_count").alias("write_count"), F.max("snapshot").alias(
            "snapshot"
        )
        with cached(
            batch.groupBy(*_TIMELINE_KEY).agg(*agg_exprs, F.lit(True).alias("is_new"))
        ) as updates:
            existing = read_around_batch(
                self.timeline, updates, "ingestion_ts", self.patience
            )
            merged = (
                existing.unionByName(updates, allowMissingColumns=True)
                .groupBy(*_TIMELINE_KEY)
                .agg(*agg_exprs, F.bool_or("is_new").alias("is_new"))
            )
            self.timeline.add(self._changes(merged), token)

    def read(self) -> DataFrame:
        return (
            self.timeline.read()
            .where(F.col("write_count") > 0)
            .select(
                "symbol",
                "ingestion_ts",
                "write_count",
                F.col("answer.ingestion_ts").alias("snapshot_ts"),
                "answer.avg_price_x_volume",
                F.col("answer.ingestion_ts").isNull().alias("is_stale"),
            )
        )

    def _changes(self, timeline: DataFrame) -> DataFrame:
        """Return rows that the batch updated directly or through their match, with their matches.

        Windows are partitioned by time block. Rows near the start of a block are replicated into
        the previous block so that matches can cross the boundary.
        """
        block_width = _TIMEOUTS_PER_BLOCK * self.patience
        row_block = slot_index("ingestion_ts", block_width)
        blocks = F.sequence(
            slot_index(add_micros("ingestion_ts", -self.patience), block_width),
            row_block,
        )
        lookahead_window = (
            Window.partitionBy("block", "symbol")
            .orderBy(F.desc("ingestion_ts"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        candidate = F.when(
            F.col("snapshot").isNotNull(), F.struct("snapshot", "is_new")
        )
        within_timeout = F.col("next.snapshot.ingestion_ts") <= add_micros(
            "ingestion_ts", self.patience
        )
        return (
            timeline.withColumn("block", F.explode(blocks))
            .withColumn(
                "next", F.last(candidate, ignorenulls=True).over(lookahead_window)
            )
            .where(F.col("block") == row_block)
            .where(F.col("is_new") | (within_timeout & F.col("next.is_new")))
            .withColumn(
                "answer",
                F.when(
                    within_timeout & (F.col("write_count") > 0), F.col("next.snapshot")
                ),
            )
        )
