"""Deduplicate redelivered and resent messages so they do not inflate the averages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import SECOND, floor_div
from tickloom.runtime import cached
from tickloom.schemas import TRADE_MESSAGES_SCHEMA
from tickloom.sources.table import TableSpec
from tickloom.streaming.history import read_around_batch, filter_unseen_messages
from tickloom.streaming.job import StreamJob

MESSAGES = TableSpec(
    f"{TRADE_MESSAGES_SCHEMA}, digest binary", time="arrival_ts", sort=("arrival_ts",)
)
RESENDS = TableSpec("message_id bigint, arrival_ts timestamp", time="arrival_ts")


class MessageDeduplicator(StreamJob):
    """Stores one full copy of each message and tracks resends in a separate table.

    A *redelivery* repeats a message id. A *resend* has the same non-empty data and type as a
    message with a smaller id that arrived within ``tolerance`` of it. If the original arrives in a
    later batch than its resend, the resend is recorded then and retracted from the output.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tolerance: int = 10 * SECOND
    ) -> None:
        super().__init__(spark, folder)
        self.tolerance = tolerance
        self.messages = self.table("messages", MESSAGES)
        self.resends = self.table("resends", RESENDS)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select("message_id", "arrival_ts", "data", "type")

    def write(self, batch: DataFrame, token: str) -> None:
        with cached(
            filter_unseen_messages(batch, self.messages).withColumn(
                "digest", _content_digest()
            )
        ) as unseen:
            existing = read_around_batch(
                self.messages, unseen, "arrival_ts", self.tolerance
            )
            digest_matches = existing.join(
                unseen.select("digest").distinct(), "digest", "left_semi"
            )
            self.resends.add(
                find_resends(unseen.unionByName(digest_matches), self.tolerance), token
            )
            self.messages.add(unseen, token)

    def read(self) -> DataFrame:
        """Return the deduplicated messages."""
        messages = self.messages.read().drop("digest", "day")
        return messages.join(self.resends.read(), "message_id", "left_anti")


def _content_digest() -> Column:
    """Return the SHA-256 of non-empty data and the type. Adding zero normalizes -0.0 to 0.0."""
    trades = F.transform(
        "data", lambda t: t.withField("p", t["p"] + 0.0).withField("v", t["v"] + 0.0)
    )
    content = F.to_json(F.struct(trades.alias("data"), "type"))
    return F.when(F.array_size("data") > 0, F.unhex(F.sha2(content, 256)))


def find_resends(messages: DataFrame, tolerance: int) -> DataFrame:
    """Return messages whose digest also arrived with a smaller id within +/- ``tolerance``.

    To avoid pairwise comparison, time is split into buckets of width ``tolerance``. A timestamp's
    tolerance window then covers its own bucket, the previous bucket from the same offset onward,
    and the next bucket up to that offset. Two running minimums over the distinct timestamps give
    the smallest id in that window.
    """
    candidates = messages.where(F.col("digest").isNotNull()).select(
        "message_id", "arrival_ts", "digest"
    )
    arrival_micros = F.unix_micros("arrival_ts")
    step = F.col("step")
    first_id = F.col("first_id")
    bucket_window = Window.partitionBy("cell", "digest")
    min_id = F.least(
        F.min(F.when(step <= 0, first_id)).over(bucket_window.orderBy("phase")),
        F.min(F.when(step >= 0, first_id)).over(bucket_window.orderBy(F.desc("phase"))),
    )
    originals = (
        candidates.groupBy("arrival_ts", "digest")
        .agg(F.min("message_id").alias("first_id"))
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .withColumn("cell", floor_div(arrival_micros, tolerance) + step)
        .withColumn("phase", F.pmod(arrival_micros, F.lit(tolerance)))
        .withColumn("message_id", min_id)
        .where((step == 0) & (F.col("message_id") == first_id))
        .select("message_id")
    )
    return candidates.join(originals, "message_id", "left_anti")
