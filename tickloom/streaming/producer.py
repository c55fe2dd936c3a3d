"""The producer: encodes raw feed frames as wire-format records and publishes them to the topic."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.wire import encode_message
from tickloom.operators.frames import validate_frames, is_valid
from tickloom.operators.joins import join_lookup
from tickloom.operators.tickers import INVALID, active_symbols, check_tickers
from tickloom.runtime import cached, int_setting
from tickloom.schemas import CAPTURE_SCHEMAS, FEED_FRAMES_SCHEMA
from tickloom.settings import ProducerSettings, TopicSettings
from tickloom.sources.files import escape_glob
from tickloom.sources.table import TableSpec
from tickloom.sources.topic import publish
from tickloom.streaming.job import StreamJob

MAX_INLINE_SYMBOLS = "spark.tickloom.producer.maxInlineSymbols"

TICKER_REPORT = TableSpec(
    "list_name string, ticker string, listed boolean, outcome string"
)
REJECTED_FRAMES = TableSpec(f"{FEED_FRAMES_SCHEMA}, verdict string")

_MAX_LOGGED_TICKERS = 20
_log = logging.getLogger(__name__)


class Producer(StreamJob):
    """Publishes one record per valid frame, containing the frame's trades for active tickers.

    ``tickers`` is the result of ``check_tickers``; it is saved as a report before the first frame
    is read. Invalid frames go to the quarantine table. A record's offset is its ``frame_id``.
    """

    every = "1 second"

    def __init__(
        self, spark: SparkSession, folder: str, topic: TopicSettings, tickers: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.topic = topic
        self.ticker_report = self.table("tickers", TICKER_REPORT)
        self.quarantine = self.table("quarantine", REJECTED_FRAMES)
        self._tickers = tickers
        self._inline_filter: Column | None = None

    def prepare(self, frames: DataFrame) -> DataFrame:
        self.ticker_report.replace(self._tickers)
        report = self.ticker_report.read()
        invalid_rows = report.where(F.col("outcome") == INVALID).take(
            _MAX_LOGGED_TICKERS
        )
        if invalid_rows:
            names = [row.ticker for row in invalid_rows]
            _log.warning(
                "invalid tickers, all listed in %s: %s", self.ticker_report.path, names
            )
        self._inline_filter = _inline_filter(active_symbols(report))
        return frames

    def write(self, batch: DataFrame, token: str) -> None:
        validated = validate_frames(batch).withColumn(
            "payload", F.when(~is_valid(), F.col("payload"))
        )
        with cached(validated):
            records = self._keep_active(validated.where(is_valid())).select(
                F.lit(0).cast("bigint").alias("partition_id"),
                F.col("frame_id").alias("record_offset"),
                F.col("received_ts").alias("append_ts"),
                encode_message("data", "type").alias("value"),
            )
            publish(records, self.topic, token)
            if not validated.where(~is_valid()).isEmpty():
                self.quarantine.add(validated.where(~is_valid()), token)

    def _keep_active(self, messages: DataFrame) -> DataFrame:
        if self._inline_filter is not None:
            return messages.withColumn("data", self._inline_filter)
        frame_symbols = messages.select(
            "frame_id", F.explode(F.array_distinct("data.s")).alias("symbol")
        )
        active_by_frame = (
            join_lookup(
                frame_symbols, active_symbols(self.ticker_report.read()), ["symbol"]
            )
            .groupBy("frame_id")
            .agg(F.collect_list("symbol").alias("active"))
        )
        return messages.join(active_by_frame, "frame_id", "left").withColumn(
            "data",
            F.filter("data", lambda trade: F.array_contains("active", trade["s"])),
        )


def load_checked_tickers(spark: SparkSession, settings: ProducerSettings) -> DataFrame:
    """Load and check the configured tickers. Lookups are read only if validation is enabled."""
    configured_tickers = spark.range(1).select(
        F.explode(F.lit(list(settings.tickers)).cast("array<string>")).alias("ticker"),
        F.lit("settings").alias("list_name"),
        F.lit(int(settings.validate_tickers)).alias("validate_tickers"),
    )
    schema = CAPTURE_SCHEMAS["symbol_lookups"]
    if settings.validate_tickers:
        return check_tickers(
            configured_tickers,
            spark.read.schema(schema).parquet(escape_glob(settings.lookups)),
        )
    return check_tickers(configured_tickers, spark.createDataFrame([], schema).limit(0))


def _inline_filter(symbols: DataFrame) -> Column | None:
    """Filter ``data`` with an inlined IN list of symbols, or return None if there are too many."""
    limit = int_setting(symbols.sparkSession, MAX_INLINE_SYMBOLS, 20_000)
    hex_symbols = symbols.select(F.hex("symbol")).take(limit + 1)
    if len(hex_symbols) > limit:
        return None
    in_list = ", ".join(f"X'{hex_symbol}'" for (hex_symbol,) in hex_symbols) or "null"
    return F.expr(f"filter(data, trade -> binary(trade.s) in ({in_list}))")
