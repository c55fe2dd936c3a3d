"""The processor: two queries on one topic that maintain the trades table and average history."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.ids import row_uuid
from tickloom.functions.times import MILLISECOND, batch_time, timestamp_lit, slot_end
from tickloom.functions.values import notional
from tickloom.operators.averages import running_average
from tickloom.operators.messages import (
    decode_records,
    extract_latest_trades,
    extract_trade_amounts,
)
from tickloom.operators.series import Series, previous, running_sum
from tickloom.runtime import cached
from tickloom.schemas import TOPIC_RECORDS_SCHEMA
from tickloom.settings import Settings, TableSettings, parse_duration
from tickloom.sources.market_tables import AVERAGE_HISTORY, INTERVAL_HISTORY, TRADES
from tickloom.sources.store import STORED_AVERAGES, STORED_TRADES, StoreTable
from tickloom.sources.table import Table, TableSpec
from tickloom.streaming.intake import consume_topic
from tickloom.streaming.job import (
    IdempotentSink,
    StreamJob,
    write_aggregates,
    await_queries,
)

SYMBOL_TOTALS = TableSpec(
    "symbol string, own_count bigint, own_sum double", keys=("symbol",)
)


class UndecodableRecord(ValueError):
    """Raised in strict mode when a record's value cannot be decoded as a message."""


class TradeIngest(StreamJob):
    """Decodes topic records and upserts their trades by symbol and trade time.

    The latest trade in topic order is kept, regardless of which batch it arrives in. Undecodable
    records go to the dead-letter table, or fail a ``strict`` job before any of their batch is
    written. The wide-column store rejects empty keys, so with that sink a record containing an
    empty symbol is also dead-lettered, while its other trades are still stored.

    ``ingestion_ts`` is the batch timestamp or, if ``interval`` is set, the end of the interval in
    which the record was appended.
    """

    every = "5 seconds"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trades: IdempotentSink,
        strict: bool = False,
        ordered_by_offset: bool = False,
        interval: int | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.trades = trades
        self.strict = strict
        self.ordered_by_offset = ordered_by_offset
        self.stamp = slot_end("append_ts", interval) if interval else batch_time()
        self.sinks.append(trades)
        self.dead_letters = self.table("dead_letters", TableSpec(TOPIC_RECORDS_SCHEMA))

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.withColumn("ingestion_ts", self.stamp)

    def write(self, batch: DataFrame, token: str) -> None:
        is_dead_letter = ~F.col("decoded")
        is_storable = F.lit(True)
        if isinstance(self.trades, StoreTable):
            is_dead_letter = is_dead_letter | F.array_contains("data.s", "")
            is_storable = F.col("symbol") != ""
        records = decode_records(batch).withColumn(
            "value", F.when(is_dead_letter, F.col("value"))
        )
        with cached(records):
            if self.strict and (record := records.where("not decoded").first()):
                raise UndecodableRecord(
                    f"partition {record.partition_id}, offset {record.record_offset}"
                )
            self.trades.add(
                extract_latest_trades(records, self.ordered_by_offset).where(
                    is_storable
                ),
                token,
            )
            if (
                not self.dead_letters.has(token)
                and not records.where(is_dead_letter).isEmpty()
            ):
                self.dead_letters.add(records.where(is_dead_letter), token)


class RunningAverage(StreamJob):
    """Appends the updated running average for each symbol in a batch.

    State is one count and one sum per symbol. Late trades are always included, so there is no
    watermark.
    """

    aggregate_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, history: IdempotentSink
    ) -> None:
        super().__init__(spark, folder)
        self.history = history
        self.sinks.append(history)

    def prepare(self, records: DataFrame) -> DataFrame:
        return running_average(extract_trade_amounts(records)).withColumn(
            "ingestion_ts", batch_time()
        )

    def write(self, batch: DataFrame, token: str) -> None:
        uuid = row_uuid(
            "average", F.unix_millis("ingestion_ts"), "trade_count", "symbol"
        )
        write_aggregates(self.history, batch.withColumn("uuid", uuid), token)


class IntervalAverage(StreamJob):
    """Maintains the running average at the end of each append-time ``interval`` that has trades.

    The history depends only on the topic's contents, not on batch boundaries. Each batch rereads it
    only from the batch's earliest interval onward, which for in-order records is the last one
    written.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: Table, interval: int
    ) -> None:
        super().__init__(spark, folder)
        self.history, self.interval = history, interval
        self.sinks.append(history)
        self.totals = self.table("totals", SYMBOL_TOTALS)

    def write(self, batch: DataFrame, token: str) -> None:
        trades = extract_trade_amounts(
            batch, slot_end("append_ts", self.interval).alias("ingestion_ts")
        )
        batch_aggs = trades.groupBy("symbol", "ingestion_ts").agg(
            F.count("*").alias("own_count"), F.sum(notional()).alias("own_sum")
        )
        with cached(batch_aggs):
            start_micros = batch_aggs.agg(F.min(F.unix_micros("ingestion_ts"))).first()[
                0
            ]
            if start_micros is not None:
                totals = self.totals.read().join(batch_aggs, "symbol", "left_semi")
                self.history.add(
                    self._history_from(start_micros, batch_aggs, totals), token
                )
                self.totals.add(_sum_by_keys(["symbol"], totals, batch_aggs), token)

    def _history_from(
        self, start_micros: int, batch_aggs: DataFrame, totals: DataFrame
    ) -> DataFrame:
        existing = (
            self.history.read(
                F.col("ingestion_ts") >= timestamp_lit(start_micros),
                [(start_micros, 2**63)],
            )
            .join(totals, "symbol", "left_semi")
            .withColumn("own_count", F.col("trade_count") - F.col("count_before"))
        )
        prior_totals = existing.groupBy("symbol").agg(
            *(
                F.min_by(name, "ingestion_ts").alias(name)
                for name in ("count_before", "sum_before")
            )
        )
        # Collapse all earlier history into one baseline row just before the first interval.
        baseline = totals.join(prior_totals, "symbol", "left").select(
            "symbol",
            timestamp_lit(start_micros - 1).alias("ingestion_ts"),
            F.coalesce("count_before", "own_count").alias("own_count"),
            F.coalesce("sum_before", "own_sum").alias("own_sum"),
        )
        intervals = _sum_by_keys(
            ["symbol", "ingestion_ts"], baseline, existing, batch_aggs
        )
        return (
            Series.of(intervals, ["symbol"], ["ingestion_ts"])
            .scan(trade_count=running_sum("own_count"), sum=running_sum("own_sum"))
            .scan(sum_before=previous("sum"))
            .with_columns(
                count_before=F.col("trade_count") - F.col("own_count"),
                sum_before=F.zeroifnull("sum_before"),
                avg_price_x_volume=F.col("sum") / F.col("trade_count"),
                uuid=row_uuid("interval", F.unix_millis("ingestion_ts"), "symbol"),
            )
            .rows.where(F.col("ingestion_ts") >= timestamp_lit(start_micros))
        )


def _sum_by_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    sum_cols = "own_count", "own_sum"
    combined = reduce(DataFrame.union, (df.select(*keys, *sum_cols) for df in dfs))
    return combined.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sum_cols))


def get_parquet_tables(
    spark: SparkSession, table_settings: TableSettings
) -> tuple[Table, Table]:
    """Return the configured Parquet tables for trades and average history."""
    history_spec = (
        INTERVAL_HISTORY if table_settings.stamp_by_append_time else AVERAGE_HISTORY
    )
    return (
        Table(spark, f"{table_settings.folder}/{table_settings.trades}", TRADES),
        Table(
            spark, f"{table_settings.folder}/{table_settings.averages}", history_spec
        ),
    )


def get_store_tables(
    spark: SparkSession, settings: Settings
) -> tuple[StoreTable, StoreTable]:
    """Return the configured wide-column store tables for trades and average history."""
    table_settings = settings.tables
    receipts_dir = f"{settings.tables.folder}/store_receipts"
    return (
        StoreTable(
            spark, table_settings.trades, STORED_TRADES, settings.store, receipts_dir
        ),
        StoreTable(
            spark,
            table_settings.averages,
            STORED_AVERAGES,
            settings.store,
            receipts_dir,
        ),
    )


def build_processor_jobs(
    spark: SparkSession, settings: Settings
) -> tuple[TradeIngest, StreamJob]:
    """Build the trade and average jobs, each with its own trigger and checkpoint."""
    table_settings = settings.tables
    triggers = settings.triggers
    if settings.store:
        trades, averages = get_store_tables(spark, settings)
    else:
        trades, averages = get_parquet_tables(spark, table_settings)

    def get_interval(trigger: str) -> int | None:
        return (
            max(parse_duration(trigger), MILLISECOND)
            if table_settings.stamp_by_append_time
            else None
        )

    ingest_job = TradeIngest(
        spark,
        f"{table_settings.folder}/trade_query",
        trades,
        settings.messages.strict,
        settings.topic.ordered_by_offset,
        get_interval(triggers.trades),
    )
    folder = f"{table_settings.folder}/average_query"
    if table_settings.stamp_by_append_time:
        average_job = IntervalAverage(
            spark, folder, averages, get_interval(triggers.averages)
        )
    else:
        average_job = RunningAverage(spark, folder, averages)
    ingest_job.every, average_job.every = triggers.trades, triggers.averages
    return ingest_job, average_job


def start_jobs(
    settings: Settings, jobs: Sequence[StreamJob], live: bool
) -> Iterator[StreamingQuery]:
    return consume_topic(settings.topic, jobs, f"{settings.tables.folder}/intake", live)


def run_processor(spark: SparkSession, settings: Settings, live: bool = True) -> None:
    """Run both queries concurrently until either terminates.

    If not ``live``, both process the currently available records and then stop.
    """
    await_queries(
        start_jobs(settings, build_processor_jobs(spark, settings), live), live
    )
