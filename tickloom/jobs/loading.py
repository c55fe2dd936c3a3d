"""Batch jobs that load the keyed trades table, the streaming processor's sink."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.ids import row_uuid
from tickloom.functions.sharing import expand_once
from tickloom.functions.times import utc_date
from tickloom.functions.wire import recover_message
from tickloom.jobs.intake import split_frames
from tickloom.operators.keyed import last_per_key
from tickloom.operators.messages import extract_complete_trades, extract_latest_trades
from tickloom.operators.trades import TRADE_KEY
from tickloom.runtime import materialize
from tickloom.sources.table import Table
from tickloom.sources.text_files import read_json_lines, write_json_lines
from tickloom.streaming.history import read_around_batch
from tickloom.streaming.processor import TradeIngest

ARCHIVED_FRAME_SCHEMA = "frame_id bigint, received_ts timestamp, payload string"


def archive_frames(frames: DataFrame, archive_dir: str) -> None:
    """Archive frames as JSON Lines, escaping each payload so that arbitrary text round-trips."""
    write_json_lines(frames.select("frame_id", "received_ts", "payload"), archive_dir)


def backfill(
    spark: SparkSession,
    archive_dir: str,
    trades: Table,
    staging_dir: str,
    days: Sequence[date] | None = None,
) -> None:
    """Overwrite the date partitions that have trades in the archive, leaving the rest unchanged.

    An archive can also contain late-arriving trades from earlier dates. Pass ``days`` to restrict
    the backfill, or those earlier partitions will be overwritten with only the late trades.

    Frames are first validated and written to the new directory ``staging_dir``, with invalid ones
    quarantined under ``outcome=rejected``. The job is idempotent, and any later write takes
    precedence over the backfilled rows.
    """
    frames = split_frames(
        read_json_lines(spark, archive_dir, ARCHIVED_FRAME_SCHEMA), staging_dir
    )
    order_cols = ["frame_id", "trade_index"]
    archived_trades = extract_complete_trades(
        frames.where(F.col("outcome") == "valid"),
        "frame_id",
        "type",
        F.col("received_ts").alias("ingestion_ts"),
    )
    if days is not None:
        archived_trades = archived_trades.where(utc_date("trade_ts").isin(list(days)))
    metadata_cols = {"uuid": row_uuid("frame", *order_cols), "write_order": F.lit(None)}
    trades.replace_days(
        archived_trades.withColumns(metadata_cols),
        partial(last_per_key, order=order_cols),
    )


def load_from_log(trade_log: DataFrame, trades: Table) -> None:
    """Overwrite the table with the log's latest write per key. Later writes take precedence."""
    deduplicate = partial(last_per_key, order=["write_id"])
    trades.replace(
        trade_log.withColumn("write_order", F.lit(None)), collapse=deduplicate
    )


def merge_delivery(messages: DataFrame, trades: Table, delivery_id: str) -> None:
    """Upsert a delivery of messages, superseding existing rows with the same key.

    Reads only the delivery's date partitions and writes only its rows, in one atomic commit. An
    interrupted merge changes nothing, and a repeated ``delivery_id`` is skipped. The next streamed
    trade for a key takes precedence over the merged row.
    """
    order_cols = ["message_id", "trade_index"]
    incoming = extract_complete_trades(
        messages, "message_id", "type", F.col("arrival_ts").alias("ingestion_ts")
    )
    existing = read_around_batch(trades, incoming, "trade_ts").select(
        *TRADE_KEY, "write_order"
    )
    merged = last_per_key(incoming, TRADE_KEY, order_cols).join(
        existing, list(TRADE_KEY), "left"
    )
    trades.add(
        merged.withColumn("uuid", row_uuid("message", *order_cols)),
        delivery_id,
        fold=False,
    )


def get_merge_outcomes(trades: Table, delivery_id: str) -> DataFrame:
    """Return the just-merged table with each row's ``outcome``: kept, updated or inserted."""
    latest_first = Window.partitionBy(*TRADE_KEY).orderBy(
        F.desc("write_order"), F.desc("commit_no")
    )
    outcome = (
        F.when(F.col("commit_no") != trades.commit_no(delivery_id), "kept")
        .when(F.lead("commit_no").over(latest_first).isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        trades.versions()
        .withColumns({"outcome": outcome, "age": F.row_number().over(latest_first)})
        .where(F.col("age") == 1)
        .drop("age", "commit_no")
    )


def recover_dead_letters(ingest: TradeIngest) -> DataFrame:
    """Upsert recoverable trades from an ingest query's dead letters into its Parquet table.

    Recovered trades are ordered by their record's original position in the topic, so they never
    overwrite later trades and a rerun writes nothing. The dead letters are not modified.

    Returns one row per dead letter with its ``repair``, its recovered ``data``, and
    ``stored_count``, the number of those trades now in the table.
    """
    trades = ingest.trades
    record_key = ["partition_id", "record_offset"]
    recovered_fields = expand_once(recover_message("value"))
    dead_letters = materialize(
        ingest.dead_letters.read().select(*record_key, "append_ts", recovered_fields)
    )
    recovered_trades = extract_latest_trades(
        ingest.prepare(dead_letters), ingest.ordered_by_offset
    )

    def join_stored_order() -> DataFrame:
        stored_trades = read_around_batch(trades, recovered_trades, "trade_ts")
        stored_write_orders = stored_trades.select(
            *TRADE_KEY, F.col("write_order").alias("stored_order")
        )
        return recovered_trades.join(stored_write_orders, list(TRADE_KEY), "left")

    upserts = join_stored_order().where(
        "stored_order is null or write_order > stored_order"
    )
    trades.add(upserts, f"recovery{trades.last_commit_no()}", fold=False)
    applied_trades = join_stored_order().where("write_order = stored_order")
    stored_counts = applied_trades.groupBy(*record_key).agg(
        F.count("*").alias("stored_count")
    )
    report = dead_letters.select(*record_key, "repair", "data").join(
        stored_counts, record_key, "left"
    )
    return report.fillna({"stored_count": 0})
