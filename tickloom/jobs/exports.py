"""Batch jobs that export trades for downstream consumers, each to a new directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.messages import pack_messages
from tickloom.operators.series import Series, row_number
from tickloom.operators.tickers import route_to_lists
from tickloom.schemas import CAPTURE_SCHEMAS, MESSAGE_SCHEMA
from tickloom.sources.files import save_parquet, write_parquet
from tickloom.sources.store import to_store_types
from tickloom.sources.table import Table
from tickloom.sources.text_files import (
    read_csv,
    read_json_lines,
    write_csv,
    write_json_lines,
)

REPLAY_LINE_SCHEMA = f"ingestion_ts timestamp, message_no bigint, {MESSAGE_SCHEMA}"
EXPORTED_TRADE_SCHEMA = (
    "write_id bigint, uuid string, symbol string, price double, volume double, type string, "
    "trade_ts timestamp, ingestion_ts timestamp, conditions_text string"
)


def capture_tables(trades: Table, history: Table, output_dir: str) -> None:
    """Export the processor's tables as the ``trade_log`` and ``avg_snapshots`` report inputs.

    Stored row versions are assigned a ``write_id`` in upsert precedence order. Writes already
    deduplicated within their batch or by compaction are not included.
    """
    versions = trades.versions().withColumn(
        "write_order", F.coalesce("write_order", F.array())
    )
    trade_log = (
        Series.of(versions, [], ["write_order", "commit_no", "uuid"])
        .scan(write_id=row_number())
        .rows
    )
    for name, df in (("trade_log", trade_log), ("avg_snapshots", history.read())):
        write_parquet(
            df.to(StructType.fromDDL(CAPTURE_SCHEMAS[name])),
            f"{output_dir}/{name}.parquet",
        )


def export_messages(
    trade_log: DataFrame, output_dir: str, trades_per_message: int = 25
) -> DataFrame:
    """Export the log as JSON Lines, each line a valid feed message tagged with its batch."""
    write_json_lines(pack_messages(trade_log, trades_per_message), output_dir)
    return read_json_lines(trade_log.sparkSession, output_dir, REPLAY_LINE_SCHEMA)


def export_csv(trade_log: DataFrame, output_dir: str) -> DataFrame:
    """Export the log as CSV files with a header, using the wide-column store's column types."""
    export_df = to_store_types(trade_log).select(
        "write_id",
        "uuid",
        "symbol",
        "price",
        "volume",
        "type",
        "trade_ts",
        "ingestion_ts",
        F.col("trade_conditions").alias("conditions_text"),
    )
    write_csv(export_df, output_dir)
    return read_csv(trade_log.sparkSession, output_dir, EXPORTED_TRADE_SCHEMA)


def export_by_subscription_list(
    trade_log: DataFrame, tickers: DataFrame, output_dir: str
) -> DataFrame:
    """Export trades partitioned by subscription list (``list=<name>``)."""
    trades = trade_log.select("write_id", "symbol", "trade_ts", "price", "volume")
    routed_trades = route_to_lists(
        trades, tickers.withColumn("list", _safe_folder_name(F.col("list_name")))
    )
    return save_parquet(
        routed_trades.select("list", "list_name", *trades.columns), output_dir, ["list"]
    )


def _safe_folder_name(name: Column) -> Column:
    """Return the name unchanged if it is safe on all file systems, otherwise its hash."""
    is_safe = name.rlike(r"\A[a-z][a-z0-9_]{0,63}\z")
    return F.when(is_safe, name).otherwise(F.concat(F.lit("md5-"), F.md5(name)))
