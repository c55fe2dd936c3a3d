"""Convert between nested messages and flat trades.

Decoding and flattening support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ids import row_uuid
from tickloom.functions.sharing import expand_once
from tickloom.functions.times import floor_div, from_epoch_millis
from tickloom.functions.values import is_finite
from tickloom.functions.wire import decode_message
from tickloom.operators.keyed import last_per_key
from tickloom.operators.series import Series, row_number
from tickloom.operators.trades import TRADE_KEY

_MAX_PARTITIONS = 1 << 16


def decode_records(records: DataFrame) -> DataFrame:
    """Add a ``decoded`` flag, plus ``data`` and ``type`` (null if undecodable), to topic records."""
    return records.select("*", expand_once(decode_message("value"))).select(
        *records.columns, F.col("type").isNotNull().alias("decoded"), "data", "type"
    )


def extract_trade_amounts(records: DataFrame, *passthrough: Column | str) -> DataFrame:
    """Extract only the symbol, price and volume of every trade in the decodable records."""
    trades = F.inline(decode_message("value", fields="spv")["data"])
    return records.select(*passthrough, trades.alias("symbol", "price", "volume"))


def topic_messages(records: DataFrame) -> DataFrame:
    """Convert the decodable records to the input schema of the streaming jobs.

    Message ids are monotonic only within a partition. ``sequence`` gives a total order by append
    time, partition and offset.
    """
    partition = F.col("partition_id")
    validated_partition = F.when(partition < _MAX_PARTITIONS, partition).otherwise(
        F.raise_error(
            f"message ids need a topic of at most {_MAX_PARTITIONS} partitions"
        )
    )
    return (
        decode_records(records)
        .where("decoded")
        .select(
            (F.col("record_offset") * _MAX_PARTITIONS + validated_partition).alias(
                "message_id"
            ),
            F.col("append_ts").alias("arrival_ts"),
            "data",
            "type",
            F.array(F.unix_micros("append_ts"), partition, "record_offset").alias(
                "sequence"
            ),
        )
    )


def flatten(messages: DataFrame, *passthrough: Column | str) -> DataFrame:
    """Explode ``data`` into one row per trade, keeping the ``passthrough`` columns.

    Wire fields are renamed to the table column names. Null or empty ``data`` produces no rows.
    ``trade_index`` is 0-based. ``trade_ts`` is null if the wire timestamp is outside the years
    1970 to 9999.
    """
    exploded = messages.select(
        *passthrough, F.posexplode("data").alias("trade_index", "trade")
    )
    return exploded.select(
        "*",
        F.col("trade.s").alias("symbol"),
        from_epoch_millis(F.col("trade.t")).alias("trade_ts"),
        F.col("trade.p").alias("price"),
        F.col("trade.v").alias("volume"),
        F.col("trade.c").alias("trade_conditions"),
    ).drop("trade")


def extract_complete_trades(
    messages: DataFrame, *passthrough: Column | str
) -> DataFrame:
    """Return the flattened trades that have a symbol, price, volume and in-range timestamp."""
    trades = flatten(messages, *passthrough)
    for name in ("symbol", "trade_ts", "price", "volume"):
        trades = trades.where(F.col(name).isNotNull())
    return trades


def extract_latest_trades(
    records: DataFrame, ordered_by_offset: bool = False
) -> DataFrame:
    """Convert topic records to trades table rows, keeping the latest trade per key.

    ``records`` must already be decoded and have an ``ingestion_ts`` column.
    """
    append_order = (
        F.col("record_offset") if ordered_by_offset else F.unix_micros("append_ts")
    )
    position_columns = "partition_id", "record_offset", "trade_index"
    passthrough = (
        append_order.alias("appended"),
        "partition_id",
        "record_offset",
        "type",
        "ingestion_ts",
    )
    trades = extract_complete_trades(records, *passthrough)
    return last_per_key(trades, TRADE_KEY, ["appended", *position_columns]).withColumns(
        {
            "uuid": row_uuid("record", *position_columns),
            "write_order": F.array("appended", *position_columns),
        }
    )


def pack_messages(write_log: DataFrame, max_trades: int = 25) -> DataFrame:
    """Group logged trades back into messages of at most ``max_trades``, per batch and type.

    Rows that would make a message invalid (null type, non-finite price or volume) are dropped.
    """
    valid_trades = write_log.where(
        F.col("type").isNotNull() & is_finite("price") & is_finite("volume")
    )
    numbered = (
        Series.of(valid_trades, ["ingestion_ts", "type"], ["write_id"])
        .scan(trade_no=row_number())
        .rows
    )
    trade = F.struct(
        F.col("trade_conditions").alias("c"),
        F.col("price").alias("p"),
        F.col("symbol").alias("s"),
        F.unix_millis("trade_ts").alias("t"),
        F.col("volume").alias("v"),
    )
    sorted_trades = F.sort_array(
        F.collect_list(F.struct("write_id", trade.alias("trade")))
    )
    return numbered.groupBy(
        "ingestion_ts",
        "type",
        floor_div(F.col("trade_no") - 1, max_trades).alias("message_no"),
    ).agg(sorted_trades["trade"].alias("data"))
