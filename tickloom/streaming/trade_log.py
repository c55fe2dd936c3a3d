"""An append-only log of all trades. The keyed table keeps only one per symbol and millisecond."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.ids import row_uuid
from tickloom.operators.messages import extract_complete_trades
from tickloom.sources.table import TableSpec
from tickloom.streaming.history import filter_unseen_messages
from tickloom.streaming.job import StreamJob

LOGGED_TRADES = TableSpec(
    "message_id bigint, trade_index int, symbol string, trade_ts timestamp, price double, "
    "volume double, trade_conditions array<string>, type string, uuid string, arrival_ts timestamp",
    time="arrival_ts",
    sort=("message_id", "trade_index"),
)


class TradeLog(StreamJob):
    """Logs each trade once, with a UUID derived from its message id and trade index."""

    every = "5 seconds"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.log = self.table("trade_log", LOGGED_TRADES)

    def write(self, batch: DataFrame, token: str) -> None:
        messages = filter_unseen_messages(batch, seen=self.log)
        trades = extract_complete_trades(messages, "message_id", "arrival_ts", "type")
        uuid = row_uuid("message", "message_id", "trade_index")
        self.log.add(trades.withColumn("uuid", uuid), token)

    def read(self) -> DataFrame:
        return self.log.read().drop("arrival_ts", "day")
