"""Wide-column store sinks for the two market tables, using the Spark Cassandra connector.

Writes are idempotent: the store upserts by primary key, and row IDs and batch timestamps are
stable across replays.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, TimestampType

from tickloom.functions.times import MILLISECOND, slot_start
from tickloom.sources.files import exists, escape_glob, publish_parquet, write_text_once

CASSANDRA = "org.apache.spark.sql.cassandra"

_SPARK_TYPES = {"text": "string", "uuid": "string"}
_WRITE_TIME = "write_time"


@dataclass(frozen=True)
class StoreLayout:
    """Schema of a store table. The first two columns form the primary key."""

    columns: Mapping[str, str]
    indexed: str

    def statements(self, keyspace: str, table: str) -> list[str]:
        """Return CQL statements that create the table and its index if they do not exist."""
        partition_key, clustering_key, *_ = self.columns
        column_defs = ", ".join(
            f"{name} {cql_type}" for name, cql_type in self.columns.items()
        )
        return [
            f"CREATE TABLE IF NOT EXISTS {keyspace}.{table} "
            f"({column_defs}, PRIMARY KEY (({partition_key}), {clustering_key}));",
            f"CREATE INDEX IF NOT EXISTS ON {keyspace}.{table} ({self.indexed});",
        ]


STORED_TRADES = StoreLayout(
    {
        "symbol": "text",
        "trade_ts": "timestamp",
        "price": "double",
        "volume": "double",
        "trade_conditions": "text",
        "type": "text",
        "uuid": "uuid",
        "ingestion_ts": "timestamp",
    },
    indexed="uuid",
)
STORED_AVERAGES = StoreLayout(
    {
        "uuid": "uuid",
        "ingestion_ts": "timestamp",
        "symbol": "text",
        "avg_price_x_volume": "double",
    },
    indexed="symbol",
)


def to_store_types(df: DataFrame) -> DataFrame:
    """Truncate timestamps to milliseconds and serialize arrays as JSON, as the store requires."""

    def convert(field: StructField) -> Column:
        if isinstance(field.dataType, TimestampType):
            return slot_start(field.name, MILLISECOND)
        if isinstance(field.dataType, ArrayType):
            return F.to_json(field.name)
        return F.col(field.name)

    return df.select(*[convert(field).alias(field.name) for field in df.schema])


class StoreTable:
    """A sink that streaming jobs can use in place of a Parquet table.

    ``settings`` are passed to the connector. For a dry run, set ``folder`` in them to write Parquet
    there instead. Batches that already have a marker file in ``receipts_dir`` are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        layout: StoreLayout,
        settings: Mapping[str, str],
        receipts_dir: str,
    ) -> None:
        self.spark = spark
        self.layout = layout
        self._receipts = f"{receipts_dir}/{name}"
        self._dry_run = f"{settings['folder']}/{name}" if "folder" in settings else None
        self._options = {"format": CASSANDRA, **settings, "table": name}

    def create(self) -> StoreTable:
        """Write an empty DataFrame to fail fast if the connector or table is missing.

        An administrator must create the tables using ``python -m tickloom store-schema``.
        """
        cql_types = self.layout.columns.items()
        columns = [
            f"{name} {_SPARK_TYPES.get(cql_type, cql_type)}"
            for name, cql_type in cql_types
        ]
        self._send(self.spark.createDataFrame([], ", ".join(columns)).limit(0), "probe")
        return self

    def has(self, token: str) -> bool:
        return exists(self.spark, f"{self._dry_run or self._receipts}/{token}")

    def add(self, df: DataFrame, token: str) -> None:
        """Write a batch, using ``write_order[0]``, if present, as each row's write time.

        The store keeps the cells with the latest write time, regardless of batch arrival order.
        """
        if self.has(token):
            return
        columns, options = [*self.layout.columns], {}
        if "write_order" in df.columns:
            columns.append(F.col("write_order")[0].alias(_WRITE_TIME))
            options["writetime"] = _WRITE_TIME
        self._send(to_store_types(df.select(*columns)), token, **options)
        write_text_once(self.spark, f"{self._receipts}/{token}", "sent")

    def read(self) -> DataFrame:
        if self._dry_run:
            df = self.spark.read.parquet(
                escape_glob(self._dry_run), recursiveFileLookup=True
            )
        else:
            df = self.spark.read.load(**self._options)
        return df.select(*self.layout.columns)

    def _send(self, df: DataFrame, token: str, **options: str) -> None:
        if self._dry_run:
            publish_parquet(df, self._dry_run, token)
        else:
            df.write.save(mode="append", **self._options | options)
