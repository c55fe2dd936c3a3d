"""Serve charts and panels directly from the processor's tables, even during concurrent writes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics.charts import PANEL_SPAN, ChartSource, build_panel_points
from tickloom.functions.times import timestamp_lit
from tickloom.settings import Settings, parse_duration
from tickloom.sources.table import Table, TableSpec
from tickloom.streaming.history import read_time_spans, time_spans
from tickloom.streaming.job import await_queries
from tickloom.streaming.processor import (
    get_parquet_tables,
    build_processor_jobs,
    start_jobs,
    get_store_tables,
)

PANEL_POINTS = TableSpec(
    "target_id bigint, point_ts timestamp, panel_id bigint, series_name string, point_value double"
)


def recent(
    spark: SparkSession,
    settings: Settings,
    table: str,
    symbol_or_alias: str,
    minutes: int,
    as_of: datetime,
) -> DataFrame:
    """Return the last ``minutes`` of data for a symbol or configured alias, as stored at ``as_of``."""
    if settings.store:
        trades, averages = get_store_tables(spark, settings)
        source = ChartSource(trades.read(), averages.read(), ["ingestion_ts"])
    else:
        trades, averages = get_parquet_tables(spark, settings.tables)
        source = ChartSource(
            trades.versions(), averages.read(), ["write_order", "commit_no"]
        )
    return source.recent(
        table, settings.aliases.get(symbol_or_alias, symbol_or_alias), minutes, as_of
    )


class Dashboard:
    """Builds panel points for the ``span`` up to the two Parquet tables' latest ingestion time."""

    def __init__(
        self, settings: Settings, targets: DataFrame, span: int = PANEL_SPAN
    ) -> None:
        if settings.store:
            raise ValueError("panels are drawn from Parquet tables, not from a store")
        self.spark = targets.sparkSession
        self.settings = settings
        self.targets, self.span = targets, span
        self.trades, self.history = get_parquet_tables(self.spark, settings.tables)
        self.panels = Table(
            self.spark, f"{settings.tables.folder}/panels", PANEL_POINTS
        )
        self._now: int | None = None
        self._shown_commits: tuple[int, int] | None = None

    def points(self) -> DataFrame:
        """Return the current panel points.

        Ingestion timestamps never decrease, so Parquet statistics let the scan skip older files.
        """
        writes = self.trades.versions()
        timestamps = writes.select("ingestion_ts").union(
            self.history.versions().select("ingestion_ts")
        )
        if self._now is not None:
            timestamps = timestamps.where(
                F.col("ingestion_ts") >= timestamp_lit(self._now)
            )
        self._now = timestamps.agg(F.max(F.unix_micros("ingestion_ts"))).first()[0]
        if self._now is None:
            return self.spark.createDataFrame([], PANEL_POINTS.schema).limit(0)

        start = self._now - self.span
        in_span = F.col("ingestion_ts") > timestamp_lit(start)
        trades = read_time_spans(
            self.trades, time_spans(writes.where(in_span), "trade_ts")
        )
        averages = read_time_spans(self.history, [(start, self._now)])
        now = timestamp_lit(self._now)
        return build_panel_points(
            self.targets, trades, "write_order", averages, now, self.span
        )

    def refresh(self) -> None:
        """Overwrite the ``panels`` table with the current points if either source has changed."""
        commits = self.trades.last_commit_no(), self.history.last_commit_no()
        if commits != self._shown_commits:
            self.panels.replace(self.points())
            self._shown_commits = commits

    def run_with_processor(self, live: bool = True) -> None:
        """Run the processor, refreshing on the panel trigger interval and once after it stops."""
        queries = start_jobs(
            self.settings, build_processor_jobs(self.spark, self.settings), live
        )
        await_queries(
            queries,
            live,
            self.refresh,
            parse_duration(self.settings.triggers.panels) / 1e6,
        )
        self.refresh()
