"""Dashboard queries: recent rows, named series, downsampled histories and UUID lookups."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ids import ascii_lower
from tickloom.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_div,
    timestamp_lit,
    millis_between,
    add_micros,
    slot_index,
    slot_start,
    utc_date,
)
from tickloom.functions.values import is_finite
from tickloom.operators.joins import join_lookup
from tickloom.operators.keyed import last_per_key
from tickloom.operators.series import Series, previous, row_number
from tickloom.operators.tickers import resolve_choices
from tickloom.operators.trades import TRADE_KEY, deduplicate_trades
from tickloom.runtime import materialize

TRADES, AGGREGATES = "trades", "aggregates"
PANEL_SPAN = 30 * MINUTE

_MAX_SLOTS_PER_REQUEST = 64
_SLOT_WIDTHS = [MINUTE * 32**level for level in range(7)]


def lookback_start(now: Column | str, minutes: Column) -> Column:
    """Return the timestamp ``minutes`` before ``now``, truncated to the second."""
    return slot_start(add_micros(now, -minutes.cast("bigint") * MINUTE), SECOND)


@dataclass(frozen=True)
class ChartSource:
    """Serves individual live chart requests from the trade and average tables.

    If a table is partitioned by date, each request reads only the partitions it needs.
    """

    trade_writes: DataFrame
    averages: DataFrame
    write_order: Sequence[str] = ("write_id",)

    def recent(
        self, table: str, symbol: str, minutes: int, as_of: datetime
    ) -> DataFrame:
        """Return a symbol's rows for the last ``minutes`` as stored at ``as_of``, in time order."""
        if table not in (TRADES, AGGREGATES):
            raise ValueError(
                f"unknown table {table!r}: choose {TRADES!r} or {AGGREGATES!r}"
            )
        if as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        lower_bound = lookback_start(F.lit(as_of), F.lit(minutes))
        is_visible = (F.col("symbol") == symbol) & (F.col("ingestion_ts") <= as_of)

        def filter_to_lookback(
            df: DataFrame, time_col: str, date_col: str
        ) -> DataFrame:
            if date_col in df.columns:
                df = df.where(F.col(date_col) >= utc_date(lower_bound))
            return df.where(is_visible & (F.col(time_col) >= lower_bound))

        if table == AGGREGATES:
            snapshots = filter_to_lookback(
                self.averages, "ingestion_ts", "ingestion_date"
            )
            return snapshots.orderBy("ingestion_ts", "uuid")
        writes = filter_to_lookback(self.trade_writes, "trade_ts", "trade_date")
        return last_per_key(writes, ["trade_ts"], self.write_order).orderBy("trade_ts")


def _join_requests_to_rows(
    requests: DataFrame, aliases: DataFrame, table: str, df: DataFrame, time_col: str
) -> DataFrame:
    """Range-join requests for ``table`` to the rows in their lookback, as of the request time.

    The join key includes the symbol and time slot, so a row is compared only with requests close to
    it in time. A row whose ``time_col`` slot is later than its ingestion slot may match requests in
    any earlier slot; such rows go to a sentinel slot that every request includes. Each request uses
    the smallest slot width that keeps its slot count low, so a long lookback does not force wider
    slots on other requests.
    """
    lower_bound = lookback_start("requested_ts", F.coalesce("wait_minutes", F.lit(1)))
    min_width = (
        F.unix_micros("requested_ts") - F.unix_micros(lower_bound)
    ) / _MAX_SLOTS_PER_REQUEST
    request_width = F.coalesce(
        *(F.when(min_width <= size, F.lit(size)) for size in _SLOT_WIDTHS)
    )
    table_requests = requests.where(F.col("source_table") == table).withColumns(
        {"bound": lower_bound, "width": request_width}
    )
    min_bound_us, max_requested_us, widths = table_requests.agg(
        F.min(F.unix_micros("bound")),
        F.max(F.unix_micros("requested_ts")),
        F.collect_set("width"),
    ).first()
    width = F.col("width")
    sentinel_slot = F.lit(-(2**63))
    last_slot = slot_index("requested_ts", width)
    slots = F.sequence(F.least(slot_index("bound", width), last_slot), last_slot)
    request_slots = resolve_choices(table_requests, aliases).select(
        "request_id",
        "requested_ts",
        "bound",
        "symbol",
        width,
        F.explode(F.array_append(slots, sentinel_slot)).alias("slot"),
    )
    row_slot = slot_index(time_col, width)
    is_future_dated = row_slot > slot_index("ingestion_ts", width)
    candidates = (
        df.where(F.col(time_col) >= timestamp_lit(min_bound_us or 0))
        .where(F.col("ingestion_ts") <= timestamp_lit(max_requested_us or 0))
        .withColumn("width", F.explode(F.lit(widths).cast("array<bigint>")))
        .withColumn("slot", F.when(is_future_dated, sentinel_slot).otherwise(row_slot))
    )
    return (
        join_lookup(candidates, request_slots, ["symbol", "width", "slot"])
        .where(
            (F.col(time_col) >= F.col("bound"))
            & (F.col("ingestion_ts") <= F.col("requested_ts"))
        )
        .select("request_id", *df.columns)
    )


def _number_points(points: DataFrame, *order: str) -> DataFrame:
    return (
        Series.of(materialize(points), ["request_id"], order)
        .scan(point_no=row_number())
        .rows
    )


def _legend_label(suffix: str) -> Column:
    return F.concat("symbol", F.lit(f" {suffix}"))


def answer_trade_requests(
    requests: DataFrame, aliases: DataFrame, log: DataFrame
) -> DataFrame:
    """Return price and volume points for each request, using trades as of the request time."""
    visible_writes = _join_requests_to_rows(requests, aliases, TRADES, log, "trade_ts")
    points = last_per_key(visible_writes, ["trade_ts", "request_id"], ["write_id"])
    return _number_points(points, "trade_ts").select(
        "request_id",
        "trade_ts",
        "symbol",
        "ingestion_ts",
        "price",
        "volume",
        "trade_conditions",
        "type",
        "uuid",
        "point_no",
        _legend_label("Live").alias("price_series"),
        _legend_label("Volume").alias("volume_series"),
    )


def answer_average_requests(
    requests: DataFrame, aliases: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the running averages between each request's lookback start and its request time."""
    points = _join_requests_to_rows(
        requests, aliases, AGGREGATES, snapshots, "ingestion_ts"
    )
    return _number_points(points, "ingestion_ts", "uuid").select(
        "request_id",
        "uuid",
        "symbol",
        "ingestion_ts",
        "avg_price_x_volume",
        _legend_label("Aggregated").alias("series_name"),
        "point_no",
    )


def refresh_panels(
    targets: DataFrame, log: DataFrame, snapshots: DataFrame, span: int = PANEL_SPAN
) -> DataFrame:
    """Build each panel series for the ``span`` up to the last write, downsampled to its limits."""
    now = timestamp_lit(log.agg(F.max(F.unix_micros("ingestion_ts"))).first()[0] or 0)
    # A trade in the span can only be overwritten by a later write, so skip earlier writes.
    min_write_id = log.where(_in_span(now, span)).agg(F.min("write_id")).scalar()
    writes = join_lookup(
        log.where(F.col("write_id") >= min_write_id),
        targets.select("symbol"),
        ["symbol"],
        "semi",
    )
    return build_panel_points(
        targets, deduplicate_trades(writes), "write_id", snapshots, now, span
    )


def build_panel_points(
    targets: DataFrame,
    trades: DataFrame,
    tiebreak_col: str,
    snapshots: DataFrame,
    now: Column,
    span: int,
) -> DataFrame:
    """Build panel points from stored trades and averages, breaking time ties by ``tiebreak_col``."""
    in_span = _in_span(now, span)
    trade_points = trades.where(in_span).unpivot(
        ["symbol", "ingestion_ts", tiebreak_col, "uuid"],
        ["price", "volume"],
        "metric",
        "value",
    )
    average_points = snapshots.where(in_span).unpivot(
        ["symbol", "ingestion_ts", "uuid"], ["avg_price_x_volume"], "metric", "value"
    )
    points = trade_points.unionByName(average_points, allowMissingColumns=True)

    max_points = F.col("max_points").cast("bigint")
    interval_ms = F.when(
        max_points > 0, floor_div(span // MILLISECOND + max_points - 1, max_points)
    )
    target_widths = targets.withColumn(
        "width", F.greatest(F.lit(1), "min_interval_ms", interval_ms)
    )
    bucket = floor_div(millis_between("ingestion_ts", now), F.col("width"))
    return (
        join_lookup(
            points.where(F.col("value").isNotNull()),
            target_widths,
            ["symbol", "metric"],
        )
        .groupBy(bucket.alias("bucket"), "target_id", "panel_id", "series_name")
        .agg(
            F.max(F.struct("ingestion_ts", tiebreak_col, "uuid", "value")).alias(
                "latest"
            )
        )
        .select(
            "target_id",
            F.col("latest.ingestion_ts").alias("point_ts"),
            "panel_id",
            "series_name",
            F.col("latest.value").alias("point_value"),
        )
    )


def _in_span(now: Column, span: int) -> Column:
    return (F.col("ingestion_ts") > add_micros(now, -span)) & (
        F.col("ingestion_ts") <= now
    )


def _unpivot_alias_series(
    df: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    return df.unpivot(
        ["alias", *id_cols], list(metrics), "metric", "point_value"
    ).select(
        "alias",
        "metric",
        *id_cols,
        F.concat_ws("_", "metric", F.lower("alias")).alias("series_name"),
        "point_value",
    )


def price_volume_series(aliases: DataFrame, log: DataFrame) -> DataFrame:
    """Unpivot each alias's deduplicated trades into one price row and one volume row per trade."""
    writes = join_lookup(log, aliases, ["symbol"])
    trades = last_per_key(writes, ["trade_ts", "alias"], ["write_id"])
    return _unpivot_alias_series(
        trades, ["trade_ts", "ingestion_ts"], ["price", "volume"]
    )


def build_average_series(aliases: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each alias's full running average history in long format."""
    history = join_lookup(snapshots, aliases, ["symbol"])
    return _unpivot_alias_series(
        history, ["uuid", "ingestion_ts"], ["avg_price_x_volume"]
    )


def downsample_prices(
    log: DataFrame, max_points: int = 2000, min_width_ms: int = 1000
) -> DataFrame:
    """Downsample prices to at most ``max_points`` ingestion-time buckets per symbol.

    Each bucket retains its minimum, maximum and last price.
    """
    start_us, span_ms = log.agg(
        F.unix_micros(F.min("ingestion_ts")),
        millis_between(F.min("ingestion_ts"), F.max("ingestion_ts")),
    ).first()
    width = max(min_width_ms, (span_ms or 0) // max_points + 1) * MILLISECOND
    bucket_offset = F.pmod(
        F.unix_micros("ingestion_ts") - (start_us or 0), F.lit(width)
    )
    return (
        deduplicate_trades(log)
        .where(is_finite("price"))
        .groupBy(
            add_micros("ingestion_ts", -bucket_offset).alias("bucket_start"), "symbol"
        )
        .agg(
            F.count("*").alias("point_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.max_by("price", F.struct("ingestion_ts", "write_id")).alias("last_price"),
        )
        .select(
            "symbol",
            "bucket_start",
            "point_count",
            "min_price",
            "max_price",
            "last_price",
        )
    )


def look_up_uuids(lookups: DataFrame, log: DataFrame) -> DataFrame:
    """Return the latest write for each requested UUID and whether it was later overwritten."""
    normalized_lookups = lookups.withColumn("uuid", ascii_lower("uuid"))
    matches = join_lookup(
        log.withColumn("uuid", ascii_lower("uuid")),
        normalized_lookups.select("uuid").distinct(),
        ["uuid"],
        "left_semi",
    )
    columns = ["write_id", "symbol", "trade_ts", "price", "volume"]
    latest_matches = materialize(
        last_per_key(matches.select("uuid", *columns), ["uuid"], ["write_id"])
    )
    stored_ids = (
        join_lookup(
            log, latest_matches.select(*TRADE_KEY).distinct(), TRADE_KEY, "left_semi"
        )
        .groupBy(*TRADE_KEY)
        .agg(F.max("write_id").alias("stored_id"))
    )
    outcome = (
        F.when(F.col("write_id").isNull(), "unknown")
        .when(F.col("write_id") == F.col("stored_id"), "stored")
        .otherwise("overwritten")
    )
    enriched_matches = join_lookup(latest_matches, stored_ids, TRADE_KEY)
    return join_lookup(normalized_lookups, enriched_matches, ["uuid"], "left").select(
        "lookup_id", outcome.alias("outcome"), *columns
    )


def trade_tape(log: DataFrame) -> DataFrame:
    """Number each symbol's deduplicated trades by time, adding the previous price and time gap."""
    # Lagging the whole trade struct lets all passes over the deduplicated trades reuse one shuffle.
    tape = Series.of(
        deduplicate_trades(log), ["symbol"], ["trade_ts"], spread_like=log
    ).scan(
        trade_no=row_number(), before=previous(F.struct("trade_ts", "price", "volume"))
    )
    return tape.rows.select(
        "symbol",
        "trade_ts",
        "price",
        "volume",
        "trade_no",
        F.col("before.price").alias("previous_price"),
        millis_between("before.trade_ts", "trade_ts").alias("gap_ms"),
    )


def get_symbol_status(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Return the trade count, latest trade and latest average for each symbol in either table."""
    trade_stats = trades.groupBy("symbol").agg(
        F.count("*").alias("stored_trades"),
        F.max("trade_ts").alias("last_trade_ts"),
        F.max_by("price", "trade_ts").alias("last_price"),
        F.max_by("volume", "trade_ts").alias("last_volume"),
    )
    averages = get_latest_averages(history).select("symbol", "avg_price_x_volume")
    return trade_stats.join(averages, "symbol", "full").fillna({"stored_trades": 0})


def get_latest_averages(history: DataFrame) -> DataFrame:
    """Return each symbol's latest row by ``trade_count``, which is monotonic despite clock skew."""
    return last_per_key(history, ["symbol"], ["trade_count"])


def build_ticker_board(
    aliases: DataFrame, trades: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the status of every dashboard alias, including those with no trades."""
    status = get_symbol_status(trades, history)
    board = aliases.join(status, "symbol", "left").fillna({"stored_trades": 0})
    return board.select("alias", *status.columns)
