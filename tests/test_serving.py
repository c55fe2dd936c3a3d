"""Test dashboard panels and charts served from the processor's output tables."""

import math
from collections import defaultdict
from datetime import UTC, datetime

from pyspark.sql import functions as F

from tests import by_hand
from tests.compare import assert_same_rows, records, to_tuples
from tests.deliveries import FileStreamSource
from tests.test_live_jobs import run_with_failures
from tickloom.functions.times import SECOND
from tickloom.plans import processing
from tickloom.settings import TEMPLATE, load_settings
from tickloom.sources.captures import read_capture
from tickloom.streaming.processor import get_parquet_tables, build_processor_jobs
from tickloom.streaming.serving import Dashboard, recent


def make_settings(folder, tmp_path, **overrides):
    tables = {"folder": tmp_path / "tables", "stamp_by_append_time": True}
    return load_settings(
        TEMPLATE, {"topic": {"folder": folder}, "tables": tables} | overrides
    )


def reference_series(topic_df) -> dict[tuple[str, str], list[tuple[int, float]]]:
    """Return the expected (timestamp, value) pairs for each symbol and metric, in topic order."""
    trades = {}
    notionals = defaultdict(list)
    averages = {}
    for *_, append_ts, value in sorted(
        to_tuples(topic_df), key=lambda r: (r[2], *r[:2])
    ):
        write_ts, avg_ts = (
            (append_ts // step + 1) * step for step in (5 * SECOND, 10 * SECOND)
        )
        for _, p, s, t, v in map(dict.values, (by_hand.decode(value) or [[]])[0]):
            notionals[s].append(p * v)
            averages[s, avg_ts] = sum(notionals[s]) / len(notionals[s])
            if 0 <= t <= by_hand.MAX_EPOCH_MS:
                trades.pop((s, t), None)
                trades[s, t] = write_ts, p, v
    series = defaultdict(list)
    for (symbol, _), (ts, price, volume) in trades.items():
        series[symbol, "price"].append((ts, price))
        series[symbol, "volume"].append((ts, volume))
    for (symbol, ts), average in averages.items():
        series[symbol, "avg_price_x_volume"].append((ts, average))
    return series


def reference_panels(topic_df, targets_df) -> list[tuple]:
    series, points = reference_series(topic_df), {}
    latest_ts = max(ts for values in series.values() for ts, _ in values)
    for target, panel, name, metric, symbol, min_interval, max_points in to_tuples(
        targets_df
    ):
        interval_ms = math.ceil(1_800_000 / max_points) if (max_points or 0) > 0 else 1
        for ts, value in series[symbol, metric]:
            if (age_ms := (latest_ts - ts) // 1000) < 1_800_000:
                bucket = age_ms // max(min_interval or 1, interval_ms)
                points[target, bucket] = target, ts, panel, name, value
    return list(points.values())


def test_final_dashboard_refresh_matches_reference(spark, data_dir):
    topic_df, targets_df = (
        read_capture(spark, data_dir, n) for n in ("topic_records", "panel_targets")
    )
    expected = reference_panels(topic_df, targets_df)
    assert expected
    assert_same_rows(processing.topic_to_dashboard_stream(spark, data_dir), expected)


def test_interval_history_handles_out_of_order_batches_and_crashes(
    spark, odd_market, tmp_path
):
    inbox = FileStreamSource(odd_market, "topic_records", tmp_path)
    ordered = inbox.rows.sort_by("append_ts")
    inbox.waiting = [ordered[:150], ordered[330:], ordered[150:250], ordered[250:330]]
    settings = make_settings(inbox.folder, tmp_path)
    job = run_with_failures(
        spark, lambda: build_processor_jobs(spark, settings)[1], inbox
    )
    expected = [
        (symbol, *point)
        for (symbol, metric), points in reference_series(inbox.rows).items()
        for point in points
        if metric == "avg_price_x_volume"
    ]
    result = job.history.read().select("symbol", "ingestion_ts", "avg_price_x_volume")
    assert_same_rows(result, expected)


def test_panels_refresh_during_streaming_writes(spark, odd_market, tmp_path):
    topic = {"folder": f"{odd_market}/topic_records*", "max_records_per_batch": 100}
    settings = make_settings(
        None, tmp_path, topic=topic, triggers={"panels": "1 second"}
    )
    targets_df = read_capture(spark, odd_market, "panel_targets")
    dashboard = Dashboard(settings, targets_df)
    dashboard.run_with_processor(live=False)
    assert dashboard.panels.last_commit_no() > 2
    expected = reference_panels(
        read_capture(spark, odd_market, "topic_records"), targets_df
    )
    assert_same_rows(dashboard.panels.read(), expected)


def test_point_in_time_reads_are_stable_across_auto_and_full_compaction(
    spark, tmp_path
):
    settings = make_settings(tmp_path / "topic", tmp_path, aliases={"Short": "AX:A-B"})
    trades, _ = get_parquet_tables(spark, settings.tables)

    def upsert_trade(second: int) -> None:
        df = spark.sql(
            "select 'AX:A-B' symbol, timestamp_seconds(0) trade_ts, :n price, 1 volume,"
            " 'trade' type, null trade_conditions, '' uuid, timestamp_seconds(:n) ingestion_ts",
            {"n": second},
        )
        trades.add(
            df.withColumn("write_order", F.array(F.lit(second // 2))), f"batch{second}"
        )

    def get_prices_as_of(*seconds: int) -> list[float]:
        timestamps = (datetime.fromtimestamp(second, UTC) for second in seconds)
        results = (
            recent(spark, settings, "trades", "Short", 1, ts) for ts in timestamps
        )
        return [row["price"] for result in results for row in records(result)]

    for second in range(1, 41):
        upsert_trade(second)
    assert get_prices_as_of(0, 2, 3, 35) == [2.0, 3.0, 35.0]
    trades.compact()
    assert get_prices_as_of(0, 2, 3, 35) == [2.0, 3.0, 35.0]
    assert_same_rows(trades.read().select("price"), [(40.0,)])
