"""Test reports on small sets of synthetic trades with hand-computed expected rows."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, records, to_tuples
from tests.odd_market import table, write_tables
from tickloom.analytics import bars, log_quality
from tickloom.analytics.backtests import backtest_breakout_positions
from tickloom.analytics.capacity import batch_stalls, simulate_ingestion_backlog
from tickloom.functions.times import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from tickloom.models.factors import return_factors
from tickloom.operators.trades import minute_closes, deduplicate_trades
from tickloom.plans import prices
from tickloom.plans.catalog import PLANS
from tickloom.sources.captures import read_log, read_trades

# Plan name -> (boundary-case input writes, expected rows without the symbol column).
EDGE_CASES = {
    "time_weighted_price": (
        [
            (1_800_000, 0, 99, 1),
            (1_800_000, 0, 2, 1),
            (2_700_000, 0, 4, 1),
            (4_500_000, 0, 8, 1),
        ],
        [(0, 1_800_000, 3.0), (HOUR, 3_600_000, 7.0)],
    ),
    "order_flow": (
        [
            (0, 0, 5, 1),
            (1, 0, 5, 1),
            (60_000, 0, 6, 1),
            (180_000, 0, 6, 3),
            (180_000, 0, 4, 1),
        ],
        [
            (0, 0, 0, 2, 0.0, 0.0, None),
            (MINUTE, 1, 0, 0, 1.0, 0.0, 1.0),
            (3 * MINUTE, 1, 1, 0, 3.0, 1.0, 0.75),
        ],
    ),
    "max_drawdown": (
        [(1000 * n, 0, price, 1) for n, price in enumerate([4, 8, 8, 2, 7, 8, 2])],
        [(SECOND, 8.0, 3 * SECOND, 2.0, 0.75, 5 * SECOND)],
    ),
    "symbol_silences": (
        [(0, 0, 1, 1), (300_000, 0, 0, 1), (600_001, 0, 1, 1)],
        [(5 * MINUTE, 10 * MINUTE + MILLISECOND, 300_001, 0)],
    ),
    "running_vwap": (
        [(86_399_999, 0, 2, 1), (86_399_999, 0, 6, 3), (86_400_000, 0, 9, 2)],
        [
            (0, DAY - MILLISECOND, 2.0, 1.0, 2.0),
            (1, DAY - MILLISECOND, 6.0, 4.0, 5.0),
            (2, DAY, 9.0, 2.0, 9.0),
        ],
    ),
    "trade_tape": (
        [(2000, 0, 1, 1), (2000, 5000, 2, 1), (1000, 10_000, 0, 1)],
        [(SECOND, 0.0, 1.0, 1, None, None), (2 * SECOND, 2.0, 1.0, 2, 0.0, 1000)],
    ),
    "replay_average_history": (
        [(0, 9999, 2, 1), (0, 10_000, 4, -1), (0, 30_000, 11, 1)],
        [(10 * SECOND, 1, 1, 2.0), (20 * SECOND, 1, 2, -1.0), (40 * SECOND, 1, 3, 3.0)],
    ),
    "trailing_average_notional": (
        [(0, 0, 9, 1), (60_000, 0, 1, 1), (60_001, 0, 3, 1)],
        [
            (0, 0, 1, 9.0, 9.0, 9.0),
            (1, MINUTE, 2, 5.0, 9.0, 1.0),
            (2, MINUTE + MILLISECOND, 2, 2.0, 3.0, 1.0),
        ],
    ),
    "filled_price_grid": (
        [(59_999, 0, 2, 1), (32 * 60_000, 0, 3, 1)],
        [
            *((n * MINUTE, 2.0, n, int(n == 0)) for n in range(31)),
            (32 * MINUTE, 3.0, 0, 1),
        ],
    ),
}


def make_log_rows(writes) -> list[tuple]:
    """Build trade log rows for one symbol from (trade_ms, ingestion_ms, price, volume) tuples."""
    return [
        (
            write_id,
            str(write_id),
            None,
            float(price),
            "A",
            trade_ms,
            ingestion_ms,
            float(volume),
            "trade",
        )
        for write_id, (trade_ms, ingestion_ms, price, volume) in enumerate(writes)
    ]


def make_log_df(spark, *writes: tuple):
    return spark.createDataFrame(table("trade_log", make_log_rows(writes)))


@pytest.mark.parametrize("name", EDGE_CASES)
def test_plan_handles_boundary_cases(spark, tmp_path, name):
    writes, expected = EDGE_CASES[name]
    result_df = PLANS[name](
        spark, write_tables(tmp_path, trade_log=make_log_rows(writes))
    )
    assert_same_rows(result_df.drop("symbol"), expected)


def test_short_stall_with_steady_feed_is_classified_as_held_up(spark):
    delayed_writes = [(trade_ms, 20_000, 1, 1) for trade_ms in range(100, 20_001, 100)]
    stalls_df = batch_stalls(make_log_df(spark, (0, 0, 1, 1), *delayed_writes))
    assert_same_rows(
        stalls_df.drop("paused_ts", "resumed_ts"), [(20_000, 200, 200, 149, "held_up")]
    )


def test_gap_between_runs_is_classified_as_idle_despite_late_trades(spark):
    resumed_ms = 43_200_000
    late_writes = [(-offset_ms, resumed_ms, 1, 1) for offset_ms in range(5)]
    stalls_df = batch_stalls(
        make_log_df(
            spark, (0, 0, 1, 1), *late_writes, (resumed_ms - 900, resumed_ms, 1, 1)
        )
    )
    assert_same_rows(
        stalls_df.drop("paused_ts", "resumed_ts"), [(resumed_ms, 6, 1, 0, "idle")]
    )


def test_backlog_is_reported_for_every_hour_until_drained(spark, any_limits):
    timestamps = [3_599_000] * 15_000 + [7_000_000]
    appends_df = spark.createDataFrame(
        table("topic_appends", [(0, *p) for p in enumerate(timestamps)])
    )
    assert_same_rows(
        simulate_ingestion_backlog(appends_df, [10], [5]).drop(
            "trigger_seconds", "batch_limit"
        ),
        [
            (0, 15_000, 14_990, 7495),
            (HOUR, 1, 14_980, 7490),
            (2 * HOUR, 0, 7781, 3895),
            (3 * HOUR, 0, 581, 295),
        ],
    )


def test_change_feed_replay_rebuilds_all_table_columns(spark, odd_market):
    log, replica = read_log(spark, odd_market), {}
    value_cols = [
        name for name in log.columns if name not in ("write_id", "symbol", "trade_ts")
    ]
    for change in records(log_quality.build_change_feed(log).orderBy("write_id")):
        key = change["symbol"], change["trade_ts"]
        old_values = [change[f"old_{name}"] for name in value_cols]
        assert repr(old_values) == repr(replica.get(key, [None] * len(value_cols)))
        replica[key] = [change[name] for name in value_cols]
    deduplicated_df = deduplicate_trades(log).select("symbol", "trade_ts", *value_cols)
    assert_same_rows(
        deduplicated_df, [(*key, *row) for key, row in replica.items()], tolerance=0
    )


def test_notional_bars_handle_cumulative_notional_beyond_int64(spark):
    bars_df = bars.notional_bars(
        make_log_df(spark, *[(ts, 0, 6e9, 1e9) for ts in range(3)])
    )
    amount = 6 * 10**18
    expected = [(0, amount), (6 * 10**14, amount), (12 * 10**14, amount)]
    assert_same_rows(bars_df.select("bar_no", "amount"), expected)


def test_candles_use_half_open_windows_and_break_ties_by_write_id(spark):
    log = make_log_df(
        spark, (59_999, 0, 4, 1), (0, 0, 2, 3), (59_999, 0, 1, 4), (60_000, 0, 9, 2)
    )
    assert_same_rows(
        bars.candles(log, [60]).drop("symbol", "width_seconds"),
        [
            (0, 2.0, 4.0, 1.0, 1.0, 3, 8.0, 14 / 8, 14 / 3),
            (MINUTE, 9.0, 9.0, 9.0, 9.0, 1, 2.0, 9.0, 18.0),
        ],
    )


def test_overwritten_rows_are_classified_as_duplicates_or_losses(spark):
    log = make_log_df(spark, (0, 0, 2, 1), (0, 0, 5, 1), (0, 0, 2, 1), (1, 0, 3, 1))
    assert_same_rows(
        log_quality.compute_upsert_losses(log), [("A", 4, 2, 1, 1, 3.0, 2.5)]
    )


def test_breakout_fills_at_next_close_and_fill_bar_can_signal(spark):
    closes = [5, 5, 5, 6, 4, 8, 10, 9, 7, 5, 11, 12, 1]
    log = make_log_df(
        spark, *[(2 * 60_000 * n, 0, close, 1) for n, close in enumerate(closes)]
    )
    assert_same_rows(
        backtest_breakout_positions(log, [2]).drop("symbol", "lookback"),
        [
            (1, 8 * MINUTE, 4.0, 10 * MINUTE, 8.0, 2.0),
            (2, 12 * MINUTE, 10.0, 18 * MINUTE, 5.0, 1.0),
            (3, 22 * MINUTE, 12.0, None, None, None),
        ],
    )


def test_breakout_positions_match_sequential_backtest(spark, data_dir, any_limits):
    closes_by_symbol, expected = defaultdict(list), []
    for minute, symbol, close, *_ in sorted(
        to_tuples(minute_closes(read_trades(spark, data_dir)))
    ):
        closes_by_symbol[symbol].append((minute, close))
    for symbol, fills in closes_by_symbol.items():
        closes = [close for _, close in fills]
        for lookback in (5, 20, 60):
            entry, position_no, equity = None, 1, 1.0
            for i in range(lookback, len(closes) - 1):
                if not entry and closes[i] > max(closes[i - lookback : i]):
                    entry = fills[i + 1]
                elif entry and closes[i] < min(closes[i - lookback : i]):
                    equity *= closes[i + 1] / entry[1]
                    expected.append(
                        (symbol, lookback, position_no, *entry, *fills[i + 1], equity)
                    )
                    entry, position_no = None, position_no + 1
            expected += (
                [(symbol, lookback, position_no, *entry, None, None, None)]
                if entry
                else []
            )
    assert expected
    assert_same_rows(prices.backtest_breakouts(spark, data_dir), expected)


def test_correlated_symbols_share_one_factor_and_flat_symbol_is_excluded(spark):
    scales = {"A": 0.01, "B": 0.03, "FLAT": 0.0}
    rows = [
        (s, n, scale * (n % 3 - 0.5)) for s, scale in scales.items() for n in range(12)
    ]
    returns_df = spark.createDataFrame(
        rows, "symbol string, minute_start long, log_return double"
    )
    factors_df = return_factors(returns_df).withColumn("loading", F.abs("loading"))
    expected_loading = pytest.approx(math.sqrt(0.5))
    assert sorted(to_tuples(factors_df)) == [
        (symbol, factor_no, pytest.approx(eigenvalue, abs=1e-9), expected_loading)
        for symbol in "AB"
        for factor_no, eigenvalue in ((1, 2), (2, 0))
    ]
