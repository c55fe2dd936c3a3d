"""Edge-case tests for reports, using small synthetic inputs and hand-computed expected results.

Input timestamps are in milliseconds; result timestamps are in microseconds.
"""

import math
from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.odd_market import write_tables
from tickloom.functions.times import HOUR, MILLISECOND, MINUTE, SECOND
from tickloom.plans import audits, dashboards, feed, market, prices, tables

FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)
MIDNIGHT_MS = 86_400_000


def write(
    trade_ts, price=1, volume=1, symbol="A", written=0, conditions=None, uuid=""
) -> tuple:
    return (
        uuid,
        conditions,
        float(price),
        symbol,
        trade_ts,
        written,
        float(volume),
        "trade",
    )


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on trade log writes, assigned sequential write IDs, and any extra tables."""

    def run_plan(plan, *writes: tuple, **extra_tables: list[tuple]):
        trade_log = [(write_id, *row) for write_id, row in enumerate(writes)]
        return plan(spark, write_tables(tmp_path, trade_log=trade_log, **extra_tables))

    return run_plan


def test_top_movers_break_ties_by_symbol_and_exclude_zero_net_change(run):
    doubled = [write(ts, ts, symbol=symbol) for symbol in "aFEDCB" for ts in (1, 2)]
    unchanged = [write(ts, price, symbol="R") for ts, price in enumerate([3, 9, 3])]
    halved = [write(0, 4), write(3_599_999, 2), write(3_600_000, 99)]
    gainers = [
        (0, "up", n, symbol, 1.0, 2.0, 2.0, 2) for n, symbol in enumerate("BCDEF", 1)
    ]
    assert_same_rows(
        run(market.top_movers, *doubled, *unchanged, *halved),
        [*gainers, (0, "down", 1, "A", 4.0, 2.0, 0.5, 2)],
    )


def test_largest_trades_use_share_of_daily_total_and_break_ties_by_earliest_write(run):
    writes = [*(write(11 - n) for n in range(11)), write(0, 3, 3), write(MIDNIGHT_MS)]
    assert_same_rows(
        run(market.largest_trades, *writes).select(
            "trade_date", "place", "write_id", "day_share"
        ),
        [
            (FIRST_DAY, 1, 11, 0.45),
            *((FIRST_DAY, n + 2, n, 0.05) for n in range(9)),
            (SECOND_DAY, 1, 12, 1.0),
        ],
    )


def test_volume_profile_floors_price_levels_and_flags_lowest_on_trade_count_tie(run):
    writes = write(0, 0.9995), write(1, 0.9999), write(2, 1, 5), write(3, 1.0005, 3)
    assert_same_rows(
        run(market.volume_profile, *writes).drop("symbol", "trade_date"),
        [(-1, 2, 2.0, 0.9995, 0.9999, 0.2, True), (0, 2, 8.0, 1.0, 1.0005, 0.8, False)],
    )


def test_condition_codes_count_once_per_trade_and_shares_include_trades_without_codes(
    run,
):
    with_codes = write(0, 2, conditions=["1", "1", None, ""]), write(
        1, 2, 3, conditions=["1"]
    )
    assert_same_rows(
        run(
            market.condition_code_usage, *with_codes, write(2), write(3, conditions=[])
        ),
        [("A", "1", 2, 4.0, 4.0, 0.5), ("A", "", 1, 1.0, 2.0, 0.25)],
    )


def test_spread_requires_two_closes_in_same_minute_and_breaks_ties_by_venue(run):
    closes = {"X:B-Q": 100, "Z:B-Q": 101, "Y:B-Q": 101, "w:B-Q": 1, "V:B-Q\n": 1}
    writes = [write(59_999, price, symbol=symbol) for symbol, price in closes.items()]
    writes += [write(0, 7, symbol="X:B-Q"), write(60_000, 50, symbol="X:B-Q")]
    assert_same_rows(
        run(market.cross_venue_spreads, *writes),
        [("B-Q", 0, 3, 100.0, "X", 101.0, "Y", 100.0)],
    )


def test_turnover_rollup_sums_to_quote_total_at_every_grain(run):
    symbol_prices = [
        ("X:A-Q", 1),
        ("X:A-Q", 1),
        ("X:B-Q", 3),
        ("Y:A-Q", 5),
        ("SHARE", 7),
    ]
    writes = [write(0, price, symbol=symbol) for symbol, price in symbol_prices]
    assert_same_rows(
        run(market.turnover_rollup, *writes).drop("trade_date"),
        [
            ("Q", "symbol", "X:A-Q", 2, 1, 2.0, 0.2),
            ("Q", "symbol", "X:B-Q", 1, 1, 3.0, 0.3),
            ("Q", "symbol", "Y:A-Q", 1, 1, 5.0, 0.5),
            ("Q", "venue", "X", 3, 2, 5.0, 0.5),
            ("Q", "venue", "Y", 1, 1, 5.0, 0.5),
            ("Q", "quote", "Q", 4, 3, 10.0, 1.0),
            ("other", "symbol", "SHARE", 1, 1, 7.0, 1.0),
            ("other", "venue", "other", 1, 1, 7.0, 1.0),
            ("other", "quote", "other", 1, 1, 7.0, 1.0),
        ],
    )


def test_volatility_includes_cross_hour_returns_but_excludes_gaps_and_jumps(run):
    log_closes = {59: 0.0, 60: 0.3, 61: -0.1, 63: 0.1, 64: 0.7}
    writes = [
        write(60_000 * minute, math.exp(level)) for minute, level in log_closes.items()
    ]
    assert_same_rows(
        run(market.realized_volatility, *writes), [("A", HOUR, 2, 0.5, 0.4, 0.4)]
    )


def test_markout_horizon_is_inclusive(run):
    writes = (
        write(0, 1),
        write(0, 2),
        write(1000, 3),
        write(60_000, 4),
        write(60_001, 5),
    )
    assert_same_rows(
        run(prices.trade_markouts, *writes).drop("symbol", "trade_ts", "price"),
        [
            (0, 3.0, 3.0, 4.0, 2),
            (1, 3.0, 3.0, 4.0, 2),
            (2, 3.0, 3.0, 5.0, 2),
            (3, 5.0, 5.0, 5.0, 1),
            (4, 5.0, 5.0, 5.0, 0),
        ],
    )


def test_asof_join_matches_latest_finite_average_at_or_before_trade(run):
    averages = [
        ("b", 2.0, 1000),
        ("a", 9.0, 1000),
        ("c", math.nan, 2000),
        ("d", 0.0, 3000),
    ]
    snapshots = [(uuid, "A", average, ts) for uuid, average, ts in averages]
    writes = [write(ts, 6) for ts in (999, 1000, 2999, MIDNIGHT_MS)]
    result = run(prices.trades_against_average, *writes, avg_snapshots=snapshots)
    assert_same_rows(
        result.select("write_id", "snapshot_ts", "size_ratio"),
        [(0, None, None), (1, SECOND, 3.0), (2, SECOND, 3.0), (3, 3 * SECOND, None)],
    )


def test_bollinger_bands_start_at_twentieth_close_and_skip_empty_minutes(run):
    writes = [write(120_000 * n, (4, 6)[n % 2]) for n in range(21)]
    assert_same_rows(
        run(prices.price_bands, *writes),
        [
            ("A", 38 * MINUTE, 6.0, 5.0, 7.0, 3.0),
            ("A", 40 * MINUTE, 4.0, 5.0, 7.0, 3.0),
        ],
    )


def test_offset_gaps_are_detected_only_between_records_in_same_partition(run):
    topic = [(0, 5, 0, b""), (0, 6, 2000, None), (0, 9, 1000, b"x"), (1, 7, 0, b"x")]
    assert_same_rows(
        run(feed.topic_offset_gaps, topic_records=topic),
        [(0, 7, 8, 2, 2 * SECOND, SECOND)],
    )


def test_peak_load_uses_tumbling_windows(run):
    topic = [
        (0, 0, 4999, b"ab"),
        (0, 1, 5000, None),
        (1, 0, 9999, b"c"),
        (0, 2, 10_000, b""),
    ]
    assert_same_rows(
        run(feed.topic_intake_load, topic_records=topic),
        [(0, 4, 3, 2, 0.75, 2, 3, 0.003)],
    )


def test_validity_periods_ignore_nulls_and_recurring_average_starts_new_period(run):
    averages = [1.0, None, 1.0, 2.0, 1.0]
    snapshots = [("b", "A", average, 1000 * n) for n, average in enumerate(averages)]
    result = run(
        tables.average_validity_periods,
        avg_snapshots=[*snapshots, ("a", "A", 7.0, 2000)],
    )
    assert_same_rows(
        result.drop("symbol"),
        [
            (0, 3 * SECOND, 1.0, 2),
            (3 * SECOND, 4 * SECOND, 2.0, 1),
            (4 * SECOND, None, 1.0, 1),
        ],
    )


def test_lag_percentiles_are_not_interpolated(run):
    lags = [-5, *range(1, 18), 10_000, 10_001]
    writes = [write(MIDNIGHT_MS - lag, written=MIDNIGHT_MS) for lag in lags]
    assert_same_rows(
        run(audits.ingestion_lag_percentiles, *writes),
        [("A", SECOND_DAY, 20, -5, 9, 10_000, 10_001, 10_001, 1)],
    )


def test_watermark_uses_only_prior_batches_and_closes_window_at_window_end(run):
    batch1 = write(20_000, symbol="B"), write(0)
    batch2 = [write(ts, written=5000) for ts in (9999, 10_000, 20_000)]
    assert_same_rows(
        run(audits.watermark_loss_report, *batch1, *batch2)
        .where("symbol = 'A'")
        .drop("symbol"),
        [(0, 4, 2, 2), (10, 4, 1, 1), (60, 4, 0, 0), (600, 4, 0, 0)],
    )


def test_reconciliation_compares_latest_trade_per_key_from_each_source(run):
    ticks = [(0, 9.0), (0, 2.0), (1, math.nan), (2, 5.0), (3, 1.0), (-1, 1.0)]
    data = [{"p": price, "s": "A", "t": ts, "v": 1.0} for ts, price in ticks]
    writes = (
        write(0, 7),
        write(0, 2),
        write(1, math.nan),
        write(2, 5),
        write(2, 6),
        write(4),
    )
    result = run(
        audits.reconcile_messages_with_log,
        *writes,
        trade_messages=[(0, 0, data, "trade")],
    )
    assert_same_rows(result, [("A", FIRST_DAY, 2, 1, 1, 1)])


def test_downsampling_keeps_spikes_but_not_overwritten_prices(run):
    early = (
        write(0, 99),
        write(0, 2),
        write(1, 50, written=500),
        write(2, 3, written=2000),
    )
    later = write(3, 4, written=2001), write(4, 5, written=4_000_000)
    width = 2001 * MILLISECOND
    assert_same_rows(
        run(dashboards.downsample_price_history, *early, *later).drop("symbol"),
        [
            (0, 3, 2.0, 50.0, 3.0),
            (width, 1, 4.0, 4.0, 4.0),
            (1999 * width, 1, 5.0, 5.0, 5.0),
        ],
    )


def test_uuid_lookup_is_case_insensitive_exact_match_and_returns_latest_retry(run):
    writes = write(0, uuid="ab"), write(0, uuid="cd"), write(0, uuid="AB")
    lookups = list(enumerate(["aB", "cd", "c", " cd", None]))
    result = run(dashboards.lookup_trades_by_uuid, *writes, uuid_lookups=lookups)
    assert_same_rows(
        result.select("lookup_id", "outcome", "write_id"),
        [
            (0, "stored", 2),
            (1, "overwritten", 1),
            *((n, "unknown", None) for n in (2, 3, 4)),
        ],
    )


def test_ticker_is_active_if_its_lookup_matches_or_any_list_skips_validation(run):
    result = run(
        feed.subscription_coverage,
        write(0, written=1000),
        write(0, symbol="B"),
        subscriptions=[
            ("A", "x", 1),
            ("A", "y", 1),
            ("B", "x", 1),
            ("C", "x", 1),
            ("C", "y", 0),
        ],
        symbol_lookups=[
            ("A", [{"symbol": "A"}, {"symbol": "B"}]),
            ("B", [{"symbol": "b"}, None]),
        ],
        symbol_aliases=[("one", "D"), ("two", "D")],
    )
    assert_same_rows(
        result,
        [
            ("A", True, 0, 1, SECOND, "live"),
            ("B", False, 0, 1, 0, "unsolicited"),
            ("C", True, 0, 0, None, "silent"),
            ("D", False, 2, 0, None, "dead_alias"),
        ],
    )
