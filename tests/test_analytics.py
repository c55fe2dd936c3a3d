"""Test reports that have no SQL equivalent against sequential Python reference implementations."""

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, records, to_tuples
from tests.odd_market import table
from tickloom.analytics.capacity import batch_stalls, simulate_ingestion_backlog
from tickloom.functions.times import DAY, HOUR, MINUTE, SECOND
from tickloom.operators.recurrences import AnchoredMoves
from tickloom.plans import market, prices, tables
from tickloom.sources.captures import read_capture, read_log, read_trades


@pytest.fixture
def histories(spark, data_dir) -> dict[str, list[dict]]:
    by_symbol = defaultdict(list)
    for trade in records(read_trades(spark, data_dir).orderBy("trade_ts", "write_id")):
        by_symbol[trade["symbol"]].append(trade)
    return by_symbol


@pytest.fixture(params=["capture", "odd market", "odd market, tiny limits"])
def data_dir(request, capture, odd_market) -> str:
    if "tiny" in request.param:
        request.getfixturevalue("tiny_limits")
    return capture if request.param == "capture" else odd_market


def test_emas_match_reference(spark, data_dir, histories):
    expected = []
    for symbol, trades in histories.items():
        fast_ema = slow_ema = trades[0]["price"]
        for trade in trades:
            fast_ema += 2 / 13 * (trade["price"] - fast_ema)
            slow_ema += 2 / 27 * (trade["price"] - slow_ema)
            expected.append(
                (
                    trade["write_id"],
                    symbol,
                    trade["trade_ts"],
                    trade["price"],
                    fast_ema,
                    slow_ema,
                )
            )
    assert_same_rows(prices.exponential_averages(spark, data_dir), expected)


def test_rsi_matches_reference(spark, data_dir, histories):
    expected = []
    for symbol, trades in histories.items():
        closes = {
            trade["trade_ts"] // MINUTE * MINUTE: trade["price"] for trade in trades
        }
        changes = np.diff(list(closes.values()))
        gain_loss = np.column_stack([changes, -changes]).clip(min=0)
        for i, (minute, close) in enumerate(list(closes.items())[14:], start=13):
            means = (
                gain_loss[:14].mean(axis=0)
                if i == 13
                else (13 * means + gain_loss[i]) / 14
            )
            rsi = float(100 * means[0] / means.sum()) if means.any() else 50.0
            expected.append((symbol, minute, close, rsi))
    assert_same_rows(prices.relative_strength(spark, data_dir), expected)


def test_price_move_events_match_reference(spark, data_dir, histories):
    expected = []
    for symbol, trades in histories.items():
        anchor, event_no = trades[0]["price"], 0
        for trade in trades:
            ratio = trade["price"] / anchor
            if ratio >= 1.01 or ratio <= 0.99:
                event_no += 1
                values = trade["write_id"], trade["trade_ts"], trade["price"]
                expected.append(
                    (symbol, event_no, *values, anchor, "up" if ratio > 1 else "down")
                )
                anchor = trade["price"]
    assert_same_rows(prices.price_move_events(spark, data_dir), expected, tolerance=0)


@pytest.mark.parametrize("step", [0.0, 0.0005, 0.004, 0.03])
def test_slice_summary_matches_full_scan_for_any_anchor(step):
    rng = random.Random(8)
    recurrence = AnchoredMoves(1.01, 0.99)
    for _ in range(40):
        random_walk = np.cumsum(
            [rng.gauss(0, step) for _ in range(rng.choice([1, 5, 300]))]
        )
        rows = pa.table({"price": (100 * np.exp(random_walk)).round(1)})
        summary = recurrence.summarize(rows)
        for anchor in (100 / 1.01, 100 / 0.99, *np.arange(98, 102, 0.1)):
            state = np.array([anchor, 7])
            events = recurrence.run(rows, state)["price"].to_pylist()
            assert list(recurrence.advance(state, summary)) == [
                [anchor, *events][-1],
                7 + len(events),
            ]


def test_usd_cross_rates_match_reference(spark, data_dir, histories):
    prices_by_day = defaultdict(lambda: defaultdict(list))
    for symbol, trades in histories.items():
        if re.fullmatch(r"[A-Z0-9]+:[A-Z0-9]+-[A-Z0-9]+", symbol):
            for trade in trades:
                prices_by_day[trade["trade_ts"] // DAY][symbol].append(trade["price"])
    expected = []
    for day, pair_prices in prices_by_day.items():
        ranked_symbols = sorted(
            pair_prices, key=lambda symbol: (-len(pair_prices[symbol]), symbol)
        )
        assets = {symbol: symbol.split(":")[1].split("-") for symbol in ranked_symbols}
        rates, frontier = {}, {"USD": (0, None, 1.0)}
        while frontier:
            rates = rates | frontier
            prev_frontier = frontier
            frontier = {}
            for symbol, (base, quote) in assets.items():
                for asset, neighbor, exponent in ((base, quote, 1), (quote, base, -1)):
                    if neighbor in prev_frontier and asset not in rates:
                        hops, _, price = prev_frontier[neighbor]
                        frontier.setdefault(
                            asset,
                            (
                                hops + 1,
                                symbol,
                                price * pair_prices[symbol][-1] ** exponent,
                            ),
                        )
        for asset in {asset for pair in assets.values() for asset in pair}:
            expected.append(
                (
                    date(1970, 1, 1) + timedelta(day),
                    asset,
                    *rates.get(asset, [None] * 3),
                )
            )
    assert {None, 0, 3} <= {row[2] for row in expected}
    assert_same_rows(market.usd_cross_rates(spark, data_dir), expected)


def test_notional_quantiles_are_within_rank_error(spark, data_dir, histories):
    actual = records(market.notional_quantiles(spark, data_dir))
    assert sorted(row["symbol"] for row in actual) == sorted(histories)
    for row in actual:
        values = sorted(
            trade["price"] * trade["volume"] for trade in histories[row["symbol"]]
        )
        assert (row["trade_count"], row["max_notional"]) == (len(values), values[-1])
        for percentile in (50, 90, 99):
            min_rank = bisect_left(values, row[f"p{percentile}"]) + 1
            max_rank = bisect_right(values, row[f"p{percentile}"])
            tol = 0.001 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= percentile / 100 * len(values) <= max_rank + tol
            )


def test_distinct_key_estimates_are_within_five_percent(spark, data_dir):
    log = records(read_log(spark, data_dir))
    keys_by_period = defaultdict(list)
    first_day = min(row["ingestion_ts"] for row in log) // DAY * DAY
    for row in log:
        ts = row["ingestion_ts"]
        for period in (
            ("hour", ts // HOUR * HOUR),
            ("day", ts // DAY * DAY),
            ("all", first_day),
        ):
            keys_by_period[period].append((row["symbol"], row["trade_ts"]))
    actual = records(tables.distinct_key_estimates(spark, data_dir))
    assert sorted((row["grain"], row["period_start"]) for row in actual) == sorted(
        keys_by_period
    )
    for row in actual:
        keys = keys_by_period[row["grain"], row["period_start"]]
        assert row["write_count"] == len(keys)
        assert math.isclose(
            row["key_estimate"], len(set(keys)), rel_tol=0.04, abs_tol=2
        )
        assert math.isclose(
            row["symbol_estimate"], len(dict(keys)), rel_tol=0.04, abs_tol=2
        )


def test_backlog_matches_sequential_batch_simulation(spark, data_dir):
    appends_df = read_capture(spark, data_dir, "topic_appends")
    limits = (1, 4, 1000)
    timestamps = [ts for (ts,) in to_tuples(appends_df.select("append_ts"))]
    expected = []
    for trigger_seconds, limit in product((5, 10), limits):
        arrivals = Counter(ts // (trigger_seconds * SECOND) for ts in timestamps)
        backlog, batches_by_hour = 0, defaultdict(list)
        for batch in range(min(arrivals), max(arrivals) + len(timestamps)):
            backlog = max(0, backlog + arrivals[batch] - limit)
            if arrivals[batch] or backlog:
                batches_by_hour[batch * trigger_seconds // 3600 * HOUR].append(
                    (arrivals[batch], backlog)
                )
        for hour, batches in batches_by_hour.items():
            counts, backlogs = zip(*batches)
            drain_seconds = math.ceil(max(backlogs) / limit) * trigger_seconds
            expected.append(
                (
                    hour,
                    trigger_seconds,
                    limit,
                    sum(counts),
                    max(backlogs),
                    drain_seconds,
                )
            )
    assert any(row[-1] for row in expected)
    assert_same_rows(simulate_ingestion_backlog(appends_df, limits), expected)


def test_single_skipped_trigger_with_clock_jitter_is_not_a_stall(spark):
    timestamps = [
        (0, 0),
        (10_000, 10_030),
        (19_000, 20_010),
        (34_000, 35_000),
        (36_000, 95_000),
    ]
    log = [
        (i, "", None, 1.0, "A", *pair, 1.0, "trade")
        for i, pair in enumerate(timestamps)
    ]
    stalls_df = batch_stalls(spark.createDataFrame(table("trade_log", log)))
    assert_same_rows(
        stalls_df.select("pause_ms", "cause"), [(14_990, "idle"), (60_000, "held_up")]
    )
