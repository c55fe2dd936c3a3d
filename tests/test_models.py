"""Tests for model accuracy on a held-out day, look-ahead bias and synthetic pattern recovery."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, records, run_sql, to_tuples
from tests.odd_market import MIDNIGHT_MS, table
from tickloom.functions.times import DAY, MINUTE, timestamp_lit
from tickloom.models import forecasts
from tickloom.models.clusters import cluster_symbols
from tickloom.models.regimes import market_regimes
from tickloom.models.surveillance import score_trades
from tickloom.operators.trades import minute_returns
from tickloom.plans import learning
from tickloom.plans.sql_views import (
    CLOSES_CTE,
    TRADE_WINDOW_SPEC,
    PRICED_CTE,
    RETURNS_CTE,
)
from tickloom.sources.captures import read_trades

TEST_DAY = "(select max(ingestion_ts)::date from trade_log)"


def to_pandas(result) -> pd.DataFrame:
    return pd.DataFrame(records(result))


def make_trades_df(spark, trades: list[tuple]):
    """Build a trade log from (symbol, milliseconds after midnight, price, volume) tuples."""
    rows = [
        (
            i,
            str(i),
            None,
            price,
            symbol,
            MIDNIGHT_MS + time,
            MIDNIGHT_MS + time,
            volume,
            "trade",
        )
        for i, (symbol, time, price, volume) in enumerate(trades)
    ]
    return spark.createDataFrame(table("trade_log", rows))


@pytest.fixture(params=["capture", "large_capture"])
def real_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_forecasts_cover_exactly_the_test_day(spark, data_dir):
    assert_matches_sql(
        learning.forecast_activity(spark, data_dir).drop("predicted_count"),
        f"""with {CLOSES_CTE}
        select a.symbol, a.minute_start, a.trade_count, coalesce(b.trade_count, 0) as next_count
        from closes a left join closes b
          on a.symbol = b.symbol and b.minute_start = a.minute_start + interval 1 minute
        where a.minute_start::date = {TEST_DAY}""",
        data_dir,
    )
    assert_matches_sql(
        learning.forecast_volatility(spark, data_dir).drop("predicted_bound"),
        f"""with {RETURNS_CTE} select symbol, minute_start, abs(r) as abs_return from returns
        where minute_start::date = {TEST_DAY}""",
        data_dir,
    )
    assert_matches_sql(
        learning.predict_tick_direction(spark, data_dir).drop("up_probability"),
        f"""with {PRICED_CTE} select write_id, symbol, lead(price) over w > price as went_up from priced
        window w as ({TRADE_WINDOW_SPEC})
        qualify lead(price) over w <> price and trade_ts::date = {TEST_DAY}""",
        data_dir,
    )


def test_activity_forecast_beats_persistence_and_constant_baselines(spark, real_dir):
    log_counts = np.log1p(
        to_pandas(learning.forecast_activity(spark, real_dir)).filter(like="count")
    )
    rmsle = np.sqrt(np.mean((log_counts.predicted_count - log_counts.next_count) ** 2))
    assert (
        np.isfinite(log_counts.predicted_count).all()
        and (log_counts.predicted_count >= 0).all()
    )
    assert rmsle <= 0.9 * np.sqrt(
        np.mean((log_counts.trade_count - log_counts.next_count) ** 2)
    )
    assert rmsle < log_counts.next_count.std(ddof=0)


def test_volatility_bound_is_calibrated_and_beats_constant_baseline(spark, real_dir):
    predictions = to_pandas(learning.forecast_volatility(spark, real_dir))
    baseline_sql = f"""with {RETURNS_CTE}
        select quantile(abs(r), 0.95) from returns where minute_start < {TEST_DAY}"""
    ((baseline_bound,),) = to_tuples(run_sql(baseline_sql, real_dir))

    def pinball_loss(bound) -> float:
        residual = predictions.abs_return - bound
        return np.maximum(0.95 * residual, -0.05 * residual).mean()

    assert (predictions.predicted_bound > 0).all()
    assert 0.9 <= (predictions.abs_return <= predictions.predicted_bound).mean() <= 0.99
    assert pinball_loss(predictions.predicted_bound) < pinball_loss(baseline_bound)


def test_tick_direction_brier_score_beats_chance(spark, real_dir):
    predictions = to_pandas(learning.predict_tick_direction(spark, real_dir))
    assert predictions.up_probability.between(0, 1).all()
    assert ((predictions.up_probability - predictions.went_up) ** 2).mean() <= 0.245


def test_forecasts_have_no_lookahead_bias_regardless_of_partitioning(
    spark, odd_market, request
):
    test_day = timestamp_lit(1000 * MIDNIGHT_MS + DAY)
    cutoff = timestamp_lit(1000 * MIDNIGHT_MS + DAY + 12 * MINUTE)
    trades = read_trades(spark, odd_market)
    past_trades = trades.where(F.col("trade_ts") < cutoff)

    def collect_forecasts(trades_df) -> list[tuple]:
        activity = forecasts.forecast_activity(trades_df, test_day).drop("next_count")
        volatility = forecasts.forecast_volatility(minute_returns(trades_df), test_day)
        direction = forecasts.predict_tick_direction(trades_df, test_day)
        return [*to_tuples(activity), *to_tuples(volatility), *to_tuples(direction)]

    full_forecasts = {row[:-1]: row[-1] for row in collect_forecasts(trades)}
    request.getfixturevalue("tiny_limits")
    past_forecasts = collect_forecasts(past_trades)
    assert 50 < len(past_forecasts) < len(full_forecasts)
    for *key, forecast in past_forecasts:
        assert forecast == pytest.approx(full_forecasts[tuple(key)])


def test_within_cluster_variance_is_low(spark, real_dir):
    actual_df = learning.cluster_symbols(spark, real_dir)
    assert_matches_sql(
        actual_df.drop("cluster_no"),
        f"""with {PRICED_CTE}
        select symbol, ln(count(*)) as log_trades, geomean(notional) as typical_notional,
        avg(coalesce(len(trade_conditions) > 0, false)::int) as coded_share
        from priced group by symbol having count(*) >= 10""",
        real_dir,
    )
    clusters = to_pandas(actual_df)
    features = clusters[["log_trades", "coded_share"]].assign(
        size=np.log(clusters.typical_notional)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(clusters.cluster_no).transform("mean")
    assert set(clusters.cluster_no) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= 0.4 * (features**2).sum().sum()


@pytest.mark.parametrize("distinct_points", [1, 2, 4])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct_points):
    trades = [
        (f"S{s}", t, 0.1 + s % distinct_points, 3.0)
        for s in range(8)
        for t in range(10)
    ]
    clusters = to_pandas(cluster_symbols(make_trades_df(spark, trades)))
    assert set(clusters.cluster_no) == set(range(distinct_points))


def test_factors_are_the_leading_eigenvectors(spark, data_dir, any_limits):
    returns = to_pandas(
        run_sql(
            f"with {RETURNS_CTE} from returns qualify count(*) over (partition by symbol) >= 10",
            data_dir,
        )
    )
    series = returns.pivot(index="minute_start", columns="symbol", values="r").fillna(0)
    corr_matrix = series.loc[:, series.nunique() > 1].corr()
    factors = to_pandas(learning.return_factors(spark, data_dir))
    loadings = factors.pivot(index="symbol", columns="factor_no", values="loading")
    eigenvalues = factors.groupby("factor_no").eigenvalue.first()
    assert list(loadings.index) == list(corr_matrix.index)
    assert np.allclose(eigenvalues, np.linalg.eigvalsh(corr_matrix)[:-4:-1], rtol=1e-4)
    assert np.allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)
    assert np.allclose(
        loadings.T @ corr_matrix @ loadings, np.diag(eigenvalues), atol=1e-6
    )


def test_injected_anomalies_score_highest(spark, any_limits):
    rng = np.random.default_rng(0)
    trades = [
        (
            symbol,
            1000 * i + int(rng.integers(500)),
            rng.normal(100, 0.02),
            size * rng.lognormal(0, 0.3),
        )
        for symbol, size in (("SMALL", 1), ("LARGE", 5000))
        for i in range(300)
    ]
    trades[100] = (*trades[100][:3], 5000.0)
    trades[299] = (*trades[299][:2], 1000.0, 1.0)
    trades[599] = ("LARGE", 86_400_000, *trades[599][2:])
    scores = to_pandas(
        score_trades(make_trades_df(spark, [*trades, ("ONCE", 0, 1.0, 1.0)]))
    )
    top_anomalies = scores.nlargest(3, "score").sort_values("write_id")
    assert len(scores) == 601 and np.isfinite(scores.score).all()
    assert dict(zip(top_anomalies.write_id, top_anomalies.main_cause)) == {
        100: "size",
        299: "price_step",
        599: "timing",
    }
    assert top_anomalies.is_unusual.all() and scores.is_unusual.sum() < 10


def test_recovers_synthetic_regimes(spark):
    rng = np.random.default_rng(1)
    trades = []
    true_regimes = {}
    regime_params = {
        "calm": (0.0003, 10),
        "busy": (0.0005, 200),
        "turbulent": (0.008, 200),
    }
    for symbol, scale in (("A", 1), ("B", 3), ("C", 0.5)):
        price = 100.0
        for minute, regime in enumerate(
            np.repeat(rng.permutation(list(regime_params) * 5), 40), start=-300
        ):
            volatility, volume = regime_params[regime]
            price *= np.exp(rng.normal(0, volatility * scale))
            trades.append(
                (symbol, minute * 60_000, price, volume * scale * rng.lognormal(0, 0.5))
            )
            true_regimes[symbol, 1000 * MIDNIGHT_MS + minute * MINUTE] = regime
    predictions = to_pandas(market_regimes(make_trades_df(spark, trades)))
    expected = [
        true_regimes[key] for key in zip(predictions.symbol, predictions.minute_start)
    ]
    assert len(predictions) == len(true_regimes)
    assert (predictions.regime == expected).mean() > 0.9


def test_every_trade_is_scored_and_every_minute_labelled(spark, data_dir):
    scores = learning.score_unusual_trades(spark, data_dir).where(
        F.col("score").between(0, 1e6)
    )
    assert_matches_sql(
        scores.select("write_id"),
        f"with {PRICED_CTE} select write_id from priced",
        data_dir,
    )
    labels = learning.market_regimes(spark, data_dir).where(
        F.col("probability").between(1 / 3, 1)
    )
    minutes_sql = f"with {CLOSES_CTE} select symbol, minute_start from closes"
    assert_matches_sql(labels.select("symbol", "minute_start"), minutes_sql, data_dir)
