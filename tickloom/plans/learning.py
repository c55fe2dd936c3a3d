"""Plans that train models on the trade log. Forecasts use its last ingestion day as the test day."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import clusters, factors, forecasts, regimes, surveillance
from tickloom.operators.trades import minute_returns
from tickloom.sources.captures import read_log, read_trades


def forecast_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast load as each symbol's trade count for the next minute.

    One row per symbol and test-day minute with trades, including the actual next-minute count.
    """
    test_day = forecasts.last_ingestion_day(read_log(spark, data_dir))
    return forecasts.forecast_activity(read_trades(spark, data_dir), test_day)


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 95th percentile of absolute one-minute returns.

    One row per symbol and test-day return, including the actual size of the forecast move.
    """
    test_day = forecasts.last_ingestion_day(read_log(spark, data_dir))
    return forecasts.forecast_volatility(
        minute_returns(read_trades(spark, data_dir)), test_day
    )


def predict_tick_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a symbol's next price is an uptick.

    One row per test-day trade followed by a price change, including the actual direction.
    """
    test_day = forecasts.last_ingestion_day(read_log(spark, data_dir))
    return forecasts.predict_tick_direction(read_trades(spark, data_dir), test_day)


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by trade frequency, size and conditions.

    One row per symbol with at least 10 priced trades. Cluster IDs are arbitrary.
    """
    return clusters.cluster_symbols(read_trades(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the symbols' one-minute returns into three common factors.

    One row per factor and symbol with at least 10 returns, including the factor's variance and the
    symbol's loading.
    """
    return factors.return_factors(minute_returns(read_trades(spark, data_dir)))


def score_unusual_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score trades against their symbol's baseline to flag anomalies for surveillance.

    One row per priced trade, with an anomaly score and its main driver: size, price change or
    timing.
    """
    return surveillance.score_trades(read_trades(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol's minutes as calm, busy or turbulent with a hidden Markov model.

    One row per symbol and minute with trades, including the probability of its label. Labels depend
    on later observations, so they have look-ahead bias.
    """
    return regimes.market_regimes(read_trades(spark, data_dir))
