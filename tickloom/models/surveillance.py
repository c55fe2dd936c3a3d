"""Per-symbol anomaly scoring for trades."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import millis_between
from tickloom.operators.joins import join_lookup
from tickloom.operators.series import previous
from tickloom.operators.trades import trade_series
from tickloom.runtime import new_run_folder
from tickloom.sources.files import save_parquet

_TRADE_COLUMNS = ("write_id", "symbol", "trade_ts", "price", "volume")
_FEATURES = ("size", "price_step", "timing")
_FEATURE_PAIRS = list(combinations_with_replacement(range(len(_FEATURES)), 2))
# Pseudo-count for shrinking each symbol's covariance matrix towards the identity.
_PRIOR_TRADES = 10
# One in a thousand normal trades scores higher (chi-squared with three degrees of freedom).
_ANOMALY_THRESHOLD = 16.27**0.5


def score_trades(trades: DataFrame) -> DataFrame:
    """Score each trade by its Mahalanobis distance from its symbol's feature distribution.

    The features are the logs of the volume, the absolute price change in basis points and the time
    since the previous trade. ``main_cause`` names the feature with the largest absolute z-score.
    A symbol's first trade is scored on size alone, and scores 0 if it is the only trade.
    """
    features_df = _extract_features(trades)
    deviations = [
        F.zeroifnull(F.col(name) - F.col(f"mean_{name}")) for name in _FEATURES
    ]
    squared_distance = sum(
        (1 if i == j else 2)
        * deviations[i]
        * deviations[j]
        * F.col(f"precision_{i}{j}")
        for i, j in _FEATURE_PAIRS
    )
    feature_scores = [
        F.struct(
            (deviation * deviation / F.col(f"covariance_{i}{i}")).alias("by"),
            F.lit(name).alias("name"),
        )
        for i, (name, deviation) in enumerate(zip(_FEATURES, deviations))
    ]
    return (
        join_lookup(features_df, _fit_profiles(features_df), ["symbol"], "left")
        .select(
            *_TRADE_COLUMNS,
            F.sqrt(F.greatest(squared_distance, F.lit(0.0))).alias("score"),
            F.greatest(*feature_scores)["name"].alias("main_cause"),
        )
        .withColumn("is_unusual", F.col("score") > _ANOMALY_THRESHOLD)
    )


def _extract_features(trades: DataFrame) -> DataFrame:
    """Add feature columns, saving the lagged values so that fitting and scoring share one sort."""
    lagged = trade_series(trades).scan(before=previous(F.struct("trade_ts", "price")))
    saved = save_parquet(
        lagged.rows.select(*_TRADE_COLUMNS, "before"),
        new_run_folder(trades.sparkSession, "trade-steps"),
    )
    return saved.select(
        *_TRADE_COLUMNS,
        F.log("volume").alias("size"),
        F.log1p(10_000 * F.abs(F.log("price") - F.log("before.price"))).alias(
            "price_step"
        ),
        F.log1p(millis_between("before.trade_ts", "trade_ts")).alias("timing"),
    )


def _fit_profiles(features_df: DataFrame) -> DataFrame:
    """Estimate each symbol's feature means, covariance matrix and precision matrix."""
    sample_weight = F.count("*") / (F.count("*") + _PRIOR_TRADES)

    def covariance(i: int, j: int) -> Column:
        return F.col(f"covariance_{min(i % 3, j % 3)}{max(i % 3, j % 3)}")

    def cofactor(i: int, j: int) -> Column:
        diagonal = covariance(i + 1, j + 1) * covariance(i + 2, j + 2)
        return diagonal - covariance(i + 1, j + 2) * covariance(i + 2, j + 1)

    covariances = {
        f"covariance_{i}{j}": sample_weight * F.covar_pop(_FEATURES[i], _FEATURES[j])
        + (1 - sample_weight) * int(i == j)
        for i, j in _FEATURE_PAIRS
    }
    determinant = sum(covariance(0, j) * cofactor(0, j) for j in range(3))
    return (
        features_df.where(F.col("timing").isNotNull())
        .groupBy("symbol")
        .agg(
            *[F.avg(name).alias(f"mean_{name}") for name in _FEATURES],
            *[column.alias(name) for name, column in covariances.items()],
        )
        .withColumns(
            {
                f"precision_{i}{j}": cofactor(i, j) / determinant
                for i, j in _FEATURE_PAIRS
            }
        )
    )
