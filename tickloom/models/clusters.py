"""Clustering of symbols by trading behavior."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.runtime import cached, materialize

_MIN_INITIALIZATIONS = 3
_MAX_INITIALIZATIONS = 20


def cluster_symbols(
    trades: DataFrame, num_clusters: int = 4, min_trades: int = 10
) -> DataFrame:
    """Run k-means on each symbol's standardized activity, notional and trade condition rate."""
    profiles = materialize(
        trades.groupBy("symbol")
        .agg(
            F.count("*").alias("trades"),
            F.log(F.count("*")).alias("log_trades"),
            F.avg(F.log("price") + F.log("volume")).alias("log_notional"),
            (F.count_if(F.array_size("trade_conditions") > 0) / F.count("*")).alias(
                "coded_share"
            ),
        )
        .where(F.col("trades") >= min_trades)
    )
    points = _standardize_features(
        profiles, ["log_trades", "log_notional", "coded_share"]
    )
    num_clusters = points.select("features").distinct().limit(num_clusters).count()
    if num_clusters > 1:
        points = _fit_best_model(points, num_clusters).transform(points)
    else:
        points = points.withColumn("cluster_no", F.lit(0))
    typical_notional = F.exp("log_notional").alias("typical_notional")
    return points.select(
        "symbol", "log_trades", typical_notional, "coded_share", "cluster_no"
    )


def _standardize_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add a ``features`` vector of z-scores, using 0 for columns constant up to rounding error."""
    moments = df.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in columns]
    ).first()
    z_scores = [
        (
            (F.col(name) - mean) / stddev
            if stddev and stddev > 1e-12 * abs(mean)
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(columns, moments)
    ]
    return df.withColumn("features", array_to_vector(F.array(*z_scores)))


def _fit_best_model(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Try several seeds and return the model with the fewest empty clusters, then the lowest cost.

    Retries up to ``_MAX_INITIALIZATIONS`` seeds while every fit has an empty cluster.
    """
    fits = []
    with cached(points.select("features")) as features:
        for seed in range(_MAX_INITIALIZATIONS):
            k_means = KMeans(
                k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster_no"
            )
            model = k_means.fit(features)
            num_empty = num_clusters - sum(
                size > 0 for size in model.summary.clusterSizes
            )
            fits.append((num_empty, model.summary.trainingCost, seed, model))
            if len(fits) >= _MIN_INITIALIZATIONS and not min(fits)[0]:
                break
    return min(fits)[-1]
