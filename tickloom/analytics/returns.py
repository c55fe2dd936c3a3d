"""Volatility and correlation analytics. All functions take the output of ``minute_returns``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, MINUTE, slot_index, slot_start
from tickloom.functions.values import sum_where
from tickloom.operators.correlation import pairwise_correlation
from tickloom.operators.graph import connected_components
from tickloom.operators.joins import join_lookup
from tickloom.runtime import materialize


def filter_by_min_return_count(returns: DataFrame, min_count: int) -> DataFrame:
    """Keep symbols with at least ``min_count`` returns, materializing the input for cheap reuse."""
    returns = materialize(returns)
    symbols = returns.groupBy("symbol").count().where(F.col("count") >= min_count)
    return join_lookup(returns, symbols, ["symbol"], "left_semi")


def compute_realized_volatility(returns: DataFrame) -> DataFrame:
    """Compute total and downside volatility (root sum of squared returns) per symbol and hour."""
    log_return = F.col("log_return")
    return returns.groupBy(
        "symbol", slot_start("minute_start", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("return_count"),
        F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
        F.sqrt(sum_where(log_return < 0, log_return * log_return)).alias(
            "downside_volatility"
        ),
        F.max(F.abs(log_return)).alias("largest_move"),
    )


def compute_market_beta(returns: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Compute beta by regressing each symbol's return on the mean return of all other symbols."""
    asset = F.col("log_return")
    market = F.col("market")
    # Use decimals so that subtracting a symbol from its minute's sum leaves no rounding error.
    decimal_return = asset.cast("decimal(27,26)")
    minute_window = Window.partitionBy("minute_start")
    peer_sum = (F.sum(decimal_return).over(minute_window) - decimal_return).cast(
        "double"
    )

    def varies(series: Column) -> Column:
        return F.min(series) < F.max(series)

    return (
        returns.withColumn(
            "market", F.try_divide(peer_sum, F.count("*").over(minute_window) - 1)
        )
        .where(market.isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("minute_count"),
            F.when(varies(market), F.regr_slope(asset, market)).alias("beta"),
            F.when(varies(market) & varies(asset), F.regr_r2(asset, market)).alias(
                "r_squared"
            ),
        )
        .where(F.col("minute_count") >= min_minutes)
    )


def _correlate(returns: DataFrame, min_minutes: int) -> DataFrame:
    observations = returns.select(
        F.col("symbol").alias("name"),
        slot_index("minute_start", MINUTE).alias("slot"),
        F.col("log_return").alias("value"),
    )
    pairs = pairwise_correlation(observations, min_minutes)
    return pairs.toDF("symbol_a", "symbol_b", "minute_count", "correlation")


def return_correlations(returns: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Correlate the returns of each symbol pair that overlaps in at least ``min_minutes`` minutes."""
    return _correlate(filter_by_min_return_count(returns, min_minutes), min_minutes)


def comoving_groups(
    returns: DataFrame, min_minutes: int = 15, min_correlation: float = 0.7
) -> DataFrame:
    """Find connected components of highly correlated symbols, each labelled by its first symbol."""
    returns = filter_by_min_return_count(returns, min_minutes)
    symmetric_edges = F.stack(F.lit(2), "symbol_a", "symbol_b", "symbol_b", "symbol_a")
    edges = materialize(
        _correlate(returns, min_minutes)
        .where(F.col("correlation") >= min_correlation)
        .select(symmetric_edges.alias("node", "neighbour"))
    )
    members = connected_components(edges)
    node_stats = (
        members.join(
            members.groupBy("component").agg(F.count("*").alias("size")), "component"
        )
        .join(edges.groupBy("node").count(), "node")
        .withColumnRenamed("node", "symbol")
    )
    return (
        returns.select("symbol")
        .distinct()
        .join(node_stats, "symbol", "left")
        .select(
            "symbol",
            F.coalesce("component", "symbol").alias("group_symbol"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            F.coalesce("count", F.lit(0)).alias("link_count"),
        )
    )
