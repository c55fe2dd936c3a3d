"""Venue and asset reports for pair symbols. All take the output of ``filter_priced_trades``."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.sharing import expand_once
from tickloom.functions.times import utc_date
from tickloom.functions.values import notional, parse_pair_symbol
from tickloom.operators.keyed import top_n_per_key
from tickloom.operators.trades import last_price, minute_closes
from tickloom.runtime import materialize, materialize_and_measure


def _pairs(df: DataFrame) -> DataFrame:
    """Keep pair symbols and add their venue and asset columns. Intended for aggregated input."""
    parts = F.struct(*[part.alias(name) for name, part in parse_pair_symbol().items()])
    return df.select("*", expand_once(parts)).where(F.col("venue").isNotNull())


def compute_cross_venue_spreads(trades: DataFrame) -> DataFrame:
    """Compute the spread between the lowest and highest venue close per pair and minute."""
    close = F.col("close_price")
    spread_bps = (
        10_000 * (F.col("high_price") - F.col("low_price")) / F.col("low_price")
    )
    return (
        _pairs(minute_closes(trades))
        .groupBy(
            F.concat_ws("-", "base_asset", "quote_asset").alias("pair_name"),
            "minute_start",
        )
        .agg(
            F.count("*").alias("venue_count"),
            F.min(close).alias("low_price"),
            F.min_by("venue", F.struct(close, "venue")).alias("low_venue"),
            F.max(close).alias("high_price"),
            F.min_by("venue", F.struct(-close, "venue")).alias("high_venue"),
        )
        .where(F.col("venue_count") >= 2)
        .withColumn("spread_bps", spread_bps)
    )


def roll_up_turnover(trades: DataFrame) -> DataFrame:
    """Roll up daily turnover and its share per quote currency at symbol, venue and total grain."""

    def grain(name: str, member_col: str) -> Column:
        return F.struct(
            F.lit(name).alias("grain"), F.col(member_col).alias("member_name")
        )

    grains = F.array(
        grain("symbol", "symbol"),
        grain("venue", "venue"),
        grain("quote", "quote_asset"),
    )
    quote_turnover = F.max(F.when(F.col("grain") == "quote", F.col("turnover"))).over(
        Window.partitionBy("trade_date", "quote_asset")
    )
    return (
        trades.groupBy(utc_date("trade_ts").alias("trade_date"), "symbol")
        .agg(F.count("*").alias("trades"), F.sum(notional()).alias("value"))
        .withColumns(
            {
                name: F.coalesce(part, F.lit("other"))
                for name, part in parse_pair_symbol().items()
            }
        )
        .select("*", F.inline(grains))
        .groupBy("trade_date", "quote_asset", "grain", "member_name")
        .agg(
            F.sum("trades").alias("trade_count"),
            F.count("*").alias("symbol_count"),
            F.sum("value").alias("turnover"),
        )
        .withColumn("turnover_share", F.try_divide("turnover", quote_turnover))
    )


def compute_usd_cross_rates(trades: DataFrame) -> DataFrame:
    """Compute each asset's daily USD price along the shortest path of traded pairs.

    Runs a breadth-first search over all days at once, with one join per hop. Among the pairs that
    lead one hop closer to USD, the one with the most trades sets the price. Assets unreachable
    from USD get nulls.
    """
    closes = trades.groupBy(utc_date("trade_ts").alias("trade_date"), "symbol").agg(
        last_price().alias("close"), F.count("*").alias("trades")
    )

    def edge(asset_col: str, parent_col: str) -> Column:
        is_base = F.lit(asset_col == "base_asset").alias("is_base")
        return F.struct(
            F.col(asset_col).alias("asset"), F.col(parent_col).alias("nearer"), is_base
        )

    symmetric_edges = F.array(
        edge("base_asset", "quote_asset"), edge("quote_asset", "base_asset")
    )
    edges = materialize(
        _pairs(closes).select(*closes.columns, F.inline(symmetric_edges))
    )
    is_usd = F.col("asset") == "USD"
    rates = edges.select(
        "trade_date",
        "asset",
        F.when(is_usd, 0).alias("hops"),
        F.lit(None).cast("string").alias("via_symbol"),
        F.when(is_usd, 1.0).alias("usd_price"),
    ).distinct()
    for hops in count(1):
        rates, frontier_size = materialize_and_measure(
            _expand_frontier(rates, edges, hops), F.count_if(F.col("hops") == hops)
        )
        if not frontier_size:
            return rates


def _expand_frontier(rates: DataFrame, edges: DataFrame, hops: int) -> DataFrame:
    frontier = rates.where(F.col("hops") == hops - 1).select(
        "trade_date",
        F.col("asset").alias("nearer"),
        F.col("usd_price").alias("nearer_price"),
    )
    parent_price = F.col("nearer_price")
    close = F.col("close")
    price = F.when(F.col("is_base"), parent_price * close).otherwise(
        parent_price / close
    )
    candidates = edges.join(frontier, ["trade_date", "nearer"]).select(
        "trade_date",
        "asset",
        F.lit(hops).alias("hops"),
        F.col("symbol").alias("via_symbol"),
        price.alias("usd_price"),
        "trades",
    )
    rank_order = [F.asc_nulls_last("hops"), F.desc("trades"), "via_symbol"]
    combined_rates = rates.unionByName(candidates, allowMissingColumns=True)
    best_rates = top_n_per_key(combined_rates, ["trade_date", "asset"], rank_order, 1)
    return best_rates.select(*rates.columns)
