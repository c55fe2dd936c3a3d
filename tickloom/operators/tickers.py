"""Validate ticker subscriptions and resolve dashboard aliases.

String comparisons are exact: sensitive to case, whitespace and Unicode normalization form.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import join_lookup
from tickloom.operators.messages import extract_trade_amounts

INVALID = "invalid"


def check_tickers(subscriptions: DataFrame, lookups: DataFrame) -> DataFrame:
    """One row per list and ticker, with ``listed`` and an ``outcome``.

    A ticker is listed if a search for it returned that very symbol. It is ``unchecked`` if the list
    does not ask for validation everywhere it names it, and else ``subscribed`` or ``invalid``.
    """
    listed = (
        lookups.where(F.array_contains("results.symbol", F.col("ticker")))
        .select("ticker", F.lit(True).alias("found"))
        .distinct()
    )
    requested = (
        subscriptions.where(F.col("ticker").isNotNull())
        .groupBy("list_name", "ticker")
        .agg(F.every(F.col("validate_tickers").eqNullSafe(1)).alias("validated"))
    )
    outcome = F.when(~F.col("validated"), "unchecked").when(
        F.col("found"), "subscribed"
    )
    return requested.join(listed, "ticker", "left").select(
        "list_name",
        "ticker",
        F.col("found").isNotNull().alias("listed"),
        outcome.otherwise(INVALID).alias("outcome"),
    )


def active_subscriptions(checked_tickers: DataFrame) -> DataFrame:
    """Return subscriptions that passed or skipped validation, renaming ``ticker`` to ``symbol``."""
    active = checked_tickers.where(F.col("outcome") != INVALID)
    return active.withColumnRenamed("ticker", "symbol").drop("listed", "outcome")


def active_symbols(checked_tickers: DataFrame) -> DataFrame:
    """Return the distinct symbols with at least one active subscription."""
    return active_subscriptions(checked_tickers).select("symbol").distinct()


def add_published_counts(tickers: DataFrame, records: DataFrame) -> DataFrame:
    """Add each ticker's trade count and the number of topic records containing those trades."""
    record_key = "partition_id", "record_offset"
    counts = (
        extract_trade_amounts(records, *record_key)
        .groupBy(F.col("symbol").alias("ticker"))
        .agg(
            F.count_distinct(*record_key).alias("record_count"),
            F.count("*").alias("trade_count"),
        )
    )
    return tickers.join(counts, "ticker", "left").fillna(
        0, ["record_count", "trade_count"]
    )


def resolve_choices(requests: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve each ``choice`` to a ``symbol`` by alias, falling back to the choice itself."""
    return requests.join(
        aliases.withColumnRenamed("alias", "choice"), "choice", "left"
    ).withColumn("symbol", F.coalesce("symbol", "choice"))


def route_to_lists(trades: DataFrame, checked_tickers: DataFrame) -> DataFrame:
    """Fan out each trade to every list with an active subscription to its symbol."""
    return join_lookup(trades, active_subscriptions(checked_tickers), ["symbol"])
