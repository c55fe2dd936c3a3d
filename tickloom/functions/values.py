"""Predicates and arithmetic for prices and volumes, and symbol parsing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# VENUE:BASE-QUOTE. One BASE costs `price` units of QUOTE.
PAIR_SYMBOL_PATTERN = r"\A([A-Z0-9]+):([A-Z0-9]+)-([A-Z0-9]+)\z"


def is_finite(col_name: str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return (F.col(col_name) > -math.inf) & (F.col(col_name) < math.inf)


def is_positive(col_name: str) -> Column:
    """Return whether the column is finite and greater than zero, or null for null."""
    return (F.col(col_name) > 0) & (F.col(col_name) < math.inf)


def notional() -> Column:
    """Return the notional value of a trade, price times volume."""
    return F.col("price") * F.col("volume")


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum a double column over the rows matching ``condition``, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, value).otherwise(0.0))


def parse_pair_symbol(symbol_col: str = "symbol") -> dict[str, Column]:
    """Extract the venue, base asset and quote asset of a pair symbol; all null for other symbols."""
    return {
        part: F.nullif(
            F.regexp_extract(symbol_col, PAIR_SYMBOL_PATTERN, group), F.lit("")
        )
        for group, part in enumerate(("venue", "base_asset", "quote_asset"), start=1)
    }
