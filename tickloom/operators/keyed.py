"""Per-key top-N and deduplication. Both reduce rows before the shuffle, so hot keys are cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with a 1-based rank in ``place``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).where(F.col("place") <= limit)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the whole last row by ``order``. Nulls rank lowest."""
    return top_n_per_key(rows, keys, [F.desc(name) for name in order], 1).drop("place")
