"""Detect key skew, so that keys are split only when they are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.runtime import int_setting, shuffle_partitions

MAX_KEY_ROWS = "spark.tickloom.maxKeyRows"

# If MAX_KEY_ROWS is unset, the limit is the average row count per task, clamped to these bounds.
_MIN_KEY_ROW_LIMIT = 50_000
_MAX_KEY_ROW_LIMIT = 4_000_000
# Enough samples to estimate the size of a key at the limit to within a few percent.
_SAMPLES_AT_LIMIT = 500
# With fewer slots, a task's partial sums would be far larger than the data they aggregate.
_MIN_SLOTS_PER_TASK = 256


@dataclass(frozen=True)
class KeySizes:
    rows: int
    """Estimated total row count."""
    largest: int
    """Estimated row count of the largest key."""
    limit: int
    """Maximum number of rows of a single key per task."""

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[Column | str]) -> KeySizes:
        """Estimate the sizes in one pass over the key columns; only a sample is shuffled."""
        configured_limit = int_setting(df.sparkSession, MAX_KEY_ROWS, 0)
        fraction = min(
            1.0, _SAMPLES_AT_LIMIT / (configured_limit or _MIN_KEY_ROW_LIMIT)
        )
        sampled_keys = df.select(F.xxhash64(F.lit(0), *keys).alias("key")).sample(
            fraction, seed=0
        )
        sizes = (
            sampled_keys.groupBy("key")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        total, largest = (round((size or 0) / fraction) for size in sizes)
        rows_per_task = total // shuffle_partitions(df.sparkSession)
        return cls(
            total,
            largest,
            configured_limit
            or min(max(rows_per_task, _MIN_KEY_ROW_LIMIT), _MAX_KEY_ROW_LIMIT),
        )

    @property
    def all_fit(self) -> bool:
        return self.largest <= self.limit


def slots_per_task(spark: SparkSession, num_slots: int, at_most: int) -> int:
    """Return the number of time slots per task, chosen so short histories are parallelized too."""
    return min(
        at_most, max(_MIN_SLOTS_PER_TASK, num_slots // shuffle_partitions(spark))
    )
