"""Pairwise Pearson correlation over shared time slots, using tiled matrix multiplication.

A self-join on time would emit every pair once per slot. Instead, the series-by-slot matrix is
partitioned into tiles of bounded size. Each task multiplies two tiles and emits each pair's partial
sums once, and Spark aggregates them across time periods.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import floor_div
from tickloom.operators.skew import slots_per_task
from tickloom.runtime import int_setting

TILE_SERIES = "spark.tickloom.correlation.tileSeries"
TILE_SLOTS = "spark.tickloom.correlation.tileSlots"

_SUM_COLUMNS = ("x", "y", "xx", "yy", "xy")
_TILE_RESULT_SCHEMA = (
    "name_a string, name_b string, shared bigint, only_x double, only_y double, "
    + (", ".join(f"{name} double" for name in _SUM_COLUMNS))
)


def pairwise_correlation(points: DataFrame, min_shared: int) -> DataFrame:
    """Correlate each pair of series that has at least ``min_shared`` slots in common.

    Returns ``name_a`` < ``name_b``, ``shared`` and ``correlation``, which is null if either series
    is constant over the shared slots. ``points`` holds (name, slot, value) rows with finite values.
    It is read twice and should be materialized.
    """
    spark = points.sparkSession
    num_series, num_slots = points.agg(
        *map(F.approx_count_distinct, ("name", "slot"))
    ).first()
    slots_per_tile = slots_per_task(
        spark, num_slots, at_most=int_setting(spark, TILE_SLOTS, 8192)
    )
    num_blocks = num_series // int_setting(spark, TILE_SERIES, 256) + 1
    block = F.col("block")
    other_block = F.col("other_block")
    sums = (
        points.withColumn("block", F.pmod(F.hash("name"), F.lit(num_blocks)))
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .groupBy(
            F.least(block, other_block).alias("left"),
            F.greatest(block, other_block).alias("right"),
            floor_div(F.col("slot"), slots_per_tile).alias("period"),
        )
        .applyInPandas(_multiply_tiles, _TILE_RESULT_SCHEMA)
        .groupBy("name_a", "name_b")
        .agg(
            *[F.sum(name).alias(name) for name in ("shared", *_SUM_COLUMNS)],
            *[
                (
                    (F.count(const_col) < F.count("*"))
                    | (F.min(const_col) < F.max(const_col))
                ).alias(flag_col)
                for const_col, flag_col in (
                    ("only_x", "x_varies"),
                    ("only_y", "y_varies"),
                )
            ],
        )
        .where(F.col("shared") >= min_shared)
    )
    n, x, y, xx, yy, xy = map(F.col, ("shared", *_SUM_COLUMNS))
    denominator = F.sqrt(F.abs(xx - x * x / n)) * F.sqrt(F.abs(yy - y * y / n))
    ratio = F.coalesce(F.try_divide(xy - x * y / n, denominator), F.lit(0.0))
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
    both_vary = F.col("x_varies") & F.col("y_varies")
    return sums.select(
        "name_a", "name_b", n, F.when(both_vary, correlation).alias("correlation")
    )


class _Tile:
    """Dense series-by-slot matrices, with missing points filled with zero."""

    def __init__(self, points: pd.DataFrame, slots: np.ndarray) -> None:
        row_idx, names = pd.factorize(points["name"])
        self.names = names.to_numpy()
        cells = row_idx, np.searchsorted(slots, points["slot"])
        self.present, self.values, self.ranks = np.zeros((3, len(names), len(slots)))
        ranks = points["value"].groupby(row_idx).rank(method="dense").to_numpy(int) - 1
        self.present[cells], self.values[cells], self.ranks[cells] = (
            1,
            points["value"],
            ranks,
        )
        self.value_of_rank = np.zeros_like(self.values)
        self.value_of_rank[row_idx, ranks] = points["value"]

    def moments(self, present: np.ndarray, shared_counts: np.ndarray) -> np.ndarray:
        """Return each series' sum, sum of squares and constant value per mask row in ``present``.

        The constant value is NaN if the series varies. That check uses ranks, whose sums are exact.
        """
        mean_rank = np.rint(self.ranks @ present.T / np.maximum(shared_counts, 1))
        is_constant = (self.ranks @ present.T == shared_counts * mean_rank) & (
            self.ranks**2 @ present.T == shared_counts * mean_rank**2
        )
        constant_value = np.take_along_axis(
            self.value_of_rank, mean_rank.astype(int), axis=1
        )
        sums = self.values @ present.T, self.values**2 @ present.T
        return np.stack([*sums, np.where(is_constant, constant_value, np.nan)])


def _multiply_tiles(key: tuple, points: pd.DataFrame) -> pd.DataFrame:
    slots = np.unique(points["slot"])
    left, right = (_Tile(points[points["block"] == block], slots) for block in key[:2])
    shared_counts = left.present @ right.present.T
    i, j = np.nonzero(np.triu(shared_counts, 1) if key[0] == key[1] else shared_counts)
    left_moments = left.moments(right.present, shared_counts)[:, i, j]
    right_moments = right.moments(left.present, shared_counts.T)[:, j, i]
    in_order = left.names[i] < right.names[j]
    return pd.DataFrame(
        {
            "name_a": np.where(in_order, left.names[i], right.names[j]),
            "name_b": np.where(in_order, right.names[j], left.names[i]),
            "shared": shared_counts[i, j].astype(np.int64),
            "xy": (left.values @ right.values.T)[i, j],
            **dict(
                zip(
                    ("x", "xx", "only_x"),
                    np.where(in_order, left_moments, right_moments),
                )
            ),
            **dict(
                zip(
                    ("y", "yy", "only_y"),
                    np.where(in_order, right_moments, left_moments),
                )
            ),
        }
    )
