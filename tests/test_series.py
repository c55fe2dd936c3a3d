"""Test that splitting skewed keys into slices redistributes work without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_tuples
from tickloom.operators import series
from tickloom.operators.series import Series
from tickloom.operators.skew import MAX_KEY_ROWS
from tickloom.runtime import session_settings


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    data = [
        (
            rng.choice(["hot"] * 8 + ["", None]),
            rng.choice([0, rng.randrange(50)]),
            i,
            value,
        )
        for i, value in enumerate(rng.choices([None, None, None, -4, 1, 9], k=400))
    ]
    return spark.createDataFrame(
        [*data, ("single", 0, 400, 1)], "key string, time int, id int, x int"
    )


@pytest.fixture(params=[1, 30, 200, 10_000])
def max_key_rows(request, spark):
    with session_settings(spark, {MAX_KEY_ROWS: str(request.param)}):
        yield request.param


@pytest.mark.parametrize("keys", [["key"], []])
def test_measures_match_native_window_functions(rows, max_key_rows, keys):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "no": (series.row_number(), F.row_number().over(window)),
        "sum": (series.running_sum("id"), F.sum("id").over(window)),
        "all": (series.total("x"), F.sum("x").over(Window.partitionBy(*keys))),
        "max": (series.running_max("x"), F.max("x").over(window)),
        "max_before": (
            series.running_max("id", inclusive=False),
            F.max("id").over(preceding),
        ),
        "latest": (series.last_non_null("x"), F.last("x", True).over(window)),
        "previous": (series.previous("x"), F.lag("x").over(window)),
        "following": (series.lead("x"), F.lead("x").over(window)),
    }
    ordered = Series.of(rows, keys, ["time", "id"])
    assert ordered.has_cuts == (max_key_rows < 10_000)
    result = ordered.scan(**{name: measure for name, (measure, _) in cases.items()})
    expected = rows.withColumns({name: native for name, (_, native) in cases.items()})
    assert_same_rows(result.rows, to_tuples(expected))


@pytest.mark.parametrize(("before", "after"), [(5, 5), (19, 0), (0, 2)])
def test_rolling_window_frames_span_multiple_slices(rows, max_key_rows, before, after):
    def collect_ids(window):
        return {"ids": F.collect_list("id").over(window.rowsBetween(-before, after))}

    result = Series.of(rows, ["key"], ["time", "id"]).rolling(
        before, after, collect_ids
    )
    expected = rows.withColumns(
        collect_ids(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert_same_rows(result.rows, to_tuples(expected))


def test_handles_empty_slices_when_boundaries_come_from_another_dataframe(
    rows, max_key_rows
):
    subset_df = rows.where(F.col("x") == 9)
    ordered = Series.of(subset_df, ["key"], ["time", "id"], spread_like=rows.drop("id"))
    expected = subset_df.withColumn(
        "p", F.lag("id").over(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert_same_rows(ordered.scan(p=series.previous("id")).rows, to_tuples(expected))


def test_query_planning_scales_to_many_slices_per_key(spark):
    with session_settings(spark, {MAX_KEY_ROWS: "1"}):
        numbered = (
            Series.of(spark.range(100_000), [], ["id"])
            .scan(no=series.row_number())
            .rows
        )
    assert numbered.where(F.col("no") == F.col("id") + 1).count() == 100_000


def test_hot_key_with_identical_timestamps_is_spread_across_partitions(spark):
    is_hot = F.col("id") % 3 == 0
    skewed_df = spark.range(900_000).select(
        "id",
        F.when(is_hot, -1).otherwise(F.col("id") % 500).alias("key"),
        F.lit(0).alias("time"),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = (
            Series.of(skewed_df, ["key"], ["time", "id"])
            .scan(no=series.row_number())
            .rows
        )
        stats = (
            numbered.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("no"))
            .collect()
        )
    assert max(max_row_number for _, _, max_row_number in stats) == 300_000
    assert max(count for _, count, _ in stats) < 200_000
