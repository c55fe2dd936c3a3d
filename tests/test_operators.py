"""Tests for lookup joins, connected components, correlations, and time and ID functions."""

import random
import uuid
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_tuples
from tickloom.functions import times
from tickloom.functions.ids import ascii_lower, row_uuid
from tickloom.operators.correlation import pairwise_correlation
from tickloom.operators.graph import connected_components
from tickloom.operators.joins import join_lookup
from tickloom.runtime import session_settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, any_limits, how):
    df = spark.createDataFrame(
        enumerate([1] * 300 + [2, 3, None] * 5), "id int, key int"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, None), (None, "c")], "key int, x string"
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how),
        to_tuples(df.join(lookup_df, "key", how)),
    )


def test_non_broadcast_lookup_join_spreads_skewed_key_across_partitions(
    spark, tiny_limits
):
    skewed_df = spark.range(40_000).withColumn(
        "key", F.greatest(F.col("id") - 20_000, F.lit(0))
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = join_lookup(skewed_df, spark.range(20_000).toDF("key"), ["key"])
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 15_000


def test_connected_components_on_shuffled_chains_and_star_graph(spark):
    nodes = random.Random(2).sample(range(1000), 260)
    chains, (hub, *spokes) = [nodes[:200], nodes[200:202]], nodes[202:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges += [(hub, s) for s in spokes]
    symmetric_edges_df = spark.createDataFrame(
        edges + [e[::-1] for e in edges], "node int, neighbour int"
    )
    expected = [
        (node, min(component))
        for component in (*chains, nodes[202:])
        for node in component
    ]
    assert_same_rows(connected_components(symmetric_edges_df), expected)


def test_correlation_uses_overlapping_slots_and_is_null_for_constant_series(
    spark, any_limits
):
    rng = random.Random(4)
    series = {
        f"s{i}": {t: rng.gauss() for t in rng.sample(range(-30, 30), 30)}
        for i in range(9)
    }
    series["flat"] = dict.fromkeys(range(-30, 30), 0.1)
    series["steps"] = {t: 0.1 * (t // 16) for t in range(-30, 30)}
    series["flat later"] = {t: 0.3 if t >= 0 else rng.gauss() for t in range(-30, 30)}
    series["\U0001f98a"] = {t: rng.gauss() for t in range(30)}
    series["\uff21"] = {t: -2 * value for t, value in series["\U0001f98a"].items()}
    expected = []
    for a, b in combinations(sorted(series), 2):
        x, y = (
            [series[name][t] for t in series[a] if t in series[b]] for name in (a, b)
        )
        if len(x) >= 14:
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            expected.append(
                (a, b, len(x), float(np.corrcoef(x, y)[0, 1]) if has_variance else None)
            )
    rows = [
        (name, t, value)
        for name, values in series.items()
        for t, value in values.items()
    ]
    df = spark.createDataFrame(rows, "name string, slot bigint, value double")
    assert_same_rows(pairwise_correlation(df, 14), expected)


def test_slots_and_dates_round_down_before_and_after_epoch(spark):
    micros = [-times.DAY - 1, -1, 0, 999, times.DAY - 1, 253_402_300_799_999_999]
    ts_col = F.timestamp_micros("micros")
    actual_df = spark.createDataFrame([(m,) for m in micros], "micros bigint").select(
        times.slot_start(ts_col, times.HOUR).alias("hour"),
        F.unix_date(times.utc_date(ts_col)).alias("date"),
        times.millis_between(times.timestamp_lit(0), ts_col).alias("millis"),
    )
    assert_same_rows(
        actual_df, [(m - m % times.HOUR, m // times.DAY, m // 1000) for m in micros]
    )


def test_row_ids_are_distinct_well_formed_uuids(spark):
    keys_df = spark.createDataFrame([(1, 23), (12, 3), (-1, 23)], "a int, b int")
    rows = keys_df.select(row_uuid("x", "a", "b"), row_uuid("y", "a", "b")).collect()
    ids = [row_id for row in rows for row_id in row]
    assert len(set(ids)) == 6
    assert all(
        str(uuid.UUID(row_id)) == row_id and uuid.UUID(row_id).version == 3
        for row_id in ids
    )


def test_ascii_lower_changes_only_ascii_letters(spark):
    df = spark.createDataFrame(
        [("AbC",), ("AÉ\N{KELVIN SIGN}",), (None,)], "text string"
    )
    assert_same_rows(
        df.select(ascii_lower("text")), [("abc",), ("aÉ\N{KELVIN SIGN}",), (None,)]
    )
