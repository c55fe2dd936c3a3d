"""Test upserts, replays, failed writes and compaction of the Parquet tables."""

import random
import shutil
import threading
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tickloom.functions.times import DAY
from tickloom.sources.table import Table, TableSpec, discover_tables

KEYED_SPEC = TableSpec(
    "key int, time timestamp, value int, removed boolean",
    keys=("key",),
    time="time",
    sort=("key",),
)


def rows(spark, values: dict[int, int | None]):
    """Build a DataFrame with ten keys per day partition. A value of None deletes its key."""
    df = spark.createDataFrame(list(values.items()), "key int, value int").coalesce(1)
    ts = F.timestamp_micros(F.col("key").cast("bigint") * (DAY // 10))
    return df.withColumns({"time": ts, "removed": F.col("value").isNull()})


def read_values_by_key(table: Table) -> dict[int, int]:
    pairs = (
        Table(table.spark, table.path, table.spec)
        .read()
        .select("key", "value")
        .collect()
    )
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table [1]"), KEYED_SPEC).create()


def test_new_table_is_empty_and_create_is_idempotent(table):
    assert read_values_by_key(table) == {}
    table.add(rows(table.spark, {1: 1}), "first")
    assert read_values_by_key(table.create()) == {1: 1}


def test_create_rejects_schema_mismatch(table):
    with pytest.raises(ValueError, match="other columns"):
        Table(table.spark, table.path, TableSpec("key int")).create()


def test_upsert_applies_updates_and_deletes_and_skips_replays(spark, table):
    table.add(rows(spark, {1: 1, 2: 2, 15: 3}), "a")
    table.add(rows(spark, {1: 10, 2: None}), "b")
    Table(spark, table.path, KEYED_SPEC).add(rows(spark, {1: 99}), "a")
    assert read_values_by_key(table) == {1: 10, 15: 3}


def test_higher_version_takes_precedence_over_later_commit(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), TableSpec("key int, value int", ("key",), ("value",))
    )
    table.add(rows(spark, {1: 5, 2: 5}), "a")
    table.add(rows(spark, {1: 4, 2: 6}), "b")
    assert read_values_by_key(table) == {1: 5, 2: 6}


@pytest.mark.parametrize(
    "write", [Table.replace, Table.replace_days, lambda t, df: t.add(df, "b")]
)
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, write):
    table.add(rows(spark, {1: 1}), "a")
    updates_df = rows(spark, {1: 2, 2: 2})
    failing = F.when(F.col("key") == 2, F.raise_error("made-up failure")).otherwise(
        F.col("value")
    )
    with pytest.raises(PySparkException):
        write(table, updates_df.withColumn("value", failing))
    assert read_values_by_key(table) == {1: 1}
    assert table.superseded() == []
    write(table.create(), updates_df)
    assert read_values_by_key(table) == {1: 2, 2: 2}


def test_partition_overwrite_preserves_other_days_and_full_overwrite_drops_them(
    spark, table
):
    table.add(rows(spark, {1: 1, 11: 1, 12: 1, 21: 1}), "a")
    table.replace_days(rows(spark, {11: 2, 31: 2}))
    table.add(rows(spark, {13: 3}), "b")
    assert read_values_by_key(table) == {1: 1, 11: 2, 13: 3, 21: 1, 31: 2}
    table.compact(since=2)
    assert read_values_by_key(table) == {1: 1, 11: 2, 13: 3, 21: 1, 31: 2}
    table.replace(rows(spark, {12: 4}))
    assert read_values_by_key(table) == {12: 4}


def test_compacting_many_commits_preserves_data(spark, table):
    rng, expected = random.Random(6), {}
    for batch_id in range(36):
        changes = {rng.randrange(30): rng.choice([None, batch_id]) for _ in range(4)}
        table.add(rows(spark, changes), f"batch{batch_id}")
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
    assert len(table.superseded()) == 32
    for since in (34, 1):
        assert read_values_by_key(table) == expected
        table.compact(since)
    assert read_values_by_key(table) == expected
    assert table.versions().count() == len(expected)
    assert table.create().commit_no("batch35") == 36


def test_overlapping_compactions_do_not_depend_on_expired_folders(spark, table):
    for batch_id in (1, 2, 3):
        table.add(rows(spark, {batch_id: batch_id}), f"batch{batch_id}")
    maintenance_table = Table(spark, table.path, KEYED_SPEC)
    maintenance_table.compact()
    # Simulate a writer compaction that starts during the maintenance compaction and ends after it.
    (maintenance_marker,) = Path(table.path).glob("commit=*3-*1-rows-*/_SUCCESS")
    maintenance_marker.unlink()
    table.add(rows(spark, {4: 4}), "batch4")
    table.compact(since=2)
    (writer_marker,) = Path(table.path).glob("commit=*4-*2-rows-*/_SUCCESS")
    writer_marker.rename(maintenance_marker)
    expired = maintenance_table.superseded()
    writer_marker.touch()
    for folder in expired:
        shutil.rmtree(folder)
    assert len(expired) == 3
    assert read_values_by_key(table) == {1: 1, 2: 2, 3: 3, 4: 4}


def test_read_raises_on_missing_commit(spark, table):
    for batch_id in (1, 2):
        table.add(rows(spark, {batch_id: batch_id}), f"batch{batch_id}")
    shutil.rmtree(next(Path(table.path).glob("commit=*-batch1-*")))
    with pytest.raises(OSError, match="lacks commit 1"):
        table.read()


def test_large_compaction_runs_in_background_without_blocking_writes(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tickloom.sources.table._SMALL_FOLD", 2)
    monkeypatch.setattr("tickloom.sources.table._LARGE_FOLDS", (4,))
    allow_compaction = threading.Event()
    original_compact = Table.compact

    def blocking_compact(self, since: int, until: int) -> None:
        assert until == 2 or allow_compaction.wait(60)
        original_compact(self, since, until)

    monkeypatch.setattr(Table, "compact", blocking_compact)
    for batch_id in range(1, 6):
        table.add(rows(spark, {batch_id: batch_id, 0: batch_id}), f"batch{batch_id}")
    (compactor,) = [
        thread for thread in threading.enumerate() if thread.name.endswith(table.path)
    ]
    assert len(table.superseded()) == 2
    allow_compaction.set()
    compactor.join()
    assert len(table.superseded()) == 5
    assert read_values_by_key(table) == {0: 5, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5}


def test_read_shuffles_only_partitions_written_by_multiple_commits(
    spark, table, capsys
):
    table.add(rows(spark, {1: 1, 11: 1}), "a")
    table.add(rows(spark, {21: 2}), "b")
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out
    table.add(rows(spark, {11: 3}), "c")
    assert read_values_by_key(table) == {1: 1, 11: 3, 21: 2}
    input_files = table.read(spans=[(DAY, 2 * DAY - 1)]).inputFiles()
    assert [Path(file).parent.name for file in input_files] == ["day=1970-01-02"] * 2


def test_finds_superseded_folders_for_all_discovered_tables(spark, tmp_path):
    for name in ("raw", "job/state"):
        for value in (1, 2):
            Table(spark, str(tmp_path / name), KEYED_SPEC).replace(
                rows(spark, {1: value})
            )
    paths = [
        path
        for table in discover_tables(spark, str(tmp_path))
        for path in table.superseded()
    ]
    expected = [f"file:{path}" for path in tmp_path.rglob("commit=*01-*01-rows*")]
    assert sorted(paths) == sorted(expected) and len(paths) == 2
