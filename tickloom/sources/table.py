"""Parquet tables with idempotent appends and keyed upserts.

Each write creates a new directory, a *commit*, which becomes visible once Spark writes its
``_SUCCESS`` marker. An interrupted write leaves the table unchanged, and a write repeated with the
same idempotency token is skipped. Upserts are merge-on-read: they write only the incoming rows,
readers keep the latest version of each key, and compaction merges commits. Files are never modified
or deleted: ``superseded`` lists the directories an operator may expire once no reader needs them.

A table supports one writer at a time. Any number of readers may run concurrently with it, along
with at most one call to either ``compact`` or ``superseded``.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from threading import Thread
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import DAY, utc_date
from tickloom.operators.keyed import last_per_key
from tickloom.operators.skew import KeySizes
from tickloom.sources.files import (
    exists,
    find_folders_containing,
    escape_glob,
    list_names,
    read_text,
    write_parquet,
    write_text_once,
)

REMOVED = "removed"

# A function that reduces a DataFrame to one row per combination of the given key columns.
Collapse = Callable[[DataFrame, Sequence[str]], DataFrame]

# Inclusive time ranges, in epoch microseconds.
TimeSpans = Sequence[tuple[int, int]]

# Auto-compaction intervals, in commits. Each compaction merges the commits in its interval.
_SMALL_FOLD = 32
_LARGE_FOLDS = (32_768, 1_024)


@dataclass(frozen=True)
class TableSpec:
    schema: str
    """DDL schema. An optional ``removed`` column marks tombstones: true deletes the row's key."""
    keys: tuple[str, ...] = ()
    """Primary key columns. If empty, the table is append-only."""
    version: tuple[str, ...] = ()
    """Version columns. The highest version of each key is kept; ties go to the later commit."""
    time: str | None = None
    """Timestamp column whose UTC date partitions the table. Must not change for a given key."""
    date: str = "day"
    """Name of the date partition column."""
    sort: tuple[str, ...] = ()
    """Columns to sort by within each file."""
    keeps_versions: bool = False
    """Whether compaction retains overwritten rows, so that any past state can be read."""


class _Commit(NamedTuple):
    """A commit directory covering the writes numbered ``first`` through ``last``."""

    last: int
    first: int
    replaces_days: bool
    token: str
    name: str

    @classmethod
    def named(cls, name: str) -> _Commit:
        last, first, commit_type, token, _ = name.removeprefix("commit=").split("-")
        return cls(int(last), int(first), commit_type == "days", token, name)

    def covers(self, other: _Commit) -> bool:
        return self.first <= other.first and other.last <= self.last


class Table:
    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._fields = StructType.fromDDL(spec.schema)
        self._dates = [spec.date] if spec.time else []
        self._newest_last = [*spec.version, "commit_no"]
        self._complete: set[_Commit] = set()
        self._days: dict[_Commit, set[str]] = {}
        # The writer lists existing commits once, then tracks its own commits in memory.
        self._attempts: dict[str, list[_Commit]] | None = None
        self._last_written = 0

    def create(self) -> Table:
        """Create the table if it does not exist. An existing table must have the same schema."""
        stored_schema = write_text_once(
            self.spark, f"{self.path}/_schema", self.spec.schema
        )
        if StructType.fromDDL(stored_schema) != self._fields:
            raise ValueError(
                f"the table at {self.path} has other columns: {stored_schema}"
            )
        commits, self._attempts = self._list_commits(), defaultdict(list)
        for commit in commits:
            self._attempts[commit.token].append(commit)
        self._last_written = max(
            (commit.last for commit in self._in_force(commits)), default=0
        )
        return self

    def is_empty(self) -> bool:
        """Return whether the table has no commits, as seen by this writer."""
        return self._next_number() == 1

    def last_commit_no(self) -> int:
        """Return the latest commit number visible to readers, or 0 if there is none."""
        return max(
            (commit.last for commit in self._in_force(self._list_commits())), default=0
        )

    def commit_no(self, token: str) -> int | None:
        """Return the commit number for ``token``, or None if it has not been committed."""
        attempts = self._as_writer()._attempts.get(token, ())
        return next(
            (commit.last for commit in attempts if self._is_complete(commit)), None
        )

    def has(self, token: str) -> bool:
        return self.commit_no(token) is not None

    def read(
        self, predicate: Column | None = None, spans: TimeSpans | None = None
    ) -> DataFrame:
        """Read the current snapshot. Only partitions written by multiple commits are shuffled.

        ``predicate`` may reference key and time columns; it is applied before deduplication.
        With ``spans``, date partitions outside those ranges are not listed or read.
        """
        active = self._live_days(spans)
        commit_counts = Counter(day for days in active.values() for day in days)
        days_to_merge = {
            day for day in commit_counts if commit_counts[day] > 1 and self.spec.keys
        }

        def scan(selected_days: set[str]) -> DataFrame:
            df = self._scan(
                {commit: days & selected_days for commit, days in active.items()}, True
            )
            return df if predicate is None else df.where(predicate)

        keys = [*self.spec.keys, *self._dates]
        dfs = (
            [last_per_key(scan(days_to_merge), keys, self._newest_last)]
            if days_to_merge
            else []
        )
        if not days_to_merge or len(days_to_merge) < len(commit_counts):
            dfs.append(scan(commit_counts.keys() - days_to_merge))
        df = reduce(DataFrame.union, dfs)
        if REMOVED in df.columns:
            df = df.where(~F.col(REMOVED))
        return df.drop(REMOVED, "commit_no")

    def versions(self) -> DataFrame:
        """Return all stored rows, including overwritten versions, with their ``commit_no``."""
        return self._scan(self._live_days())

    def add(self, df: DataFrame, token: str, fold: bool = True) -> None:
        """Append or upsert ``df`` (at most one row per key) unless ``token`` is already committed.

        With ``fold``, recent commits are compacted periodically to limit the number of active ones.
        """
        if self.has(token):
            return
        commit_no = self._next_number()
        self._write(self._with_date(df), commit_no, commit_no, "rows", token)
        if fold and commit_no % _SMALL_FOLD == 0:
            self._fold(commit_no)

    def replace(
        self, df: DataFrame, token: str = "replace", collapse: Collapse | None = None
    ) -> None:
        """Overwrite the table with ``df``. If keys repeat, ``collapse`` must deduplicate them."""
        self._write(
            self._clustered(df, collapse), 1, self._next_number(), "rows", token
        )

    def replace_days(self, df: DataFrame, collapse: Collapse | None = None) -> None:
        """Overwrite the date partitions present in ``df``, leaving the others unchanged."""
        commit_no = self._next_number()
        self._write(
            self._clustered(df, collapse), commit_no, commit_no, "days", "replace"
        )

    def compact(self, since: int = 1, until: int | None = None) -> None:
        """Merge the commits from number ``since`` onward into one, preserving table contents."""
        active = {
            c: days
            for c, days in self._live_days().items()
            if c.last <= (until or c.last)
        }
        if not any(commit.replaces_days and commit.first >= since for commit in active):
            active = {
                commit: days for commit, days in active.items() if commit.first >= since
            }
        if len(active) < 2:
            return
        first = min(active).first
        latest_commit = max(active)

        def deduplicate(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
            df = last_per_key(versions_df, keys, self._newest_last)
            # A tombstone is needed only while an older commit may still contain its key.
            return (
                df.where(~F.col(REMOVED))
                if first == 1 and REMOVED in df.columns
                else df
            )

        if self.spec.keeps_versions:
            df = self._with_history(self._scan(active))
        else:
            df = self._clustered(
                self._scan(active), deduplicate if self.spec.keys else None
            )
        self._write(df, first, latest_commit.last, "rows", latest_commit.token)

    def superseded(self) -> list[str]:
        """Return the paths of superseded commits, which new readers will not open."""
        commits = self._list_commits()
        active = self._in_force(commits)
        return [
            f"{self.path}/{commit.name}"
            for commit in commits
            if commit not in active
            and any(successor.covers(commit) for successor in active)
        ]

    def _list_commits(self) -> list[_Commit]:
        """List all commits, complete or not. Most are superseded, so none are opened here."""
        return [
            _Commit.named(name) for name in list_names(self.spark, self.path, "commit=")
        ]

    def _is_complete(self, commit: _Commit) -> bool:
        marker = f"{self.path}/{commit.name}/_SUCCESS"
        if commit not in self._complete and exists(self.spark, marker):
            self._complete.add(commit)
        return commit in self._complete

    def _as_writer(self) -> Table:
        return self.create() if self._attempts is None else self

    def _next_number(self) -> int:
        return self._as_writer()._last_written + 1

    def _fold(self, commit_no: int) -> None:
        """Compact recent commits. Large compactions run in a thread to avoid blocking writes."""
        num_commits = next((n for n in _LARGE_FOLDS if commit_no % n == 0), _SMALL_FOLD)
        since = commit_no - num_commits + 1
        is_full_rewrite = any(
            c.replaces_days and c.first >= since for c in self._live_days()
        )
        if num_commits == _SMALL_FOLD and not is_full_rewrite:
            self.compact(since, commit_no)
        else:
            table = Table(self.spark, self.path, self.spec)
            Thread(
                target=table.compact, args=(since, commit_no), name=f"fold {self.path}"
            ).start()

    def _in_force(self, commits: Sequence[_Commit]) -> list[_Commit]:
        """Select active commits covering each write exactly once, preferring the widest range.

        Selection starts from the oldest commit, so a compaction takes precedence over an
        overlapping auto-compaction by the writer. Commits it supersedes therefore stay superseded.
        """
        active, expected_no = [], 1
        for commit in sorted(commits, key=lambda c: (c.first, -c.last)):
            if commit.first >= expected_no and self._is_complete(commit):
                if commit.first > expected_no:
                    raise OSError(
                        f"the table at {self.path} lacks commit {expected_no}"
                    )
                active.append(commit)
                expected_no = commit.last + 1
        return active

    def _days_of(self, commit: _Commit) -> set[str]:
        """Return the commit's partition directory names, or one empty name if unpartitioned."""
        if not self.spec.time:
            return {""}
        if commit not in self._days:
            commit_dir = f"{self.path}/{commit.name}"
            self._days[commit] = set(
                list_names(self.spark, commit_dir, f"{self.spec.date}=")
            )
        return self._days[commit]

    def _live_days(self, spans: TimeSpans | None = None) -> dict[_Commit, set[str]]:
        """Map each active commit to its date partitions that no later commit has overwritten."""
        active: dict[_Commit, set[str]] = {}
        overwritten_days: set[str] = set()
        for commit in reversed(self._in_force(self._list_commits())):
            days = self._days_of(commit) - overwritten_days
            active[commit] = {
                day for day in days if spans is None or _may_overlap(day, spans)
            }
            overwritten_days |= days if commit.replaces_days else set()
        return active

    def _scan(
        self, days_by_commit: dict[_Commit, set[str]], skip_overwritten: bool = False
    ) -> DataFrame:
        columns = [
            self.spec.schema,
            "commit string",
            *(f"{name} date" for name in self._dates),
        ]
        columns += (
            ["written_in int", "overwritten boolean"]
            if self.spec.keeps_versions
            else []
        )
        paths = [
            escape_glob(f"{self.path}/{commit.name}/{day}")
            for commit, days in days_by_commit.items()
            for day in (
                [""] if days and days == self._days_of(commit) else sorted(days)
            )
        ]
        if paths:
            reader = self.spark.read.schema(", ".join(columns)).option(
                "basePath", self.path
            )
            df = reader.parquet(*paths)
        else:
            df = self.spark.createDataFrame([], ", ".join(columns)).limit(0)
        commit_no = F.substring_index("commit", "-", 1).cast("int")
        if self.spec.keeps_versions:
            commit_no = F.coalesce("written_in", commit_no)
            df = df.where("overwritten is not true") if skip_overwritten else df
        return df.select(
            *self._fields.names, *self._dates, commit_no.alias("commit_no")
        )

    def _with_history(self, versions_df: DataFrame) -> DataFrame:
        """Tag each row version with its commit (``written_in``) and an ``overwritten`` flag."""
        keys = [*self._dates, *self.spec.keys]
        version_window = Window.partitionBy(*keys).orderBy(
            *map(F.desc, self._newest_last)
        )
        return (
            versions_df.repartitionByRange(
                *self._dates, *(self.spec.sort or self.spec.keys)
            )
            .withColumn("overwritten", F.row_number().over(version_window) > 1)
            .withColumnRenamed("commit_no", "written_in")
        )

    def _with_date(self, df: DataFrame) -> DataFrame:
        columns = [F.col(field.name).cast(field.dataType) for field in self._fields]
        return df.select(
            *columns, *(utc_date(self.spec.time).alias(d) for d in self._dates)
        )

    def _clustered(self, df: DataFrame, collapse: Collapse | None = None) -> DataFrame:
        """Range-partition a sorted table, one range per file; a hot symbol spans multiple files.

        The same shuffle co-locates each key's rows for ``collapse``. Rows are deduplicated first,
        in a separate shuffle, only if a key is too large for one task or the sort columns differ
        from the keys.
        """
        df = df.withColumns({name: utc_date(self.spec.time) for name in self._dates})
        sort_cols = [*self._dates, *self.spec.sort]
        sorts_by_key = set(self.spec.sort) == set(self.spec.keys)
        if collapse and not (sorts_by_key and KeySizes.of(df, self.spec.keys).all_fit):
            df = collapse(df, [*self.spec.keys, *self._dates])
            collapse = None
        if self.spec.sort:
            df = df.repartitionByRange(*sort_cols)
        return self._with_date(collapse(df, sort_cols) if collapse else df)

    def _write(
        self, df: DataFrame, first: int, last: int, commit_type: str, token: str
    ) -> None:
        if not re.fullmatch(r"\w+", token, re.ASCII):
            raise ValueError(
                f"a token may hold only letters, digits and underscores: {token!r}"
            )
        attempts = self._as_writer()._attempts
        name = f"commit={last:09d}-{first:09d}-{commit_type}-{token}-{uuid.uuid4().hex[:8]}"
        sort_cols = [*self._dates, *self.spec.sort]
        df = df.sortWithinPartitions(*sort_cols) if sort_cols else df
        write_parquet(df, f"{self.path}/{name}", self._dates)
        attempts[token].append(_Commit.named(name))
        self._last_written = max(self._last_written, last)


def discover_tables(spark: SparkSession, folder: str) -> list[Table]:
    """Find the tables in a job's directory and its subdirectories, using schema-only specs."""
    paths = find_folders_containing(spark, folder, "_schema", depth=2)
    return [
        Table(spark, path, TableSpec(read_text(spark, f"{path}/_schema")))
        for path in paths
    ]


def _may_overlap(partition_dir: str, spans: TimeSpans) -> bool:
    try:
        epoch_day = (
            date.fromisoformat(partition_dir.partition("=")[2]) - date(1970, 1, 1)
        ).days
    except ValueError:
        return True
    return any(start // DAY <= epoch_day <= end // DAY for start, end in spans)
